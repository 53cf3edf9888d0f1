"""Keep silver quotes in sync with the bronze table written by the landing jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, size, struct, transform
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions.payloads import extract_bar_dates
from tickerlake.operators.lookups import join_lookup
from tickerlake.operators.quotes import silver_quotes
from tickerlake.sources.bronze import BY_INGEST_DAY
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.ledger import PendingSnapshots, SnapshotLedger
from tickerlake.sources.table import Table
from tickerlake.streaming.quotes import SilverQuoteStream
from tickerlake.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class LandedSilverStream(SilverQuoteStream):
    """Appends bars from new snapshots and replaces the bars of updated snapshots.

    Landing rewrites a whole bucket to replace one snapshot, so the stream also re-reads the other
    snapshots in that bucket. A ledger distinguishes these duplicates from actual changes.
    """

    @property
    def attempts(self) -> Table:
        """Write-ahead log of the trade dates targeted by each snapshot's append attempts."""
        schema = "ingest_date date, path string, days array<struct<trade_date date>>"
        return Table(
            self.spark, join_path(self.location, "attempts"), schema, BY_INGEST_DAY
        )

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of landed quote files."""
        trade_dates = transform(
            extract_bar_dates(col("content")),
            lambda day: struct(day.alias("trade_date")),
        )
        return start_foreach_batch(
            files_df.withColumn("days", trade_dates), self._store, self.location, every
        )

    def _store(self, files_df: DataFrame) -> None:
        ledger = SnapshotLedger(self.spark, join_path(self.location, "loaded"))
        if pending := ledger.pending(files_df):
            self._withdraw(pending)
            pending_df = pending.among_compared(files_df)
            self.attempts.append(pending_df.filter(size("days") > 0))
            self.table.append(silver_quotes(pending_df, "path"))
            ledger.record(pending)

    def _withdraw(self, pending: PendingSnapshots) -> None:
        """Delete rows written for these snapshots by earlier versions or interrupted batches."""
        trade_dates_df = pending.among(self.attempts.read(pending.days)).select(
            inline("days")
        )
        self.table.rewrite(
            lambda existing_df: join_lookup(
                existing_df, pending.versions, "path", how="anti"
            ),
            self.table.partitions_of(trade_dates_df),
        )
