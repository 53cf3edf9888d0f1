"""Tracking of the bronze snapshot versions that a job has processed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from tickerlake.operators.lookups import fits_broadcast, join_lookup
from tickerlake.sources.bronze import BY_INGEST_DAY, SNAPSHOT_KEY
from tickerlake.sources.scratch import materialize, materialize_with_metrics
from tickerlake.sources.table import Table


@dataclass(frozen=True)
class PendingSnapshots:
    """Materialized ``versions`` of new or changed snapshots, and their ingest ``days``.

    ``present`` holds all snapshots compared against the ledger, whether pending or not.
    """

    versions: DataFrame
    days: list[str]
    present: DataFrame

    def __bool__(self) -> bool:
        return bool(self.days)

    def on_these_days(self, df: DataFrame) -> DataFrame:
        """Filter to ingest dates with pending snapshots, pruning all other partitions."""
        ingest_date = coalesce(col("ingest_date").cast("string"), lit(""))
        return df.filter(ingest_date.isin(self.days))

    def among(self, df: DataFrame) -> DataFrame:
        """Filter to rows that belong to pending snapshots."""
        return join_lookup(self.on_these_days(df), self.versions, "path", how="semi")

    def among_compared(self, files_df: DataFrame) -> DataFrame:
        """Filter like ``among``. The input must be the same files compared against the ledger.

        If the backlog is too large to broadcast, use a broadcast anti join on the processed paths
        when possible to avoid shuffling file content.
        """
        if not fits_broadcast(self.versions):
            paths_df = self.on_these_days(self.present).select("path")
            processed_df = materialize(paths_df.join(self.versions, "path", "anti"))
            if fits_broadcast(processed_df):
                candidates_df = self.on_these_days(files_df).filter(
                    col("path").isNotNull()
                )
                return candidates_df.join(broadcast(processed_df), "path", "anti")
        return self.among(files_df)


@dataclass(frozen=True)
class SnapshotLedger:
    """Incremental load state. Jobs get pending snapshots, apply them idempotently, then record them."""

    spark: SparkSession
    location: str

    @property
    def table(self) -> Table:
        """The table storing a hash of each processed snapshot's content and landing time."""
        schema = "ingest_date date, path string, version decimal(38)"
        return Table(self.spark, self.location, schema, BY_INGEST_DAY, SNAPSHOT_KEY)

    def pending(self, files_df: DataFrame) -> PendingSnapshots:
        """Find new or changed snapshots. Raw files are read and hashed, but not parsed."""
        table = self.table
        version = F.sum(xxhash64("content", "landed_at").cast("decimal(28)")).alias(
            "version"
        )
        hashed_df = files_df.groupBy(*SNAPSHOT_KEY).agg(version)
        days_metric = table.partition_list()
        current_df, all_days = materialize_with_metrics(hashed_df, days_metric)
        pending_df, pending_days = materialize_with_metrics(
            current_df.subtract(table.read(all_days)), days_metric
        )
        return PendingSnapshots(pending_df, pending_days, current_df)

    def record(self, pending: PendingSnapshots) -> None:
        """Mark the snapshots as processed by upserting their versions into the ledger."""
        self.table.upsert(pending.versions, touched=pending.days)
