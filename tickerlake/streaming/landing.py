"""Ingest a stream of quote API responses into the bronze layer."""

from dataclasses import dataclass
from operator import gt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.operators.responses import to_snapshots, classify_responses
from tickerlake.plans.landing import upsert_latest_snapshots
from tickerlake.session import run_concurrently
from tickerlake.sources.bronze import Bronze, bronze_quotes
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.partitioning import Partitioning
from tickerlake.sources.table import Table
from tickerlake.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class QuoteLandingStream:
    """Upserts the latest accepted response per symbol and day into bronze under ``location``."""

    spark: SparkSession
    location: str

    @property
    def snapshots(self) -> Table:
        """The bronze quote snapshots table."""
        return bronze_quotes(self.spark, Bronze.under(self.location).quotes)

    @property
    def rejected(self) -> Table:
        """Dead-letter table of rejected responses, with their full payload and status."""
        return self._response_table(
            "rejected", f"{schemas.QUOTE_RESPONSES_SCHEMA}, status string"
        )

    @property
    def receipts(self) -> Table:
        """Audit table recording the outcome of every response."""
        schema = (
            "response_id bigint, symbol string, ingest_date date, "
            "status string, admitted boolean, series_days int"
        )
        return self._response_table("receipts", schema)

    def start(
        self, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of quote responses."""
        return start_foreach_batch(
            classify_responses(responses_df), self._store, self.location, every
        )

    def read(self) -> DataFrame:
        """Return attempt counts and the current bronze response for each symbol and day."""
        current_df = (
            self.snapshots.read()
            .select("response_id", lit(True).alias("held"))
            .dropna()
        )
        return (
            self.receipts.read()
            .join(current_df, "response_id", "left")
            .groupBy("symbol", "ingest_date")
            .agg(
                count("*").alias("attempts"),
                count_if(~col("admitted")).alias("rejected"),
                *(
                    F.max(when(col("held"), col(name))).alias(name)
                    for name in ("response_id", "status", "series_days")
                ),
            )
        )

    def _store(self, responses_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self._land(to_snapshots(responses_df.filter("admitted"))),
            lambda: self.rejected.insert_missing(responses_df.filter(~col("admitted"))),
            lambda: self.receipts.insert_missing(responses_df),
        )

    def _land(self, incoming_df: DataFrame) -> None:
        upsert_latest_snapshots(self.snapshots, incoming_df, incoming_df, replaces=gt)

    def _response_table(self, name: str, schema: str) -> Table:
        by_day = Partitioning.by_value("ingest_date")
        return Table(
            self.spark, join_path(self.location, name), schema, by_day, ("response_id",)
        )
