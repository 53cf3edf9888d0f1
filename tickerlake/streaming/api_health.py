"""Monitor quote API errors and rate limiting over sliding windows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators.responses import (
    ERROR_STATUSES,
    NO_DATA_STATUSES,
    classify_responses,
)
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.partitioning import Partitioning
from tickerlake.sources.table import Table
from tickerlake.streaming.repeats import first_copies
from tickerlake.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ApiHealthStream:
    """Alerts on windows that reach both the request count and failure rate thresholds."""

    spark: SparkSession
    location: str
    window: str = "60 minutes"
    slide: str = "15 minutes"
    min_requests: int = 3
    alert_rate: float = 0.5

    @property
    def table(self) -> Table:
        """The counts, failure rate and alert flag for each non-empty window."""
        schema = (
            "window_start timestamp, requests bigint, errors bigint, no_data bigint, "
            "failure_rate double, alert boolean"
        )
        by_month = Partitioning.by_utc_month("window_start")
        keys = ("window_start",)
        return Table(
            self.spark, join_path(self.location, "windows"), schema, by_month, keys
        )

    def start(
        self, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of quote responses."""
        status = col("status")
        requests = col("requests")
        failure_rate = (col("errors") + col("no_data")) / requests
        metrics_df = (
            classify_responses(responses_df)
            .select("response_id", "fetched_at", status)
            .transform(first_copies, "response_id")
            .groupBy(F.window("fetched_at", self.window, self.slide))
            .agg(
                count("*").alias("requests"),
                count_if(status.isin(*ERROR_STATUSES)).alias("errors"),
                count_if(status.isin(*NO_DATA_STATUSES)).alias("no_data"),
            )
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "failure_rate": failure_rate,
                    "alert": (requests >= self.min_requests)
                    & (failure_rate >= self.alert_rate),
                }
            )
        )
        return start_foreach_batch(metrics_df, self._store, self.location, every)

    def read(self) -> DataFrame:
        """Read the stored window metrics."""
        return self.table.read()

    def _store(self, metrics_df: DataFrame) -> None:
        self.table.upsert(metrics_df)
        if alert_count := metrics_df.filter("alert").count():
            log.warning(
                "The quote API is failing in %d of the windows just updated.",
                alert_count,
            )
