"""Maintenance of the daily run's bronze data: validation, compaction and streaming to silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tickerlake.operators.bronze_quality import FEED_KEY, QUOTE_FEED
from tickerlake.plans.maintenance import compact_bronze, inspect_bronze, validate_bronze
from tickerlake.session import run_concurrently
from tickerlake.sources.bronze import Bronze
from tickerlake.streaming.landed_silver import LandedSilverStream


def maintain_bronze(
    spark: SparkSession, bronze_root: str, quarantine: str, store: str, silver: str
) -> DataFrame:
    """Quarantine, compact and stream landed bronze data without modifying it.

    Returns a report with each snapshot's verdict, the fingerprint of its compacted copy and, for
    quotes, its silver row count. All three steps are idempotent.
    """
    bronze = Bronze.under(bronze_root)
    stream = LandedSilverStream(spark, silver)
    inspection = inspect_bronze(spark, bronze)
    verdicts, compacted = run_concurrently(
        spark,
        lambda: validate_bronze(spark, bronze, quarantine, inspection),
        lambda: compact_bronze(spark, bronze, store, inspection),
    )
    stream.start(bronze.landing_quote_files(spark)).awaitTermination()
    silver_row_count = when(col("feed") == QUOTE_FEED, coalesce("count", lit(0)))
    return (
        verdicts.join(compacted, list(FEED_KEY), "left")
        .join(stream.read().groupBy("path").count(), "path", "left")
        .select(
            *verdicts.columns, "content_sha256", silver_row_count.alias("silver_rows")
        )
    )
