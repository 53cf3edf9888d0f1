"""Silver and gold table definitions."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import when

from tickerlake import schemas
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.partitioning import Partitioning
from tickerlake.sources.table import Table

# Partition values are written as dates, which sort faster than strings, and read back as strings.
BY_TRADING_DAY = Partitioning.by_day("trade_date")
BY_COLLECTION_DAY = Partitioning.by_utc_day("collected_at")


def silver_quotes(
    spark: SparkSession, root: str, table_format: str = "parquet"
) -> Table:
    """Return the quotes table: one row per bar and snapshot, partitioned by trading day."""
    schema = f"{schemas.BAR_SCHEMA}, partition_day string"
    return Table(
        spark, join_path(root, "quotes"), schema, BY_TRADING_DAY, format=table_format
    )


def silver_history(spark: SparkSession, root: str) -> Table:
    """Return the history table for price analytics: every version of a bar with its load order.

    Bars loaded from bronze carry their source file's ``path`` and are partitioned by its ingest
    date. Earlier history has no path and is stored in the null partition.
    """
    partitioning = Partitioning(
        "loaded_day",
        ("path", "ingest_date"),
        lambda path, day: when(path.isNotNull(), day),
    )
    schema = f"{schemas.QUOTE_HISTORY_SCHEMA}, path string"
    return Table(spark, join_path(root, "quote_history.parquet"), schema, partitioning)


def silver_news(spark: SparkSession, root: str, table_format: str = "parquet") -> Table:
    """Return the news table: one row per document and export, partitioned by collection day."""
    schema = f"{schemas.NEWS_SCHEMA}, partition_day string"
    return Table(
        spark, join_path(root, "news"), schema, BY_COLLECTION_DAY, format=table_format
    )


def gold_weekly_quotes(
    spark: SparkSession, root: str, table_format: str = "parquet"
) -> Table:
    """Return the table of average close and total volume per symbol and week."""
    return Table(
        spark,
        join_path(root, "weekly_quotes"),
        schemas.WEEKLY_QUOTES_SCHEMA,
        format=table_format,
    )


def gold_symbol_metrics(spark: SparkSession, root: str) -> Table:
    """Return the table of latest price and risk metrics per symbol."""
    return Table(spark, join_path(root, "symbol_figures"), schemas.SYMBOL_STATS_SCHEMA)


def gold_daily_news(
    spark: SparkSession, root: str, table_format: str = "parquet"
) -> Table:
    """Return the table of headline counts per collection day and category."""
    return Table(
        spark,
        join_path(root, "daily_news"),
        schemas.DAILY_NEWS_SCHEMA,
        format=table_format,
    )
