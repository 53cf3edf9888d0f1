"""Full-refresh jobs for the silver and gold layers.

Every table is overwritten from its upstream layer, so a run interrupted at any point is safe to
retry.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.gold import daily_news, weekly_quotes
from tickerlake.operators.news import parse_news_documents
from tickerlake.operators.quotes import silver_quotes
from tickerlake.plans.landing import land_both_feeds
from tickerlake.session import run_concurrently
from tickerlake.sources import lake
from tickerlake.sources.bronze import Bronze
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.scratch import drop_scratch_tables, materialize_counted
from tickerlake.sources.table import Table

log = logging.getLogger(__name__)

_EMPTY_BRONZE = "The bronze at %s holds no rows."


@dataclass(frozen=True)
class GoldTables:
    """Both gold tables, read back from storage."""

    weekly_quotes: DataFrame
    daily_news: DataFrame


def build_silver_quotes(
    files: DataFrame, silver: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite silver quotes from raw snapshots and return the stored table."""
    table = lake.silver_quotes(files.sparkSession, silver, table_format)
    return _store(silver_quotes(files), table)


def build_silver_news(
    documents: DataFrame, silver: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite silver news from exported documents and return the stored table."""
    table = lake.silver_news(documents.sparkSession, silver, table_format)
    return _store(parse_news_documents(documents), table)


def build_weekly_quotes(
    bars: DataFrame, gold: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite the weekly gold table from silver quotes and return the stored table."""
    table = lake.gold_weekly_quotes(bars.sparkSession, gold, table_format)
    return _store(weekly_quotes(bars), table)


def build_daily_news(
    news: DataFrame, gold: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite the daily gold table from silver news and return the stored table."""
    return _store(
        daily_news(news), lake.gold_daily_news(news.sparkSession, gold, table_format)
    )


def bronze_to_gold(
    spark: SparkSession,
    bronze: Bronze,
    silver: str,
    gold: str,
    table_format: str = "parquet",
) -> GoldTables:
    """Rebuild all four tables. Gold is built from the written silver, so bronze is parsed once.

    Both feeds are fully parsed before the first table is written: news into a scratch table, then
    quotes in the shuffle stage of their own write. If any part of bronze is missing or unreadable,
    all four tables are therefore left unchanged.
    """
    files = bronze.quote_files(spark)
    documents = bronze.news_documents(spark)
    news = _parse(parse_news_documents(documents), bronze.news)
    quote_table = lake.silver_quotes(spark, silver, table_format)
    bars = _parse_and_store(silver_quotes(files), bronze.quotes, quote_table)

    def build_news_tables() -> DataFrame:
        stored = _store(news, lake.silver_news(spark, silver, table_format))
        return build_daily_news(stored, gold, table_format)

    tables = run_concurrently(
        spark, lambda: build_weekly_quotes(bars, gold, table_format), build_news_tables
    )
    drop_scratch_tables(news)
    return GoldTables(*tables)


def daily_elt(
    responses: DataFrame,
    collection: DataFrame,
    lake_root: str,
    export_day: date,
    table_format: str = "parquet",
) -> GoldTables:
    """Land both feeds in bronze and, once both have succeeded, rebuild silver and gold."""
    spark = responses.sparkSession
    bronze = Bronze.under(join_path(lake_root, "bronze"))
    land_both_feeds(responses, collection, bronze, export_day)
    silver = join_path(lake_root, "silver")
    gold = join_path(lake_root, "gold")
    return bronze_to_gold(spark, bronze, silver, gold, table_format)


def _parse(rows: DataFrame, source_location: str) -> DataFrame:
    parsed, count = materialize_counted(rows)
    if not count:
        log.warning(_EMPTY_BRONZE, source_location)
    return parsed


def _parse_and_store(rows: DataFrame, source_location: str, table: Table) -> DataFrame:
    """Overwrite the table after all rows are parsed, staging them in scratch only if required."""
    if not table.computes_before_overwriting():
        parsed = _parse(rows, source_location)
        stored = _store(parsed, table)
        drop_scratch_tables(parsed)
        return stored
    stored = _store(rows, table)
    if not table.stored_partitions() and stored.isEmpty():
        log.warning(_EMPTY_BRONZE, source_location)
    return stored


def _store(rows: DataFrame, table: Table) -> DataFrame:
    table.overwrite(rows)
    return table.read()
