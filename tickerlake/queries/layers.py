"""Full rebuilds of the silver and gold layers, including the end-to-end daily ELT run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerlake.operators.news import with_partition_day
from tickerlake.plans import rebuild
from tickerlake.plans.landing import import_bronze
from tickerlake.queries.ingestion import EXPORT_DAY
from tickerlake.queries.shared_sql import DOCUMENTS_CTE, LANDED, build_bars_cte
from tickerlake.sources.bronze import Bronze
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location


def silver_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the raw quote snapshots into the silver table of typed daily bars."""
    quote_files = Bronze.among_inputs(folder).quote_files(spark)
    return rebuild.build_silver_quotes(
        quote_files, new_scratch_location(spark, "silver")
    )


SILVER_QUOTES_SQL = f"""
WITH {build_bars_cte("quote_files")}
SELECT symbol, trade_date, open, high, low, close, volume, trade_date::VARCHAR AS partition_day
FROM bars
"""


def silver_news(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw news exports into the silver table of typed documents."""
    documents = Bronze.among_inputs(folder).news_documents(spark)
    return rebuild.build_silver_news(documents, new_scratch_location(spark, "silver"))


SILVER_NEWS_SQL = f"WITH {DOCUMENTS_CTE} SELECT * EXCLUDE (ingest_date) FROM documents"


def gold_weekly_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each symbol's weekly average close and total volume from the silver history."""
    history = read_input(spark, folder, "quote_history")
    return rebuild.build_weekly_quotes(history, new_scratch_location(spark, "gold"))


def _weekly_quotes_sql(bars_table: str) -> str:
    return f"""
SELECT symbol, year(trade_date)::INT AS year, week(trade_date)::INT AS week,
    avg(close) AS avg_close, sum(volume)::BIGINT AS total_volume
FROM {bars_table}
GROUP BY ALL
"""


GOLD_WEEKLY_QUOTES_SQL = _weekly_quotes_sql("quote_history")


def gold_daily_news(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the headline count per collection day and category from the silver history."""
    news = with_partition_day(read_input(spark, folder, "news_history"))
    return rebuild.build_daily_news(news, new_scratch_location(spark, "gold"))


def _daily_news_sql(news_table: str) -> str:
    return f"""
SELECT (collected_at AT TIME ZONE 'UTC')::DATE::VARCHAR AS partition_day, category,
    count(*) AS news_count
FROM {news_table}
GROUP BY 1, 2
"""


GOLD_DAILY_NEWS_SQL = _daily_news_sql("news_history")


def bronze_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and gold from all bronze data and return the union of the gold tables."""
    root = new_scratch_location(spark, "lake")
    bronze = Bronze.among_inputs(folder)
    return _union_gold_tables(
        rebuild.bronze_to_gold(
            spark, bronze, join_path(root, "silver"), join_path(root, "gold")
        )
    )


def _union_gold_sql(bars_table: str, news_table: str) -> str:
    return f"""
SELECT gold_table, symbol, year, week, partition_day, category, avg_close, total_volume, news_count
FROM (
    SELECT 'weekly_quotes' AS gold_table, * FROM ({_weekly_quotes_sql(bars_table)})
    UNION ALL BY NAME
    SELECT 'daily_news' AS gold_table, * FROM ({_daily_news_sql(news_table)})
)"""


BRONZE_TO_GOLD_SQL = f"""
WITH {build_bars_cte("quote_files")}, {DOCUMENTS_CTE}
{_union_gold_sql("bars", "documents")}
"""


def daily_elt(
    spark: SparkSession, folder: str, export_day: date = EXPORT_DAY
) -> DataFrame:
    """Load both feeds into existing bronze, rebuild silver and gold, and union the gold tables."""
    root = new_scratch_location(spark, "lake")
    import_bronze(spark, Bronze.among_inputs(folder), join_path(root, "bronze"))
    responses = read_input(spark, folder, "quote_responses")
    news_collection = read_input(spark, folder, "news_collection")
    return _union_gold_tables(
        rebuild.daily_elt(responses, news_collection, root, export_day)
    )


DAILY_ELT_SQL = f"""
WITH {LANDED},
snapshots AS (
    SELECT body AS content FROM landed
    UNION ALL
    SELECT content FROM quote_files WHERE path NOT IN (SELECT path FROM landed)
),
{build_bars_cte("snapshots")},
{DOCUMENTS_CTE},
exported AS (
    SELECT collected_at, category FROM news_collection
    UNION ALL
    SELECT collected_at, category FROM documents
    WHERE ingest_date <> DATE '{EXPORT_DAY}' OR NOT EXISTS (FROM news_collection)
)
{_union_gold_sql("bars", "exported")}
"""


def _union_gold_tables(gold: rebuild.GoldTables) -> DataFrame:
    weekly_quotes = gold.weekly_quotes.withColumn("gold_table", lit("weekly_quotes"))
    daily_news = gold.daily_news.withColumn("gold_table", lit("daily_news"))
    key_cols = ("gold_table", "symbol", "year", "week", "partition_day", "category")
    combined = weekly_quotes.unionByName(daily_news, allowMissingColumns=True)
    return combined.select(*key_cols, "avg_close", "total_volume", "news_count")
