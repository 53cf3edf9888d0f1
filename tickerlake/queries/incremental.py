"""Incremental table updates from new bronze files, without a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tickerlake.operators.keyed import with_actions
from tickerlake.operators.news import parse_news_exports
from tickerlake.operators.quotes import with_partition_day
from tickerlake.plans import (
    article_register,
    current_quotes,
    incremental_gold,
    maintenance,
)
from tickerlake.queries.shared_sql import (
    CURRENT_BARS_CTE,
    DOCUMENTS_CTE,
    build_bars_cte,
)
from tickerlake.sources import lake
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location

BACKFILL_START = date(2025, 12, 1)
BACKFILL_END = date(2025, 12, 31)


def upsert_current_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new snapshots into a table with one bar per symbol and trade date."""
    root = new_scratch_location(spark, "current-quotes")
    table = current_quotes.current_quotes_table(spark, join_path(root, "bars"))
    current_quotes.load_current_quotes(
        read_input(spark, folder, "quote_history"), table.location
    )
    changes = current_quotes.merge_snapshots(
        read_input(spark, folder, "quote_files"),
        table.location,
        join_path(root, "unkeyed"),
    )
    return with_actions(table.read(), changes, table.keys)


UPSERT_CURRENT_QUOTES_SQL = f"""
WITH {CURRENT_BARS_CTE}, {build_bars_cte("quote_files")},
incoming AS (
    SELECT * FROM bars
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY ingest_date DESC, path DESC, date_key DESC) = 1
),
changes AS (
    SELECT new.*, CASE WHEN old.bar_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM incoming AS new LEFT JOIN current_bars AS old USING (symbol, trade_date)
    WHERE old.bar_id IS NULL OR (
        new.ingest_date >= old.ingest_date
        AND (new.open, new.high, new.low, new.close, new.volume)
            IS DISTINCT FROM (old.open, old.high, old.low, old.close, old.volume))
)
SELECT symbol, trade_date, open, high, low, close, volume, ingest_date, action FROM changes
UNION ALL
SELECT symbol, trade_date, open, high, low, close, volume, ingest_date, 'unchanged'
FROM current_bars ANTI JOIN changes USING (symbol, trade_date)
"""


def merge_news_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new exports into the article registry, keyed by link."""
    table = article_register.article_registry_table(
        spark, join_path(new_scratch_location(spark, "news"), "articles")
    )
    article_register.load_article_registry(
        read_input(spark, folder, "news_history"), table.location
    )
    news = parse_news_exports(read_input(spark, folder, "news_files"))
    changes = article_register.merge_articles(news, table.location)
    return with_actions(table.read().drop("first_news_id"), changes, table.keys)


def _article_registry_sql(news_table: str) -> str:
    return f"""
    SELECT link, title, category, source, collected_at AS first_seen,
        max(collected_at) OVER (PARTITION BY link) AS last_seen
    FROM {news_table}
    WHERE link IS NOT NULL AND collected_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY link ORDER BY collected_at, news_id, title, category, source) = 1
"""


MERGE_NEWS_ARTICLES_SQL = f"""
WITH {DOCUMENTS_CTE},
all_news AS (FROM news_history UNION ALL BY NAME FROM documents),
old AS ({_article_registry_sql("news_history")}),
new AS ({_article_registry_sql("all_news")})
SELECT new.*,
    CASE
        WHEN old.link IS NULL THEN 'inserted'
        WHEN new IS DISTINCT FROM old THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM new LEFT JOIN old ON new.link = old.link
"""


def incremental_weekly_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load new snapshots into the weekly gold table and return it with refreshed weeks flagged."""
    location = new_scratch_location(spark, "gold")
    incremental_gold.load_weekly_gold(
        read_input(spark, folder, "quote_history"), location
    )
    load_id = incremental_gold.add_snapshots(
        read_input(spark, folder, "quote_files"), location
    )
    is_refreshed = col("last_load").eqNullSafe(load_id).alias("refreshed")
    weekly_quotes = incremental_gold.weekly_table(spark, location).read()
    metric_cols = ("row_count", "avg_close", "total_volume")
    return weekly_quotes.select("symbol", "year", "week", *metric_cols, is_refreshed)


INCREMENTAL_WEEKLY_GOLD_SQL = f"""
WITH {build_bars_cte("quote_files")}
SELECT symbol, year(trade_date)::INT AS year, week(trade_date)::INT AS week, count(*) AS row_count,
    avg(close) AS avg_close, sum(volume)::BIGINT AS total_volume, count(path) > 0 AS refreshed
FROM (FROM quote_history UNION ALL BY NAME FROM bars)
GROUP BY 1, 2, 3
"""


def backfill_silver_quotes(
    spark: SparkSession,
    folder: str,
    start_date: date = BACKFILL_START,
    end_date: date = BACKFILL_END,
) -> DataFrame:
    """Backfill a trade date range from bronze and compare daily row counts before and after."""
    silver_location = new_scratch_location(spark, "silver")
    table = lake.silver_quotes(spark, silver_location)
    history = read_input(spark, folder, "quote_history")
    table.overwrite(with_partition_day(history))
    quote_files = read_input(spark, folder, "quote_files")
    maintenance.backfill_silver_quotes(
        quote_files, silver_location, start_date, end_date
    )
    in_range = coalesce(col("trade_date").between(start_date, end_date), lit(False))
    return (
        table.read()
        .select("trade_date", "volume", lit(True).alias("is_after"))
        .unionByName(history.select("trade_date"), allowMissingColumns=True)
        .groupBy("trade_date")
        .agg(
            count_if(col("is_after").isNull()).alias("rows_before"),
            count("is_after").alias("rows_after"),
            F.sum("volume").alias("volume_after"),
        )
        .withColumn("replaced", in_range)
    )


BACKFILL_SILVER_QUOTES_SQL = f"""
WITH {build_bars_cte("quote_files")},
pooled AS (
    SELECT trade_date, volume, path IS NULL AS was_stored,
        coalesce(trade_date BETWEEN '{BACKFILL_START}' AND '{BACKFILL_END}', false) AS replaced
    FROM (FROM quote_history UNION ALL BY NAME FROM bars)
)
SELECT trade_date, count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (was_stored <> replaced) AS rows_after,
    (sum(volume) FILTER (was_stored <> replaced))::BIGINT AS volume_after, replaced
FROM pooled
WHERE was_stored OR replaced
GROUP BY trade_date, replaced
"""
