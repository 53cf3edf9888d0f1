"""Ingestion of captured API responses and the news collection into bronze."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerlake.functions.extended_json import unwrap_date, unwrap_object_id
from tickerlake.functions.payloads import series_length
from tickerlake.operators import responses
from tickerlake.operators.keyed import with_actions
from tickerlake.plans import landing
from tickerlake.queries.shared_sql import (
    CLASSIFIED_CTE,
    LANDED,
    SERIES_PATH,
    SYMBOL_PATH,
    build_bars_cte,
)
from tickerlake.sources.bronze import Bronze, bronze_news, bronze_quotes
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location

EXPORT_DAY = date(2026, 1, 5)


def classify_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify API responses as failed, malformed, rejected, rate-limited or successful."""
    return responses.get_response_statuses(
        read_input(spark, folder, "quote_responses")
    ).select(
        "response_id", "symbol", "ingest_date", "status", "admitted", "series_days"
    )


CLASSIFY_QUOTE_RESPONSES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT response_id, symbol, ingest_date, status, admitted, series_days FROM classified
"""


def ingest_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise accepted payloads to expose stale, incomplete or mismatched data before landing."""
    return responses.summarise_admitted_payloads(
        read_input(spark, folder, "quote_responses")
    )


INGEST_QUOTE_RESPONSES_SQL = f"""
WITH {CLASSIFIED_CTE},
bodies AS (SELECT response_id, body AS content FROM classified WHERE admitted),
{build_bars_cte("bodies")},
named AS (SELECT response_id, doc ->> {SYMBOL_PATH} AS payload_symbol FROM payloads)
SELECT response_id, classified.symbol, ingest_date, payload_symbol,
    count(DISTINCT trade_date)::INT AS trading_days, min(trade_date) AS first_trade_date,
    max(trade_date) AS last_trade_date
FROM classified JOIN named USING (response_id) LEFT JOIN bars USING (response_id)
GROUP BY ALL
"""


def land_quote_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert captured responses into bronze and list all resulting snapshots."""
    location = Bronze.under(new_scratch_location(spark, "bronze")).quotes
    landing.import_quote_files(read_input(spark, folder, "quote_files"), location)
    run = landing.land_quotes(read_input(spark, folder, "quote_responses"), location)
    table = bronze_quotes(spark, location)
    series_days = series_length(col("content"))
    snapshots = table.read().withColumn("series_days", series_days)
    return with_actions(snapshots, run.landed, table.keys, untouched="kept").select(
        "path", "ingest_date", "response_id", "action", "series_days"
    )


LAND_QUOTE_SNAPSHOTS_SQL = f"""
WITH {LANDED}
SELECT path, ingest_date, response_id,
    CASE WHEN path IN (SELECT path FROM quote_files) THEN 'replaced' ELSE 'added' END AS action,
    series_days
FROM landed
UNION ALL
SELECT path, ingest_date, NULL, 'kept',
    coalesce(len(json_keys(CASE WHEN json_valid(content) THEN content END, {SERIES_PATH})), 0)::INT
FROM quote_files
WHERE path NOT IN (SELECT path FROM landed)
"""


def export_news_snapshot(
    spark: SparkSession, folder: str, export_day: date = EXPORT_DAY
) -> DataFrame:
    """Export the news collection as a daily Extended JSON snapshot and read it back."""
    location = Bronze.under(new_scratch_location(spark, "bronze")).news
    landing.export_news(
        read_input(spark, folder, "news_collection"), location, export_day
    )
    snapshot = bronze_news(spark, location).read()
    return snapshot.select(
        unwrap_object_id(col("_id")).alias("oid"),
        "ingest_date",
        "titulo",
        "link",
        "categoria",
        "fonte",
        unwrap_date(col("data_coleta")).alias("date_text"),
    )


EXPORT_NEWS_SNAPSHOT_SQL = f"""
SELECT news_id AS oid, DATE '{EXPORT_DAY}' AS ingest_date, title AS titulo, link,
    category AS categoria, source AS fonte,
    replace(strftime(collected_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')
        AS date_text
FROM news_collection
"""


def api_failure_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find spans of consecutive API failures per symbol, with the time to recovery."""
    return responses.find_failure_spans(read_input(spark, folder, "quote_responses"))


API_FAILURE_SPANS_SQL = f"""
WITH {CLASSIFIED_CTE},
numbered AS (
    SELECT *, sum((status = 'ok')::INT) OVER arrival AS good_so_far,
        lead(fetched_at) OVER arrival AS next_at
    FROM classified
    WINDOW arrival AS (PARTITION BY symbol ORDER BY fetched_at, response_id)
)
SELECT symbol, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
    last(next_at ORDER BY fetched_at, response_id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS seconds_to_recover
FROM numbered
WHERE status <> 'ok'
GROUP BY symbol, good_so_far
"""


def snapshots_lost_to_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find snapshots that contain only a rate-limit notice, with a recovery action for each."""
    return responses.find_snapshots_overwritten_by_notices(
        read_input(spark, folder, "quote_responses")
    )


SNAPSHOTS_LOST_TO_NOTICES_SQL = f"""
WITH {LANDED},
good AS (
    SELECT * FROM classified
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ingest_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT symbol, ingest_date, landed.response_id AS notice_id, good.response_id AS restore_id,
    good.series_days AS days_lost,
    CASE WHEN good.response_id IS NULL THEN 'refetch' ELSE 'restore' END AS remedy
FROM landed LEFT JOIN good USING (symbol, ingest_date)
WHERE landed.status = 'no_series'
"""
