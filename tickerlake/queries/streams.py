"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.queries.shared_sql import (
    CLASSIFIED_CTE,
    CURRENT_BARS_CTE,
    DOCUMENTS_CTE,
    LANDED,
    build_bars_cte,
    build_mentions_cte,
)
from tickerlake.sources.inputs import read_input, stream_input
from tickerlake.sources.scratch import new_scratch_location
from tickerlake.streaming.api_health import ApiHealthStream
from tickerlake.streaming.landing import QuoteLandingStream
from tickerlake.streaming.mentions import MentionBurstStream, NextQuoteStream
from tickerlake.streaming.news import DailyNewsStream, SightingStream
from tickerlake.streaming.quotes import (
    CurrentQuoteStream,
    SilverQuoteStream,
    WeeklyGoldStream,
)


def stream_land_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream API responses into bronze and report the attempts and snapshot per symbol and day."""
    job = QuoteLandingStream(spark, new_scratch_location(spark, "bronze"))
    job.start(stream_input(spark, folder, "quote_responses")).awaitTermination()
    return job.read()


STREAM_LAND_QUOTES_SQL = f"""
WITH {LANDED},
days AS (
    SELECT symbol, ingest_date, count(*) AS attempts, count(*) FILTER (NOT admitted) AS rejected
    FROM classified GROUP BY symbol, ingest_date
)
SELECT days.*, response_id, status, series_days
FROM days LEFT JOIN landed USING (symbol, ingest_date)
"""


def stream_silver_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Append each snapshot to silver as it lands."""
    job = SilverQuoteStream(spark, new_scratch_location(spark, "silver"))
    job.start(stream_input(spark, folder, "quote_files")).awaitTermination()
    return job.read()


STREAM_SILVER_QUOTES_SQL = f"""
WITH {build_bars_cte("quote_files")}
SELECT path, symbol, trade_date, open, high, low, close, volume,
    trade_date::VARCHAR AS partition_day
FROM bars
"""


def stream_current_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest bar per symbol and day directly from incoming API responses."""
    job = CurrentQuoteStream(spark, new_scratch_location(spark, "current-quotes"))
    job.start(stream_input(spark, folder, "quote_responses")).awaitTermination()
    return job.read()


STREAM_CURRENT_QUOTES_SQL = f"""
WITH {CLASSIFIED_CTE},
good AS (SELECT response_id, fetched_at, body AS content FROM classified WHERE status = 'ok'),
{build_bars_cte("good")}
SELECT symbol, trade_date, open, high, low, close, volume, response_id, fetched_at
FROM bars
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, response_id DESC, date_key DESC) = 1
"""


def stream_weekly_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain weekly aggregates, handling duplicate, late and revised bars."""
    job = WeeklyGoldStream(spark, new_scratch_location(spark, "gold"))
    job.start(stream_input(spark, folder, "quote_history")).awaitTermination()
    return job.read()


STREAM_WEEKLY_GOLD_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start, count(*) AS trading_days,
    avg(close) AS avg_close, sum(volume)::BIGINT AS total_volume
FROM current_bars
GROUP BY 1, 2
"""


def stream_daily_news(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily counts of exported rows and distinct documents."""
    job = DailyNewsStream(spark, new_scratch_location(spark, "gold"))
    job.start(stream_input(spark, folder, "news_files")).awaitTermination()
    return job.read()


STREAM_DAILY_NEWS_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT partition_day, category, count(*) AS news_count, count(DISTINCT news_id) AS document_count
FROM documents
GROUP BY 1, 2
"""


def stream_headline_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape incoming pages and track each story's listing duration and position."""
    job = SightingStream(spark, new_scratch_location(spark, "sightings"))
    job.start(stream_input(spark, folder, "listing_pages")).awaitTermination()
    return job.read()


def stream_api_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count API errors and rate limits over one-hour sliding windows and flag outages."""
    job = ApiHealthStream(spark, new_scratch_location(spark, "api-health"))
    job.start(stream_input(spark, folder, "quote_responses")).awaitTermination()
    return job.read()


STREAM_API_HEALTH_SQL = f"""
WITH {CLASSIFIED_CTE},
windowed AS (
    SELECT status,
        to_timestamp((floor(epoch(fetched_at) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM classified
)
SELECT window_start, count(*) AS requests,
    count(*) FILTER (status IN ('http_error', 'malformed', 'api_error')) AS errors,
    count(*) FILTER (status IN ('no_series', 'empty')) AS no_data,
    (errors + no_data) / requests AS failure_rate, requests >= 3 AND failure_rate >= 0.5 AS alert
FROM windowed
GROUP BY window_start
"""


def stream_mention_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize incoming headlines into bursts of coverage per symbol."""
    job = MentionBurstStream(spark, new_scratch_location(spark, "bursts"))
    news_df = stream_input(spark, folder, "news_history")
    job.start(news_df, read_input(spark, folder, "watchlist")).awaitTermination()
    return job.read()


STREAM_MENTION_BURSTS_SQL = f"""
WITH dated AS (SELECT DISTINCT * FROM news_history WHERE collected_at IS NOT NULL),
{build_mentions_cte("dated")},
paused AS (
    SELECT *,
        epoch_us(collected_at) - epoch_us(
            lag(collected_at) OVER (PARTITION BY symbol ORDER BY collected_at)) > 21600e6 AS starts
    FROM mentions
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY collected_at) AS burst
    FROM paused
)
SELECT symbol, min(collected_at) AS burst_start, max(collected_at) AS burst_end,
    count(*) AS document_count, count(DISTINCT link) AS link_count
FROM numbered
GROUP BY symbol, burst
"""


def stream_headline_next_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Join each scraped headline to the next valid quote response for the symbol it mentions."""
    job = NextQuoteStream(spark, new_scratch_location(spark, "next-quote"))
    pages_df = stream_input(spark, folder, "listing_pages")
    responses_df = stream_input(spark, folder, "quote_responses")
    job.start(
        pages_df, responses_df, read_input(spark, folder, "watchlist")
    ).awaitTermination()
    return job.read()
