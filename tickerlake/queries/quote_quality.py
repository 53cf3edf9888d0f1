"""Data quality checks for the silver quote history."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import quote_quality
from tickerlake.operators.quotes import BAR_KEY, silver_quotes
from tickerlake.plans import maintenance
from tickerlake.queries.shared_sql import (
    CURRENT_BARS_CTE,
    PRICED_BARS_CTE,
    build_bars_cte,
)
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location


def validate_quote_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine bars with missing or invalid values and return them with validation flags."""
    root = new_scratch_location(spark, "validated")
    quarantined = maintenance.validate_bars(
        read_input(spark, folder, "quote_history"),
        join_path(root, "clean"),
        join_path(root, "quarantine"),
    )
    return quarantined.select("bar_id", *BAR_KEY, *quote_quality.BAR_FLAGS)


VALIDATE_QUOTE_BARS_SQL = """
WITH numbers AS (
    SELECT DISTINCT *, nullif(open, 'NaN') AS o, nullif(high, 'NaN') AS h, nullif(low, 'NaN') AS l,
        nullif(close, 'NaN') AS c
    FROM quote_history
)
SELECT bar_id, symbol, trade_date,
    symbol IS NULL OR trade_date IS NULL AS missing_key,
    open + high + low + close + volume IS NULL AS missing_value,
    coalesce(
        least(open, high, low, close) <= 0 OR NOT isfinite(greatest(open, high, low, close))
            OR volume < 0,
        false) AS bad_number,
    coalesce(l > h OR least(o, c) < l OR greatest(o, c) > h, false) AS bad_range,
    coalesce(trade_date > ingest_date, false) AS future_date
FROM numbers
WHERE missing_key OR missing_value OR bad_number OR bad_range OR future_date
"""


def quote_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each daily bar with its validity range (SCD Type 2)."""
    return quote_quality.build_revision_history(
        read_input(spark, folder, "quote_history")
    )


QUOTE_REVISION_HISTORY_SQL = """
WITH daily AS (
    SELECT *, row(open, high, low, close, volume) AS bar FROM quote_history
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date, ingest_date ORDER BY bar_id DESC) = 1
),
marked AS (
    SELECT *,
        bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY symbol, trade_date ORDER BY ingest_date)
            AS starts
    FROM daily
),
numbered AS (
    SELECT *,
        sum(starts::INT) OVER (PARTITION BY symbol, trade_date ORDER BY ingest_date)::INT AS version
    FROM marked
)
SELECT symbol, trade_date, version, open, high, low, close, volume, min(ingest_date) AS valid_from,
    lead(min(ingest_date)) OVER (PARTITION BY symbol, trade_date ORDER BY version) AS valid_to,
    count(*) AS snapshot_days
FROM numbered
GROUP BY symbol, trade_date, version, open, high, low, close, volume
"""


def symbol_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Classify symbols as current, stale or never quoted, including bars not yet loaded."""
    pending_bars = silver_quotes(read_input(spark, folder, "quote_files"))
    history = read_input(spark, folder, "quote_history")
    bars = history.unionByName(pending_bars, allowMissingColumns=True)
    return quote_quality.compute_symbol_freshness(
        bars, read_input(spark, folder, "watchlist")
    )


SYMBOL_FRESHNESS_SQL = f"""
WITH {build_bars_cte("quote_files")},
quoted AS (
    SELECT symbol, trade_date, dense_rank() OVER (ORDER BY trade_date DESC) - 1 AS days_behind
    FROM (FROM quote_history UNION ALL BY NAME FROM bars)
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close IS NOT NULL
),
latest AS (
    SELECT symbol, max(trade_date) AS last_trade_date, min(days_behind) AS days_behind
    FROM quoted GROUP BY symbol
)
SELECT symbol, watchlist.symbol IS NOT NULL AS watched, last_trade_date, days_behind,
    CASE WHEN days_behind IS NULL THEN 'never_quoted' WHEN days_behind = 0 THEN 'current'
        ELSE 'behind' END AS state
FROM latest FULL JOIN watchlist USING (symbol)
"""


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each symbol's history as date ranges to refetch."""
    return quote_quality.find_missing_trading_days(
        read_input(spark, folder, "quote_history")
    )


MISSING_TRADING_DAYS_SQL = f"""
WITH {CURRENT_BARS_CTE},
calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS number
    FROM current_bars GROUP BY trade_date
),
spans AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM current_bars GROUP BY 1),
missed AS (
    SELECT symbol, trade_date,
        number - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS run
    FROM spans JOIN calendar ON trade_date BETWEEN lo AND hi
    ANTI JOIN current_bars USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM missed
GROUP BY symbol, run
"""


def quote_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Determine the smallest API request that would backfill each watchlist symbol's history."""
    return quote_quality.build_refetch_plan(
        read_input(spark, folder, "quote_history"),
        read_input(spark, folder, "watchlist"),
    )


QUOTE_REFETCH_PLAN_SQL = f"""
WITH {PRICED_BARS_CTE},
calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date DESC)::INT AS recency
    FROM priced_bars GROUP BY trade_date
),
gaps AS (
    SELECT symbol, count(*) FILTER (close IS NULL) AS missing_days,
        min(trade_date) FILTER (close IS NULL) AS oldest_missing,
        max(recency) FILTER (close IS NULL) AS days_back
    FROM (SELECT symbol, min(trade_date) AS listed FROM priced_bars GROUP BY symbol)
    JOIN calendar ON trade_date >= listed
    LEFT JOIN priced_bars USING (symbol, trade_date)
    GROUP BY symbol
)
SELECT symbol, missing_days, oldest_missing, days_back,
    CASE WHEN missing_days = 0 THEN 'none' WHEN days_back <= 100 THEN 'compact' ELSE 'full' END
        AS request
FROM watchlist LEFT JOIN gaps USING (symbol)
"""


def suspect_price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find single-day price outliers that pass validation and estimate their corrected close."""
    return quote_quality.find_suspect_ticks(read_input(spark, folder, "quote_history"))


SUSPECT_PRICE_TICKS_SQL = f"""
WITH {PRICED_BARS_CTE}
SELECT symbol, trade_date, close, lag(close) OVER days AS previous_close,
    lead(close) OVER days AS next_close,
    close / pow(10, round(log10(close / sqrt(previous_close * next_close)))) AS repaired_close
FROM priced_bars
WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY (close >= 5 * previous_close AND close >= 5 * next_close)
    OR (5 * close <= previous_close AND 5 * close <= next_close)
"""


def weekly_overcount_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how overlapping snapshots and calendar-year/ISO-week keys distort weekly gold."""
    return quote_quality.compute_weekly_overcount(
        read_input(spark, folder, "quote_history")
    )


WEEKLY_OVERCOUNT_REPORT_SQL = f"""
WITH {CURRENT_BARS_CTE},
reported AS (
    SELECT symbol, year(trade_date)::INT AS year, week(trade_date)::INT AS week,
        count(*) AS row_count, sum(volume)::BIGINT AS reported_volume,
        avg(close) AS reported_avg_close
    FROM quote_history GROUP BY 1, 2, 3
),
actual AS (
    SELECT symbol, year(trade_date)::INT AS year, week(trade_date)::INT AS week,
        count(*) AS day_count, sum(volume)::BIGINT AS true_volume, avg(close) AS true_avg_close,
        max(trade_date) - min(trade_date) > 6 AS mixes_weeks
    FROM current_bars GROUP BY 1, 2, 3
)
SELECT symbol, year, week, row_count, day_count, reported_volume, true_volume, reported_avg_close,
    true_avg_close, reported_volume / nullif(true_volume, 0) AS inflation, mixes_weeks
FROM reported JOIN actual USING (symbol, year, week)
"""
