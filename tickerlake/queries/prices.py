"""Price and volume analytics on bars deduplicated by symbol and trade date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import (
    correlations,
    market,
    prices,
    quotes,
    recurrences,
    splits,
)
from tickerlake.queries.shared_sql import CURRENT_BARS_CTE, PRICED_BARS_CTE
from tickerlake.sources.inputs import read_input

AS_OF = date(2025, 11, 28)
BENCHMARK = "ZUQVX3.SA"


def latest_bars(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each symbol's latest 100 bars as of a date, matching the API's compact output."""
    return quotes.get_latest_bars(read_input(spark, folder, "quote_history"), as_of)


LATEST_BARS_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT symbol, trade_date,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC)::INT AS recency,
    open, high, low, close, volume
FROM current_bars
WHERE trade_date <= DATE '{AS_OF}'
QUALIFY recency <= 100
"""


def weekly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily bars into OHLCV candles by symbol, ISO year and ISO week."""
    return prices.compute_weekly_candles(read_input(spark, folder, "quote_history"))


WEEKLY_CANDLES_SQL = f"""
WITH {CURRENT_BARS_CTE}
SELECT symbol, isoyear(trade_date)::INT AS iso_year, week(trade_date)::INT AS week,
    count(*) AS trading_days, arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, trade_date) AS close, avg(close) AS avg_close,
    sum(volume)::BIGINT AS total_volume
FROM current_bars
GROUP BY 1, 2, 3
"""


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily return, moving averages and rolling volatility."""
    return prices.compute_rolling_stats(read_input(spark, folder, "quote_history"))


ROLLING_PRICE_STATS_SQL = f"""
WITH {PRICED_BARS_CTE}
SELECT symbol, trade_date, close, daily_return,
    CASE WHEN count(*) OVER short = 20 THEN avg(close) OVER short END AS sma_20,
    CASE WHEN count(*) OVER long = 50 THEN avg(close) OVER long END AS sma_50,
    CASE WHEN count(daily_return) OVER short = 20 THEN stddev_samp(daily_return) OVER short END
        AS volatility_20
FROM priced_bars
WINDOW short AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
    long AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING)
"""


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    return prices.max_drawdown(read_input(spark, folder, "quote_history"))


MAX_DRAWDOWN_SQL = f"""
WITH {PRICED_BARS_CTE},
falls AS (
    SELECT symbol, trade_date, close,
        max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak, 1 - close / peak AS depth
    FROM priced_bars
),
troughs AS (
    SELECT symbol, peak, depth,
        CASE WHEN max(depth) OVER (PARTITION BY symbol) > 0 THEN trade_date END AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(depth, 8) DESC, trade_date) = 1
)
SELECT symbol, depth AS max_drawdown,
    max(trade_date) FILTER (trade_date <= trough_date AND close = peak) AS peak_date, trough_date,
    min(trade_date) FILTER (trade_date > trough_date AND close >= peak) AS recovery_date
FROM troughs JOIN priced_bars USING (symbol)
GROUP BY symbol, depth, trough_date
"""


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return market.find_top_movers(read_input(spark, folder, "quote_history"))


DAILY_TOP_MOVERS_SQL = f"""
WITH {PRICED_BARS_CTE}
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY trade_date, side ORDER BY round(abs(daily_return), 8) DESC, symbol
    )::INT AS place,
    symbol, close, daily_return
FROM priced_bars
WHERE daily_return <> 0
QUALIFY place <= 10
"""


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, up/down volume and record highs/lows."""
    return market.compute_market_breadth(read_input(spark, folder, "quote_history"))


MARKET_BREADTH_SQL = f"""
WITH {PRICED_BARS_CTE},
compared AS (
    SELECT *, close > max(close) OVER earlier AS is_high, close < min(close) OVER earlier AS is_low
    FROM priced_bars
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT trade_date, count(*) FILTER (daily_return > 0) AS advancers,
    count(*) FILTER (daily_return < 0) AS decliners,
    count(*) FILTER (daily_return = 0) AS unchanged,
    coalesce(sum(volume) FILTER (daily_return > 0), 0)::BIGINT AS up_volume,
    coalesce(sum(volume) FILTER (daily_return < 0), 0)::BIGINT AS down_volume,
    count(*) FILTER (is_high) AS record_highs, count(*) FILTER (is_low) AS record_lows
FROM compared
WHERE daily_return IS NOT NULL
GROUP BY trade_date
"""


def sector_turnover_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly turnover (traded value) to industry, sector and market level."""
    return market.roll_up_turnover(
        read_input(spark, folder, "quote_history"),
        read_input(spark, folder, "watchlist"),
    )


SECTOR_TURNOVER_ROLLUP_SQL = f"""
WITH {PRICED_BARS_CTE},
traded AS (
    SELECT symbol, close, volume, date_trunc('month', trade_date)::DATE AS month,
        coalesce(sector, 'unknown') AS sector, coalesce(industry, 'unknown') AS industry
    FROM priced_bars LEFT JOIN watchlist USING (symbol)
    WHERE volume >= 0
)
SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END
        AS level,
    month, sector, industry, count(DISTINCT symbol) AS symbol_count,
    sum(volume)::BIGINT AS total_volume, sum(close * volume) AS turnover
FROM traded
GROUP BY month, ROLLUP (sector, industry)
"""


def benchmark_beta(
    spark: SparkSession, folder: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each symbol's beta and correlation against the benchmark, per year."""
    return market.compute_benchmark_beta(
        read_input(spark, folder, "quote_history"), benchmark
    )


BENCHMARK_BETA_SQL = f"""
WITH {PRICED_BARS_CTE},
pairs AS (
    SELECT own.symbol, trade_date, own.daily_return AS y, market.daily_return AS x
    FROM priced_bars AS own JOIN priced_bars AS market USING (trade_date)
    WHERE market.symbol = '{BENCHMARK}' AND x IS NOT NULL AND y IS NOT NULL
)
SELECT symbol, year(trade_date)::INT AS year, count(*) AS pair_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM pairs
GROUP BY 1, 2
HAVING pair_count >= 20
"""


def peer_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of daily returns between symbols in the same industry."""
    return correlations.compute_peer_correlations(
        read_input(spark, folder, "quote_history"),
        read_input(spark, folder, "watchlist"),
    )


PEER_CORRELATIONS_SQL = f"""
WITH {PRICED_BARS_CTE},
peers AS (
    SELECT symbol, industry, trade_date, daily_return AS r
    FROM priced_bars JOIN watchlist USING (symbol)
    WHERE daily_return IS NOT NULL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, industry, count(*) AS common_days,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM peers AS a JOIN peers AS b USING (industry, trade_date)
WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3
HAVING common_days >= 30
"""


def split_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Detect stock splits and back-adjust prices and volumes so that returns are comparable."""
    return splits.adjust_prices_for_splits(read_input(spark, folder, "quote_history"))


def clipped_volume_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's baseline volume by iteratively removing outlier days."""
    return recurrences.compute_clipped_volume_baseline(
        read_input(spark, folder, "quote_history")
    )


def exponential_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages and relative strength over each symbol's full history."""
    return recurrences.compute_exponential_indicators(
        read_input(spark, folder, "quote_history")
    )
