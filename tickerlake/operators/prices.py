"""Per-symbol price statistics computed over deduplicated daily bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    weekofyear,
    when,
)

from tickerlake.functions.dates import iso_year
from tickerlake.operators.gold import weekly_aggregates
from tickerlake.operators.quotes import (
    BAR_KEY,
    by_symbol_and_date,
    current_bars,
    priced_bars,
    with_daily_return,
)
from tickerlake.schemas import VALUE_COLUMNS

# Compare ratios at this precision so that floating-point error does not break ties.
COMPARISON_DECIMALS = 8


def compute_weekly_candles(history: DataFrame) -> DataFrame:
    """Aggregate OHLCV candles per symbol, ISO year and ISO week, ignoring nulls."""

    def date_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("trade_date"))

    week_cols = (
        iso_year("trade_date").alias("iso_year"),
        weekofyear("trade_date").alias("week"),
    )
    return (
        current_bars(history, *VALUE_COLUMNS)
        .groupBy("symbol", *week_cols)
        .agg(
            count("*").alias("trading_days"),
            min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", date_if_not_null("close")).alias("close"),
            *weekly_aggregates(),
        )
    )


def compute_rolling_stats(history: DataFrame) -> DataFrame:
    """Compute daily return, 20- and 50-bar moving averages and 20-bar volatility per priced bar.

    Spark recomputes a sliding frame for each row, so both averages are built from the sums of one
    short frame. Differencing a cumulative sum would be cheaper still, but a single extreme close
    would then cause precision loss in every later average.
    """
    window, block_size = by_symbol_and_date(), 10
    row_num = row_number().over(window)

    def trailing(size: int) -> WindowSpec:
        return window.rowsBetween(1 - size, Window.currentRow)

    def moving_average(period: int) -> Column:
        block_sums = (
            F.lag("block_sum", lag).over(window) for lag in range(0, period, block_size)
        )
        return sum(block_sums) / period

    windowed = with_daily_return(priced_bars(history)).withColumns(
        {
            "block_sum": when(
                row_num >= block_size, F.sum("close").over(trailing(block_size))
            ),
            "volatility_20": when(
                row_num > 20, stddev_samp("daily_return").over(trailing(20))
            ),
        }
    )
    return windowed.select(
        *BAR_KEY,
        "close",
        "daily_return",
        moving_average(20).alias("sma_20"),
        moving_average(50).alias("sma_50"),
        "volatility_20",
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    close = col("close")
    trade_date = col("trade_date")
    running_window = by_symbol_and_date().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdown = 1 - close / col("peak.close")
    trough_sort_key = struct(
        -F.round(drawdown, COMPARISON_DECIMALS),
        trade_date,
        drawdown.alias("drawdown"),
        "peak",
    )
    recovered = (trade_date > col("trough.trade_date")) & (
        close >= col("trough.peak.close")
    )
    drawdowns = (
        priced_bars(history)
        .withColumn("peak", F.max(struct(close, trade_date)).over(running_window))
        .withColumn("trough", F.min(trough_sort_key).over(Window.partitionBy("symbol")))
        .groupBy("symbol", "trough")
        .agg(
            F.min(when(recovered, trade_date)).alias("recovery_date"),
            bool_or(drawdown > 0).alias("fell"),
        )
    )
    has_drawdown = col("fell")
    return drawdowns.select(
        "symbol",
        col("trough.drawdown").alias("max_drawdown"),
        when(has_drawdown, col("trough.peak.trade_date")).alias("peak_date"),
        when(has_drawdown, col("trough.trade_date")).alias("trough_date"),
        when(has_drawdown, col("recovery_date")).alias("recovery_date"),
    )
