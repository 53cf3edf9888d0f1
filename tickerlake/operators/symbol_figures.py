"""Compute price and risk metrics per symbol, as of its latest bar with a valid close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from tickerlake.functions.numbers import is_valid_price
from tickerlake.operators.keyed import get_latest_per_key
from tickerlake.operators.prices import max_drawdown, compute_rolling_stats
from tickerlake.operators.quotes import BAR_KEY, LOAD_ORDER, has_bar_key
from tickerlake.operators.recurrences import compute_exponential_indicators
from tickerlake.sources.scratch import materialize


def symbol_figures(history: DataFrame) -> DataFrame:
    """Compute each symbol's latest close, return, moving average, volatility, RSI and max drawdown.

    ``revised_days`` counts the days with a valid close where another version of the bar had a
    different close. Bars are deduplicated once, and every metric uses that much smaller table.
    """
    bars = materialize(
        history.filter(has_bar_key())
        .groupBy(*BAR_KEY)
        .agg(
            F.max(struct(*LOAD_ORDER, "close")).alias("current"),
            (F.min("close") != F.max("close")).alias("revised"),
        )
        .select(*BAR_KEY, "current.*", "revised")
        .filter(is_valid_price(col("close")))
    )

    def get_latest(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["symbol"], ["trade_date"])

    return (
        bars.groupBy("symbol")
        .agg(count("*").alias("day_count"), count_if("revised").alias("revised_days"))
        .join(get_latest(compute_rolling_stats(bars).drop("sma_20")), "symbol")
        .join(
            get_latest(compute_exponential_indicators(bars)).select("symbol", "rsi_14"),
            "symbol",
        )
        .join(max_drawdown(bars).select("symbol", "max_drawdown"), "symbol")
    )
