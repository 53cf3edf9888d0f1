"""Comparisons across symbols: top movers, market breadth, sector turnover and benchmark beta."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
)

from tickerlake.functions.dates import month_start
from tickerlake.operators.prices import COMPARISON_DECIMALS
from tickerlake.operators.quotes import (
    by_symbol_and_date,
    compute_daily_returns,
    priced_bars,
    with_daily_return,
)

UNKNOWN_GROUP = "unknown"


def with_sector(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add each symbol's ``sector`` and ``industry`` from the watchlist, defaulting to "unknown"."""
    sectors = watchlist.select("symbol", "sector", "industry")
    return df.join(sectors, "symbol", "left").fillna(
        UNKNOWN_GROUP, ["sector", "industry"]
    )


def find_top_movers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each trading day's ``top_n`` gainers and losers, breaking ties by ascending symbol."""
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.round(F.abs(daily_return), COMPARISON_DECIMALS).desc(), "symbol"
    )
    return (
        compute_daily_returns(history)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("trade_date", "side", "place", "symbol", "close", "daily_return")
    )


def compute_market_breadth(history: DataFrame) -> DataFrame:
    """Compute daily advancers and decliners, up and down volume, and record high and low closes."""
    daily_return = col("daily_return")
    close = col("close")
    prior_days = by_symbol_and_date().rowsBetween(Window.unboundedPreceding, -1)

    def sum_volume_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("volume"))), lit(0))

    return (
        with_daily_return(priced_bars(history, "volume"))
        .withColumns(
            {
                "best": F.max(close).over(prior_days),
                "worst": F.min(close).over(prior_days),
            }
        )
        .filter(daily_return.isNotNull())
        .groupBy("trade_date")
        .agg(
            count_if(daily_return > 0).alias("advancers"),
            count_if(daily_return < 0).alias("decliners"),
            count_if(daily_return == 0).alias("unchanged"),
            sum_volume_if(daily_return > 0).alias("up_volume"),
            sum_volume_if(daily_return < 0).alias("down_volume"),
            count_if(close > col("best")).alias("record_highs"),
            count_if(close < col("worst")).alias("record_lows"),
        )
    )


def roll_up_turnover(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Roll up monthly traded value to the industry, sector and market levels."""
    monthly = (
        priced_bars(history, "volume")
        .filter(col("volume") >= 0)
        .groupBy("symbol", month_start("trade_date").alias("month"))
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(col("close") * col("volume")).alias("turnover"),
        )
    )
    group_keys = ("month", "sector", "industry")
    totals = (
        with_sector(monthly, watchlist)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            count("*").alias("symbol_count"),
            F.sum("volume").alias("total_volume"),
            F.sum("turnover").alias("turnover"),
        )
    )
    level = (
        when(col("sector").isNull(), "market")
        .when(col("industry").isNull(), "sector")
        .otherwise("industry")
    )
    return totals.select(level.alias("level"), "*")


def compute_benchmark_beta(
    history: DataFrame, benchmark: str, min_pairs: int = 20
) -> DataFrame:
    """Compute the beta and correlation of returns against the benchmark, per symbol and year."""
    asset = col("daily_return")
    market = col("benchmark_return")
    benchmark_returns = compute_daily_returns(
        history.filter(col("symbol") == benchmark)
    ).select("trade_date", asset.alias("benchmark_return"))

    def has_variance(returns: Column) -> Column:
        return F.min(returns) < F.max(returns)

    covariance = covar_pop(asset, market)
    beta = try_divide(covariance, var_pop(market))
    correlation = try_divide(covariance, sqrt(var_pop(asset) * var_pop(market)))
    return (
        compute_daily_returns(history)
        # Safe to broadcast: the benchmark has at most one row per trading day.
        .join(broadcast(benchmark_returns), "trade_date")
        .groupBy("symbol", year("trade_date").alias("year"))
        .agg(
            count("*").alias("pair_count"),
            when(has_variance(market), beta).alias("beta"),
            when(has_variance(market) & has_variance(asset), correlation).alias(
                "correlation"
            ),
        )
        .filter(col("pair_count") >= min_pairs)
    )
