"""Detect stock splits in unadjusted bars and compute split-adjusted prices."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    lag,
    lead,
    lit,
    log,
    product,
    when,
)

from tickerlake.functions.numbers import is_valid_price
from tickerlake.operators.quotes import BAR_KEY, current_bars
from tickerlake.schemas import PRICE_COLUMNS, VALUE_COLUMNS

# New shares per old share in common splits. Their inverses are the reverse splits.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 6, 8, 10, 15, 20, 25, 30, 40, 50)


def adjust_prices_for_splits(
    history: DataFrame,
    ratios: Sequence[float] = SPLIT_RATIOS,
    gap_tolerance: float = 0.06,
    level_tolerance: float = 0.25,
) -> DataFrame:
    """Return all current bars, split-adjusted to the share basis of each symbol's latest day.

    A split is detected when the price gaps overnight by one of the ``ratios``, within
    ``gap_tolerance``, and the two closes on each side confirm the new level within
    ``level_tolerance``. This excludes crashes, which happen intraday, and bad ticks, which do not
    persist. A split on the latest bar is not detected until the next bar confirms it.

    ``split_ratio`` is set on the first bar after a split. ``adjustment`` is the product of all
    later ratios: prices are divided and volumes multiplied by it.
    """
    bars = _with_split_ratio(
        current_bars(history, *VALUE_COLUMNS).repartition("symbol"),
        [*ratios, *(1 / ratio for ratio in ratios)],
        gap_tolerance,
        level_tolerance,
    )
    later_bars = (
        Window.partitionBy("symbol")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = coalesce(product("split_ratio").over(later_bars), lit(1.0))
    return bars.withColumn("adjustment", adjustment).select(
        *BAR_KEY,
        "close",
        "volume",
        "split_ratio",
        "adjustment",
        *(
            (col(name) / col("adjustment")).alias(f"adjusted_{name}")
            for name in PRICE_COLUMNS
        ),
        (col("volume") * col("adjustment")).alias("adjusted_volume"),
    )


def _with_split_ratio(
    bars: DataFrame,
    ratios: Sequence[float],
    gap_tolerance: float,
    level_tolerance: float,
) -> DataFrame:
    def log_price(name: str) -> Column:
        return when(is_valid_price(col(name)), log(name))

    # Bars without a valid close get their own window partition, so lag and lead skip them.
    window = Window.partitionBy("symbol", col("level").isNull()).orderBy("trade_date")
    log_close = col("level")
    prev_log_close = lag(log_close).over(window)
    price_shifts = bars.withColumn("level", log_price("close")).withColumns(
        {
            "gap": prev_log_close - coalesce(log_price("open"), log_close),
            "near_shift": prev_log_close - log_close,
            "far_shift": lag(log_close, 2).over(window) - lead(log_close).over(window),
        }
    )

    def matches_ratio(ratio: Column) -> Column:
        def is_within_tolerance(name: str, tolerance: float) -> Column:
            return F.abs(col(name) - log(ratio)) <= math.log1p(tolerance)

        return (
            is_within_tolerance("gap", gap_tolerance)
            & is_within_tolerance("near_shift", level_tolerance)
            & is_within_tolerance("far_shift", level_tolerance)
        )

    min_gap = min(abs(math.log(ratio)) for ratio in ratios) - math.log1p(gap_tolerance)
    first_match = get(
        F.filter(lit([float(ratio) for ratio in ratios]), matches_ratio), 0
    )
    split_ratio = when(F.abs("gap") >= min_gap, first_match)
    return price_shifts.select(*bars.columns, split_ratio.alias("split_ratio"))
