"""Recursive and iterative per-symbol statistics, where each step depends on the previous result.

A window function cannot refer to its own output, so these run in Python, one symbol at a time.
The input is deduplicated, so each symbol has at most one row per calendar day.
"""

import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerlake.operators.quotes import current_bars, priced_bars

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RSI_PERIOD = 14


def compute_exponential_indicators(history: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs and Wilder's 14-bar RSI for each priced bar."""
    schema = "symbol string, trade_date date, close double, ema_12 double, ema_26 double, rsi_14 double"
    return priced_bars(history).groupBy("symbol").applyInArrow(_with_indicators, schema)


def compute_clipped_volume_baseline(history: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Compute per-symbol volume statistics after iterative sigma clipping at ``n_sigma``."""

    def summarise_volumes(bars: pa.Table) -> pa.Table:
        volumes = np.sort(bars["volume"].to_numpy())
        start, stop, iterations = _sigma_clip(volumes.tolist(), n_sigma)
        inliers = volumes[start:stop].astype(float)
        return pa.table(
            {
                "symbol": bars["symbol"][:1],
                "days_kept": [len(inliers)],
                "days_removed": [len(volumes) - len(inliers)],
                "mean_volume": [inliers.mean()],
                "stddev_volume": pa.array(
                    [inliers.std(ddof=1) if len(inliers) > 1 else None], "double"
                ),
                "rounds": pa.array([iterations], "int32"),
            }
        )

    schema = (
        "symbol string, days_kept bigint, days_removed bigint, mean_volume double, "
        "stddev_volume double, rounds int"
    )
    daily_volumes = (
        current_bars(history, "volume").where(col("volume") > 0).drop("trade_date")
    )
    return daily_volumes.groupBy("symbol").applyInArrow(summarise_volumes, schema)


def _with_indicators(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("trade_date")
    closes = bars["close"].to_numpy()
    for span in (12, 26):
        ema = _smooth_exponentially(closes[0], closes[1:], 2 / (span + 1))
        bars = bars.append_column(f"ema_{span}", pa.array(ema))
    return bars.append_column(
        "rsi_14", pa.array(_compute_rsi(closes), from_pandas=True)
    )


def _compute_rsi(closes: np.ndarray) -> np.ndarray:
    rsi = np.full(len(closes), np.nan)
    if len(closes) > _RSI_PERIOD:
        changes = np.diff(closes)
        gain, loss = (
            _smooth_exponentially(
                moves[:_RSI_PERIOD].mean(), moves[_RSI_PERIOD:], 1 / _RSI_PERIOD
            )
            for moves in (changes.clip(min=0), (-changes).clip(min=0))
        )
        np.divide(100 * gain, gain + loss, out=rsi[_RSI_PERIOD:], where=gain + loss > 0)
    return rsi


def _smooth_exponentially(
    initial: float, values: np.ndarray, alpha: float
) -> np.ndarray:
    def update_ema(ema: float, value: float) -> float:
        return alpha * value + (1 - alpha) * ema

    return np.fromiter(
        accumulate(values.tolist(), update_ema, initial=float(initial)), float
    )


def _sigma_clip(sorted_values: list[int], n_sigma: int) -> tuple[int, int, int]:
    """Return the slice bounds of the inliers and the number of iterations that removed outliers.

    Values must be sorted ascending, so outliers occur only at either end. The comparison uses
    exact integer arithmetic, so a value exactly on the threshold is kept.
    """
    start, stop, iterations = 0, len(sorted_values), 0
    prefix_sums = list(accumulate(sorted_values, initial=0))
    square_sums = list(
        accumulate((value * value for value in sorted_values), initial=0)
    )
    while True:
        count = stop - start
        total = prefix_sums[stop] - prefix_sums[start]
        limit = (
            n_sigma**2
            * count
            * (count * (square_sums[stop] - square_sums[start]) - total**2)
        )
        while (count * sorted_values[start] - total) ** 2 * (count - 1) > limit:
            start += 1
        while (count * sorted_values[stop - 1] - total) ** 2 * (count - 1) > limit:
            stop -= 1
        if stop - start == count:
            return start, stop, iterations
        iterations += 1
