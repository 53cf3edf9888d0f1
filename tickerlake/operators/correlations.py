"""Correlations between the returns of symbols in the same industry, by blocked matrix products.

A self-join on industry and date would produce a row per pair and day. Instead, each industry is
split into tiles of a few hundred symbols, and one task correlates two tiles. This bounds task
memory regardless of industry size, and produces no intermediate rows per pair.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from tickerlake.operators.lookups import join_lookup
from tickerlake.operators.quotes import compute_daily_returns
from tickerlake.sources.scratch import materialize

# Pickle this module by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this fraction of its sum of squares, a variance suffers from catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-6


def compute_peer_correlations(
    history: DataFrame, watchlist: DataFrame, min_days: int = 30, tile_size: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of each pair of peers over the days both have a return."""
    peers = watchlist.where(col("industry").isNotNull()).select("symbol", "industry")
    tile_counts = peers.groupBy("industry").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    large_industries = materialize(tile_counts.where(col("tiles") > 1))
    tiled_peers = (
        join_lookup(peers, large_industries, "industry", how="left")
        .fillna({"tiles": 1})
        .withColumn("tile", pmod(xxhash64("symbol"), "tiles"))
    )
    tiled_returns = (
        compute_daily_returns(history)
        .join(tiled_peers, "symbol")
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .select(
            "industry",
            least("tile", "partner").alias("first_tile"),
            greatest("tile", "partner").alias("second_tile"),
            "tile",
            "symbol",
            unix_date("trade_date").alias("day"),
            "daily_return",
        )
    )

    def correlate(returns: pa.Table) -> pa.Table:
        return _correlate_tiles(returns, min_days)

    schema = "one string, other string, industry string, common_days bigint, correlation double"
    pairs = tiled_returns.groupBy("industry", "first_tile", "second_tile").applyInArrow(
        correlate, schema
    )
    return pairs.select(
        least("one", "other").alias("symbol_a"),
        greatest("one", "other").alias("symbol_b"),
        "industry",
        "common_days",
        "correlation",
    )


def _correlate_tiles(returns: pa.Table, min_days: int) -> pa.Table:
    symbols = returns["symbol"].combine_chunks().dictionary_encode()
    rows = symbols.indices.to_numpy()
    days, columns = np.unique(returns["day"].to_numpy(), return_inverse=True)
    matrix = np.full((len(symbols.dictionary), len(days)), np.nan)
    matrix[rows, columns] = returns["daily_return"].to_numpy()
    tile_by_row = np.empty(len(matrix), dtype=np.int64)
    tile_by_row[rows] = returns["tile"].to_numpy()

    first_tile = returns["first_tile"][0].as_py()
    second_tile = returns["second_tile"][0].as_py()
    first, second = (
        np.flatnonzero(tile_by_row == tile) for tile in (first_tile, second_tile)
    )
    common_days, correlation = _pearson(matrix[first], matrix[second], min_days)
    pair_mask = common_days >= min_days
    left, right = np.nonzero(
        np.triu(pair_mask, 1) if first_tile == second_tile else pair_mask
    )
    return pa.table(
        {
            "one": symbols.dictionary.take(first[left]),
            "other": symbols.dictionary.take(second[right]),
            "industry": pa.repeat(returns["industry"][0], len(left)),
            "common_days": common_days[left, right].astype(np.int64),
            "correlation": pa.array(correlation[left, right], from_pandas=True),
        }
    )


def _pearson(
    first: np.ndarray, second: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise-complete counts and correlations between rows of ``first`` and ``second``.

    NaN marks a missing value in the input and an undefined correlation in the output.
    """
    has_x = (~np.isnan(first)).astype(float)
    has_y = (~np.isnan(second)).astype(float).T
    x = np.nan_to_num(first)
    y = np.nan_to_num(second).T
    with np.errstate(all="ignore"):
        count = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        sum_sq_x, sum_sq_y = x**2 @ has_y, has_x @ y**2
        sq_dev_x = sum_sq_x - sum_x**2 / count
        sq_dev_y = sum_sq_y - sum_y**2 / count
        correlation = (x @ y - sum_x * sum_y / count) / np.sqrt(sq_dev_x * sq_dev_y)
        is_unstable = (
            np.fmin(sq_dev_x / sum_sq_x, sq_dev_y / sum_sq_y) < _CANCELLATION_LIMIT
        )
    for row, column in np.argwhere(is_unstable & (count >= min_days)):
        pair = np.stack([first[row], second[column]])
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return count, correlation.clip(-1, 1)
