"""Skew-aware joins to lookup tables."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from tickerlake.sources.filesystem import file_size
from tickerlake.sources.scratch import materialize_counted

BROADCAST_BYTES = 8 << 20
HOT_KEY_ROWS = 1000
HOT_KEYS = 1000


def fits_broadcast(lookup: DataFrame, multiplier: int = 1) -> bool:
    """Check whether the input files of ``lookup`` fit within the broadcast threshold.

    ``lookup`` must be a materialized table with at most filters and projections applied.
    ``multiplier`` scales the threshold, for joins whose other side is costly to shuffle.
    """
    files = lookup.inputFiles()
    running_total = accumulate(file_size(lookup.sparkSession, file) for file in files)
    return bool(files) and all(
        total <= multiplier * BROADCAST_BYTES for total in running_total
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with unique keys (inner, left, semi or anti).

    A small lookup is broadcast in full. For a large one, only the entries for the hot keys of
    ``rows`` are broadcast, so those rows are never shuffled; each remaining key has few rows, or
    under 0.1% of the total. Finding hot keys takes an extra scan of ``rows``, unless ``counts``
    provides the row ``count`` per key.
    """
    on = list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)
    counts = rows.groupBy(on).count() if counts is None else counts
    frequent = counts.filter(col("count") >= HOT_KEY_ROWS)
    hot_keys, hot_count = materialize_counted(
        frequent.orderBy(desc("count")).limit(HOT_KEYS).select(on)
    )
    if not hot_count:
        return rows.join(lookup, on, how)
    hot_keys = broadcast(hot_keys)
    hot_rows = rows.join(hot_keys, on, "semi").join(
        broadcast(lookup.join(hot_keys, on, "semi")), on, how
    )
    return hot_rows.unionByName(rows.join(hot_keys, on, "anti").join(lookup, on, how))
