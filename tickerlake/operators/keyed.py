"""Deduplication and upsert helpers for keyed rows.

The latest row per key is found by aggregation. With map-side partial aggregation, each task
shuffles one row per key, however many duplicates the key has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(df.columns)


def group_by_long_text(df: DataFrame, key: str) -> GroupedData:
    """Group by a link or title for a sort-based aggregation over strings or structs.

    Spark's prefix comparison uses the first eight bytes of the first key, which links share.
    Grouping by a hash of the key first makes the prefix selective without changing the groups.
    """
    return df.groupBy(xxhash64(key).alias("key_hash"), key)


def get_changed_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[Column, Column], Column],
    untracked: Sequence[str] = (),
) -> DataFrame:
    """Return the rows changed by upserting ``incoming`` into ``existing``, with their ``action``.

    Both sides must have unique, non-null keys. ``resolve(old, new)`` merges two structs of the
    non-key columns. A change to ``untracked`` columns alone is returned with action "unchanged".
    """
    values = struct(*(name for name in existing.columns if name not in keys))
    old = col("old")
    new = col("new")
    merged = col("merged")
    joined = (
        incoming.select(*keys, values.alias("new"))
        .join(existing.select(*keys, values.alias("old")), list(keys), "left")
        .withColumn("merged", when(old.isNull(), new).otherwise(resolve(old, new)))
    )

    def drop_untracked(row: Column) -> Column:
        return row.dropFields(*untracked) if untracked else row

    action = (
        when(old.isNull(), "inserted")
        .when(drop_untracked(merged) != drop_untracked(old), "updated")
        .otherwise("unchanged")
    )
    return joined.filter(~merged.eqNullSafe(old)).select(
        *keys, "merged.*", action.alias("action")
    )


def is_update() -> Column:
    """Check whether a row from ``get_changed_rows`` has a key that already exists."""
    return col("action") != "inserted"


def with_actions(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], untouched: str = "unchanged"
) -> DataFrame:
    """Add each key's ``action`` from ``changes`` to ``df``, defaulting to ``untouched``."""
    joined = df.join(changes.select(*keys, "action"), list(keys), "left")
    return joined.select(
        *df.columns, coalesce("action", lit(untouched)).alias("action")
    )
