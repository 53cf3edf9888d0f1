"""Skew-resistant running aggregates and as-of joins that avoid sending a hot key to one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    desc_nulls_last,
    last,
    lit,
    spark_partition_id,
)

from tickerlake.operators.lookups import join_lookup
from tickerlake.sources.scratch import materialize

# An aggregate that can be reapplied to merge its own partial results: min, max or sum.
Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class SlicedRows:
    """Rows range-partitioned by key and order columns into slices of roughly equal size.

    A window partitioned by key would send a hot key to one task. Here each window is limited to
    one slice and seeded with a single row that aggregates the key's preceding or following slices.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "SlicedRows":
        """Range-partition ``df``. ``order_cols`` must uniquely identify rows within a key."""
        partitioned = df.repartitionByRange(*keys, *order_cols)
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(sliced, tuple(keys), tuple(order_cols))

    def with_preceding(
        self, name: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Add column ``name`` as ``aggregate(value)`` over preceding rows with the same key."""
        return self._with_running(name, aggregate, value, asc)

    def with_following(
        self, name: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Add column ``name`` as ``aggregate(value)`` over following rows with the same key."""
        return self._with_running(name, aggregate, value, desc)

    def _with_running(
        self,
        name: str,
        aggregate: Aggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def aggregate_preceding(
            partition_cols: Sequence[str], *order_cols: Column
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
            return aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        df = self.rows.withColumn(name, value)
        seed_rows = (
            df.groupBy(*self.keys, "_slice")
            .agg(aggregate(name).alias(name))
            .withColumn(name, aggregate_preceding(self.keys, direction("_slice")))
            .filter(col(name).isNotNull())
        )
        running_aggregate = aggregate_preceding(
            (*self.keys, "_slice"), asc_nulls_first("_own"), *map(direction, self.order)
        )
        return (
            df.withColumn("_own", lit(True))
            .unionByName(seed_rows, allowMissingColumns=True)
            .withColumn(name, running_aggregate)
            .filter("_own")
            .drop("_slice", "_own")
        )


def with_adjacent_days(
    events: DataFrame, series: DataFrame, key: str, date_col: str
) -> DataFrame:
    """As-of join each event to the nearest earlier and later series ``value`` for its key.

    ``series`` must have one row per key and date. The new ``before`` and ``after`` columns exclude
    the event's own date. The lookup runs over distinct dates, so its size per key is bounded by
    the date range. The result is then joined back, so ``events`` is read twice.
    """
    lookup_keys = (
        events.select(key, date_col).distinct().withColumn("_asked", lit(True))
    )
    timeline = series.select(key, date_col, "value").unionByName(
        lookup_keys, allowMissingColumns=True
    )

    def last_non_null(order_col: Column) -> Column:
        window = Window.partitionBy(key).orderBy(order_col, desc_nulls_last("_asked"))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last("value", ignorenulls=True).over(running_window)

    adjacent = timeline.withColumns(
        {"before": last_non_null(asc(date_col)), "after": last_non_null(desc(date_col))}
    )
    lookup = materialize(
        adjacent.filter("_asked").select(key, date_col, "before", "after")
    )
    return join_lookup(events, lookup, key, date_col)
