"""Table partitioning schemes: by time, to match update patterns, and by key hash."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tickerlake.functions.dates import month_start, utc_day


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from one or more source columns."""

    name: str
    sources: tuple[str, ...]
    derive: Callable[..., Column]

    @classmethod
    def by_value(cls, column: str) -> "Partitioning":
        """Partition by a column's value, such as a date or load number."""
        return cls(column, (column,), lambda value: value)

    @classmethod
    def by_day(cls, date_column: str) -> "Partitioning":
        """Partition by day, keeping the source date column in the data files."""
        return cls("partition_day", (date_column,), lambda day: day)

    @classmethod
    def by_month(cls, date_column: str) -> "Partitioning":
        """Partition by month, using the first day of the month as the partition value."""
        return cls("partition_month", (date_column,), month_start)

    @classmethod
    def by_utc_day(cls, timestamp_column: str) -> "Partitioning":
        """Partition by the UTC date of a timestamp column."""
        return cls("partition_day", (timestamp_column,), utc_day)

    @classmethod
    def by_utc_month(cls, timestamp_column: str) -> "Partitioning":
        """Partition by UTC month, using the first day of the month as the partition value."""
        return cls(
            "partition_month", (timestamp_column,), lambda ts: month_start(utc_day(ts))
        )

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.derive(*map(col, self.sources))


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing on a key column, which limits how much data an update rewrites.

    The bucket count is fixed at table creation as ``count`` times the session's
    ``spark.tickerlake.bucketFactor``. Choose the factor so each bucket holds about one large file.
    """

    column: str
    count: int = 8

    def partitioning(self, num_buckets: int) -> Partitioning:
        """Return a hash partitioning with ``num_buckets`` buckets."""
        return Partitioning(
            "bucket", (self.column,), lambda key: pmod(F.hash(key), lit(num_buckets))
        )


def day_partitions(start: date, end: date) -> list[str]:
    """Return the daily partition values from ``start`` to ``end``, inclusive."""
    return [
        (start + timedelta(offset)).isoformat()
        for offset in range((end - start).days + 1)
    ]


def month_partitions(start: date, end: date) -> list[str]:
    """Return the monthly partition values from ``start`` to ``end``, inclusive."""
    return [
        day for day in day_partitions(start.replace(day=1), end) if day.endswith("-01")
    ]
