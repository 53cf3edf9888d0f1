"""News coverage timing per symbol: headline bursts and an as-of join to the next quote."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lag,
    struct,
    unix_micros,
    when,
)

from tickerlake.functions.dates import to_microseconds
from tickerlake.operators.lookups import join_lookup
from tickerlake.operators.ordered import SlicedRows
from tickerlake.sources.scratch import materialize


def bursts(mentions: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each symbol's distinct documents into bursts separated by more than ``gap``.

    Timestamps are bucketed into intervals of length ``gap``. A bucket cannot span two bursts, so
    the window sorts only each bucket's first and last timestamp, however many documents it has.
    """
    bucketed = mentions.withColumn(
        "slot", floor(unix_micros("collected_at") / to_microseconds(gap))
    )
    window = Window.partitionBy("symbol").orderBy("slot")
    elapsed = unix_micros("first") - unix_micros(lag("last").over(window))
    buckets = materialize(
        bucketed.groupBy("symbol", "slot")
        .agg(F.min("collected_at").alias("first"), F.max("collected_at").alias("last"))
        .withColumn(
            "start",
            when(elapsed.isNull() | (elapsed > to_microseconds(gap)), col("first")),
        )
        .select("symbol", "slot", F.max("start").over(window).alias("burst_start"))
    )
    return (
        join_lookup(bucketed, buckets, "symbol", "slot")
        .groupBy("symbol", "burst_start")
        .agg(
            F.max("collected_at").alias("burst_end"),
            count("*").alias("document_count"),
            count_distinct("link").alias("link_count"),
        )
    )


def join_next_quote(
    mentions: DataFrame, quotes: DataFrame, tolerance: timedelta
) -> DataFrame:
    """As-of join each mention to its symbol's next quote within ``tolerance`` of ``seen_at``.

    Unmatched mentions get nulls. ``quotes`` has a ``symbol``, ``quoted_at`` and ``response_id``.
    Both sides are unioned into one timeline, because a range join would pair each mention with
    every quote in range. On equal timestamps a mention sorts first, as its response id is null.
    """
    timeline = mentions.withColumn("time", col("seen_at")).unionByName(
        quotes.withColumnRenamed("quoted_at", "time"), allowMissingColumns=True
    )
    is_quote = col("response_id").isNotNull()
    order_by = ("time", "response_id", "page_id", "position")
    with_next_quote = SlicedRows.of(timeline, ["symbol"], order_by).with_following(
        "next", F.min, when(is_quote, struct("time", "response_id"))
    )
    in_range = unix_micros("next.time") - unix_micros("seen_at") <= to_microseconds(
        tolerance
    )
    return with_next_quote.filter(~is_quote).select(
        *mentions.columns,
        when(in_range, col("next.response_id")).alias("response_id"),
        when(in_range, col("next.time")).alias("quoted_at"),
    )
