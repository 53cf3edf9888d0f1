"""Approximate aggregations using bounded-size sketches.

Low-cardinality groupings merge sketches in two stages, by shard and then by group. With a single
stage, one task would have to merge a sketch from every upstream task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tickerlake.functions.dates import monday_week_start, month_start, utc_day
from tickerlake.functions.text import terms
from tickerlake.operators.market import with_sector
from tickerlake.operators.quotes import current_bars

# 2^13 HyperLogLog buckets: at most 8 KB per sketch, with a standard error of about 1.1%.
_HLL_BITS = 13
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000
# A frequent-items sketch of this size has a count error below 0.05% of all occurrences.
_TRACKED_TERMS = 6000
_NUM_SHARDS = 256


def build_link_sketches(news: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of links per source and week."""
    return (
        news.dropna(subset=["link", "source", "collected_at"])
        .groupBy(
            "source", monday_week_start(utc_day("collected_at")).alias("week_start")
        )
        .agg(count("*").alias("row_count"), _distinct_sketch("link").alias("sketch"))
    )


def estimate_distinct_links(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct links by source, by week, by both and overall."""
    totals = sketches.cube("source", "week_start").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_links"),
    )
    has_source = col("source").isNotNull()
    has_week = col("week_start").isNotNull()
    level = (
        when(has_source & has_week, "source_week")
        .when(has_source, "source")
        .when(has_week, "week")
        .otherwise("all")
    )
    return totals.select(level.alias("level"), "*")


def estimate_volume_quantiles(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daily volume per sector and month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "volume", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        with_sector(
            current_bars(history, "volume").dropna(subset=["volume"]), watchlist
        )
        .withColumn("month", month_start("trade_date"))
        .repartition("sector", "month", pmod(xxhash64("symbol"), lit(_NUM_SHARDS)))
        .groupBy("sector", "month")
        .agg(
            count("*").alias("bar_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_terms(news: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find terms making up at least ``min_share`` of all terms in a category's distinct documents.

    The threshold is set 10% below ``min_share`` so that underestimates cause no false negatives.
    """
    threshold = 0.9 * min_share
    k = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_TERMS, 50 * k)
    sketch = call_function("approx_top_k_accumulate", col("term"), lit(max_tracked))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_terms = call_function("approx_top_k_estimate", merged_sketch, lit(k))
    return (
        news.select("news_id", "category", "title")
        .dropna(subset=["category", "title"])
        .distinct()
        .select("category", explode(terms("title")).alias("term"))
        .groupBy("category", _partition_shard())
        .agg(sketch.alias("sketch"), count("*").alias("terms"))
        .groupBy("category")
        .agg(top_terms.alias("top"), F.sum("terms").alias("total_terms"))
        .select("category", inline("top").alias("term", "approx_count"), "total_terms")
        .filter(col("approx_count") >= threshold * col("total_terms"))
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, in one scan per table."""
    profiles = (
        _profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_columns(df: DataFrame) -> DataFrame:
    def compute_shard_stats(name: str) -> Column:
        nulls = count_if(col(name).isNull()).alias("nulls")
        return struct(
            count("*").alias("rows"), nulls, _distinct_sketch(name).alias("sketch")
        )

    def merge_shard_stats(name: str) -> Column:
        stats = col(name)
        return struct(
            lit(name).alias("column_name"),
            F.sum(stats["rows"]).alias("row_count"),
            F.sum(stats["nulls"]).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(stats["sketch"])).alias(
                "approx_distinct"
            ),
        )

    return (
        df.groupBy(_partition_shard())
        .agg(*(compute_shard_stats(name).alias(name) for name in df.columns))
        .agg(array(*map(merge_shard_stats, df.columns)).alias("columns"))
        .select(inline("columns"))
        .fillna(0)
    )


def _partition_shard() -> Column:
    return (spark_partition_id() % _NUM_SHARDS).alias("_shard")


def _distinct_sketch(name: str) -> Column:
    """Build an HLL sketch of hashed values, as HLL supports few types and skips empty strings."""
    return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _HLL_BITS)
