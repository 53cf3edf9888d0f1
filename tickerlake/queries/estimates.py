"""Approximate reports built from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import sketches
from tickerlake.plans.summaries import store_link_sketches
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location


def approx_distinct_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct articles per site and week, including all totals, from stored sketches."""
    news = read_input(spark, folder, "news_history")
    link_sketches = store_link_sketches(news, new_scratch_location(spark, "sketches"))
    return sketches.estimate_distinct_links(link_sketches)


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily volume per sector and month."""
    return sketches.estimate_volume_quantiles(
        read_input(spark, folder, "quote_history"),
        read_input(spark, folder, "watchlist"),
    )


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find terms with a frequency of at least 1% in each category's headlines."""
    return sketches.find_frequent_terms(read_input(spark, folder, "news_history"))


def approx_silver_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row, null and approximate distinct counts per column of both silver histories."""
    table_names = ("quote_history", "news_history")
    return sketches.profile_tables(
        {name: read_input(spark, folder, name) for name in table_names}
    )
