"""Maintain an article registry with one row per link, deduplicated across scrapes and exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, struct, when

from tickerlake.operators.keyed import get_changed_rows, group_by_long_text, is_update
from tickerlake.operators.news import has_link_and_timestamp
from tickerlake.sources.partitioning import Buckets
from tickerlake.sources.scratch import materialize_with_metrics
from tickerlake.sources.table import Table

# Columns retained from an article's earliest record, in tie-breaking order.
_FIRST_SEEN_COLUMNS = ("first_seen", "first_news_id", "title", "category", "source")


def article_registry_table(spark: SparkSession, location: str) -> Table:
    """Return the table holding each link's first-seen attributes and last-seen timestamp."""
    schema = (
        "link string, title string, category string, source string, "
        "first_seen timestamp, last_seen timestamp, first_news_id string"
    )
    return Table(spark, location, schema, keys=("link",), buckets=Buckets("link", 32))


def load_article_registry(news: DataFrame, location: str) -> None:
    """Initialize the registry from stored silver news."""
    article_registry_table(news.sparkSession, location).overwrite(
        _aggregate_by_link(news)
    )


def merge_articles(news: DataFrame, location: str) -> DataFrame:
    """Upsert news rows into the registry and return the articles that changed.

    The resulting registry matches a full rebuild from all rows, so the merge is idempotent.
    Only the buckets of the incoming links are read.
    """
    table = article_registry_table(news.sparkSession, location)
    incoming, affected_partitions = materialize_with_metrics(
        _aggregate_by_link(news), table.partition_list()
    )
    changes = get_changed_rows(
        table.read(affected_partitions),
        incoming,
        table.keys,
        _merge_article,
        ["first_news_id"],
    )
    return table.upsert_computed(changes, is_update())


def _aggregate_by_link(news: DataFrame) -> DataFrame:
    valid_news = news.filter(has_link_and_timestamp()).withColumnsRenamed(
        {"collected_at": "first_seen", "news_id": "first_news_id"}
    )
    links = group_by_long_text(valid_news, "link").agg(
        F.min(_first_seen_sort_key(struct(*_FIRST_SEEN_COLUMNS))).alias("first"),
        F.max("first_seen").alias("last_seen"),
    )
    return links.select(
        "link", "last_seen", *(f"first.{name}" for name in _FIRST_SEEN_COLUMNS)
    )


def _merge_article(old: Column, new: Column) -> Column:
    earliest = when(
        _first_seen_sort_key(new) < _first_seen_sort_key(old), new
    ).otherwise(old)
    return earliest.withField("last_seen", greatest(old["last_seen"], new["last_seen"]))


def _first_seen_sort_key(row: Column) -> Column:
    """Build a struct that sorts records by ``_FIRST_SEEN_COLUMNS``, with nulls last."""
    fields = []
    for name in _FIRST_SEEN_COLUMNS:
        fields += [row[name].isNull().alias(f"{name}_missing"), row[name].alias(name)]
    return struct(*fields)
