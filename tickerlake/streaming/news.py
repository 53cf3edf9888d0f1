"""Streaming jobs that maintain daily headline counts and track how long each story is listed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.functions.binding import let
from tickerlake.functions.cards import LATEST_NEWS_LAYOUT, CardLayout
from tickerlake.operators.news import parse_news_exports
from tickerlake.operators.scraping import FETCH_ORDER, scrape
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.partitioning import Buckets, Partitioning
from tickerlake.sources.table import Table
from tickerlake.streaming.repeats import first_copies
from tickerlake.streaming.runner import start_foreach_batch

_DAY_KEY = ("partition_day", "category")


@dataclass(frozen=True)
class DailyNewsStream:
    """Counts exported rows and distinct documents per day and category."""

    spark: SparkSession
    location: str

    @property
    def table(self) -> Table:
        """The gold daily counts, plus a ``document_count`` that excludes duplicate exports."""
        schema = f"{schemas.DAILY_NEWS_SCHEMA}, document_count bigint"
        by_month = Partitioning.by_month("partition_day")
        return Table(
            self.spark, join_path(self.location, "days"), schema, by_month, _DAY_KEY
        )

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw news files."""
        news_df = parse_news_exports(files_df).select(*_DAY_KEY, "news_id")
        # Streaming does not support distinct counts, so union in and count a deduplicated copy.
        deduplicated_df = first_copies(
            news_df.dropna(subset=["news_id"]), *news_df.columns
        )
        counts_df = (
            news_df.withColumn("is_new", lit(False))
            .unionByName(deduplicated_df.withColumn("is_new", lit(True)))
            .groupBy(*_DAY_KEY)
            .agg(
                count_if(~col("is_new")).alias("news_count"),
                count_if("is_new").alias("document_count"),
            )
        )
        return start_foreach_batch(
            counts_df, self.table.upsert_changed, self.location, every
        )

    def read(self) -> DataFrame:
        """Read the stored daily counts."""
        return self.table.read()


@dataclass(frozen=True)
class SightingStream:
    """Scrapes incoming pages and tracks each link's listing duration and best position."""

    spark: SparkSession
    location: str
    layout: CardLayout = LATEST_NEWS_LAYOUT

    @property
    def table(self) -> Table:
        """The output table, with one row per source and link."""
        schema = (
            "source string, link string, first_seen timestamp, last_seen timestamp, "
            "page_count bigint, best_position int, latest_title string"
        )
        path = join_path(self.location, "links")
        keys = ("source", "link")
        return Table(self.spark, path, schema, keys=keys, buckets=Buckets("link", 32))

    def start(self, pages_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of listing pages."""
        link_stats_df = (
            scrape(pages_df, self.layout)
            .select("source", *FETCH_ORDER, "headlines")
            .transform(first_copies, "page_id")
            .select(
                "source", *FETCH_ORDER, inline(_mark_first_per_link(col("headlines")))
            )
            .groupBy("source", "link")
            .agg(
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                count_if("is_first").alias("page_count"),
                F.min("position").alias("best_position"),
                max_by("title", struct(*FETCH_ORDER, "position")).alias("latest_title"),
            )
        )
        return start_foreach_batch(
            link_stats_df, self.table.upsert, self.location, every
        )

    def read(self) -> DataFrame:
        """Read the stored link statistics."""
        return self.table.read()


def _mark_first_per_link(headlines: Column) -> Column:
    """Flag each link's first headline on a page, so duplicates do not inflate the page count."""

    def to_sortable_struct(headline: Column) -> Column:
        return struct(
            *(headline[name].alias(name) for name in ("link", "position", "title"))
        )

    def flag_first_occurrences(sorted_headlines: Column) -> Column:
        return transform(
            sorted_headlines,
            lambda headline, index: headline.withField(
                "is_first",
                ~headline["link"].eqNullSafe(get(sorted_headlines, index - 1)["link"]),
            ),
        )

    return let(
        sort_array(transform(headlines, to_sortable_struct)), flag_first_occurrences
    )
