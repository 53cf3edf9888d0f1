"""Extract headlines from fetched listing pages and compute scrape quality metrics.

Pages are parsed map-side. Duplicate deliveries are removed afterwards, using only the extracted
fields, so deduplication never shuffles raw HTML.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from tickerlake.functions.binding import pushdown_barrier
from tickerlake.functions.cards import LATEST_NEWS_LAYOUT, CardLayout, find_cards
from tickerlake.functions.dates import utc_day
from tickerlake.functions.identifiers import document_id
from tickerlake.functions.web import absolute_link, fetch_succeeded, site_origin
from tickerlake.operators.keyed import get_latest_per_key
from tickerlake.operators.ordered import SlicedRows
from tickerlake.session import limit_arrow_batch_size

FETCH_ORDER = ("fetched_at", "page_id")


def scrape(pages: DataFrame, layout: CardLayout = LATEST_NEWS_LAYOUT) -> DataFrame:
    """Parse each page into a row with a ``fetched`` flag, ``headlines`` and ``rejects``.

    A card yields a headline if it has a non-empty title and a category element, even an empty one.
    Cards on error pages are ignored. Full pages are sent to Python in Arrow batches of a few MB.
    """
    limit_arrow_batch_size(pages.sparkSession)
    is_fetched = fetch_succeeded(col("http_status"))
    parsed_pages = pages.select(
        "page_id",
        "source",
        "fetched_at",
        is_fetched.alias("fetched"),
        site_origin(col("url")).alias("origin"),
        find_cards(when(is_fetched, col("html")), layout).alias("found"),
    )

    def to_card_struct(card: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            card["title"].alias("title"),
            card["category"].alias("category"),
            absolute_link(card["href"], col("origin")).alias("link"),
        )

    def is_complete(card: Column) -> Column:
        return _has_text(card["title"]) & card["category"].isNotNull()

    return parsed_pages.withColumn(
        "cards", pushdown_barrier(transform("found", to_card_struct))
    ).select(
        "page_id",
        "source",
        "fetched_at",
        "fetched",
        F.filter("cards", is_complete).alias("headlines"),
        F.filter("cards", lambda card: ~is_complete(card)).alias("rejects"),
    )


def headlines(scrapes: DataFrame) -> DataFrame:
    """Return one row per complete card of each distinct page."""
    return scrapes.select(
        "page_id", "source", "fetched_at", inline("headlines")
    ).distinct()


def rejected_cards(scrapes: DataFrame) -> DataFrame:
    """Return one row per incomplete card of each distinct page, flagging the fields present."""
    cards = scrapes.select("page_id", "source", inline("rejects"))
    return cards.select(
        "page_id",
        "position",
        "source",
        _has_text(col("title")).alias("has_title"),
        col("link").isNotNull().alias("has_link"),
        col("category").isNotNull().alias("has_category"),
    ).distinct()


def compute_extraction_yield(scrapes: DataFrame) -> DataFrame:
    """Count the cards found and kept per distinct page, and classify the scrape's ``outcome``."""
    cards_kept = size("headlines").cast("bigint")
    cards_found = cards_kept + size("rejects")
    outcome = (
        when(~col("fetched"), "fetch_failed")
        .when(cards_found == 0, "no_cards")
        .when(cards_kept == 0, "none_kept")
        .otherwise("ok")
    )
    return scrapes.select(
        "page_id",
        "source",
        "fetched_at",
        cards_found.alias("cards_found"),
        cards_kept.alias("cards_kept"),
        outcome.alias("outcome"),
    ).distinct()


def get_latest_documents(scrapes: DataFrame) -> DataFrame:
    """Return the headlines of each source's latest non-empty scrape as collection documents."""
    non_empty = scrapes.filter(size("headlines") > 0).select(
        "source", *FETCH_ORDER, "headlines"
    )
    cards = get_latest_per_key(non_empty, ["source"], FETCH_ORDER).select(
        "*", inline("headlines")
    )
    id_parts = (
        col("source"),
        unix_micros("fetched_at"),
        col("page_id"),
        col("position"),
    )
    return cards.select(
        document_id(*id_parts).alias("news_id"),
        "title",
        "link",
        "category",
        "source",
        col("fetched_at").alias("collected_at"),
    )


def audit_collection_loads(scrapes: DataFrame, collection: DataFrame) -> DataFrame:
    """Replay each source's scrapes in order, counting the documents each removes and inserts.

    A source's existing documents are treated as a load with a null timestamp, which sorts first.
    """
    inserted = col("inserted")
    loads = compute_extraction_yield(scrapes).select(
        "source", *FETCH_ORDER, col("cards_kept").alias("inserted")
    )
    stored_counts = collection.groupBy("source").agg(count("*").alias("inserted"))
    is_overwrite = inserted > 0
    replay = SlicedRows.of(
        loads.unionByName(stored_counts, allowMissingColumns=True),
        ["source"],
        FETCH_ORDER,
    ).with_preceding(
        "last_load", F.max, when(is_overwrite, struct(*FETCH_ORDER, inserted))
    )
    size_before = coalesce("last_load.inserted", lit(0))
    return replay.filter(col("page_id").isNotNull()).select(
        "page_id",
        "source",
        when(is_overwrite, size_before).otherwise(0).alias("removed"),
        inserted,
        when(is_overwrite, inserted).otherwise(size_before).alias("size_after"),
    )


def detect_layout_changes(scrapes: DataFrame) -> DataFrame:
    """Flag days when a source's fetched pages yield no headlines or under half the prior rate."""
    daily_counts = (
        compute_extraction_yield(scrapes)
        .filter(col("outcome") != "fetch_failed")
        .groupBy("source", utc_day("fetched_at").alias("fetch_day"))
        .agg(
            count("*").alias("page_count"), F.sum("cards_kept").alias("headline_count")
        )
    )
    prior_days = (
        Window.partitionBy("source")
        .orderBy("fetch_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    page_count = col("page_count")
    headline_count = col("headline_count")
    earlier_rate = F.sum(headline_count).over(prior_days) / F.sum(page_count).over(
        prior_days
    )
    alert = (
        when(headline_count == 0, "no_headlines")
        .when(headline_count / page_count < col("earlier_rate") / 2, "low_yield")
        .otherwise("none")
    )
    return daily_counts.withColumn("earlier_rate", earlier_rate).withColumn(
        "alert", alert
    )


def _has_text(text: Column) -> Column:
    return text.isNotNull() & (text != "")
