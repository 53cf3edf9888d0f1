"""Refresh the news collection from fetched listing pages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tickerlake import schemas
from tickerlake.functions.cards import LATEST_NEWS_LAYOUT, CardLayout
from tickerlake.operators import scraping
from tickerlake.operators.lookups import join_lookup
from tickerlake.sources.connectors import Connector, ExternalTable
from tickerlake.sources.scratch import materialize
from tickerlake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionRefresh:
    """Result of a refresh: removed and inserted counts, rejected cards and pages without cards."""

    removed: int
    inserted: int
    per_site: DataFrame
    rejected_cards: DataFrame
    pages_without_cards: DataFrame


def collection_table(
    spark: SparkSession, location: str, connector: Connector | None = None
) -> Table:
    """Return the table of each site's latest non-empty scrape, in files or a document store."""
    if connector is None:
        return Table(spark, location, schemas.NEWS_SCHEMA)
    names = schemas.DOCUMENT_FIELDS
    return ExternalTable(
        spark, location, schemas.NEWS_SCHEMA, connector=connector, field_names=names
    )


def refresh_collection(
    pages: DataFrame, location: str, layout: CardLayout = LATEST_NEWS_LAYOUT
) -> CollectionRefresh:
    """Run ``refresh_store`` on the file-backed collection at ``location``."""
    return refresh_store(pages, collection_table(pages.sparkSession, location), layout)


def refresh_store(
    pages: DataFrame, collection: Table, layout: CardLayout = LATEST_NEWS_LAYOUT
) -> CollectionRefresh:
    """Replace each site's documents with the headlines of its latest non-empty scrape.

    A site keeps its existing documents if all its pages failed or had no headlines. IDs are derived
    deterministically from the pages, so a rerun writes the same documents.
    """
    scrapes = materialize(scraping.scrape(pages, layout))
    documents = materialize(scraping.get_latest_documents(scrapes))
    stored_counts = collection.read().groupBy("source").agg(count("*").alias("removed"))
    new_counts = documents.groupBy("source").agg(count("*").alias("inserted"))
    per_site = materialize(new_counts.join(stored_counts, "source", "left").fillna(0))
    totals = per_site.agg(F.sum("removed"), F.sum("inserted")).first()
    removed, inserted = (total or 0 for total in totals)
    if inserted:
        collection.rewrite(
            lambda old: join_lookup(old, per_site, "source", how="anti").unionByName(
                documents
            )
        )
    log.info("Removed %d documents and inserted %d.", removed, inserted)

    page_stats = scraping.compute_extraction_yield(scrapes)
    _log_scrape_warnings(page_stats)
    pages_without_cards = page_stats.filter(col("outcome") == "no_cards")
    rejected_cards = scraping.rejected_cards(scrapes)
    return CollectionRefresh(
        removed, inserted, per_site, rejected_cards, pages_without_cards
    )


def _log_scrape_warnings(page_stats: DataFrame) -> None:
    skipped_cards, empty_pages = page_stats.agg(
        F.sum(col("cards_found") - col("cards_kept")),
        count_if(col("outcome") == "no_cards"),
    ).first()
    if skipped_cards:
        log.warning("Skipped %d incomplete cards.", skipped_cards)
    if empty_pages:
        log.warning(
            "%d pages had no cards; their layout may have changed.", empty_pages
        )
