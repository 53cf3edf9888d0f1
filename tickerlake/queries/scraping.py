"""Queries that extract headlines from listing pages and refresh the news collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerlake.operators import scraping
from tickerlake.operators.lookups import join_lookup
from tickerlake.plans.collection import collection_table, refresh_collection
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location


def extract_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title, category and absolute link from each complete story card."""
    return scraping.headlines(_scrape_listing_pages(spark, folder)).select(
        "page_id", "position", "source", "title", "category", "link"
    )


def rejected_news_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return story cards that yielded no headline, showing which fields are present."""
    return scraping.rejected_cards(_scrape_listing_pages(spark, folder))


def extraction_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cards found and accepted on each page."""
    return scraping.compute_extraction_yield(_scrape_listing_pages(spark, folder))


def collection_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents each scrape would delete from and insert into its site's collection."""
    collection_df = read_input(spark, folder, "news_collection")
    return scraping.audit_collection_loads(
        _scrape_listing_pages(spark, folder), collection_df
    )


def scraper_layout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days when a site's pages loaded but its headline count dropped sharply."""
    return scraping.detect_layout_changes(_scrape_listing_pages(spark, folder))


def refresh_news_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the collection from listing pages and return it with new documents flagged."""
    collection = collection_table(
        spark, join_path(new_scratch_location(spark, "news"), "collection")
    )
    collection.overwrite(read_input(spark, folder, "news_collection"))
    result = refresh_collection(
        read_input(spark, folder, "listing_pages"), collection.location
    )
    refreshed_sites_df = result.per_site.withColumn("is_new", lit(True))
    collection_df = collection.read()
    flagged_df = join_lookup(collection_df, refreshed_sites_df, "source", how="left")
    return flagged_df.select(*collection_df.columns, "is_new").fillna(False)


def _scrape_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return scraping.scrape(read_input(spark, folder, "listing_pages"))
