"""End-to-end news pipeline, from fetched pages through the document store to gold."""

import uuid
from datetime import date

from pyspark.sql import DataFrame

from tickerlake.operators.volumes import compute_news_volumes
from tickerlake.plans.collection import refresh_store
from tickerlake.plans.landing import export_news
from tickerlake.plans.monitoring import append_metrics
from tickerlake.plans.rebuild import build_daily_news, build_silver_news
from tickerlake.sources.bronze import Bronze
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.table import Table


def scrape_to_gold(
    pages: DataFrame, documents: Table, metrics: Table, lake_root: str, day: date
) -> DataFrame:
    """Refresh and export ``documents``, rebuild the news tables, and return the stored gold table.

    Per-site counts are appended to ``metrics`` last. All earlier steps are idempotent, so an
    interrupted run is safe to retry.
    """
    bronze = Bronze.under(join_path(lake_root, "bronze"))
    refresh_store(pages, documents)
    collection = documents.read()
    export_news(collection, bronze.news, day)
    news = build_silver_news(
        bronze.news_documents(pages.sparkSession), join_path(lake_root, "silver")
    )
    gold = build_daily_news(news, join_path(lake_root, "gold"))
    append_metrics(metrics, compute_news_volumes(collection, day), uuid.uuid4().hex)
    return gold
