"""Tests that Python UDF batches stay bounded however many synthetic pages a task reads."""

import gc
import weakref

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from tests.builders import card, frame, make_page
from tests.compare import values
from tickerlake.functions.cards import LATEST_NEWS_LAYOUT, CardScanner, find_cards
from tickerlake.queries import end_to_end, scraping

PAGE_BYTES = 200_000
MAX_BATCH_BYTES = 5_000_000


@pytest.fixture
def page_count(spark):
    """Return the page count that gives every task twice the maximum batch size."""
    return 2 * MAX_BATCH_BYTES // PAGE_BYTES * spark.sparkContext.defaultParallelism


@pytest.fixture
def in_small_batches(spark, tmp_path, monkeypatch, page_count):
    """Return a runner that queries large pages in a new session and fails on oversized batches."""

    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > MAX_BATCH_BYTES:
            raise ValueError(f"A batch holds {batch.nbytes} bytes.")
        return batch

    def find_cards_with_size_check(html, layout):
        return find_cards(arrow_udf(check_batch_size, "string")(html), layout)

    monkeypatch.setattr(
        "tickerlake.operators.scraping.find_cards", find_cards_with_size_check
    )
    html = f"<script>{'x' * PAGE_BYTES}</script>{card('Oil')}"
    template = frame(
        spark, "listing_pages", [make_page(0, "Example", "2026-01-05", html)]
    )
    pages = spark.range(page_count).toDF("page_id").crossJoin(template.drop("page_id"))
    pages.write.parquet(f"{tmp_path}/listing_pages.parquet")
    for name in ("news_collection", "news_files"):
        frame(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    return lambda query: query(spark.newSession(), str(tmp_path))


def test_scanner_is_freed_without_cyclic_gc():
    scanner = CardScanner(LATEST_NEWS_LAYOUT)
    scanner.scan(card("Oil"))
    scanner_ref = weakref.ref(scanner)
    gc.disable()
    try:
        del scanner
        assert scanner_ref() is None
    finally:
        gc.enable()


def test_collection_refresh_reads_pages_in_small_batches(in_small_batches):
    stored = in_small_batches(scraping.refresh_news_collection)
    assert values(stored, "title", "is_new") == [("Oil", True)]


def test_layout_alerts_read_pages_in_small_batches(in_small_batches, page_count):
    alerts = in_small_batches(scraping.scraper_layout_alerts)
    assert values(alerts, "page_count", "headline_count") == [(page_count, page_count)]


def test_extraction_yield_reads_pages_in_small_batches(in_small_batches, page_count):
    report = in_small_batches(scraping.extraction_yield)
    assert values(report, "cards_kept", "outcome") == [(1, "ok")] * page_count


def test_scrape_to_gold_reads_pages_in_small_batches(in_small_batches):
    result = in_small_batches(end_to_end.scrape_to_gold)
    expected = [("daily_news", 1), ("volume_metrics", 1)]
    assert values(result, "result_table", "record_count") == expected
