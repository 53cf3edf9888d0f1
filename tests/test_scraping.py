"""Tests for the scraping queries (against a reference scraper) and the collection refresh."""

import re
from collections import Counter, defaultdict

import pytest

from tests.builders import card, frame, news, make_page
from tests.compare import assert_same_rows, read_input_records, to_records, values
from tests.stops import stop_while_publishing
from tests.tree_scraper import scrape_pages
from tickerlake.plans.collection import collection_table, refresh_collection
from tickerlake.queries import scraping


@pytest.fixture(scope="module")
def pages(inputs):
    return scrape_pages(inputs)


def test_headlines(spark, inputs, pages):
    expected = [headline for page in pages for headline in page["headlines"]]
    assert_same_rows(scraping.extract_headlines(spark, inputs), expected)


def test_rejected_cards(spark, inputs, pages):
    expected = [
        {
            "page_id": page["page_id"],
            "position": position,
            "source": page["source"],
            "has_title": bool(title),
            "has_link": href is not None,
            "has_category": category is not None,
        }
        for page in pages
        for position, (title, href, category) in enumerate(page["cards"], 1)
        if not title or category is None
    ]
    assert_same_rows(scraping.rejected_news_cards(spark, inputs), expected)


def test_extraction_yield(spark, inputs, pages):
    def classify_outcome(page):
        if not page["fetched"]:
            return "fetch_failed"
        return (
            "ok" if page["headlines"] else "none_kept" if page["cards"] else "no_cards"
        )

    expected = [
        {
            **{name: page[name] for name in ("page_id", "source", "fetched_at")},
            "cards_found": len(page["cards"]),
            "cards_kept": len(page["headlines"]),
            "outcome": classify_outcome(page),
        }
        for page in pages
    ]
    assert_same_rows(scraping.extraction_yield(spark, inputs), expected)


def test_load_audit(spark, inputs, pages, small_partitions):
    doc_counts = Counter(
        row["source"] for row in read_input_records(inputs, "news_collection")
    )
    expected = []
    for page in pages:
        source = page["source"]
        inserted = len(page["headlines"])
        removed = doc_counts[source] if inserted else 0
        doc_counts[source] += inserted - removed
        load_stats = {
            "removed": removed,
            "inserted": inserted,
            "size_after": doc_counts[source],
        }
        expected.append({"page_id": page["page_id"], "source": source, **load_stats})
    assert_same_rows(scraping.collection_load_audit(spark, inputs), expected)


def test_layout_alerts(spark, inputs, pages):
    counts = defaultdict(list)
    for page in pages:
        if page["fetched"]:
            source_day = page["source"], page["fetched_at"].date()
            counts[source_day].append(len(page["headlines"]))
    expected = []
    for (source, day), day_counts in counts.items():
        prior_keys = [key for key in counts if key[0] == source and key[1] < day]
        prior_counts = [count for key in prior_keys for count in counts[key]]
        prior_rate = sum(prior_counts) / len(prior_counts) if prior_counts else None
        is_low = (
            prior_rate is not None
            and sum(day_counts) / len(day_counts) < prior_rate / 2
        )
        expected.append(
            {
                "source": source,
                "fetch_day": day,
                "page_count": len(day_counts),
                "headline_count": sum(day_counts),
                "earlier_rate": prior_rate,
                "alert": (
                    "no_headlines"
                    if not sum(day_counts)
                    else "low_yield" if is_low else "none"
                ),
            }
        )
    assert_same_rows(scraping.scraper_layout_alerts(spark, inputs), expected)


def test_refreshed_collection(spark, inputs, pages):
    latest_pages = {page["source"]: page for page in pages if page["headlines"]}
    columns = ("title", "link", "category", "source", "collected_at")
    retained_rows = [
        row
        for row in read_input_records(inputs, "news_collection")
        if row["source"] not in latest_pages
    ]
    new_rows = [
        {**headline, "collected_at": page["fetched_at"]}
        for page in latest_pages.values()
        for headline in page["headlines"]
    ]
    stored = to_records(scraping.refresh_news_collection(spark, inputs))
    assert values([row for row in stored if row["is_new"]], *columns) == values(
        new_rows, *columns
    )
    assert_same_rows(
        [row for row in stored if not row["is_new"]],
        [{**row, "is_new": False} for row in retained_rows],
    )
    ids = {
        row["news_id"] for row in stored if re.fullmatch("[0-9a-f]{24}", row["news_id"])
    }
    assert len(ids) == len(stored)


def test_empty_scrape_keeps_existing_documents_and_is_reported(spark, tmp_path, caplog):
    table = collection_table(spark, str(tmp_path / "collection"))

    def refresh(page_id, html):
        pages_df = frame(
            spark, "listing_pages", [make_page(page_id, "Example", "2026-01-05", html)]
        )
        run = refresh_collection(pages_df, table.location)
        issue_counts = run.rejected_cards.count(), run.pages_without_cards.count()
        return (run.removed, run.inserted, table.read().count(), *issue_counts)

    assert refresh(1, card("a") * 3) == (0, 3, 3, 0, 0)
    assert refresh(2, "<p>redesigned") == (0, 0, 3, 0, 1)
    assert refresh(3, card("b") * 2 + card("")) == (3, 2, 2, 1, 0)
    assert "1 pages had no cards" in caplog.text
    assert "Skipped 1 incomplete cards" in caplog.text


def test_interrupted_refresh_recovers_without_data_loss_or_duplicates(spark, tmp_path):
    table = collection_table(spark, str(tmp_path / "collection"))
    old_rows = [
        news(1, "old", "2026-01-01"),
        news(2, "other site", "2026-01-01", source="Other"),
    ]
    table.overwrite(frame(spark, "news_collection", old_rows))
    pages_df = frame(
        spark, "listing_pages", [make_page(1, "Example", "2026-01-05", card("new"))]
    )
    with stop_while_publishing():
        refresh_collection(pages_df, table.location)
    refresh_collection(pages_df, table.location)
    assert values(spark.read.parquet(table.location), "title") == [
        ("new",),
        ("other site",),
    ]
