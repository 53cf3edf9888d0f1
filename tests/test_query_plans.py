"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.builders import day, frame, make_quote_file
from tests.compare import values
from tickerlake.operators import gold, lookups, news, quotes, responses, scraping
from tickerlake.queries import prices
from tickerlake.sources.inputs import read_input
from tickerlake.sources.ledger import SnapshotLedger


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def table(spark, small_inputs):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield lambda name: read_input(spark, small_inputs, name)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_json_parsing_uses_no_python_udfs(table):
    for df in (
        gold.weekly_quotes(quotes.silver_quotes(table("quote_files"))),
        gold.daily_news(news.parse_news_exports(table("news_files"))),
        responses.classify_responses(table("quote_responses")),
    ):
        assert not re.search("Python|Arrow|Pandas", get_executed_plan(df))


def test_filters_do_not_duplicate_json_parsing(table):
    for df, condition in (
        (quotes.silver_quotes(table("quote_files")), "symbol = 'A' AND close > 0"),
        (
            responses.classify_responses(table("quote_responses")),
            "admitted AND series_days > 0",
        ),
        (news.parse_news_exports(table("news_files")), "link IS NOT NULL"),
    ):
        assert get_executed_plan(df.where(condition)).count(
            "from_json"
        ) == get_executed_plan(df).count("from_json")


def test_classification_without_day_counts_parses_each_response_once(table):
    responses_df = table("quote_responses")
    statuses = responses.classify_responses(responses_df, count_days=False)
    assert get_executed_plan(statuses).count("from_json") == 1
    columns = ("response_id", "status", "admitted")
    assert values(statuses, *columns) == values(
        responses.classify_responses(responses_df), *columns
    )


def test_large_backlog_is_selected_without_shuffling_file_content(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ledger = SnapshotLedger(session, f"{tmp_path}/applied")
    applied = [
        make_quote_file("A", "2026-01-04", "{}"),
        make_quote_file("A", "2026-01-05", "{}"),
    ]
    prior_files = frame(
        session, "quote_files", [*applied, make_quote_file("S0", "2026-01-05", "[]")]
    )
    ledger.record(ledger.pending(prior_files))
    backlog = [make_quote_file(f"S{i}", "2026-01-05", "{}") for i in range(3000)]
    files = frame(session, "quote_files", applied + backlog)
    pending = ledger.pending(files)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 10_000)
    assert not lookups.fits_broadcast(pending.versions)
    batch = pending.among_compared(files)
    assert "hashpartitioning" not in get_executed_plan(batch)
    assert values(batch, "path") == values(backlog, "path")


def test_each_page_is_scanned_once(table):
    scrapes = scraping.scrape(table("listing_pages"))
    for df in (scraping.headlines(scrapes), scraping.detect_layout_changes(scrapes)):
        assert get_executed_plan(df).count("ArrowEvalPython") == 1


def test_scan_pushes_down_date_filter_and_prunes_columns(table):
    plan = get_executed_plan(
        quotes.get_latest_bars(table("quote_history"), day("2025-11-28"))
    )
    assert "LessThanOrEqual(trade_date,2025-11-28)" in plan
    columns = "symbol:string,trade_date:date,close:double,volume:bigint"
    assert f"ReadSchema: struct<{columns}>" in get_executed_plan(
        gold.weekly_quotes(table("quote_history"))
    )


def test_duplicate_bars_are_partially_aggregated_before_first_shuffle(
    spark, small_inputs
):
    plan = get_executed_plan(prices.rolling_price_stats(spark, small_inputs))
    assert "partial_max" in plan.rpartition("Exchange")[2]


def test_daily_top_movers_applies_window_group_limit_before_shuffle(
    spark, small_inputs
):
    plan = get_executed_plan(prices.daily_top_movers(spark, small_inputs))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)
