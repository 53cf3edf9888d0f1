"""Test that incremental jobs preserve correct data across reruns and interruptions."""

from pathlib import Path

import pytest

from tests.builders import (
    NOTICE,
    utc_timestamp,
    bar,
    day,
    frame,
    news,
    payload,
    make_quote_file,
    make_raw_bar,
    make_response,
)
from tests.compare import assert_same_rows, values
from tests.stops import list_data_files, stop_at, stop_while_publishing
from tickerlake.operators.quotes import with_partition_day
from tickerlake.plans import (
    article_register,
    current_quotes,
    incremental_gold,
    maintenance,
    monitoring,
)
from tickerlake.sources import lake
from tickerlake.sources.inputs import read_input
from tickerlake.sources.table import Table

SUNDAY = day("2026-01-11")
HISTORY = [
    bar(1, "A", "2025-06-02", 1.0),
    bar(2, "A", "2025-12-01", 2.0),
    bar(3, "A", "2025-12-02", 4.0),
]


def make_snapshot(ingest_date, **closes):
    """Build a quote file for symbol A; ``d01="3"`` sets the close on 2025-12-01 to 3."""
    bars = {f"2025-12-{key[1:]}": make_raw_bar(close) for key, close in closes.items()}
    return make_quote_file("A", ingest_date, payload("A", bars))


def test_merge_snapshots_is_idempotent(spark, tmp_path):
    location = str(tmp_path / "bars")
    unkeyed_location = str(tmp_path / "unkeyed")
    current_quotes.load_current_quotes(frame(spark, "quote_history", HISTORY), location)
    newer_snapshot = make_snapshot("2025-12-23", d01="3", d03="5", d99="7", d98="8")
    files_df = frame(
        spark, "quote_files", [newer_snapshot, make_snapshot("2025-12-03", d02="9")]
    )
    with stop_while_publishing():
        current_quotes.merge_snapshots(files_df, location, unkeyed_location)
    current_quotes.merge_snapshots(files_df, location, unkeyed_location)
    files_before = list_data_files(location)
    assert current_quotes.merge_snapshots(
        files_df, location, unkeyed_location
    ).isEmpty()
    assert list_data_files(location) == files_before
    assert values(spark.read.parquet(location), "close") == [
        (1.0,),
        (3.0,),
        (4.0,),
        (5.0,),
    ]
    assert values(spark.read.parquet(unkeyed_location), "date_key") == [
        ("2025-12-98",),
        ("2025-12-99",),
    ]


def test_incremental_article_registry_matches_full_load(spark, tmp_path):
    initial_rows = [
        news(5, "first", "2025-10-01", link="a"),
        news(6, "same", "2025-11-01", link="b"),
    ]
    new_rows = [
        news(7, None, "2025-09-01", link="a"),
        news(7, "earlier", "2025-09-01", link="a"),
        news(1, "same", "2025-11-01", link="b"),
        news(8, "new", "2025-12-01", link="c"),
    ]
    late_rows = [news(3, "loses to the lower id", "2025-11-01", link="b")]
    incremental_path = str(tmp_path / "stepwise")
    full_load_path = str(tmp_path / "at-once")

    def merge(rows):
        return article_register.merge_articles(
            frame(spark, "news_history", rows), incremental_path
        )

    merge(initial_rows)
    actions = values(merge(new_rows), "link", "action")
    assert actions == [("a", "updated"), ("b", "unchanged"), ("c", "inserted")]
    assert merge(new_rows + late_rows).isEmpty()
    article_register.load_article_registry(
        frame(spark, "news_history", initial_rows + new_rows + late_rows),
        full_load_path,
    )
    assert_same_rows(
        spark.read.parquet(incremental_path), spark.read.parquet(full_load_path)
    )
    first_row = values(
        spark.read.parquet(incremental_path), "link", "title", "last_seen"
    )[0]
    assert first_row == ("a", "earlier", utc_timestamp("2025-10-01"))


@pytest.mark.parametrize(
    "stop", [stop_while_publishing, lambda: stop_at(Table, "rewrite")]
)
def test_weekly_gold_counts_each_file_exactly_once_after_interruption(
    spark, tmp_path, stop
):
    location = str(tmp_path)
    table = incremental_gold.weekly_table(spark, location)
    incremental_gold.load_weekly_gold(frame(spark, "quote_history", HISTORY), location)
    q2_files = {name for name in list_data_files(table.location) if "Q2" in name}
    files = [
        make_snapshot("2025-12-23", d01="6"),
        make_quote_file("B", "2025-12-23", NOTICE),
    ]
    with stop():
        incremental_gold.add_snapshots(frame(spark, "quote_files", files), location)
    same_day_file = make_quote_file(
        "C", "2025-12-23", payload("A", {"2025-12-03": make_raw_bar("8")})
    )
    all_files_df = frame(spark, "quote_files", [*files, same_day_file])
    assert incremental_gold.add_snapshots(all_files_df, location) == 2
    assert incremental_gold.add_snapshots(all_files_df, location) is None
    assert values(
        table.read(), "week", "row_count", "avg_close", "total_volume", "last_load"
    ) == [
        (23, 1, 1.0, 100, 0),
        (49, 4, 5.0, 400, 2),
    ]
    assert q2_files and q2_files < list_data_files(table.location)
    with pytest.raises(FileExistsError):
        incremental_gold.load_weekly_gold(
            frame(spark, "quote_history", HISTORY), location
        )


@pytest.mark.parametrize(
    "stop", [stop_while_publishing, lambda: stop_at(Table, "delete")]
)
def test_weekly_gold_counts_only_latest_version_of_replaced_file(spark, tmp_path, stop):
    location = str(tmp_path)
    table = incremental_gold.weekly_table(spark, location)

    def add_files(*files):
        incremental_gold.add_snapshots(
            frame(spark, "quote_files", list(files)), location
        )
        return values(table.read(), "week", "row_count", "avg_close", "last_load")

    incremental_gold.load_weekly_gold(frame(spark, "quote_history", HISTORY), location)
    unchanged_file = make_snapshot("2025-12-24", d16="7")
    add_files(
        make_snapshot("2025-12-23", d01="9" * 21, d08="5", d15="5", d99="5"),
        unchanged_file,
    )
    revised_file = make_snapshot("2025-12-23", d01="6", d22="8")
    with stop():
        add_files(revised_file)
    assert add_files(revised_file, unchanged_file) == [
        (23, 1, 1.0, 0),
        (49, 3, 4.0, 2),
        (51, 1, 7.0, 2),
        (52, 1, 8.0, 2),
    ]
    notice_file = make_quote_file("A", "2025-12-23", NOTICE)
    assert add_files(notice_file) == [(23, 1, 1.0, 0), (49, 2, 3.0, 3), (51, 1, 7.0, 2)]


def test_weekly_gold_publishes_retractions_and_additions_together(
    spark, tmp_path, monkeypatch
):
    location = str(tmp_path)
    original_publish = Table._publish
    published_locations = []

    def add_files(*files):
        incremental_gold.add_snapshots(
            frame(spark, "quote_files", list(files)), location
        )

    def record_publish(table, partitions):
        published_locations.append(table.location)
        original_publish(table, partitions)

    add_files(
        make_snapshot("2025-12-23", d01="2", d99="5"),
        make_snapshot("2025-12-24", d08="4"),
    )
    monkeypatch.setattr(Table, "_publish", record_publish)
    null_symbol_file = make_quote_file(
        "B", "2025-12-25", payload(None, {"2025-12-01": make_raw_bar("1")})
    )
    null_date_file = null_symbol_file | {"ingest_date": None}
    add_files(make_snapshot("2025-12-23", d01="3", d08="6", d99="7"), null_date_file)
    table = incremental_gold.weekly_table(spark, location)
    assert values(
        table.read(), "symbol", "week", "row_count", "avg_close", "last_load"
    ) == [
        ("A", 49, 1, 3.0, 2),
        ("A", 50, 2, 5.0, 2),
        ("A", None, 1, 7.0, 2),
        (None, 49, 1, 1.0, 2),
    ]
    assert published_locations == [table.location]


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    table = lake.silver_quotes(spark, str(tmp_path))
    history_df = frame(spark, "quote_history", [*HISTORY, bar(4, "A", None, 8.0)])
    table.overwrite(with_partition_day(history_df))
    out_of_range_files = {
        name for name in list_data_files(table.location) if "=2025-12" not in name
    }
    snapshot = make_snapshot("2025-12-23", d01="3", d03="5", d04="7", d99="9")
    files_df = frame(spark, "quote_files", [snapshot])
    backfill_args = files_df, str(tmp_path), day("2025-12-01"), day("2025-12-03")
    with stop_while_publishing():
        maintenance.backfill_silver_quotes(*backfill_args)
    maintenance.backfill_silver_quotes(*backfill_args)
    assert values(table.read(), "close") == [(1.0,), (3.0,), (5.0,), (8.0,)]
    assert len(out_of_range_files) == 2 and out_of_range_files < list_data_files(
        table.location
    )


def test_every_distinct_bar_is_either_clean_or_quarantined(
    spark, tmp_path, small_inputs
):
    history_df = read_input(spark, small_inputs, "quote_history")
    invalid_df = maintenance.validate_bars(
        history_df, str(tmp_path / "clean"), str(tmp_path / "bad")
    )
    combined_df = spark.read.parquet(str(tmp_path / "clean")).union(
        invalid_df.select(history_df.columns)
    )
    assert_same_rows(combined_df, history_df.distinct())


@pytest.fixture
def sources(spark):
    responses = [
        make_response(1, "A", "2026-01-10", None, 500),
        make_response(2, "A", "2026-01-11", payload("A", {"x": None, "y": {}})),
        make_response(3, "B", "2026-01-11", '{"Error Message": "unknown symbol"}'),
    ]
    return frame(spark, "quote_responses", responses), frame(
        spark, "news_collection", []
    )


def test_monitoring_appends_on_every_run_and_reports_failed_probes(
    spark, tmp_path, sources, caplog
):
    for _ in range(2):
        result = monitoring.append_volumes(*sources, str(tmp_path / "log"), SUNDAY)
    assert values(result.failed_probes, "symbol", "status") == [("B", "api_error")]
    assert "B (api_error)" in caplog.text
    stored_rows = values(
        spark.read.parquet(str(tmp_path / "log")), "source", "subject", "record_count"
    )
    assert (
        stored_rows
        == [("api_acoes", "A", 2)] * 2 + [("mongodb_noticias", "unknown", 0)] * 2
    )


def test_strict_monitoring_records_all_failed_probes_and_writes_no_metrics(
    spark, tmp_path, sources
):
    failures = [make_response(i, f"S{i}", "2026-01-11", None, 500) for i in range(25)]
    responses_df = frame(spark, "quote_responses", failures)
    for _ in range(2):
        with pytest.raises(
            monitoring.FailedProbeError, match="25 quote probes.*log_failed_probes"
        ):
            monitoring.append_volumes(
                responses_df, sources[1], f"{tmp_path}/log", SUNDAY, strict=True
            )
    failed_probes_df = spark.read.parquet(f"{tmp_path}/log_failed_probes")
    assert values(failed_probes_df, "symbol") == values(failures, "symbol")
    assert not Path(tmp_path, "log").exists()


def test_upsert_volumes_is_idempotent(tmp_path, sources):
    location = str(tmp_path / "metrics")
    assert monitoring.upsert_volumes(*sources, location, SUNDAY).metrics.count() == 2
    files_before = list_data_files(location)
    assert monitoring.upsert_volumes(*sources, location, SUNDAY).metrics.isEmpty()
    assert list_data_files(location) == files_before
