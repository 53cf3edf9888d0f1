"""Test landing, the full rebuild and the daily ELT on small files with hand-computed results."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, raise_error

from tests.builders import (
    NOTICE,
    day,
    document,
    frame,
    news,
    make_news_file,
    payload,
    make_quote_file,
    make_raw_bar,
    make_response,
    write_files,
)
from tests.compare import assert_same_rows, to_records, values
from tests.scans import with_row_counter
from tests.stops import list_data_files, stop_at, stop_while_publishing
from tickerlake.operators.news import parse_news_documents
from tickerlake.operators.quotes import silver_quotes
from tickerlake.operators.responses import classify_responses
from tickerlake.plans import landing, maintenance, rebuild
from tickerlake.sources.bronze import Bronze, Layout

FIRST_SERIES = {
    "2025-01-02": make_raw_bar("30.0000", "300"),
    "2024-12-30": make_raw_bar("20.0000", "200"),
    "2024-01-02": make_raw_bar("10.0000", "100"),
}
SECOND_SERIES = {
    "2025-01-06": make_raw_bar("N/A", ""),
    "2025-01-03": make_raw_bar("R$ 36.00", "1,000"),
    "2025-01-02": make_raw_bar("30.0000", "300"),
    "2025-01-01": None,
}
EXPORT = [
    document(1, "2025-10-15T23:59:59.999Z"),
    document(2, "2025-10-16T00:00:00Z"),
    document(3, "junk", categoria=None),
]
FILES = [
    make_quote_file("A+ 3.SA", "2025-01-02", payload("A+ 3.SA", FIRST_SERIES)),
    make_quote_file("A+ 3.SA", "2025-01-06", payload("A+ 3.SA", SECOND_SERIES)),
    make_quote_file("A+ 3.SA", "2025-01-07", NOTICE),
    make_news_file("site", "2025-10-16", json.dumps(EXPORT, indent=4)),
    make_news_file(
        "site", "2025-10-17", json.dumps(EXPORT, indent=4).replace("\n", "\r\n")
    ),
    # Intentionally truncated JSON.
    make_news_file("site", "2025-10-18", json.dumps(EXPORT)[:200]),
]
EXPECTED_WEEKLY_ROWS = [
    (2024, 1, 15.0, 300),
    (2025, 1, 32.0, 1600),
    (2025, 2, None, None),
]
EXPECTED_DAILY_ROWS = [
    ("2025-10-15", "Mercados", 2),
    ("2025-10-16", "Mercados", 2),
    (None, None, 2),
]


@pytest.fixture
def folders(tmp_path):
    write_files(tmp_path / "files", *FILES)
    return Bronze.under(str(tmp_path / "files"), Layout.FILES)


def collect_summaries(gold):
    weekly_rows = values(
        gold.weekly_quotes, "year", "week", "avg_close", "total_volume"
    )
    return weekly_rows, values(
        gold.daily_news, "partition_day", "category", "news_count"
    )


def test_responses_are_classified_by_first_matching_rule(spark):
    cases = [
        (
            200,
            '{"Time Series (Daily)": {"2025-01-02": {}, "2025-01-01": null}}',
            "ok",
            True,
            2,
        ),
        (200, '{"Time Series (Daily)": {}}', "ok", True, 0),
        (200, NOTICE, "no_series", True, 0),
        (200, " {\n} ", "empty", False, 0),
        (
            200,
            '{"Error Message": null, "Time Series (Daily)": {}}',
            "api_error",
            False,
            None,
        ),
        (200, '{"Time Series (Daily)": {', "malformed", False, None),
        (200, "[]", "malformed", False, None),
        (200, None, "malformed", False, None),
        (400, NOTICE, "http_error", False, None),
        (None, None, "http_error", False, None),
    ]
    rows = [
        make_response(n, "A", "2026-01-05", case[1], case[0])
        for n, case in enumerate(cases)
    ]
    classified_df = classify_responses(frame(spark, "quote_responses", rows))
    assert values(
        classified_df, "response_id", "status", "admitted", "series_days"
    ) == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_unquoted_numbers_are_cleaned_from_raw_text(spark):
    bar_json = '{"1. open": 12345678.90, "2. high":3.1e+01, "4. close" : -0.0001, "5. volume": 12.00}'
    files = [
        make_quote_file(
            "A",
            "2026-01-05",
            f'{{"Time Series (Daily)": {{"2026-01-02": {bar_json}}}}}',
        )
    ]
    bars_df = silver_quotes(frame(spark, "quote_files", files))
    assert values(bars_df, "open", "high", "close", "volume") == [
        (12345678.9, 3.101, 0.0001, 1200)
    ]


@pytest.mark.parametrize("layout", Layout)
def test_all_bronze_layouts_produce_same_gold_tables(spark, tmp_path, folders, layout):
    bronze = (
        folders
        if layout == Layout.FILES
        else Bronze.under(str(tmp_path / "copy"), layout)
    )
    if layout == Layout.LANDED:
        landing.import_bronze(spark, folders, str(tmp_path / "copy"))
    elif layout == Layout.PACKED:
        maintenance.compact_bronze(spark, folders, str(tmp_path / "copy"))
    gold = rebuild.bronze_to_gold(
        spark, bronze, str(tmp_path / "silver"), str(tmp_path / "gold")
    )
    assert collect_summaries(gold) == (EXPECTED_WEEKLY_ROWS, EXPECTED_DAILY_ROWS)
    assert (tmp_path / "silver/quotes/partition_day=2024-12-30").is_dir()
    assert (tmp_path / "silver/news/partition_day=2025-10-15").is_dir()


def test_rebuild_can_be_rerun_after_interruption_between_writes(
    spark, tmp_path, folders
):
    locations = str(tmp_path / "silver"), str(tmp_path / "gold")
    with stop_at(rebuild, "build_weekly_quotes"):
        rebuild.bronze_to_gold(spark, folders, *locations, "orc")
    assert collect_summaries(
        rebuild.bronze_to_gold(spark, folders, *locations, "orc")
    ) == (EXPECTED_WEEKLY_ROWS, EXPECTED_DAILY_ROWS)
    assert spark.read.orc(str(tmp_path / "silver/quotes")).count() == 6


@pytest.mark.parametrize("fault", ["missing", "unreadable"])
def test_rebuild_fails_before_writing_on_invalid_bronze(
    spark, tmp_path, small_inputs, fault
):
    if fault == "unreadable":
        (tmp_path / "news.parquet").write_text("not Parquet, on purpose")
    quotes_path = f"{small_inputs}/quote_files.parquet"
    bronze = Bronze(quotes_path, str(tmp_path / "news.parquet"), Layout.PACKED)
    with pytest.raises(Exception, match="news.parquet"):
        rebuild.bronze_to_gold(
            spark, bronze, f"{tmp_path}/out/silver", f"{tmp_path}/out/gold"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("feed", ["stock_data", "news_data"])
def test_truncated_line_in_landed_bronze_leaves_output_tables_unchanged(
    spark, tmp_path, folders, feed
):
    bronze = landing.import_bronze(spark, folders, str(tmp_path / "bronze"))
    locations = f"{tmp_path}/out/silver", f"{tmp_path}/out/gold"
    rebuild.bronze_to_gold(spark, bronze, *locations)
    files_before = list_data_files(tmp_path / "out")
    bucket, record = (
        ("bucket=0", {"content": NOTICE}) if feed == "stock_data" else ("", EXPORT[0])
    )
    # Intentionally truncate the last line.
    corrupt_content = (json.dumps(record) + "\n") * 5000 + json.dumps(record)[:20]
    path = f"bronze/{feed}/ingest_date=2026-01-01/{bucket}/part-0.json"
    write_files(tmp_path, {"path": path, "content": corrupt_content})
    with pytest.raises(Exception, match="part-0.json"):
        rebuild.bronze_to_gold(spark, bronze, *locations)
    assert list_data_files(tmp_path / "out") == files_before


def test_rebuild_does_not_materialize_bars_to_scratch(
    spark, tmp_path, folders, monkeypatch
):
    unkeyed_file = make_quote_file(
        "B", "2025-01-08", payload(None, {"someday": make_raw_bar("2", None)})
    )
    files = [unkeyed_file, unkeyed_file, make_quote_file("C", "2025-01-08", None)]
    bronze = Bronze.under(f"{tmp_path}/bronze")
    landing.import_quote_files(frame(spark, "quote_files", files), bronze.quotes)
    landing.import_news_files(folders.news_files(spark), bronze.news)
    materialize_spy = Mock(wraps=rebuild.materialize_counted)
    monkeypatch.setattr(rebuild, "materialize_counted", materialize_spy)
    gold = rebuild.bronze_to_gold(
        spark, bronze, f"{tmp_path}/silver", f"{tmp_path}/gold"
    )
    assert collect_summaries(gold) == ([(None, None, 2.0, None)], EXPECTED_DAILY_ROWS)
    assert spark.read.parquet(f"{tmp_path}/silver/quotes").count() == 2
    assert not any(
        "close" in call.args[0].columns for call in materialize_spy.call_args_list
    )


def test_bronze_without_bars_empties_quote_tables_and_warns(
    spark, tmp_path, folders, caplog
):
    rebuild.build_silver_quotes(folders.quote_files(spark), f"{tmp_path}/silver")
    write_files(tmp_path / "files", *(file | {"content": NOTICE} for file in FILES[:2]))
    gold = rebuild.bronze_to_gold(
        spark, folders, f"{tmp_path}/silver", f"{tmp_path}/gold"
    )
    assert collect_summaries(gold) == ([], EXPECTED_DAILY_ROWS)
    assert f"{folders.quotes} holds no rows" in caplog.text


@pytest.mark.parametrize("feature", ["adaptive", "optimizer.plannedWrite"])
def test_corrupt_quotes_leave_silver_unchanged_without_aqe_or_planned_write(
    spark, tmp_path, folders, feature
):
    session = spark.newSession()
    session.conf.set(f"spark.sql.{feature}.enabled", "false")
    bronze = landing.import_bronze(spark, folders, str(tmp_path / "bronze"))
    rebuild.build_silver_quotes(bronze.quote_files(spark), f"{tmp_path}/out/silver")
    files_before = list_data_files(tmp_path / "out")
    # Intentionally truncated JSON.
    path = "bronze/stock_data/ingest_date=2026-01-01/bucket=0/part-0.json"
    write_files(tmp_path, {"path": path, "content": '{"content": '})
    with pytest.raises(Exception, match="part-0.json"):
        rebuild.bronze_to_gold(
            session, bronze, f"{tmp_path}/out/silver", f"{tmp_path}/out/gold"
        )
    assert list_data_files(tmp_path / "out") == files_before


def test_read_failure_during_execution_preserves_existing_silver(
    spark, tmp_path, folders
):
    files_df = folders.quote_files(spark)
    rebuild.build_silver_quotes(files_df, str(tmp_path / "silver"))
    failing_df = files_df.filter(
        assert_true(col("content") != NOTICE, "lost block").isNull()
    )
    with pytest.raises(Exception, match="lost block"):
        rebuild.build_silver_quotes(failing_df, str(tmp_path / "silver"))
    assert spark.read.parquet(str(tmp_path / "silver/quotes")).count() == 6


def test_landing_upserts_by_symbol_and_ingest_date(spark, tmp_path, caplog):
    bronze = Bronze.under(str(tmp_path))
    first_payload = payload("A", FIRST_SERIES)
    second_payload = payload("A", SECOND_SERIES)

    def land_responses(*rows):
        return landing.land_quotes(
            frame(spark, "quote_responses", list(rows)), bronze.quotes
        )

    land_responses(
        make_response(1, "A", "2026-01-05", first_payload),
        make_response(2, "A", "2026-01-06", first_payload),
        make_response(3, "B", "2026-01-06", NOTICE),
    )
    first_day_files = {
        name for name in list_data_files(bronze.quotes) if "2026-01-05" in name
    }
    rerun_responses = make_response(
        4, "A", "2026-01-06T01:00", second_payload
    ), make_response(5, "B", "2026-01-06T01:00", "{}")
    with stop_while_publishing():
        land_responses(*rerun_responses)
    result = land_responses(*rerun_responses)
    assert values(result.landed, "action") == [("replaced",)]
    assert values(result.skipped, "response_id", "status") == [(5, "empty")]
    assert "Skipped 1 quote responses with status empty" in caplog.text
    stored_payloads = [
        content for _, content in values(bronze.quote_files(spark), "path", "content")
    ]
    assert stored_payloads == [first_payload, second_payload, NOTICE]
    assert first_day_files < list_data_files(bronze.quotes)


def test_landing_rescans_responses_only_when_writing(spark, tmp_path):
    bronze = Bronze.under(str(tmp_path))
    notice_response = make_response(1, "A", "2026-01-05", NOTICE)
    responses = [
        notice_response,
        notice_response,
        make_response(2, None, "2026-01-05", NOTICE),
        make_response(3, "B", "2026-01-05", NOTICE) | {"fetched_at": None},
        make_response(4, "C", "2026-01-05", None),
    ]

    def count_rows_read(rows):
        row_counter = spark.sparkContext.accumulator(0)
        landing.land_quotes(
            with_row_counter(frame(spark, "quote_responses", rows), row_counter),
            bronze.quotes,
        )
        return row_counter.value

    assert (count_rows_read([]), count_rows_read(responses[-1:])) == (0, 1)
    assert not list_data_files(tmp_path)
    assert count_rows_read(responses) == 2 * len(responses)
    files_before = list_data_files(tmp_path)
    assert count_rows_read(responses) == len(responses)
    assert list_data_files(tmp_path) == files_before
    assert values(bronze.quote_files(spark), "content") == [(NOTICE,)] * 3


def test_news_export_overwrites_partition_unless_collection_is_empty(spark, tmp_path):
    bronze = Bronze.under(str(tmp_path))
    rows = [
        news(1, "Ac\u0327o\u0303es\n", "2026-01-05T04:25:37.390"),
        news(2, None, None),
    ]

    def export(export_day, documents):
        collection_df = frame(spark, "news_collection", documents)
        return landing.export_news(collection_df, bronze.news, day(export_day))

    counts = [export("2026-01-05", rows), export("2026-01-06", rows)]
    counts += [export("2026-01-06", rows[1:]), export("2026-01-06", [])]
    assert counts == [2, 2, 1, 0]
    actual_df = parse_news_documents(bronze.news_documents(spark)).drop("partition_day")
    assert_same_rows(actual_df, rows + rows[1:])
    (export_file,) = (tmp_path / "news_data/ingest_date=2026-01-06").glob("*.json")
    assert json.loads(export_file.read_text()) == document(2, None, titulo=None)


def test_daily_elt_transforms_only_after_both_feeds_land_and_is_restartable(
    spark, tmp_path, folders
):
    lake_path = tmp_path / "lake"
    landing.import_bronze(spark, folders, str(lake_path / "bronze"))
    responses = [
        make_response(1, "A+ 3.SA", "2025-01-06", NOTICE),
        make_response(2, "B", "2025-01-06", None, 500),
    ]
    responses_df = frame(spark, "quote_responses", responses)
    collection_df = frame(
        spark, "news_collection", [news(9, "new", "2025-10-17T08:00")]
    )
    failing_df = collection_df.repartition(1).withColumn(
        "title", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        rebuild.daily_elt(responses_df, failing_df, str(lake_path), day("2025-10-17"))
    assert not (lake_path / "silver").exists()

    weekly_rows, daily_rows = collect_summaries(
        rebuild.daily_elt(
            responses_df, collection_df, str(lake_path), day("2025-10-17")
        )
    )
    assert weekly_rows == [(2024, 1, 15.0, 300), (2025, 1, 30.0, 300)]
    assert daily_rows == [
        *((f"2025-10-{n}", "Mercados", 1) for n in (15, 16, 17)),
        (None, None, 1),
    ]


def test_validation_copies_invalid_files_to_quarantine_without_modifying_bronze(
    spark, tmp_path, folders
):
    validation_df = maintenance.validate_bronze(
        spark, folders, str(tmp_path / "quarantine")
    )
    assert values(validation_df, "path") == values(FILES, "path")
    assert values(
        spark.read.parquet(str(tmp_path / "quarantine")), "verdict", "content"
    ) == [
        ("corrupt", FILES[-1]["content"]),
        ("no_series", NOTICE),
    ]
    for file in FILES:
        assert (tmp_path / "files" / file["path"]).read_bytes() == file[
            "content"
        ].encode()


def test_compaction_is_lossless_and_idempotent(spark, tmp_path, folders):
    store_path = str(tmp_path / "store")
    maintenance.compact_bronze(spark, folders, store_path)
    with stop_while_publishing():
        maintenance.compact_bronze(spark, folders, store_path)
    maintenance.compact_bronze(spark, folders, store_path)
    compacted = Bronze.under(store_path, Layout.PACKED)
    stored_rows = to_records(compacted.quote_files(spark)) + to_records(
        compacted.news_files(spark)
    )
    columns = ("path", "ingest_date", "content")
    assert values(stored_rows, *columns) == values(FILES, *columns)


def test_compaction_raises_when_file_is_missing_from_output(
    spark, tmp_path, folders, monkeypatch
):
    original_pack = maintenance._pack

    def pack_without_notices(files_df, location):
        return original_pack(files_df.filter(col("content") != NOTICE), location)

    monkeypatch.setattr(maintenance, "_pack", pack_without_notices)
    with pytest.raises(maintenance.CompactionError, match="2025-01-07"):
        maintenance.compact_bronze(spark, folders, str(tmp_path / "store"))


def test_compaction_writes_one_file_per_small_partition(spark, tmp_path, inputs):
    compacted_df = maintenance.compact_bronze(
        spark, Bronze.among_inputs(inputs), str(tmp_path)
    )
    assert (
        len(list_data_files(tmp_path))
        == compacted_df.select("feed", "ingest_date").distinct().count()
    )


def test_compaction_merges_small_files_within_partition(spark, tmp_path):
    notice_files = [make_quote_file(f"S{i}", "2026-01-05", NOTICE) for i in range(100)]
    write_files(
        tmp_path / "files", *notice_files, make_news_file("site", "2026-01-05", "[]")
    )
    bronze = Bronze.under(str(tmp_path / "files"), Layout.FILES)
    assert (
        maintenance.compact_bronze(spark, bronze, str(tmp_path / "store")).count()
        == 101
    )
    assert len(list_data_files(tmp_path / "store")) == 2
