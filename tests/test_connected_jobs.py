"""Test jobs that consume upstream job outputs, using inputs small enough to verify by hand."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    inline,
    lit,
    substring_index,
)

from tests.builders import (
    NOTICE,
    utc_timestamp,
    bar,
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
from tests.compare import assert_same_rows, values
from tests.scans import with_row_counter
from tests.stops import list_data_files, stop_at
from tickerlake.cli import main
from tickerlake.operators import quotes
from tickerlake.operators.quotes import get_latest_bars
from tickerlake.plans import analytics, landing, maintenance, rebuild, upkeep
from tickerlake.plans.incremental_lake import IncrementalLake
from tickerlake.queries import end_to_end, incremental, layers, prices, scraping
from tickerlake.queries.shared_sql import CURRENT_BARS_CTE, LANDED, build_bars_cte
from tickerlake.sources.bronze import Bronze, Layout, WrongLayoutError
from tickerlake.sources.inputs import MissingColumnError, read_table
from tickerlake.sources.ledger import SnapshotLedger
from tickerlake.streaming.landed_silver import LandedSilverStream

MONDAY = day("2026-01-05")


def body(symbol, **closes):
    """Build a quote payload, where ``d02="3"`` sets a closing price of 3 on 2026-01-02."""
    return payload(
        symbol,
        {f"2026-01-{key[1:]}": make_raw_bar(close) for key, close in closes.items()},
    )


@pytest.fixture
def bronze(spark, tmp_path):
    write_files(
        tmp_path / "files",
        make_quote_file("A", "2026-01-04", body("A", d02="31,50")),
        make_quote_file("A", "2026-01-05", body("A", d01="30", d02="31.5")),
        # Intentionally empty or truncated files.
        make_quote_file("Z +", "2026-01-04", ""),
        make_news_file("cut", "2026-01-04", "[{"),
        make_news_file("void", "2026-01-04", ""),
        make_news_file(
            "site", "2026-01-05", json.dumps([document(1, "2026-01-04T00:00:00Z")])
        ),
    )
    source = Bronze.under(str(tmp_path / "files"), Layout.FILES)
    return landing.import_bronze(spark, source, f"{tmp_path}/lake/bronze")


@pytest.fixture
def feeds(spark):
    responses = [
        make_response(1, "A", "2026-01-05T09:00", body("A", d02="32")),
        make_response(2, "B", "2026-01-05T09:00", NOTICE),
    ]
    collection = [news(1, "again", "2026-01-05T08:00"), news(2, None, None)]
    return frame(spark, "quote_responses", responses), frame(
        spark, "news_collection", collection
    )


def test_maintenance_reports_every_snapshot_after_daily_run(
    spark, tmp_path, bronze, feeds
):
    paths = [
        f"{tmp_path}/{name}" for name in ("lake/bronze", "bad", "packed", "silver")
    ]
    with stop_at(SnapshotLedger, "record"):
        upkeep.maintain_bronze(spark, *paths)
    upkeep.maintain_bronze(spark, *paths)
    rebuild.daily_elt(*feeds, f"{tmp_path}/lake", MONDAY)
    files_before = list_data_files(paths[0])
    report_df = upkeep.maintain_bronze(spark, *paths)
    file_name = substring_index("path", "/", -1)
    columns = ("path", "verdict", "record_count", "silver_rows")
    assert values(report_df.withColumn("path", file_name), *columns) == [
        ("A_2026-01-04.json", "ok", 1, 1),
        ("A_2026-01-05.json", "ok", 1, 1),
        ("B_2026-01-05.json", "no_series", 0, 0),
        ("Z +_2026-01-04.json", "corrupt", None, 0),
        ("all_news_2026-01-05.json", "ok", 2, None),
        ("cut_news_2026-01-04.json", "corrupt", None, None),
        ("void_news_2026-01-04.json", "corrupt", None, None),
    ]
    assert values(spark.read.parquet(paths[1]), "content") == [
        ("",),
        ("",),
        ("[{",),
        (NOTICE,),
    ]
    assert values(spark.read.parquet(f"{paths[3]}/quotes"), "close") == [
        (32.0,),
        (3150.0,),
    ]
    compacted = Bronze.under(paths[2], Layout.PACKED)
    assert_same_rows(compacted.quote_files(spark), bronze.quote_files(spark))
    assert_same_rows(compacted.news_files(spark), bronze.news_files(spark))
    assert list_data_files(paths[0]) == files_before


def test_maintenance_scans_once_each_to_validate_and_compact(
    spark, tmp_path, bronze, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    quote_files = Bronze.quote_files
    snapshot_count = bronze.quote_files(spark).count()
    monkeypatch.setattr(
        Bronze,
        "quote_files",
        lambda *args: with_row_counter(quote_files(*args), rows_read),
    )
    paths = [
        f"{tmp_path}/{name}" for name in ("lake/bronze", "bad", "packed", "silver")
    ]
    upkeep.maintain_bronze(spark, *paths).collect()
    assert rows_read.value == 2 * snapshot_count


def test_shared_inspection_preserves_results_for_null_and_duplicate_files(
    spark, tmp_path
):
    valid_row = make_quote_file("A", "2026-01-05", body("A", d02="3"))
    null_rows = [valid_row | {"path": name} | {name: None} for name in valid_row]
    bronze = Bronze.under(f"{tmp_path}/bronze")
    landing.import_quote_files(
        frame(spark, "quote_files", [valid_row, valid_row, *null_rows]), bronze.quotes
    )
    landing.import_news_files(frame(spark, "news_files", []), bronze.news)
    inspection = maintenance.inspect_bronze(spark, bronze)
    tables = {maintenance.validate_bronze: "", maintenance.compact_bronze: "stock_data"}
    for job, table in tables.items():
        standalone, shared = (
            f"{tmp_path}/{job.__name__}/{name}" for name in ("alone", "shared")
        )
        assert_same_rows(
            job(spark, bronze, shared, inspection), job(spark, bronze, standalone)
        )
        assert_same_rows(
            *(spark.read.parquet(f"{root}/{table}") for root in (shared, standalone))
        )
    assert spark.read.parquet(f"{shared}/stock_data").count() == 6


def test_malformed_bars_load_to_silver_without_staging_and_can_be_retracted(
    spark, tmp_path, monkeypatch
):
    # Synthetic payloads, intentionally malformed or truncated.
    series_key = '"Time Series (Daily)"'
    contents = [
        payload(
            "A",
            {
                "2026-01-01": make_raw_bar("1"),
                "2026-01-01 16:00": {},
                "2026-01-02": None,
            },
        ),
        payload(None, {"someday": make_raw_bar("2")}),
        payload(
            "B", {"2026-01-03": 7, "2026-01-04": [make_raw_bar("3")], "2026-01-05": ""}
        ),
        f'{{{series_key}: {{"2026-01-06": {{}}}}, {series_key}: {{"\\u0032026-01-07": {{}}}}}}',
        f'{{"Meta Data": 1, {series_key}: {{"2026-01-08": {{"4. close": 1.50}}}}}}',
        body("C", d09="4")[:-1],
        NOTICE,
        None,
    ]
    files = [
        make_quote_file(f"S{n}", "2026-01-05", text) for n, text in enumerate(contents)
    ]
    bronze = Bronze.under(f"{tmp_path}/bronze")
    stream = LandedSilverStream(spark, f"{tmp_path}/s")
    landing.import_quote_files(
        frame(spark, "quote_files", [*files, files[1]]), bronze.quotes
    )
    write_parquet = DataFrameWriter.parquet
    staged_columns = set()

    def record_columns(writer, location):
        staged_columns.update(writer._df.columns)
        write_parquet(writer, location)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_columns)
        stream.start(bronze.landing_quote_files(spark)).awaitTermination()
    assert "content" in staged_columns and "close" not in staged_columns
    assert_same_rows(
        stream.read(), quotes.silver_quotes(bronze.quote_files(spark), "path")
    )
    stored_keys = values(stream.read(), "path", "trade_date")
    attempts_df = stream.attempts.read().select("path", inline("days"))
    assert len(stored_keys) == 9 and set(stored_keys) <= set(
        values(attempts_df, "path", "trade_date")
    )

    notices = [file | {"content": NOTICE} for file in files]
    landing.import_quote_files(frame(spark, "quote_files", notices), bronze.quotes)
    stream.start(bronze.landing_quote_files(spark)).awaitTermination()
    assert stream.read().isEmpty()


def test_bronze_layout_mismatch_raises(spark, tmp_path, bronze):
    for root, layout in (
        ("lake/bronze", "files"),
        ("lake/bronze", "packed"),
        ("files", "landed"),
    ):
        mismatched_bronze = Bronze.under(f"{tmp_path}/{root}", Layout(layout))
        for job in (maintenance.validate_bronze, maintenance.compact_bronze):
            with pytest.raises(WrongLayoutError):
                job(spark, mismatched_bronze, f"{tmp_path}/out")
    with pytest.raises(WrongLayoutError):
        main(
            ["stream-bronze", f"--bronze={tmp_path}/files", f"--silver={tmp_path}/out"]
        )
    assert not (tmp_path / "out").exists()


def test_silver_history_identifies_latest_bar_version(spark, tmp_path, bronze, feeds):
    silver_dir = f"{tmp_path}/silver"
    seed_df = frame(
        spark, "quote_history", [bar(7, "A", "2026-01-02", 99.0, ingest_date=MONDAY)]
    )
    with stop_at(SnapshotLedger, "record"):
        analytics.load_quote_history(bronze.quote_files(spark), silver_dir, seed_df)
    history_df = analytics.load_quote_history(bronze.quote_files(spark), silver_dir)
    assert [close for _, close in values(history_df, "bar_id", "close")] == [
        99.0,
        3150.0,
        30.0,
        31.5,
    ]
    assert values(get_latest_bars(history_df, MONDAY), "recency", "close") == [
        (1, 31.5),
        (2, 30.0),
    ]
    assert values(prices.weekly_candles(spark, silver_dir), "close") == [(31.5,)]

    landing.land_quotes(feeds[0], bronze.quotes)
    args = (
        f"--bronze={tmp_path}/lake/bronze",
        f"--silver={silver_dir}",
        f"--gold={tmp_path}/gold",
    )
    main(["bronze-to-analytics", *args])
    metrics_df = spark.read.parquet(f"{tmp_path}/gold/symbol_figures")
    assert values(metrics_df, "symbol", "day_count", "revised_days", "close") == [
        ("A", 1, 1, 32.0)
    ]


def test_reading_silver_as_history_requires_load_order_columns(spark, tmp_path, bronze):
    rebuild.build_silver_quotes(bronze.quote_files(spark), f"{tmp_path}/silver")
    with pytest.raises(MissingColumnError, match="bar_id, ingest_date"):
        read_table(spark, f"{tmp_path}/silver/quotes", "quote_history")


def test_incremental_tables_ingest_only_changes(spark, tmp_path, bronze, feeds):
    frame(spark, "quote_history", [bar(1, "A", "2025-06-02", 1.0)]).write.parquet(
        f"{tmp_path}/q"
    )
    frame(spark, "news_history", [news(1, "first", "2025-12-01")]).write.parquet(
        f"{tmp_path}/n"
    )
    tables = f"--tables={tmp_path}/tables"
    seed = [
        "seed-tables",
        f"--quote-history={tmp_path}/q",
        f"--news-history={tmp_path}/n",
        tables,
    ]
    catch_up = ["catch-up", f"--bronze={tmp_path}/lake/bronze", tables]
    main(seed)
    main(catch_up)
    landing.land_both_feeds(*feeds, bronze, MONDAY)
    with stop_at(SnapshotLedger, "record"):
        main(catch_up)
    main(catch_up)
    files_before = list_data_files(tmp_path / "tables")
    main(catch_up)
    with pytest.raises(FileExistsError):
        main(seed)
    assert list_data_files(tmp_path / "tables") == files_before

    lake = IncrementalLake(spark, f"{tmp_path}/tables")
    assert values(lake.current_quotes.read(), "close") == [(1.0,), (30.0,), (32.0,)]
    assert values(lake.weekly_gold.read(), "row_count", "avg_close") == [
        (1, 1.0),
        (2, 1591.0),
    ]
    assert values(lake.articles.read(), "title", "last_seen") == [
        ("first", utc_timestamp("2026-01-05T08:00"))
    ]


def test_batch_is_parsed_once_for_both_quote_tables(
    spark, tmp_path, bronze, monkeypatch
):
    decode_spy = Mock(wraps=quotes.decode_snapshots)
    monkeypatch.setattr(quotes, "decode_snapshots", decode_spy)
    lake = IncrementalLake(spark, f"{tmp_path}/tables")
    lake.catch_up(bronze.quote_files(spark), frame(spark, "news_files", []))
    assert decode_spy.call_count == 1
    assert values(lake.current_quotes.read(), "close") == [(30.0,), (31.5,)]
    assert values(lake.weekly_gold.read(), "row_count", "close_sum") == [(3, 3211.5)]


def test_symbol_metrics_match_individual_queries_on_sql_reference_history(
    spark, small_inputs, sql, tmp_path
):
    history_sql = f"""
        WITH {build_bars_cte("quote_files")}
        FROM quote_history UNION ALL BY NAME
        SELECT 1e12::BIGINT + row_number() OVER (ORDER BY path, date_key) AS bar_id, * FROM bars
    """
    history_df = spark.createDataFrame(sql(small_inputs, history_sql))
    history_df.write.parquet(f"{tmp_path}/quote_history.parquet")
    counts_sql = f"""
        WITH quote_history AS (FROM '{tmp_path}/quote_history.parquet/*.parquet'), {CURRENT_BARS_CTE}
        SELECT symbol, count(DISTINCT trade_date) AS day_count,
            count(DISTINCT trade_date) FILTER (copy.close <> kept.close) AS revised_days,
            max(trade_date) AS trade_date
        FROM current_bars AS kept JOIN quote_history AS copy USING (symbol, trade_date)
        WHERE isfinite(kept.close) AND kept.close > 0
        GROUP BY symbol
    """
    input_dir = str(tmp_path)
    join_keys = ["symbol", "trade_date"]
    expected = (
        spark.createDataFrame(sql(small_inputs, counts_sql))
        .join(prices.rolling_price_stats(spark, input_dir), join_keys)
        .join(prices.exponential_indicators(spark, input_dir).drop("close"), join_keys)
        .join(prices.max_drawdown(spark, input_dir), "symbol")
    )
    actual = end_to_end.bronze_to_analytics(spark, small_inputs)
    assert_same_rows(actual, expected.select(actual.columns))


def test_news_counts_include_refreshed_collection_and_bronze(spark, small_inputs):
    result_df = end_to_end.scrape_to_gold(spark, small_inputs)
    news_df = scraping.refresh_news_collection(spark, small_inputs)
    utc_day = (
        convert_timezone(None, lit("UTC"), "collected_at").cast("date").cast("string")
    )
    silver_df = layers.silver_news(spark, small_inputs).select(
        "partition_day", "category"
    )
    daily_news_df = (
        silver_df.union(news_df.select(utc_day, "category"))
        .groupBy(silver_df.columns)
        .count()
    )
    site_counts_df = news_df.groupBy(
        coalesce("source", lit("unknown")).alias("subject")
    ).count()
    for name, expected in (
        ("daily_news", daily_news_df),
        ("volume_metrics", site_counts_df),
    ):
        actual = result_df.filter(col("result_table") == name).withColumnRenamed(
            "record_count", "count"
        )
        assert_same_rows(actual.select(expected.columns), expected)


def test_each_incremental_stage_matches_sql(spark, small_inputs, sql):
    def with_ctes(ctes, query):
        return f"WITH {ctes} FROM ({query})"

    empty_ctes = ", ".join(
        f"{t} AS (FROM main.{t} LIMIT 0)" for t in ("quote_files", "news_files")
    )
    landed_ctes = f"""{LANDED}, quote_files AS (
        FROM main.quote_files ANTI JOIN landed USING (path)
        UNION ALL BY NAME SELECT path, ingest_date, body AS content FROM landed)"""
    tables = {
        "current_quotes": (
            "symbol",
            "sum(volume)",
            "NULL",
            incremental.UPSERT_CURRENT_QUOTES_SQL,
        ),
        "articles": (
            "source",
            "NULL",
            "max(last_seen)",
            incremental.MERGE_NEWS_ARTICLES_SQL,
        ),
        "weekly_gold": (
            "symbol",
            "sum(total_volume)",
            "NULL",
            incremental.INCREMENTAL_WEEKLY_GOLD_SQL,
        ),
    }
    result_df = end_to_end.incremental_elt(spark, small_inputs)
    for name, (subject, volume, last_seen, query) in tables.items():
        stages = {"seed": with_ctes(empty_ctes, query), "backlog": query}
        if name == "weekly_gold":
            stages["daily"] = with_ctes(landed_ctes, query)
        for stage, stage_sql in stages.items():
            expected_sql = f"""
                SELECT '{stage}' AS stage, '{name}' AS table_name, {subject} AS subject,
                    count(*) AS row_count, {volume}::BIGINT AS total_volume, {last_seen} AS last_seen
                FROM ({stage_sql}) GROUP BY {subject}
            """
            actual = result_df.filter(f"stage = '{stage}' AND table_name = '{name}'")
            assert_same_rows(actual, sql(small_inputs, expected_sql))
