"""Test the CLI end to end, from an empty directory to the gold layer."""

import json

import pytest

from tests.builders import (
    utc_timestamp,
    document,
    make_news_file,
    payload,
    make_quote_file,
    make_raw_bar,
    write_files,
)
from tests.compare import values
from tickerlake.cli import build_parser, main
from tickerlake.commands import COMMANDS


def test_initial_load_builds_gold_and_metrics_from_raw_inputs(
    spark, small_inputs, tmp_path
):
    collection = f"--collection={tmp_path}/collection"
    responses = f"--responses={small_inputs}/quote_responses.parquet"
    main(["refresh-news", f"--pages={small_inputs}/listing_pages.parquet", collection])
    main(
        [
            "daily-elt",
            responses,
            collection,
            f"--lake={tmp_path}/lake",
            "--day=2026-01-11",
        ]
    )
    metrics = f"--metrics={tmp_path}/metrics"
    report = f"--report={tmp_path}/report"
    main(
        [
            "monitor-volumes",
            responses,
            collection,
            metrics,
            report,
            "--run-date=2026-01-11",
        ]
    )
    assert not spark.read.parquet(f"{tmp_path}/report/failed_probes").isEmpty()

    document_count = spark.read.parquet(f"{tmp_path}/collection").count()
    daily_news_df = spark.read.parquet(f"{tmp_path}/lake/gold/daily_news")
    site_counts_df = spark.read.parquet(f"{tmp_path}/metrics").filter(
        "source = 'mongodb_noticias'"
    )
    assert daily_news_df.groupBy().sum("news_count").first()[0] == document_count
    assert site_counts_df.groupBy().sum("record_count").first()[0] == document_count
    assert not spark.read.parquet(f"{tmp_path}/lake/gold/weekly_quotes").isEmpty()


def test_incremental_commands_match_full_rebuild(spark, tmp_path):
    for ingest_date, close in (("2026-01-05", "2"), ("2026-01-06", "4")):
        body = payload("A", {"2026-01-02": make_raw_bar(close)})
        export = json.dumps([document(1, f"{ingest_date}T00:00:00Z")])
        files = make_quote_file("A", ingest_date, body), make_news_file(
            "a", ingest_date, export
        )
        write_files(tmp_path / "old", *files)

    def run(command, *flags, **dirs):
        main(
            [
                command,
                *flags,
                *(f"--{key}={tmp_path}/{name}" for key, name in dirs.items()),
            ]
        )

    def read_values(name, *columns):
        return values(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    run("validate-bronze", "--layout=files", bronze="old", quarantine="quarantine")
    run("compact-bronze", "--layout=files", bronze="old", store="packed")
    run("import-bronze", "--layout=packed", source="packed", bronze="bronze")
    run("bronze-to-gold", bronze="bronze", silver="silver", gold="gold")
    run("add-to-gold", "--since=2026-01-06", bronze="bronze", gold="added")
    run("add-to-gold", bronze="bronze", gold="added")
    run(
        "backfill",
        "--first-day=2026-01-01",
        "--last-day=2026-01-02",
        bronze="bronze",
        silver="s",
    )
    run("merge-quotes", bronze="bronze", table="current", unkeyed="unkeyed")
    run("merge-articles", bronze="bronze", register="register")

    for gold_dir in ("gold", "added"):
        assert read_values(
            f"{gold_dir}/weekly_quotes", "avg_close", "total_volume"
        ) == [(3.0, 200)]
    assert (
        read_values("s/quotes", "close")
        == read_values("silver/quotes", "close")
        == [(2.0,), (4.0,)]
    )
    assert read_values("current", "close") == [(4.0,)]
    assert read_values("register", "first_seen", "last_seen") == [
        (utc_timestamp("2026-01-05"), utc_timestamp("2026-01-06"))
    ]
    assert read_values("quarantine", "path") == []


def test_exporting_missing_collection_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(
            [
                "export-news",
                f"--collection={tmp_path}/absent",
                f"--bronze={tmp_path}/bronze",
            ]
        )


def test_streams_and_queries_run_by_name(spark, small_inputs, tmp_path):
    inputs = f"--inputs={small_inputs}"
    main(["stream", "--job=api-health", inputs, f"--location={tmp_path}/health"])
    main(["query", "--name=max_drawdown", inputs, f"--output={tmp_path}/drawdowns"])
    assert not spark.read.parquet(f"{tmp_path}/health/windows").isEmpty()
    assert "trough_date" in spark.read.parquet(f"{tmp_path}/drawdowns").columns


def test_saved_models_score_new_data(spark, small_inputs, tmp_path):
    news = f"--news={small_inputs}/news_history.parquet"
    collection = f"--news={small_inputs}/news_collection.parquet"
    model = f"--model={tmp_path}/categories"
    main(["train-categories", news, model, "--test-from=2025-12-01"])
    main(["predict-categories", collection, model, f"--output={tmp_path}/labelled"])
    history = f"--history={small_inputs}/quote_history.parquet"
    model = f"--model={tmp_path}/volume"
    main(["train-forecast", history, model, "--test-from=2025-07-01"])
    main(
        [
            "forecast-volume",
            history,
            model,
            "--start=2025-12-01",
            f"--output={tmp_path}/expected",
        ]
    )
    for output_dir in ("labelled", "expected"):
        predictions = values(
            spark.read.parquet(f"{tmp_path}/{output_dir}"), "predicted"
        )
        assert predictions and (None,) not in predictions


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert "--" in capsys.readouterr().out
