"""Test the database adapters, using file formats in place of both connectors."""

import json

from tests.builders import card, day, frame, make_metric, news, make_page
from tests.compare import assert_same_rows, values
from tests.stops import SimulatedJobFailure, stop_at
from tickerlake.cli import main
from tickerlake.operators.volumes import compute_source_totals
from tickerlake.plans.collection import collection_table, refresh_store
from tickerlake.sources.connectors import Connector, append_to_database
from tickerlake.sources.table import Table


def test_maps_stored_documents_to_news_schema(spark, tmp_path):
    rows = [news(1, "Ações sobem", "2026-01-05T04:25:37.390"), news(2, None, None)]
    fields = ("_id", "titulo", "link", "categoria", "fonte", "data_coleta")
    frame(spark, "news_collection", rows).toDF(*fields).write.parquet(
        f"{tmp_path}/store"
    )
    connector = Connector("parquet", {"path": f"{tmp_path}/store"})
    assert_same_rows(
        collection_table(spark, f"{tmp_path}/work", connector).read_existing(), rows
    )


def test_refresh_recovers_all_sites_from_failure_after_truncate(spark, tmp_path):
    store = collection_table(
        spark, f"{tmp_path}/work", Connector("orc", {"path": f"{tmp_path}/db"})
    )
    store.overwrite(
        frame(spark, "news_collection", [news(1, "kept", "2026-01-05", source="Other")])
    )
    pages_df = frame(
        spark, "listing_pages", [make_page(1, "Example", "2026-01-06", card("new"))]
    )

    def truncate_and_fail(table, _partitions):
        table._replace_all(table.read([]))
        raise SimulatedJobFailure("stopped on purpose")

    with stop_at(Table, "_publish", truncate_and_fail):
        refresh_store(pages_df, store)
    refresh_store(pages_df, store)
    assert values(spark.read.orc(f"{tmp_path}/db"), "titulo") == [("kept",), ("new",)]


def test_cli_commands_support_both_connectors(spark, small_inputs, tmp_path):
    def make_connector_args(store, dir_name):
        options = json.dumps({"path": f"{tmp_path}/{dir_name}"})
        return [f"--{store}-connector=orc", f"--{store}-options={options}"]

    store_args = make_connector_args("collection", "documents")
    metrics_args = make_connector_args("metrics", "counts")
    collection_args = [f"--collection={tmp_path}/lake/collection", *store_args]
    pages = f"--pages={small_inputs}/listing_pages.parquet"
    responses = f"--responses={small_inputs}/quote_responses.parquet"
    lake_args = [f"--lake={tmp_path}/lake", "--day=2026-01-11"]
    monitor_args = [
        "monitor-volumes",
        responses,
        *collection_args,
        f"--metrics={tmp_path}/metrics",
    ]
    main(["refresh-news", pages, *collection_args])
    main(["scrape-to-gold", pages, *lake_args, *store_args, *metrics_args])
    main(
        [
            "export-news",
            *collection_args,
            f"--bronze={tmp_path}/lake/bronze",
            "--day=2026-01-10",
        ]
    )
    main(["daily-elt", responses, *collection_args, *lake_args])
    main([*monitor_args, "--run-date=2026-01-18", *metrics_args])
    main(
        [
            *monitor_args,
            "--run-date=2026-01-18",
            "--totals-only",
            *make_connector_args("metrics", "totals"),
        ]
    )

    document_count = spark.read.orc(f"{tmp_path}/documents").count()
    daily_news_df = spark.read.parquet(f"{tmp_path}/lake/gold/daily_news")
    assert (
        daily_news_df.groupBy().sum("news_count").first()[0] == 2 * document_count > 0
    )
    for dir_name, run_count in (("counts", 2), ("totals", 1)):
        metrics_df = spark.read.orc(f"{tmp_path}/{dir_name}").filter(
            "fonte = 'mongodb_noticias'"
        )
        totals = [
            row[1] for row in metrics_df.groupBy("data_referencia").sum().collect()
        ]
        assert totals == [document_count] * run_count
    assert not (tmp_path / "lake/collection").exists()


def test_each_run_appends_one_total_per_source(spark, tmp_path):
    counts = [make_metric("2026-01-11", "A", 100), make_metric("2026-01-11", "B", 7)]
    counts += [make_metric("2026-01-11", "Example", 0, "mongodb_noticias")]
    totals_df = compute_source_totals(frame(spark, "volume_metrics", counts))
    for _ in range(2):
        append_to_database(totals_df, "parquet", {"path": f"{tmp_path}/metrics"})
    expected = [
        {
            "data_referencia": day("2026-01-11"),
            "fonte": source,
            "volumetria_registros": count,
        }
        for source, count in (("api_acoes", 107), ("mongodb_noticias", 0))
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/metrics"), expected * 2)
