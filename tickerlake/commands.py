"""CLI commands that run the jobs, taking only locations and plain values as arguments.

Each parameter after ``spark`` becomes a command-line option. Jobs log a summary of rejected
input, and write it out in full when given a ``report`` directory.

The news collection and metrics are stored as files unless a Spark connector is specified, with its
options as a JSON object. With a connector, their location holds only the job's auxiliary files.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerlake.models import categories, volume_forecast
from tickerlake.operators.news import parse_news_documents
from tickerlake.operators.volumes import compute_source_totals
from tickerlake.plans import (
    analytics,
    article_register,
    current_quotes,
    incremental_gold,
    landing,
    maintenance,
    monitoring,
    news_feed,
    rebuild,
    upkeep,
)
from tickerlake.plans.collection import collection_table, refresh_store
from tickerlake.plans.incremental_lake import IncrementalLake
from tickerlake.queries.catalog import all_queries
from tickerlake.sources.bronze import Bronze, Layout
from tickerlake.sources.connectors import Connector, append_to_database
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.inputs import read_input, read_table, stream_input
from tickerlake.sources.table import Table
from tickerlake.streaming.api_health import ApiHealthStream
from tickerlake.streaming.landed_silver import LandedSilverStream
from tickerlake.streaming.landing import QuoteLandingStream
from tickerlake.streaming.mentions import MentionBurstStream, NextQuoteStream
from tickerlake.streaming.news import DailyNewsStream, SightingStream
from tickerlake.streaming.quotes import (
    CurrentQuoteStream,
    SilverQuoteStream,
    WeeklyGoldStream,
)

COMMANDS: dict[str, Callable[..., None]] = {}

# Maps each streaming job name to its class and input table names.
STREAMS = {
    "land-quotes": (QuoteLandingStream, ["quote_responses"]),
    "silver-quotes": (SilverQuoteStream, ["quote_files"]),
    "current-quotes": (CurrentQuoteStream, ["quote_responses"]),
    "weekly-gold": (WeeklyGoldStream, ["quote_history"]),
    "daily-news": (DailyNewsStream, ["news_files"]),
    "sightings": (SightingStream, ["listing_pages"]),
    "api-health": (ApiHealthStream, ["quote_responses"]),
    "mention-bursts": (MentionBurstStream, ["news_history", "watchlist"]),
    "next-quote": (NextQuoteStream, ["listing_pages", "quote_responses", "watchlist"]),
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command, replacing underscores in its name with dashes."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def refresh_news(
    spark: SparkSession,
    pages: str,
    collection: str,
    report: str | None = None,
    collection_connector: str | None = None,
    collection_options: dict | None = None,
) -> None:
    """Replace each site's documents with the headlines from its latest usable page."""
    store = _get_collection_table(
        spark, collection, collection_connector, collection_options
    )
    result = refresh_store(read_table(spark, pages, "listing_pages"), store)
    _write_reports(
        report,
        rejected_cards=result.rejected_cards,
        pages_without_cards=result.pages_without_cards,
    )


@command
def land_quotes(
    spark: SparkSession, responses: str, bronze: str, report: str | None = None
) -> None:
    """Land captured API responses in bronze, one snapshot per symbol and day."""
    result = landing.land_quotes(
        _read_responses(spark, responses), Bronze.under(bronze).quotes
    )
    _write_reports(report, skipped_responses=result.skipped)


@command
def export_news(
    spark: SparkSession,
    collection: str,
    bronze: str,
    day: date | None = None,
    collection_connector: str | None = None,
    collection_options: dict | None = None,
) -> None:
    """Export the news collection to bronze as a daily snapshot, dated today by default."""
    store = _get_collection_table(
        spark, collection, collection_connector, collection_options
    )
    landing.export_news(
        store.read_existing(), Bronze.under(bronze).news, day or _today()
    )


@command
def import_bronze(
    spark: SparkSession, source: str, bronze: str, layout: Layout = Layout.FILES
) -> None:
    """Copy existing bronze data into the layout used by the landing jobs."""
    landing.import_bronze(spark, Bronze.under(source, layout), bronze)


@command
def bronze_to_gold(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    layout: Layout = Layout.LANDED,
    table_format: str = "parquet",
) -> None:
    """Rebuild both silver and both gold tables from all bronze data."""
    rebuild.bronze_to_gold(
        spark, Bronze.under(bronze, layout), silver, gold, table_format
    )


@command
def daily_elt(
    spark: SparkSession,
    responses: str,
    collection: str,
    lake: str,
    day: date | None = None,
    table_format: str = "parquet",
    collection_connector: str | None = None,
    collection_options: dict | None = None,
) -> None:
    """Land quotes and news in the lake's bronze layer, then rebuild silver and gold."""
    store = _get_collection_table(
        spark, collection, collection_connector, collection_options
    )
    input_dfs = _read_responses(spark, responses), store.read_existing()
    rebuild.daily_elt(*input_dfs, lake, day or _today(), table_format)


@command
def scrape_to_gold(
    spark: SparkSession,
    pages: str,
    lake: str,
    day: date | None = None,
    collection_connector: str | None = None,
    collection_options: dict | None = None,
    metrics_connector: str | None = None,
    metrics_options: dict | None = None,
) -> None:
    """Refresh and export the news collection, rebuild the news tables and record the counts."""
    store = _get_collection_table(
        spark, join_path(lake, "collection"), collection_connector, collection_options
    )
    connector = _build_connector(metrics_connector, metrics_options)
    metrics = monitoring.metric_log_table(spark, join_path(lake, "metrics"), connector)
    pages_df = read_table(spark, pages, "listing_pages")
    news_feed.scrape_to_gold(pages_df, store, metrics, lake, day or _today())


@command
def monitor_volumes(
    spark: SparkSession,
    responses: str,
    collection: str,
    metrics: str,
    run_date: date,
    strict: bool = False,
    upsert: bool = False,
    report: str | None = None,
    collection_connector: str | None = None,
    collection_options: dict | None = None,
    metrics_connector: str | None = None,
    metrics_options: dict | None = None,
    totals_only: bool = False,
) -> None:
    """Count the records available from each source, and append or upsert the counts.

    With --totals-only, the counts are written to files and the connector gets one row per source.
    """
    store = _get_collection_table(
        spark, collection, collection_connector, collection_options
    )
    args = (
        _read_responses(spark, responses),
        store.read_existing(),
        metrics,
        run_date,
        strict,
    )
    connector = (
        None if totals_only else _build_connector(metrics_connector, metrics_options)
    )
    if upsert and connector:
        raise ValueError("A connector can only be appended to; leave out --upsert.")
    if upsert:
        result = monitoring.upsert_volumes(*args)
    else:
        result = monitoring.append_volumes(*args, connector)
    if totals_only and metrics_connector:
        append_to_database(
            compute_source_totals(result.metrics),
            metrics_connector,
            metrics_options or {},
        )
    _write_reports(report, failed_probes=result.failed_probes)


@command
def bronze_to_analytics(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    history: str | None = None,
    layout: Layout = Layout.LANDED,
) -> None:
    """Load bronze quotes into a silver history table and publish per-symbol analytics from it."""
    history_df = read_table(spark, history, "quote_history") if history else None
    analytics.bronze_to_analytics(
        spark, Bronze.under(bronze, layout), silver, gold, history_df
    )


@command
def seed_tables(
    spark: SparkSession, quote_history: str, news_history: str, tables: str
) -> None:
    """Initialize current quotes, the article register and weekly gold from silver history."""
    bars_df = read_table(spark, quote_history, "quote_history")
    IncrementalLake(spark, tables).seed(
        bars_df, read_table(spark, news_history, "news_history")
    )


@command
def catch_up(
    spark: SparkSession,
    bronze: str,
    tables: str,
    since: date | None = None,
    layout: Layout = Layout.LANDED,
) -> None:
    """Apply new or replaced bronze snapshots to the three seeded tables."""
    source = Bronze.under(bronze, layout)
    feed_dfs = source.quote_files(spark), source.news_files(spark)
    IncrementalLake(spark, tables).catch_up(
        *(_filter_ingested_since(df, since) for df in feed_dfs)
    )


@command
def merge_quotes(
    spark: SparkSession,
    bronze: str,
    table: str,
    unkeyed: str,
    since: date | None = None,
    layout: Layout = Layout.LANDED,
) -> None:
    """Merge bronze snapshots into a table with one bar per symbol and day."""
    files_df = _filter_ingested_since(
        Bronze.under(bronze, layout).quote_files(spark), since
    )
    current_quotes.merge_snapshots(files_df, table, unkeyed)


@command
def merge_articles(
    spark: SparkSession,
    bronze: str,
    register: str,
    since: date | None = None,
    layout: Layout = Layout.LANDED,
) -> None:
    """Merge bronze news exports into a register with one row per link."""
    documents_df = _filter_ingested_since(
        Bronze.under(bronze, layout).news_documents(spark), since
    )
    article_register.merge_articles(parse_news_documents(documents_df), register)


@command
def add_to_gold(
    spark: SparkSession,
    bronze: str,
    gold: str,
    since: date | None = None,
    layout: Layout = Layout.LANDED,
) -> None:
    """Add unprocessed bronze snapshots to an incremental weekly table."""
    files_df = _filter_ingested_since(
        Bronze.under(bronze, layout).quote_files(spark), since
    )
    incremental_gold.add_snapshots(files_df, gold)


@command
def backfill(
    spark: SparkSession,
    bronze: str,
    silver: str,
    first_day: date,
    last_day: date,
    layout: Layout = Layout.LANDED,
) -> None:
    """Reload a range of trading days in silver from bronze."""
    files_df = Bronze.under(bronze, layout).quote_files(spark)
    maintenance.backfill_silver_quotes(files_df, silver, first_day, last_day)


@command
def validate_bronze(
    spark: SparkSession, bronze: str, quarantine: str, layout: Layout = Layout.LANDED
) -> None:
    """Copy corrupt, empty and misfiled raw files to a quarantine location."""
    maintenance.validate_bronze(spark, Bronze.under(bronze, layout), quarantine)


@command
def validate_bars(
    spark: SparkSession, history: str, clean: str, quarantine: str
) -> None:
    """Validate silver bars and split them into clean and quarantine tables."""
    maintenance.validate_bars(
        read_table(spark, history, "quote_history"), clean, quarantine
    )


@command
def compact_bronze(
    spark: SparkSession, bronze: str, store: str, layout: Layout = Layout.LANDED
) -> None:
    """Compact small raw files into a few large, splittable files and verify the output."""
    maintenance.compact_bronze(spark, Bronze.under(bronze, layout), store)


@command
def maintain_bronze(
    spark: SparkSession,
    bronze: str,
    quarantine: str,
    store: str,
    silver: str,
    report: str | None = None,
) -> None:
    """Validate and compact landed bronze, and stream its quotes into silver."""
    _write_reports(
        report,
        snapshots=upkeep.maintain_bronze(spark, bronze, quarantine, store, silver),
    )


@command
def stream_bronze(
    spark: SparkSession, bronze: str, silver: str, every: str | None = None
) -> None:
    """Stream landed bronze quotes into silver. Without a trigger interval, stop once caught up."""
    files = Bronze.under(bronze).landing_quote_files(spark)
    LandedSilverStream(spark, silver).start(files, every).awaitTermination()


@command
def train_categories(
    spark: SparkSession, news: str, model: str, test_from: date
) -> None:
    """Train the category model, save it to a new location and log its held-out accuracy."""
    categories.train_and_evaluate(
        read_table(spark, news, "news_history"), model, test_from
    )


@command
def predict_categories(spark: SparkSession, news: str, model: str, output: str) -> None:
    """Write news rows with the categories predicted by a saved model."""
    headlines_df = read_table(spark, news, "news_history")
    categories.predict_with_saved(model, headlines_df).write.parquet(output)


@command
def train_forecast(
    spark: SparkSession, history: str, model: str, test_from: date
) -> None:
    """Fit the volume forecast, save it to a new location and log its held-out error."""
    bars_df = read_table(spark, history, "quote_history")
    volume_forecast.train_and_evaluate(bars_df, model, test_from)


@command
def forecast_volume(
    spark: SparkSession, history: str, model: str, start: date, output: str
) -> None:
    """Write a saved model's predicted log volume for each bar on or after the start date."""
    bars_df = read_table(spark, history, "quote_history")
    volume_forecast.forecast_with_saved(model, bars_df, start).write.parquet(output)


@command
def stream(
    spark: SparkSession,
    job: Literal[*STREAMS],
    inputs: str,
    location: str,
    every: str | None = None,
) -> None:
    """Start or resume a streaming job. Without a trigger interval, stop once caught up."""
    job_class, input_names = STREAMS[job]
    input_dfs = [
        (read_input if name == "watchlist" else stream_input)(spark, inputs, name)
        for name in input_names
    ]
    job_class(spark, location).start(*input_dfs, every=every).awaitTermination()


@command
def query(
    spark: SparkSession,
    name: Literal[*all_queries()],
    inputs: str,
    output: str | None = None,
) -> None:
    """Run a query over a directory of input tables, and write its result or show the first rows."""
    result_df = all_queries()[name](spark, inputs)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _read_responses(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "quote_responses")


def _get_collection_table(
    spark: SparkSession, location: str, connector_name: str | None, options: dict | None
) -> Table:
    return collection_table(spark, location, _build_connector(connector_name, options))


def _build_connector(name: str | None, options: dict | None) -> Connector | None:
    return Connector(name, options or {}) if name else None


def _write_reports(location: str | None, **tables: DataFrame) -> None:
    if location:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(join_path(location, name))


def _filter_ingested_since(df: DataFrame, day: date | None) -> DataFrame:
    return df.filter(col("ingest_date") >= day) if day else df


def _today() -> date:
    return datetime.now(UTC).date()
