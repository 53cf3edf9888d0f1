"""End-to-end pipelines in which each job reads the previous job's stored output."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tickerlake.operators.bronze_quality import FEED_KEY
from tickerlake.plans import analytics, landing, monitoring, news_feed, upkeep
from tickerlake.plans.collection import collection_table
from tickerlake.plans.incremental_lake import IncrementalLake
from tickerlake.queries.bronze_quality import VALIDATE_BRONZE_FILES_SQL
from tickerlake.queries.ingestion import EXPORT_DAY
from tickerlake.queries.monitoring import RUN_DATE
from tickerlake.queries.shared_sql import LANDED
from tickerlake.session import run_concurrently
from tickerlake.sources.bronze import Bronze
from tickerlake.sources.connectors import Connector
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import materialize, new_scratch_location
from tickerlake.sources.table import Table


def maintain_landed_bronze(
    spark: SparkSession, folder: str, export_day: date = EXPORT_DAY
) -> DataFrame:
    """Land both feeds, then validate, compact and stream bronze. Return a per-snapshot report."""
    root = new_scratch_location(spark, "lake")
    locations = [
        join_path(root, name) for name in ("bronze", "quarantine", "packed", "silver")
    ]
    bronze = landing.import_bronze(spark, Bronze.among_inputs(folder), locations[0])
    landed = _land(spark, folder, bronze, export_day).withColumn("landed", lit(True))
    is_new = col("landed").isNotNull()
    report = upkeep.maintain_bronze(spark, *locations).join(
        landed, list(FEED_KEY), "left"
    )
    return report.select(
        *FEED_KEY,
        is_new.alias("is_new"),
        "verdict",
        "record_count",
        when(~is_new, col("content_sha256")).alias("content_sha256"),
        "silver_rows",
    )


MAINTAIN_LANDED_BRONZE_SQL = f"""
WITH {LANDED},
snapshots AS (
    SELECT 'quotes' AS feed, path, ingest_date, true AS is_new, body AS content FROM landed
    UNION ALL
    SELECT 'quotes', path, ingest_date, false, content
    FROM quote_files ANTI JOIN landed USING (path)
    UNION ALL
    SELECT 'news', 'news_data/all_news_{EXPORT_DAY}.json', DATE '{EXPORT_DAY}', true,
        to_json(list(news_id))::VARCHAR
    FROM news_collection HAVING count(*) > 0
    UNION ALL
    SELECT 'news', path, ingest_date, false, content FROM news_files
    WHERE ingest_date <> '{EXPORT_DAY}' OR NOT EXISTS (FROM news_collection)
),
verdicts AS (
    WITH quote_files AS (FROM snapshots WHERE feed = 'quotes'),
        news_files AS (FROM snapshots WHERE feed = 'news')
    FROM ({VALIDATE_BRONZE_FILES_SQL})
)
SELECT feed, path, ingest_date, is_new, verdict, record_count,
    CASE WHEN NOT is_new THEN sha256(content) END AS content_sha256,
    CASE WHEN feed = 'quotes' THEN coalesce(record_count, 0) END AS silver_rows
FROM snapshots JOIN verdicts USING (feed, path, ingest_date)
"""


def bronze_to_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze quotes on top of the silver history and publish per-symbol metrics."""
    root = new_scratch_location(spark, "lake")
    history = read_input(spark, folder, "quote_history")
    silver = join_path(root, "silver")
    gold = join_path(root, "gold")
    return analytics.bronze_to_analytics(
        spark, Bronze.among_inputs(folder), silver, gold, history
    )


def scrape_to_gold(spark: SparkSession, folder: str, day: date = RUN_DATE) -> DataFrame:
    """Run the news pipeline with Parquet tables in place of its document and metrics stores.

    Returns the union of the daily gold counts and the counts written to the metrics store.
    """
    root = new_scratch_location(spark, "lake")

    def build_store_config(name: str) -> tuple[str, Connector]:
        return join_path(root, name), Connector(
            "parquet", {"path": join_path(root, "stores", name)}
        )

    documents = collection_table(spark, *build_store_config("collection"))
    metrics = monitoring.metric_log_table(spark, *build_store_config("metrics"))
    documents.overwrite(read_input(spark, folder, "news_collection"))
    bronze = Bronze.under(join_path(root, "bronze"))
    landing.import_news_files(read_input(spark, folder, "news_files"), bronze.news)
    pages = read_input(spark, folder, "listing_pages")
    gold = news_feed.scrape_to_gold(pages, documents, metrics, root, day)
    daily_counts = gold.withColumnRenamed("news_count", "record_count")
    combined = _union_tables(
        "result_table", daily_news=daily_counts, volume_metrics=metrics.read()
    )
    keys = (
        "result_table",
        "partition_day",
        "category",
        "reference_date",
        "source",
        "subject",
    )
    return combined.select(*keys, "record_count")


def incremental_elt(
    spark: SparkSession, folder: str, export_day: date = EXPORT_DAY
) -> DataFrame:
    """Seed the incremental tables, process the bronze backlog, then land and apply one day.

    Returns each table's statistics per symbol or site after each of the three stages.
    """
    root = new_scratch_location(spark, "lake")
    lake = IncrementalLake(spark, join_path(root, "tables"))
    histories = [
        read_input(spark, folder, name) for name in ("quote_history", "news_history")
    ]
    _, bronze = run_concurrently(
        spark,
        lambda: lake.seed(*histories),
        lambda: landing.import_bronze(
            spark, Bronze.among_inputs(folder), join_path(root, "bronze")
        ),
    )

    def catch_up() -> DataFrame:
        lake.catch_up(bronze.quote_files(spark), bronze.news_files(spark))
        return _snapshot_table_stats(lake)

    seed_stats = _snapshot_table_stats(lake)
    backlog_stats = catch_up()
    _land(spark, folder, bronze, export_day)
    return _union_tables(
        "stage", seed=seed_stats, backlog=backlog_stats, daily=catch_up()
    )


def _land(
    spark: SparkSession, folder: str, bronze: Bronze, export_day: date
) -> DataFrame:
    feeds = (
        read_input(spark, folder, name)
        for name in ("quote_responses", "news_collection")
    )
    return landing.land_both_feeds(*feeds, bronze, export_day)


def _snapshot_table_stats(lake: IncrementalLake) -> DataFrame:
    """Materialize current table statistics before the next stage changes the underlying files."""

    def aggregate_by(table: Table, subject_column: str, metric: Column) -> DataFrame:
        grouped = table.read().groupBy(col(subject_column).alias("subject"))
        return grouped.agg(count("*").alias("row_count"), metric)

    stats = _union_tables(
        "table_name",
        current_quotes=aggregate_by(
            lake.current_quotes, "symbol", F.sum("volume").alias("total_volume")
        ),
        weekly_gold=aggregate_by(
            lake.weekly_gold, "symbol", F.sum("total_volume").alias("total_volume")
        ),
        articles=aggregate_by(
            lake.articles, "source", F.max("last_seen").alias("last_seen")
        ),
    )
    return materialize(stats)


def _union_tables(label_column: str, **tables: DataFrame) -> DataFrame:
    labeled = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )
