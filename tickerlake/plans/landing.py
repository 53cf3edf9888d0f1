"""Jobs that ingest raw data into the bronze layer."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from operator import ne

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tickerlake.functions.identifiers import news_export_path, quote_snapshot_path
from tickerlake.operators.bronze_quality import union_feeds
from tickerlake.operators.keyed import get_latest_per_key
from tickerlake.operators.lookups import join_lookup
from tickerlake.operators.news import to_documents
from tickerlake.operators.responses import to_snapshots, get_response_statuses
from tickerlake.session import run_concurrently
from tickerlake.sources.bronze import (
    SNAPSHOT_KEY,
    Bronze,
    bronze_imported_news,
    bronze_news,
    bronze_quotes,
)
from tickerlake.sources.scratch import materialize_with_metrics
from tickerlake.sources.table import Partitions, Table

log = logging.getLogger(__name__)

_ARRIVAL_ORDER = ("landed_at", "response_id")


@dataclass(frozen=True)
class QuoteLanding:
    """The snapshots that were "added" or "replaced", and the responses that were skipped."""

    landed: DataFrame
    skipped: DataFrame


def land_quotes(responses: DataFrame, location: str) -> QuoteLanding:
    """Upsert the latest accepted response for each symbol and ingest date as its snapshot.

    Failed responses are skipped and logged. All other snapshots are left unchanged.
    """
    is_accepted = col("admitted")
    path = quote_snapshot_path(col("symbol"), col("ingest_date"))
    bronze = bronze_quotes(responses.sparkSession, location)
    statuses, candidate_partitions = materialize_with_metrics(
        get_response_statuses(responses, count_days=False).withColumn("path", path),
        bronze.partition_list(is_accepted),
    )
    candidates = to_snapshots(
        statuses.filter(is_accepted).withColumn("body", lit(None))
    )
    snapshots = to_snapshots(responses)
    landed = upsert_latest_snapshots(
        bronze, candidates, snapshots, replaces=ne, contested=candidate_partitions
    )
    skipped = statuses.filter(~is_accepted).select(
        "response_id", "symbol", "ingest_date", "status"
    )
    for status, count in skipped.groupBy("status").count().collect():
        log.warning("Skipped %d quote responses with status %s.", count, status)
    return QuoteLanding(landed, skipped)


def upsert_latest_snapshots(
    bronze: Table,
    candidates: DataFrame,
    snapshots: DataFrame,
    replaces: Callable[[Column, Column], Column],
    contested: Partitions = None,
) -> DataFrame:
    """Upsert the latest candidate for each path and return those paths with their ``action``.

    Candidates are deduplicated using only keys and arrival order; ``replaces(new, existing)``
    compares the latest candidate's arrival with the stored snapshot's. Content is then joined from
    ``snapshots`` only for the rows to write. A new path is appended; a replaced one rewrites its
    bucket. ``contested`` lists the candidates' partitions, if the caller knows them.
    """
    keys = list(SNAPSHOT_KEY)
    arrival = struct(*_ARRIVAL_ORDER)
    stored_arrival = col("held")
    candidates = candidates.select(*keys, *_ARRIVAL_ORDER)
    contested = bronze.partitions_of(candidates) if contested is None else contested
    stored = bronze.read(contested).select(*keys, arrival.alias("held"))
    needs_write = stored_arrival.isNull() | replaces(arrival, stored_arrival)
    is_stored = col("action") == "replaced"
    latest, affected_partitions, rewrite_partitions = materialize_with_metrics(
        get_latest_per_key(candidates, keys, _ARRIVAL_ORDER)
        .join(stored, keys, "left")
        .withColumn(
            "action", when(stored_arrival.isNull(), "added").otherwise("replaced")
        ),
        bronze.partition_list(needs_write),
        bronze.partition_list(needs_write & is_stored),
    )
    pending_writes = latest.filter(needs_write).select("response_id", "action")
    updates = join_lookup(snapshots, pending_writes, "response_id").dropDuplicates(keys)
    bronze.upsert(updates, is_stored, affected_partitions, rewrite_partitions)
    return latest.select(*keys, "action")


def export_news(collection: DataFrame, location: str, day: date) -> int:
    """Write the full collection as the snapshot for ``day`` and return its document count.

    Existing snapshots for that day are replaced, unless the collection is empty.
    """
    spark = collection.sparkSession
    count = collection.count()
    if count:
        snapshot = to_documents(collection).withColumn("ingest_date", lit(day))
        bronze_news(spark, location).overwrite_partitions(snapshot)
        bronze_imported_news(spark, location).clear([day.isoformat()])
        log.info("Exported %d news documents for %s.", count, day)
    else:
        log.warning("The news collection is empty; nothing was exported for %s.", day)
    return count


def land_both_feeds(
    responses: DataFrame, collection: DataFrame, bronze: Bronze, export_day: date
) -> DataFrame:
    """Land quotes and news concurrently. Return each new snapshot's feed, ingest date and path."""
    spark = responses.sparkSession
    quote_landing, exported_count = run_concurrently(
        spark,
        lambda: land_quotes(responses, bronze.quotes),
        lambda: export_news(collection, bronze.news, export_day),
    )
    day = lit(export_day)
    news_export = (
        spark.range(min(exported_count, 1))
        .select(day, news_export_path(day))
        .toDF(*SNAPSHOT_KEY)
    )
    return union_feeds(quote_landing.landed.select(*SNAPSHOT_KEY), news_export)


def import_bronze(spark: SparkSession, source: Bronze, root: str) -> Bronze:
    """Copy bronze from another layout into the landed layout under ``root``.

    Every file is copied verbatim, including corrupt and empty ones. Quote files are upserted by
    path, and news files overwrite the news for their ingest date.
    """
    target = Bronze.under(root)
    quote_files = source.quote_files(spark)
    news_files = source.news_files(spark)
    run_concurrently(
        spark,
        lambda: import_quote_files(quote_files, target.quotes),
        lambda: import_news_files(news_files, target.news),
    )
    return target


def import_quote_files(quote_files: DataFrame, location: str) -> None:
    """Upsert raw quote files into bronze, creating the table if needed."""
    snapshots = quote_files.withColumn("response_id", lit(None))
    bronze = bronze_quotes(quote_files.sparkSession, location)
    if bronze.exists():
        bronze.upsert(snapshots)
    else:
        bronze.append(snapshots)


def import_news_files(news_files: DataFrame, location: str) -> None:
    """Import raw news files into bronze, replacing existing news for their ingest dates."""
    bronze_imported_news(news_files.sparkSession, location).overwrite_partitions(
        news_files
    )
    exports = bronze_news(news_files.sparkSession, location)
    if exports.exists():
        exports.clear(exports.partitions_of(news_files))
