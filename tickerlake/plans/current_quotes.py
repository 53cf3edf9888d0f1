"""Maintain one bar per symbol and trade date, using the values from the latest snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from tickerlake import schemas
from tickerlake.operators.keyed import get_changed_rows, get_latest_per_key, is_update
from tickerlake.operators.lookups import fits_broadcast
from tickerlake.operators.quotes import (
    BAR_KEY,
    SNAPSHOT_ORDER,
    current_bars,
    has_bar_key,
    parse_snapshot_bars,
)
from tickerlake.sources.partitioning import Buckets, Partitioning
from tickerlake.sources.scratch import materialize, materialize_with_metrics
from tickerlake.sources.table import Table


def current_quotes_table(spark: SparkSession, location: str) -> Table:
    """Return the table of current bars, each with the date its values were first ingested."""
    schema = f"{schemas.BAR_SCHEMA}, ingest_date date"
    by_month = Partitioning.by_month("trade_date")
    return Table(spark, location, schema, by_month, BAR_KEY, buckets=Buckets("symbol"))


def unkeyed_bars_table(spark: SparkSession, location: str) -> Table:
    """Return the quarantine table for bars without a symbol or parsable date, with lineage."""
    schema = f"ingest_date date, path string, date_key string, {schemas.BAR_SCHEMA}"
    return Table(
        spark, location, schema, Partitioning.by_month("ingest_date"), SNAPSHOT_ORDER
    )


def load_current_quotes(history: DataFrame, location: str) -> None:
    """Initialize the table from stored silver history."""
    bars = current_bars(history, *schemas.VALUE_COLUMNS, "ingest_date")
    current_quotes_table(history.sparkSession, location).overwrite(bars)


def merge_snapshots(
    files: DataFrame,
    location: str,
    unkeyed_location: str,
    bars: DataFrame | None = None,
) -> DataFrame:
    """Upsert raw snapshots into the table and return the bars that were inserted or updated.

    Snapshots mostly duplicate stored data, so only buckets with a revised bar are rewritten.
    The merge is idempotent. To avoid parsing the files again, pass the materialized output of
    ``parse_snapshot_bars`` as ``bars``.
    """
    spark = files.sparkSession
    table = current_quotes_table(spark, location)
    unkeyed_table = unkeyed_bars_table(spark, unkeyed_location)
    bars = parse_snapshot_bars(files) if bars is None else bars
    # Group unkeyed bars by origin so that a single deduplication pass retains all of them.
    bars = bars.withColumn("origin", when(~has_bar_key(), struct("path", "date_key")))
    latest_bars, affected_partitions, unkeyed_partitions = materialize_with_metrics(
        get_latest_per_key(bars, [*BAR_KEY, "origin"], SNAPSHOT_ORDER),
        table.partition_list(has_bar_key()),
        unkeyed_table.partition_list(~has_bar_key()),
    )
    if unkeyed_partitions:
        unkeyed_table.upsert_changed(
            latest_bars.filter(~has_bar_key()), unkeyed_partitions
        )

    incoming = latest_bars.filter(has_bar_key())
    stored = _prune_stored_bars(table.read(affected_partitions), incoming)
    changes = get_changed_rows(stored, incoming, BAR_KEY, _resolve_bar_revision)
    return table.upsert_computed(changes, is_update())


def _prune_stored_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Drop stored bars before their symbol's earliest incoming date, if a broadcast join can do it.

    One full history in a batch touches every month, even though most symbols only have recent days.
    """
    min_dates = materialize(
        incoming.groupBy("symbol").agg(F.min("trade_date").alias("first_day"))
    )
    if not fits_broadcast(min_dates):
        return stored
    joined = stored.join(broadcast(min_dates), "symbol")
    return joined.filter(col("trade_date") >= col("first_day")).select(stored.columns)


def _resolve_bar_revision(old: Column, new: Column) -> Column:
    has_changed = new.dropFields("ingest_date") != old.dropFields("ingest_date")
    return when(
        has_changed & (new["ingest_date"] >= old["ingest_date"]), new
    ).otherwise(old)
