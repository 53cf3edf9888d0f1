"""Load bronze quotes into the silver history and publish per-symbol metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from tickerlake.operators.quotes import silver_quotes
from tickerlake.operators.symbol_figures import symbol_figures
from tickerlake.sources import lake
from tickerlake.sources.bronze import Bronze
from tickerlake.sources.inputs import read_table
from tickerlake.sources.ledger import SnapshotLedger
from tickerlake.sources.scratch import drop_scratch_tables, materialize


def load_quote_history(
    files: DataFrame, silver: str, seed_history: DataFrame | None = None
) -> DataFrame:
    """Incrementally load raw snapshots into the silver history and return the stored table.

    Every version of a bar is kept, with its ``ingest_date`` and a ``bar_id`` that increases in load
    order: ``seed_history`` first, then the files by path and date key. Each ingest date with a new
    or replaced snapshot is fully reloaded, so reruns create no duplicates; other dates are not
    parsed. Passing ``seed_history`` reinitializes the table.
    """
    spark = files.sparkSession
    table = lake.silver_history(spark, silver)
    ledger = SnapshotLedger(spark, f"{table.location}_loaded")
    if seed_history is not None or not table.exists():
        ledger.table.overwrite(ledger.table.read([]))
        initial_rows = (
            table.read([])
            if seed_history is None
            else seed_history.withColumn("path", lit(None))
        )
        table.overwrite(initial_rows)
    if pending := ledger.pending(files):
        max_bar_id = table.read().agg(F.max("bar_id")).first()[0] or 0
        bars = silver_quotes(
            pending.on_these_days(files), "ingest_date", "path", "date_key"
        )
        bars_with_ids = _assign_bar_ids(bars, max_bar_id + 1)
        table.rewrite(lambda _: bars_with_ids, pending.days)
        ledger.record(pending)
        drop_scratch_tables(bars_with_ids)
    return read_table(spark, table.location, "quote_history")


def bronze_to_analytics(
    spark: SparkSession,
    bronze: Bronze,
    silver: str,
    gold: str,
    seed_history: DataFrame | None = None,
) -> DataFrame:
    """Update the silver history, then overwrite and return the gold per-symbol metrics."""
    history = load_quote_history(bronze.quote_files(spark), silver, seed_history)
    table = lake.gold_symbol_metrics(spark, gold)
    table.overwrite(symbol_figures(history))
    return table.read()


def _assign_bar_ids(bars: DataFrame, first_id: int) -> DataFrame:
    """Assign increasing IDs over sorted range partitions, leaving gaps to avoid a global window.

    The bars are materialized first because sampling the range boundaries scans them a second time.
    """
    parsed = materialize(bars)
    bar_id = monotonically_increasing_id() + first_id
    bars_with_ids = materialize(
        parsed.orderBy("path", "date_key").withColumn("bar_id", bar_id)
    )
    drop_scratch_tables(parsed)
    return bars_with_ids
