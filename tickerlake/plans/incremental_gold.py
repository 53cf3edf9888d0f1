"""Incrementally aggregate new and replaced snapshots into the weekly gold table.

Additive updates are not idempotent, so they run in two phases. Each file's partial aggregates are
first written to a ledger under the next load ID. That load is then applied only to gold rows that
have not received it yet. If a run is interrupted in or between phases, the next run completes it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    least,
    lit,
    max_by,
    sha2,
    struct,
    try_divide,
)

from tickerlake.operators.gold import gold_week_columns
from tickerlake.operators.lookups import join_lookup
from tickerlake.operators.quotes import parse_snapshot_bars
from tickerlake.sources.filesystem import join_path, read_text_file, write_text_file
from tickerlake.sources.partitioning import Buckets, Partitioning
from tickerlake.sources.scratch import materialize, materialize_with_metrics
from tickerlake.sources.table import Table

_WEEK_KEY = ("symbol", "year", "week")
_SUM_COLUMNS = ("row_count", "close_sum", "close_count", "total_volume")
_WEEK_SUMS_SCHEMA = (
    "symbol string, year int, week int, "
    "row_count bigint, close_sum double, close_count bigint, total_volume bigint"
)


def weekly_table(spark: SparkSession, location: str) -> Table:
    """Return the table of weekly metrics, their underlying sums and each week's last load ID."""
    schema = f"{_WEEK_SUMS_SCHEMA}, avg_close double, last_load int"
    by_quarter = Partitioning("partition_quarter", ("year", "week"), _quarter)
    table_path = join_path(location, "weekly_quotes")
    return Table(
        spark, table_path, schema, by_quarter, _WEEK_KEY, buckets=Buckets("symbol", 4)
    )


def ledger_table(spark: SparkSession, location: str) -> Table:
    """Return the ledger table: per load and file, one ``digest`` row and a row of sums per week.

    ``replaces`` is the load holding the file's previous version. Load 0 is the seed history.
    """
    schema = f"load int, path string, digest string, replaces int, {_WEEK_SUMS_SCHEMA}"
    return Table(
        spark, join_path(location, "loads"), schema, Partitioning.by_value("load")
    )


def last_load(spark: SparkSession, location: str) -> int:
    """Return the ID of the latest snapshot load, or 0 if there is none."""
    return max(map(int, ledger_table(spark, location).stored_partitions()), default=0)


def load_weekly_gold(bars: DataFrame, location: str) -> None:
    """Initialize the table from stored silver quotes, as load 0."""
    spark = bars.sparkSession
    if last_load(spark, location):
        raise FileExistsError(
            f"The table at {location} has already received snapshots."
        )
    ledger = ledger_table(spark, location)
    ledger.overwrite(_to_ledger_rows(ledger, 0, _compute_weekly_sums(bars)))
    weekly_table(spark, location).overwrite(_to_gold_rows(ledger.read(), 0))


def add_snapshots(
    files: DataFrame, location: str, bars: DataFrame | None = None
) -> int | None:
    """Apply new or modified files and return their load ID, or None if nothing changed.

    A modified file replaces all earlier contributions from the same path. To avoid parsing the
    files again, pass the materialized output of ``parse_snapshot_bars`` as ``bars``.
    """
    spark = files.sparkSession
    ledger = ledger_table(spark, location)
    load_id = last_load(spark, location) + 1
    _apply_load(spark, location, load_id - 1)

    applied_files = (
        ledger.read()
        .filter(col("digest").isNotNull())
        .groupBy("path")
        .agg(F.max("load").alias("replaces"), max_by("digest", "load").alias("applied"))
    )
    changed, ingest_date_rows = materialize_with_metrics(
        files.select("path", "ingest_date", sha2("content", 256).alias("digest"))
        .join(applied_files, "path", "left")
        .filter(~col("digest").eqNullSafe(col("applied"))),
        # Wrap the date in a struct so that collect_set retains nulls.
        collect_set(struct("ingest_date")),
    )
    ingest_dates = [row.ingest_date for row in ingest_date_rows]
    if not ingest_dates:
        return None
    # Filter out applied files by date, then after aggregation, to avoid shuffling raw content.
    date_filter = col("ingest_date").isin(ingest_dates) | col("ingest_date").isNull()
    bars = (
        parse_snapshot_bars(files.filter(date_filter))
        if bars is None
        else bars.filter(date_filter)
    )
    sums = _compute_weekly_sums(bars, "path")
    entries = sums.join(changed, "path", "semi").unionByName(
        changed, allowMissingColumns=True
    )
    ledger.overwrite_partitions(_to_ledger_rows(ledger, load_id, entries))
    _apply_load(spark, location, load_id)
    return load_id


def _apply_load(spark: SparkSession, location: str, load_id: int) -> None:
    checkpoint_path = join_path(location, "_applied_load")
    if load_id <= int(read_text_file(spark, checkpoint_path) or 0):
        return
    weekly = weekly_table(spark, location)
    ledger = ledger_table(spark, location)
    entries = ledger.read([str(load_id)])
    is_sum = col("digest").isNull()
    affected_partitions, replaced_load_ids = entries.agg(
        weekly.partition_list(is_sum), collect_set(col("replaces").cast("string"))
    ).first()
    recomputed = _recompute_replaced_weeks(weekly, ledger, entries, replaced_load_ids)
    upserts = (
        weekly.read(affected_partitions)
        .unionByName(entries.filter(is_sum), allowMissingColumns=True)
        .groupBy(*_WEEK_KEY)
        .agg(
            *_sum_aggregates(),
            F.max("load").alias("load"),
            F.max("last_load").alias("seen"),
        )
        .filter(col("load") > coalesce("seen", lit(0)))
        .select(
            struct(*_WEEK_KEY).alias("key"),
            *_SUM_COLUMNS,
            isnotnull("seen").alias("is_stored"),
        )
    )
    if recomputed is not None:
        additive_upserts = upserts.join(recomputed, "key", "anti")
        upserts = additive_upserts.unionByName(
            recomputed.withColumn("is_stored", lit(True))
        )
    weekly_sums = upserts.select("key.*", *_SUM_COLUMNS, "is_stored")
    weekly.upsert_computed(_to_gold_rows(weekly_sums, load_id), col("is_stored"))
    write_text_file(spark, checkpoint_path, str(load_id))


def _recompute_replaced_weeks(
    weekly: Table, ledger: Table, entries: DataFrame, replaced_load_ids: list[str]
) -> DataFrame | None:
    """Recompute the weeks of replaced files from the ledger, and delete weeks left with no data.

    Subtracting would be cheaper, but one extreme close would cause catastrophic cancellation.
    The returned sums include ``entries``; the caller upserts them with the load's other weeks.
    """
    if not replaced_load_ids:
        return
    is_sum = col("digest").isNull()
    version_key = ["path", "load"]
    week_key = struct(*_WEEK_KEY)
    superseded = (
        ledger.read(replaced_load_ids)
        .filter(is_sum)
        .join(_get_superseded_keys(entries), version_key, "semi")
    )
    stale_keys = materialize(superseded.select(week_key.alias("key")).distinct())
    recomputed = materialize(
        join_lookup(
            ledger.read().filter(is_sum).withColumn("key", week_key),
            stale_keys,
            "key",
            how="semi",
        )
        .join(_get_superseded_keys(ledger.read()), version_key, "anti")
        .groupBy("key")
        .agg(*_sum_aggregates())
    )
    weekly.delete(stale_keys.join(recomputed, "key", "anti").select("key.*"))
    return recomputed


def _get_superseded_keys(entries: DataFrame) -> DataFrame:
    return entries.select("path", col("replaces").alias("load")).dropna()


def _compute_weekly_sums(bars: DataFrame, *extra_keys: str) -> DataFrame:
    return bars.groupBy(*extra_keys, "symbol", *gold_week_columns()).agg(
        count("*").alias("row_count"),
        F.sum("close").alias("close_sum"),
        count("close").alias("close_count"),
        F.sum("volume").alias("total_volume"),
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _to_ledger_rows(ledger: Table, load_id: int, entries: DataFrame) -> DataFrame:
    aligned_entries = ledger.read([]).unionByName(entries, allowMissingColumns=True)
    return aligned_entries.withColumn("load", lit(load_id))


def _to_gold_rows(weekly_sums: DataFrame, load_id: int) -> DataFrame:
    avg_close = try_divide("close_sum", "close_count")
    return weekly_sums.withColumns({"avg_close": avg_close, "last_load": lit(load_id)})


def _quarter(year: Column, week: Column) -> Column:
    quarter = least(ceil(week / 13), lit(4))
    return concat(year.cast("string"), lit("-Q"), quarter.cast("string"))
