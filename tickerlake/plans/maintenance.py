"""Lake maintenance jobs: validation, backfill and compaction."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, count_if, lit, when

from tickerlake import schemas
from tickerlake.operators.bronze_quality import (
    FEED_KEY,
    NEWS_FEED,
    QUOTE_FEED,
    union_feeds,
    validate_files,
    fingerprint_files,
)
from tickerlake.operators.quote_quality import BAR_FLAGS, flag_bars
from tickerlake.operators.quotes import silver_quotes
from tickerlake.session import run_concurrently
from tickerlake.sources import lake
from tickerlake.sources.bronze import BY_INGEST_DAY, SNAPSHOT_KEY, Bronze, Layout
from tickerlake.sources.partitioning import day_partitions
from tickerlake.sources.scratch import materialize, materialize_with_metrics
from tickerlake.sources.table import Partitions, Table


class CompactionError(RuntimeError):
    """Raised when the compacted store does not contain every original file exactly once."""


@dataclass(frozen=True)
class BronzeInspection:
    """Materialized verdicts and fingerprints of bronze ``files``, and each feed's ingest ``days``.

    Content is retained only for files that failed validation.
    """

    files: DataFrame
    days: dict[str, list[str]]


def inspect_bronze(spark: SparkSession, bronze: Bronze) -> BronzeInspection:
    """Validate and fingerprint bronze in one pass, for reuse by validation and compaction."""
    validated = validate_files(bronze.quote_files(spark), bronze.news_files(spark))
    fingerprinted = fingerprint_files(
        validated.withColumn("failed_content", _failed_content())
    )
    feeds = (QUOTE_FEED, NEWS_FEED)
    day = coalesce(col("ingest_date").cast("string"), lit(""))
    files, *days = materialize_with_metrics(
        fingerprinted.withColumnRenamed("failed_content", "content"),
        *(collect_set(when(col("feed") == feed, day)) for feed in feeds),
    )
    return BronzeInspection(files, dict(zip(feeds, days, strict=True)))


def validate_bronze(
    spark: SparkSession,
    bronze: Bronze,
    quarantine: str,
    inspection: BronzeInspection | None = None,
) -> DataFrame:
    """Return each snapshot's verdict and overwrite the quarantine with copies of invalid ones.

    Pass an ``inspection`` of the same bronze data to avoid reading it again.
    """
    if inspection:
        verdicts = inspection.files
    else:
        validated = validate_files(bronze.quote_files(spark), bronze.news_files(spark))
        verdicts = materialize(validated.withColumn("content", _failed_content()))
    schema = f"feed string, {schemas.RAW_FILES_SCHEMA}, verdict string"
    Table(spark, quarantine, schema).overwrite(verdicts.filter(_has_failed()))
    return verdicts.groupBy(*FEED_KEY, "verdict").agg(
        F.sum("record_count").alias("record_count")
    )


def validate_bars(
    history: DataFrame, clean_location: str, quarantine: str
) -> DataFrame:
    """Split deduplicated bars into clean and quarantine tables and return the quarantined rows."""
    spark = history.sparkSession
    flags_schema = ", ".join(f"{name} boolean" for name in BAR_FLAGS)
    clean_table = Table(spark, clean_location, schemas.QUOTE_HISTORY_SCHEMA)
    quarantine_table = Table(
        spark, quarantine, f"{schemas.QUOTE_HISTORY_SCHEMA}, {flags_schema}"
    )
    flagged = flag_bars(history)
    run_concurrently(
        spark,
        lambda: clean_table.overwrite(
            flagged.filter("passed").select(history.columns).distinct()
        ),
        lambda: quarantine_table.overwrite(flagged.filter(~col("passed")).distinct()),
    )
    return quarantine_table.read()


def backfill_silver_quotes(
    files: DataFrame, silver: str, first_day: date, last_day: date
) -> None:
    """Reload a range of trading days from bronze. Days with no bronze data are cleared."""
    if first_day > last_day:
        raise ValueError(
            f"The range starts on {first_day}, after its end on {last_day}."
        )
    bars = silver_quotes(files).filter(col("trade_date").between(first_day, last_day))
    table = lake.silver_quotes(files.sparkSession, silver)
    table.rewrite(lambda _: bars, day_partitions(first_day, last_day))


def compact_bronze(
    spark: SparkSession,
    bronze: Bronze,
    store: str,
    inspection: BronzeInspection | None = None,
) -> DataFrame:
    """Compact raw files into Parquet by feed and ingest date and return the stored fingerprints.

    Previously compacted files are retained, and the originals are not modified. Written partitions
    are read back and verified against the originals by length and SHA-256. A news export stored as
    multiple rows reports their total length and a null hash.

    Given an ``inspection`` of the same bronze data, file content is read only for the copy.
    """
    compacted = Bronze.under(store, Layout.PACKED)
    quote_files = bronze.quote_files(spark)
    news_files = bronze.news_files(spark)

    def compact_feed(feed: str, files: DataFrame, location: str) -> DataFrame:
        if bronze.layout != Layout.LANDED:
            return _pack(files, location)
        # Landed days are complete, so upsert by ingest date: an export also replaces that day's
        # files under other paths.
        return _pack(
            files, location, ("ingest_date",), inspection and inspection.days[feed]
        )

    written = run_concurrently(
        spark,
        lambda: compact_feed(QUOTE_FEED, quote_files, compacted.quotes),
        lambda: compact_feed(NEWS_FEED, news_files, compacted.news),
    )
    source_files = union_feeds(quote_files, news_files)
    originals = inspection.files if inspection else fingerprint_files(source_files)
    stored = materialize(fingerprint_files(union_feeds(*written)))
    if mismatch := _find_mismatches(originals, stored).first():
        raise CompactionError(
            f"{mismatch.path} is missing, altered or doubled in {store}."
        )
    return stored.groupBy(*FEED_KEY, "landed_at").agg(
        F.sum("byte_count").alias("byte_count"),
        when(count("*") == 1, F.max("content_sha256")).alias("content_sha256"),
    )


def _has_failed() -> Column:
    return col("verdict") != "ok"


def _failed_content() -> Column:
    return when(_has_failed(), col("content"))


def _find_mismatches(originals: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the original fingerprints whose row count differs in ``stored``."""
    is_original = col("is_original").isNotNull()
    return (
        originals.withColumn("is_original", lit(True))
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(stored.columns)
        .agg(
            count_if(is_original).alias("wanted"), count_if(~is_original).alias("found")
        )
        .filter((col("wanted") > 0) & (col("wanted") != col("found")))
    )


def _pack(
    files: DataFrame,
    location: str,
    unit: tuple[str, ...] = SNAPSHOT_KEY,
    days: Partitions = None,
) -> DataFrame:
    spark = files.sparkSession
    schema = schemas.RAW_FILES_SCHEMA
    table = Table(spark, location, schema, BY_INGEST_DAY, unit, always_rebalance=True)
    days = table.partitions_of(files) if days is None else days
    table.upsert(files, touched=days)
    return table.read(days)
