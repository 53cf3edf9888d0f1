"""Readers for input tables: captured responses, raw files, silver, metrics and the watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlake import schemas
from tickerlake.sources.filesystem import join_path, is_file, list_visible_files

INPUT_SCHEMAS = {
    "quote_responses": schemas.QUOTE_RESPONSES_SCHEMA,
    "quote_files": schemas.RAW_FILES_SCHEMA,
    "quote_history": schemas.QUOTE_HISTORY_SCHEMA,
    "listing_pages": schemas.LISTING_PAGES_SCHEMA,
    "news_collection": schemas.NEWS_SCHEMA,
    "news_files": schemas.RAW_FILES_SCHEMA,
    "news_history": schemas.NEWS_SCHEMA,
    "volume_metrics": schemas.VOLUME_METRICS_SCHEMA,
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "tone_labels": schemas.TONE_LABELS_SCHEMA,
}

# Tables whose rows hold a whole JSON or HTML document.
_DOCUMENT_TABLES = frozenset(
    {"quote_responses", "quote_files", "listing_pages", "news_files"}
)

_BYTES_PER_CORE = 128 << 20


class MissingColumnError(ValueError):
    """Raised when an input lacks a required column, which Spark would silently read as null."""


def input_location(folder: str, name: str) -> str:
    """Return the path of input table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder``."""
    return read_table(spark, input_location(folder, name), name)


def stream_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` as a stream."""
    return stream_table(spark, input_location(folder, name), name)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read Parquet at ``location`` using the declared schema of input table ``name``."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(location)
    df = df.select(_validate_required_columns(spark, location, name))
    return _repartition_small_scan(df) if name in _DOCUMENT_TABLES else df


def stream_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Stream Parquet files from ``location`` in micro-batches sized to the cluster."""
    columns = _validate_required_columns(spark, location, name)
    if is_file(spark, location):
        # The file source requires a directory or glob, so use a glob matching only this file.
        location = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        **stream_options(spark)
    )
    return reader.parquet(location).select(columns)


def stream_options(spark: SparkSession) -> dict[str, object]:
    """Return the reader options shared by all file streams."""
    return {
        "maxBytesPerTrigger": _BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        # By default, Spark ignores files more than a week older than the newest file.
        "maxFileAge": "36500d",
    }


def _validate_required_columns(
    spark: SparkSession, location: str, name: str
) -> list[str]:
    """Check that the first data file, if any, has all required columns and return their names."""
    required = StructType.fromDDL(INPUT_SCHEMAS[name]).names
    if file := next(list_visible_files(spark, location), None):
        options = {} if file == location else {"basePath": location}
        actual = {
            column.lower()
            for column in spark.read.options(**options).parquet(file).columns
        }
        if missing := [column for column in required if column not in actual]:
            raise MissingColumnError(
                f"As {name}, {location} lacks {', '.join(missing)}."
            )
    return required


def _repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to use all cores, skipping the shuffle if it has enough partitions.

    Spark sizes tasks by on-disk bytes, and documents compress so well that a file too small to
    split can still take seconds to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
