"""Bronze layer: raw JSON for the quote and news feeds, in one of three storage layouts."""

from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    struct,
    substring_index,
    to_json,
    url_decode,
)

from tickerlake import schemas
from tickerlake.functions.identifiers import news_export_path, snapshot_day
from tickerlake.operators.news import explode_exports
from tickerlake.sources.filesystem import (
    join_path,
    list_input_files,
    list_visible_files,
)
from tickerlake.sources.inputs import input_location, read_table, stream_options
from tickerlake.sources.partitioning import Buckets, Partitioning
from tickerlake.sources.table import Table

QUOTE_FOLDER = "stock_data"
NEWS_FOLDER = "news_data"

SNAPSHOT_KEY = ("ingest_date", "path")
BY_INGEST_DAY = Partitioning.by_value("ingest_date")

# Compressed JSON is not splittable, so cap each file at what a single task should read.
_MAX_SNAPSHOTS_PER_FILE = 5000


class WrongLayoutError(ValueError):
    """Raised when the detected bronze layout differs from the expected layout."""


class Layout(StrEnum):
    """Storage layout of the bronze layer."""

    # Landing job output: JSON Lines partitioned by ingest date, one line per snapshot or document.
    LANDED = "landed"
    # One multi-line JSON file per quote snapshot and per news export.
    FILES = "files"
    # Compaction output: Parquet with one row per raw JSON file.
    PACKED = "packed"


def bronze_quotes(spark: SparkSession, location: str) -> Table:
    """Return the table of raw JSON quote snapshots. Imported rows have no ``response_id``."""
    schema = f"{schemas.RAW_FILES_SCHEMA}, response_id bigint"
    return _raw_json_table(spark, location, schema, Buckets("path"))


def bronze_news(spark: SparkSession, location: str) -> Table:
    """Return the table of daily news collection snapshots, stored as Extended JSON documents."""
    schema = f"{schemas.NEWS_DOCUMENT_SCHEMA}, ingest_date date"
    return Table(spark, location, schema, BY_INGEST_DAY, format="json")


def bronze_imported_news(spark: SparkSession, location: str) -> Table:
    """Return the table of raw exports predating the landing jobs, stored next to ``location``."""
    return _raw_json_table(
        spark, location.rstrip("/") + "_imported", schemas.RAW_FILES_SCHEMA
    )


@dataclass(frozen=True)
class Bronze:
    """Locations and layout of both feeds. Reads raise on a missing path or layout mismatch."""

    quotes: str
    news: str
    layout: Layout = Layout.LANDED

    @classmethod
    def under(cls, root: str, layout: Layout = Layout.LANDED) -> "Bronze":
        """Create a source using the default feed directories under ``root``."""
        return cls(join_path(root, QUOTE_FOLDER), join_path(root, NEWS_FOLDER), layout)

    @classmethod
    def among_inputs(cls, folder: str) -> "Bronze":
        """Create a source using the packed tables in an input directory."""
        quotes_path, news_path = (
            input_location(folder, name) for name in ("quote_files", "news_files")
        )
        return cls(quotes_path, news_path, Layout.PACKED)

    def quote_files(self, spark: SparkSession) -> DataFrame:
        """Read one row per quote snapshot: path, ingest_date, landed_at and content."""
        self._check_layout(spark, self.quotes)
        if self.layout == Layout.FILES:
            return _read_whole_files(spark, self.quotes, path_depth=3)
        if self.layout == Layout.PACKED:
            return read_table(spark, self.quotes, "quote_files")
        return bronze_quotes(spark, self.quotes).read_existing().drop("response_id")

    def landing_quote_files(self, spark: SparkSession) -> DataFrame:
        """Stream landed quote snapshots. A snapshot may be delivered more than once."""
        replace(self, layout=Layout.LANDED)._check_layout(spark, self.quotes)
        return (
            bronze_quotes(spark, self.quotes)
            .stream(**stream_options(spark))
            .drop("response_id")
        )

    def news_files(self, spark: SparkSession) -> DataFrame:
        """Read news exports with the same columns as ``quote_files``.

        A landed export of the full collection is too large for one row, so it is returned as
        multiple rows sharing a path, each with a single-document array. Compaction preserves this.
        """
        self._check_layout(spark, self.news)
        if self.layout == Layout.FILES:
            return _read_whole_files(spark, self.news, path_depth=2)
        if self.layout == Layout.PACKED:
            return read_table(spark, self.news, "news_files")
        documents_df, imported_df = self._landed_news(spark)
        document = struct(*schemas.DOCUMENT_FIELDS.values())
        exports_df = documents_df.select(
            news_export_path(col("ingest_date")).alias("path"),
            "ingest_date",
            to_json(array(document), {"ignoreNullFields": "false"}).alias("content"),
        )
        return imported_df.unionByName(exports_df, allowMissingColumns=True)

    def news_documents(self, spark: SparkSession) -> DataFrame:
        """Read one row per exported document, in Extended JSON form, with its ingest_date."""
        if self.layout != Layout.LANDED:
            return explode_exports(self.news_files(spark), "ingest_date")
        self._check_layout(spark, self.news)
        documents_df, imported_df = self._landed_news(spark)
        return documents_df.unionByName(explode_exports(imported_df, "ingest_date"))

    def _landed_news(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        exports = bronze_news(spark, self.news)
        imported = bronze_imported_news(spark, self.news)
        return (
            exports.read() if imported.exists() else exports.read_existing()
        ), imported.read()

    def _check_layout(self, spark: SparkSession, location: str) -> None:
        """Validate the first data file's layout. A mismatch can make data look empty or corrupt."""
        detected = next(
            filter(None, map(_detect_layout, list_visible_files(spark, location))),
            self.layout,
        )
        if detected != self.layout:
            raise WrongLayoutError(
                f"The layout of {location} is {detected}, not {self.layout}."
            )


def _raw_json_table(
    spark: SparkSession, location: str, schema: str, buckets: Buckets | None = None
) -> Table:
    return Table(
        spark,
        location,
        schema,
        BY_INGEST_DAY,
        SNAPSHOT_KEY,
        format="json",
        compression="lz4",
        buckets=buckets,
        max_rows_per_file=_MAX_SNAPSHOTS_PER_FILE,
    )


def _detect_layout(file: str) -> Layout | None:
    if file.endswith(".parquet"):
        return Layout.PACKED
    if "/ingest_date=" in file and file.endswith((".json", ".json.lz4")):
        return Layout.LANDED
    return Layout.FILES if file.endswith(".json") else None


def _read_whole_files(spark: SparkSession, folder: str, path_depth: int) -> DataFrame:
    """Read each JSON file under ``folder``, keyed by its last ``path_depth`` path segments.

    Spark scans skip zero-byte files, so they are added from the listing with a null ``landed_at``.
    """

    def extract_path(uri_column: str) -> Column:
        uri_suffix = substring_index(uri_column, "/", -path_depth)
        # Escape plus signs because url_decode assumes form encoding and turns them into spaces.
        return url_decode(F.replace(uri_suffix, lit("+"), lit("%2B"))).alias("path")

    raw_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    non_empty_df = raw_df.select(
        extract_path("_metadata.file_path"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string"),
    )
    zero_byte_df = (
        list_input_files(raw_df)
        .select(extract_path("uri"))
        .join(non_empty_df, "path", "left_anti")
    )
    files_df = non_empty_df.unionByName(
        zero_byte_df.withColumn("content", lit("")), allowMissingColumns=True
    )
    ingest_date = snapshot_day(col("path")).alias("ingest_date")
    return files_df.select("path", ingest_date, "landed_at", "content")
