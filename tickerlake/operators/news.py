"""Convert news between Extended JSON and typed rows, and deduplicate it into articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct

from tickerlake.functions.dates import format_date, parse_instant, utc_day
from tickerlake.functions.extended_json import (
    decode_documents,
    unwrap_date,
    unwrap_object_id,
    wrap_date,
    wrap_object_id,
)
from tickerlake.operators.keyed import group_by_long_text
from tickerlake.schemas import DOCUMENT_FIELDS

COLLECTION_ORDER = ("collected_at", "news_id")


def to_documents(news: DataFrame) -> DataFrame:
    """Convert news rows to the Extended JSON export format."""
    wrapped = news.select(*DOCUMENT_FIELDS).withColumns(
        {
            "news_id": wrap_object_id(col("news_id")),
            "collected_at": wrap_date(col("collected_at")),
        }
    )
    return wrapped.withColumnsRenamed(DOCUMENT_FIELDS)


def explode_exports(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode export files into one row per document. Corrupt files produce no rows."""
    return files.select(*passthrough_cols, inline(decode_documents(col("content"))))


def parse_news_documents(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse exported documents into typed rows. Unparseable values become null; rows are kept."""
    renamed_cols = (
        col(field).alias(column) for column, field in DOCUMENT_FIELDS.items()
    )
    news = documents.select(*passthrough_cols, *renamed_cols).withColumns(
        {
            "news_id": unwrap_object_id(col("news_id")),
            "collected_at": parse_instant(unwrap_date(col("collected_at"))),
        }
    )
    return with_partition_day(news)


def parse_news_exports(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse export files into one typed row per document, keeping ``passthrough_cols``."""
    return parse_news_documents(
        explode_exports(files, *passthrough_cols), *passthrough_cols
    )


def with_partition_day(news: DataFrame) -> DataFrame:
    """Add the silver partition column: the UTC collection date as a string."""
    return news.withColumn("partition_day", format_date(utc_day("collected_at")))


def has_link_and_timestamp() -> Column:
    """Check that ``link`` and ``collected_at`` are both non-null."""
    return col("link").isNotNull() & col("collected_at").isNotNull()


def articles(news: DataFrame, *value_cols: str) -> DataFrame:
    """Deduplicate by link, keeping the earliest record's UTC ``news_day`` and ``value_cols``."""
    earliest_record = F.min(struct(*COLLECTION_ORDER, *value_cols)).alias("first")
    return (
        group_by_long_text(news.filter(has_link_and_timestamp()), "link")
        .agg(earliest_record)
        .select("link", "first.*")
        .select("link", utc_day("collected_at").alias("news_day"), *value_cols)
    )
