"""Extended JSON helpers for news documents, which wrap IDs in ``$oid`` and times in ``$date``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, struct, transform

from tickerlake.functions.dates import format_instant
from tickerlake.functions.strict_json import (
    decode_object,
    parse_strict,
    tagged_elements,
)
from tickerlake.schemas import NEWS_DOCUMENT_SCHEMA


def decode_documents(text: Column) -> Column:
    """Parse an export into an array of documents, or null if it is not a valid JSON array.

    Exports that match the schema are parsed in one pass. Others fall back to per-element parsing,
    so that a type mismatch only affects the mismatched value.
    """
    return coalesce(
        parse_strict(text, f"array<struct<{NEWS_DOCUMENT_SCHEMA}>>"),
        transform(
            tagged_elements(text),
            lambda element: decode_object(element, NEWS_DOCUMENT_SCHEMA),
        ),
    )


def wrap_object_id(object_id: Column) -> Column:
    """Wrap an ID as ``{"$oid": ...}``."""
    return struct(object_id.alias("$oid"))


def wrap_date(timestamp: Column) -> Column:
    """Wrap a timestamp as ``{"$date": ...}``."""
    return struct(format_instant(timestamp).alias("$date"))


def unwrap_object_id(wrapper: Column) -> Column:
    """Extract the ``$oid`` string."""
    return wrapper["$oid"]


def unwrap_date(wrapper: Column) -> Column:
    """Extract the ``$date`` string."""
    return wrapper["$date"]
