"""Deterministic paths and IDs, which stay stable across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    lit,
    regexp_extract,
    sha2,
    substring,
    to_json,
)

from tickerlake.functions.dates import format_date

_OBJECT_ID_DIGITS = 24


def quote_snapshot_path(symbol: Column, day: Column) -> Column:
    """Build the logical bronze path for a symbol's daily snapshot."""
    return format_string(
        "stock_data/symbol=%s/%s_%s.json", symbol, symbol, format_date(day)
    )


def news_export_path(day: Column) -> Column:
    """Build the logical bronze path for a daily full export of the news collection."""
    return format_string("news_data/all_news_%s.json", format_date(day))


def snapshot_day(path: Column) -> Column:
    """Extract the date suffix from a bronze file name, or null if there is none."""
    return regexp_extract(path, r"_(\d{4}-\d{2}-\d{2})\.json\z", 1).try_cast("date")


def is_in_symbol_partition(path: Column, symbol: Column) -> Column:
    """Check whether a bronze path is in the symbol's partition. False for a null symbol."""
    return symbol.isNotNull() & path.contains(concat(lit("/symbol="), symbol, lit("/")))


def document_id(*key_columns: Column) -> Column:
    """Hash a document's key columns into 24 hex digits, matching the ObjectId format."""
    serialized_key = to_json(array(*(column.cast("string") for column in key_columns)))
    return substring(sha2(serialized_key, 256), 1, _OBJECT_ID_DIGITS)
