"""Decoding of the quote API's JSON payloads."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    regexp_replace,
    struct,
    transform,
    transform_values,
    when,
)

from tickerlake.functions.binding import let
from tickerlake.functions.dates import parse_trade_date
from tickerlake.functions.strict_json import (
    decode_object,
    deduplicate_map_keys,
    parse_tagged_object,
    parse_strict,
    tagged_members,
)
from tickerlake.schemas import (
    BAR_KEYS,
    META_KEY,
    QUOTE_PAYLOAD_SCHEMA,
    RAW_BAR_SCHEMA,
    RAW_META_SCHEMA,
    SERIES_KEY,
    SYMBOL_KEY,
)

_ANY_UNQUOTED_FRACTION = r":\s*+-?\d++[.eE]"
_UNQUOTED_BAR_VALUE = (
    r'("(?:' + "|".join(rf"\Q{key}\E" for key in BAR_KEYS.values()) + r')"\s*:\s*)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
)


def decode_payload(text: Column) -> Column:
    """Parse a payload into ``struct<symbol, series>``, or null if it is not a valid JSON object.

    ``series`` maps each date key to a bar of five string fields, and is null if there is no series
    object. Payloads that match the schema are parsed in one pass. Others are parsed one nesting
    level at a time, so that a single type mismatch does not drop the file's other bars.
    """

    def decode(json_text: Column) -> Column:
        fallback = let(tagged_members(json_text), _decode_members)
        return coalesce(parse_strict(json_text, QUOTE_PAYLOAD_SCHEMA), fallback)

    return let(let(text, decode), _alias_payload_fields)


def quote_numeric_bar_values(text: Column) -> Column:
    """Wrap numeric bar values in quotes to preserve their original formatting for cleaning.

    Otherwise the JSON parser would return ``12345678.90`` as ``1.23456789E7``.
    """
    quoted = regexp_replace(text, _UNQUOTED_BAR_VALUE, '$1"$2"')
    # A literal key prefix lets the regex engine skip ahead, so one pattern per key is cheaper than
    # a single pattern that is tried at every position.
    has_number = reduce(
        or_, (text.rlike(rf'"\Q{key}\E"\s*:\s*-?\d') for key in BAR_KEYS.values())
    )
    return when(has_number & text.rlike(_ANY_UNQUOTED_FRACTION), quoted).otherwise(text)


def has_key(members: Column, key: str) -> Column:
    """Check whether an object has a top-level key, even if its value is null."""
    return map_contains_key(members, key)


def series_length(text: Column) -> Column:
    """Count a payload's distinct date keys. Return 0 if it is invalid or has no series object."""
    series = parse_strict(text, f"struct<`{SERIES_KEY}`: map<string, string>>")[
        SERIES_KEY
    ]
    return coalesce(array_size(array_distinct(map_keys(series))), lit(0))


def trade_dates(series: Column) -> Column:
    """Return the distinct valid dates with a non-null bar, or an empty array for a null series."""
    date_keys = map_keys(map_filter(series, lambda _, bar: bar.isNotNull()))
    dates = array_distinct(array_compact(transform(date_keys, parse_trade_date)))
    return coalesce(dates, array())


def extract_bar_dates(text: Column) -> Column:
    """Return a payload's distinct candidate bar dates, with a null for unparseable dates.

    If the series matches the expected schema, only date keys are parsed and bar values are skipped.
    """
    keys_only_series = parse_strict(
        text, f"struct<`{SERIES_KEY}`: map<string, struct<>>>"
    )[SERIES_KEY]
    full_series = decode_payload(quote_numeric_bar_values(text))["series"]
    date_keys = coalesce(map_keys(keys_only_series), map_keys(full_series), array())
    return array_distinct(transform(date_keys, parse_trade_date))


def _decode_members(members: Column) -> Column:
    series = parse_tagged_object(members[SERIES_KEY])
    payload = struct(
        decode_object(members[META_KEY], RAW_META_SCHEMA).alias(META_KEY),
        transform_values(
            series, lambda _, bar: decode_object(bar, RAW_BAR_SCHEMA)
        ).alias(SERIES_KEY),
    )
    return when(members.isNotNull(), payload)


def _alias_payload_fields(payload: Column) -> Column:
    aliased = struct(
        payload[META_KEY][SYMBOL_KEY].alias("symbol"),
        deduplicate_map_keys(payload[SERIES_KEY]).alias("series"),
    )
    return when(payload.isNotNull(), aliased)
