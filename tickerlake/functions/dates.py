"""Date and timestamp helpers. Results are in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_add,
    translate,
    trunc,
    unix_millis,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

_DATE_WITH_OPTIONAL_TIME = r"\A\d{4}-\d{2}-\d{2}(?:[ T]|\z)"
_ISO_INSTANT = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)\z"
)


def parse_trade_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring a trailing time. Return null for any other input."""
    return when(
        text.rlike(_DATE_WITH_OPTIONAL_TIME), substring(text, 1, 10).try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset and optional fraction, or return null."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def format_instant(instant: Column) -> Column:
    """Format a timestamp as ISO-8601 UTC, truncated to milliseconds. Omit a zero fraction."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    seconds = timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")
    millis = pmod(unix_millis(instant), lit(1000))
    fraction = when(millis != 0, lpad(millis.cast("string"), 3, "0"))
    formatted = concat(concat_ws(".", translate(seconds, " ", "T"), fraction), lit("Z"))
    return when(instant.isNotNull(), formatted)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def format_date(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``, the format of silver-layer partition values."""
    return day.cast("string")


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def monday_week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def sunday_week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return date_sub(day, dayofweek(day) - 1)


def iso_year(day: Column | str) -> Column:
    """Return a date's ISO week-numbering year, which is the year of that week's Thursday."""
    return year(date_add(monday_week_start(day), 3))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, as Spark's interval arithmetic is time zone dependent."""
    return duration // timedelta(microseconds=1)
