"""Parse raw quote payloads into typed bars and deduplicate them by symbol and trade date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, explode, lag, row_number

from tickerlake.functions.binding import pushdown_barrier
from tickerlake.functions.dates import format_date, parse_trade_date
from tickerlake.functions.numbers import clean_price, clean_volume, is_valid_price
from tickerlake.functions.payloads import decode_payload, quote_numeric_bar_values
from tickerlake.operators.keyed import get_latest_per_key
from tickerlake.schemas import BAR_KEYS, PRICE_COLUMNS, VALUE_COLUMNS

BAR_KEY = ("symbol", "trade_date")
LOAD_ORDER = ("ingest_date", "bar_id")
SNAPSHOT_ORDER = ("ingest_date", "path", "date_key")


def decode_snapshots(files: DataFrame, *carried: str) -> DataFrame:
    """Decode each file into a ``payload`` (null if corrupt), keeping the ``carried`` columns."""
    return files.select(
        *carried, pushdown_barrier(decode_payload(col("content"))).alias("payload")
    )


def unpivot_series(files: DataFrame, *carried: str) -> DataFrame:
    """Explode each file into ``symbol``, ``date_key`` and raw ``bar`` rows, including null bars.

    The symbol always comes from the payload, not the file path.
    """
    payloads = decode_snapshots(files, *carried).select(*carried, "payload.*")
    return payloads.select(
        *carried, "symbol", explode("series").alias("date_key", "bar")
    )


def extract_raw_bars(files: DataFrame, *carried: str) -> DataFrame:
    """Extract the non-null bars from all files, preserving each value's original text."""
    stringified = files.withColumn("content", quote_numeric_bar_values(col("content")))
    return unpivot_series(stringified, *carried).filter(col("bar").isNotNull())


def silver_quotes(files: DataFrame, *carried: str) -> DataFrame:
    """Parse one typed bar per file and date. Unparseable values become null; rows are kept.

    ``carried`` lists the columns of ``files`` to keep, and may include the bar's ``date_key``.
    """
    bar = col("bar")
    bars = extract_raw_bars(
        files, *(name for name in carried if name != "date_key")
    ).select(
        *carried,
        "symbol",
        parse_trade_date(col("date_key")).alias("trade_date"),
        *(clean_price(bar[BAR_KEYS[name]]).alias(name) for name in PRICE_COLUMNS),
        clean_volume(bar[BAR_KEYS["volume"]]).alias("volume"),
    )
    return with_partition_day(bars)


def parse_snapshot_bars(files: DataFrame) -> DataFrame:
    """Parse typed bars, keeping the source file and date key for lineage."""
    return silver_quotes(files, *SNAPSHOT_ORDER).drop("partition_day")


def with_partition_day(bars: DataFrame) -> DataFrame:
    """Add the silver partition column: the trade date as a string."""
    return bars.withColumn("partition_day", format_date(col("trade_date")))


def has_bar_key() -> Column:
    """Check that ``symbol`` and ``trade_date`` are both non-null."""
    return col("symbol").isNotNull() & col("trade_date").isNotNull()


def current_bars(history: DataFrame, *value_cols: str) -> DataFrame:
    """Deduplicate by symbol and trade date, keeping ``value_cols`` from the last loaded record.

    The date range then bounds each symbol's row count regardless of duplicates, which makes the
    ``by_symbol_and_date`` window safe from skew.
    """
    columns = dict.fromkeys((*BAR_KEY, *LOAD_ORDER, *value_cols))
    keyed_bars = history.filter(has_bar_key()).select(*columns)
    return get_latest_per_key(keyed_bars, BAR_KEY, LOAD_ORDER).select(
        *BAR_KEY, *value_cols
    )


def priced_bars(history: DataFrame, *value_cols: str) -> DataFrame:
    """Return current bars whose close is finite and positive, with ``close`` and ``value_cols``."""
    return current_bars(history, "close", *value_cols).filter(
        is_valid_price(col("close"))
    )


def by_symbol_and_date() -> WindowSpec:
    """Return a window for current bars, partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add the return since the symbol's previous priced bar, regardless of date gaps."""
    previous_close = lag("close").over(by_symbol_and_date())
    return bars.withColumn("daily_return", col("close") / previous_close - 1)


def compute_daily_returns(history: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for priced bars, dropping each symbol's first bar."""
    return with_daily_return(priced_bars(history)).filter(
        col("daily_return").isNotNull()
    )


def get_latest_bars(history: DataFrame, as_of: date, count: int = 100) -> DataFrame:
    """Return each symbol's last ``count`` current bars up to ``as_of``; ``recency`` 1 is latest."""
    bars = current_bars(history.filter(col("trade_date") <= as_of), *VALUE_COLUMNS)
    recency_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    recency = row_number().over(recency_window).alias("recency")
    return bars.select(*BAR_KEY, recency, *VALUE_COLUMNS).filter(
        col("recency") <= count
    )
