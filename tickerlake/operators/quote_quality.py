"""Data quality checks for silver quotes: invalid bars, gaps, stale symbols and overcounting."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    get,
    inline,
    lead,
    lit,
    log10,
    max_by,
    nanvl,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tickerlake.functions.numbers import is_valid_price
from tickerlake.operators.gold import gold_week_columns
from tickerlake.operators.quotes import (
    BAR_KEY,
    LOAD_ORDER,
    by_symbol_and_date,
    has_bar_key,
    priced_bars,
)
from tickerlake.schemas import PRICE_COLUMNS, VALUE_COLUMNS
from tickerlake.sources.scratch import materialize

BAR_FLAGS = ("missing_key", "missing_value", "bad_number", "bad_range", "future_date")


def flag_bars(history: DataFrame) -> DataFrame:
    """Add the ``BAR_FLAGS`` columns and ``passed``, true if no flag is set. All are non-null."""
    open_price, high, low, close = (nanvl(name, lit(None)) for name in PRICE_COLUMNS)
    flagged = history.withColumns(
        {
            "missing_key": ~has_bar_key(),
            "missing_value": _any_true(*(col(name).isNull() for name in VALUE_COLUMNS)),
            "bad_number": _any_true(
                *(~is_valid_price(col(name)) for name in PRICE_COLUMNS),
                col("volume") < 0,
            ),
            "bad_range": _any_true(
                low > high,
                open_price < low,
                open_price > high,
                close < low,
                close > high,
            ),
            "future_date": _any_true(col("trade_date") > col("ingest_date")),
        }
    )
    return flagged.withColumn("passed", ~_any_true(*map(col, BAR_FLAGS)))


def build_market_calendar(bars: DataFrame) -> DataFrame:
    """Return each distinct trade date with its previous and next dates and ``days_after`` count.

    The size depends only on the date range, about 250 rows a year, so the calendar is safe to
    sort in one task and to broadcast.
    """
    days = col("days")

    def to_calendar_row(day: Column, index: Column) -> Column:
        return struct(
            day.alias("trade_date"),
            (size(days) - 1 - index).alias("days_after"),
            get(days, index - 1).alias("previous_day"),
            get(days, index + 1).alias("next_day"),
        )

    dates = bars.select("trade_date").distinct()
    sorted_dates = dates.agg(sort_array(collect_list("trade_date")).alias("days"))
    return broadcast(sorted_dates.select(inline(transform(days, to_calendar_row))))


def compute_symbol_freshness(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute the lag in trading days of the last close for each watchlist or quoted symbol."""
    quoted = bars.filter(has_bar_key() & col("close").isNotNull())
    # One pass yields both each symbol's last date and, under a null symbol, every trading day.
    summary = materialize(
        quoted.withColumn("day", col("trade_date"))
        .groupingSets([["symbol"], ["day"]], "symbol", "day")
        .agg(F.max("trade_date").alias("trade_date"))
    )
    calendar = build_market_calendar(summary.filter(col("symbol").isNull()))
    latest = summary.filter(col("symbol").isNotNull()).join(calendar, "trade_date")
    watched = watchlist.select("symbol", lit(True).alias("watched"))
    lag = col("days_after").cast("bigint")
    state = (
        when(lag.isNull(), "never_quoted").when(lag == 0, "current").otherwise("behind")
    )
    return latest.join(watched, "symbol", "full").select(
        "symbol",
        col("watched").isNotNull().alias("watched"),
        col("trade_date").alias("last_trade_date"),
        lag.alias("days_behind"),
        state.alias("state"),
    )


def find_missing_trading_days(history: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each symbol's first and last bar."""
    bar_keys = history.filter(has_bar_key()).select(*BAR_KEY)
    calendar = build_market_calendar(bar_keys)
    gap_length = F.lag("days_after").over(by_symbol_and_date()) - col("days_after") - 1
    return (
        bar_keys.distinct()
        .join(calendar, "trade_date")
        .select(
            "symbol",
            F.lag("next_day").over(by_symbol_and_date()).alias("gap_start"),
            col("previous_day").alias("gap_end"),
            gap_length.cast("bigint").alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def build_refetch_plan(
    history: DataFrame, watchlist: DataFrame, compact_days: int = 100
) -> DataFrame:
    """Plan a backfill of the valid closes missing since each watchlist symbol's first one.

    ``request`` is "compact" if the API's compact output of ``compact_days`` bars covers the oldest
    missing trading day, "full" if it does not or the symbol has no valid close, otherwise "none".
    """
    bar_keys = materialize(priced_bars(history).select(*BAR_KEY))
    next_days_after = coalesce(lead("days_after").over(by_symbol_and_date()), lit(-1))
    has_gap = col("skipped") > 0
    gaps = (
        bar_keys.join(build_market_calendar(bar_keys), "trade_date")
        .withColumn("skipped", col("days_after") - next_days_after - 1)
        .groupBy("symbol")
        .agg(
            F.sum("skipped").alias("missing_days"),
            F.min(when(has_gap, col("next_day"))).alias("oldest_missing"),
            F.max(when(has_gap, col("days_after"))).alias("days_back"),
        )
    )
    request = (
        when(col("missing_days") == 0, "none")
        .when(col("days_back") <= compact_days, "compact")
        .otherwise("full")
    )
    return (
        watchlist.select("symbol")
        .join(gaps, "symbol", "left")
        .withColumn("request", request)
    )


def find_suspect_ticks(history: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find closes at least ``factor`` times higher or lower than both adjacent closes.

    These bars are internally consistent and pass validation; the usual cause is a dropped decimal
    comma. ``repaired_close`` rescales the close to the adjacent closes' order of magnitude.
    """
    close = col("close")
    previous_close = col("previous_close")
    next_close = col("next_close")
    too_high = (close >= factor * previous_close) & (close >= factor * next_close)
    too_low = (factor * close <= previous_close) & (factor * close <= next_close)
    decimal_shift = F.round(
        log10(close) - (log10(previous_close) + log10(next_close)) / 2
    )
    adjacent_closes = {
        "previous_close": F.lag(close).over(by_symbol_and_date()),
        "next_close": lead(close).over(by_symbol_and_date()),
    }
    outliers = (
        priced_bars(history).withColumns(adjacent_closes).filter(too_high | too_low)
    )
    return outliers.withColumn("repaired_close", close / F.pow(10.0, decimal_shift))


def compute_weekly_overcount(history: DataFrame) -> DataFrame:
    """Compare gold's weekly aggregates with those computed from deduplicated bars."""
    daily = (
        history.filter(has_bar_key())
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("copies"),
            F.sum("volume").alias("volume_sum"),
            F.sum("close").alias("close_sum"),
            count("close").alias("close_count"),
            F.max(struct(*LOAD_ORDER, "close", "volume")).alias("current"),
        )
    )
    reported_volume = F.sum("volume_sum")
    true_volume = F.sum("current.volume")
    return daily.groupBy("symbol", *gold_week_columns()).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("day_count"),
        reported_volume.alias("reported_volume"),
        true_volume.alias("true_volume"),
        try_divide(F.sum("close_sum"), F.sum("close_count")).alias(
            "reported_avg_close"
        ),
        avg("current.close").alias("true_avg_close"),
        try_divide(reported_volume, true_volume).alias("inflation"),
        (datediff(F.max("trade_date"), F.min("trade_date")) > 6).alias("mixes_weeks"),
    )


def build_revision_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with validity ranges based on ingest date."""
    ingest_window = Window.partitionBy(*BAR_KEY).orderBy("ingest_date")
    values = struct(*VALUE_COLUMNS)
    version_starts = (
        history.filter(has_bar_key())
        .groupBy(*BAR_KEY, "ingest_date")
        .agg(*(max_by(name, "bar_id").alias(name) for name in VALUE_COLUMNS))
        .withColumns(
            {
                "day_number": row_number().over(ingest_window),
                "day_count": count("*").over(Window.partitionBy(*BAR_KEY)),
                "repeats": values.eqNullSafe(F.lag(values).over(ingest_window)),
            }
        )
        .filter(~col("repeats"))
    )
    next_start = coalesce(lead("day_number").over(ingest_window), col("day_count") + 1)
    return version_starts.select(
        *BAR_KEY,
        row_number().over(ingest_window).alias("version"),
        *VALUE_COLUMNS,
        col("ingest_date").alias("valid_from"),
        lead("ingest_date").over(ingest_window).alias("valid_to"),
        (next_start - col("day_number")).alias("snapshot_days"),
    )


def _any_true(*conditions: Column) -> Column:
    return coalesce(reduce(or_, conditions), lit(False))
