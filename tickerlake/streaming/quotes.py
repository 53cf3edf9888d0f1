"""Streaming jobs that maintain silver quotes, the latest bars and weekly aggregates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, inline, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.functions.dates import monday_week_start
from tickerlake.operators.gold import weekly_aggregates
from tickerlake.operators.keyed import get_changed_rows, get_latest_per_key, is_update
from tickerlake.operators.quotes import BAR_KEY, LOAD_ORDER, has_bar_key, silver_quotes
from tickerlake.operators.responses import ARRIVAL_ORDER, classify_responses
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.lake import BY_TRADING_DAY
from tickerlake.sources.partitioning import Buckets, Partitioning
from tickerlake.sources.scratch import materialize
from tickerlake.sources.table import Table
from tickerlake.streaming.runner import start, start_foreach_batch

_BAR_ORDER = (*ARRIVAL_ORDER, "date_key")
_BY_SYMBOL = Buckets("symbol")


@dataclass(frozen=True)
class SilverQuoteStream:
    """Appends the bars from each incoming snapshot to the silver table.

    Spark's file sink logs the files of each batch, so every snapshot is read back exactly once.
    """

    spark: SparkSession
    location: str

    @property
    def table(self) -> Table:
        """The silver quotes table, including the ``path`` of each bar's source snapshot."""
        schema = f"path string, {schemas.BAR_SCHEMA}, partition_day string"
        return Table(
            self.spark, join_path(self.location, "quotes"), schema, BY_TRADING_DAY
        )

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw quote files."""
        day_col = BY_TRADING_DAY.name
        bars = silver_quotes(files, "path").withColumn(day_col, BY_TRADING_DAY.value())
        writer = (
            bars.hint("rebalance", day_col)
            .writeStream.format("parquet")
            .partitionBy(day_col)
        )
        return start(
            self.spark, writer.option("path", self.table.location), self.location, every
        )

    def read(self) -> DataFrame:
        """Return the stored bars."""
        return self.table.read()


@dataclass(frozen=True)
class CurrentQuoteStream:
    """Upserts the latest bar per symbol and day directly from API responses.

    The target table is the only state: each micro-batch reads the buckets for its symbols and
    months, and rewrites only those with changed bars.
    """

    spark: SparkSession
    location: str

    @property
    def table(self) -> Table:
        """The table of latest bars, including each bar's source response and date key."""
        schema = f"{schemas.BAR_SCHEMA}, response_id bigint, fetched_at timestamp, date_key string"
        path = join_path(self.location, "bars")
        by_month = Partitioning.by_month("trade_date")
        return Table(self.spark, path, schema, by_month, BAR_KEY, buckets=_BY_SYMBOL)

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of quote responses."""
        valid = classify_responses(responses).filter(col("status") == "ok")
        bars = silver_quotes(
            valid.withColumnRenamed("body", "content"), *ARRIVAL_ORDER, "date_key"
        )
        keyed_bars = bars.filter(has_bar_key()).drop("partition_day")
        return start_foreach_batch(keyed_bars, self._store, self.location, every)

    def read(self) -> DataFrame:
        """Return the stored bars."""
        return self.table.read().drop("date_key")

    def _store(self, bars: DataFrame) -> None:
        def pick_latest(old: Column, new: Column) -> Column:
            old_order, new_order = (
                struct(*(bar[c] for c in _BAR_ORDER)) for bar in (old, new)
            )
            return when(new_order > old_order, new).otherwise(old)

        table = self.table
        existing = table.read(table.partitions_of(bars))
        changes = get_changed_rows(
            existing,
            get_latest_per_key(bars, BAR_KEY, _BAR_ORDER),
            BAR_KEY,
            pick_latest,
        )
        table.upsert(materialize(changes), is_update())


@dataclass(frozen=True)
class WeeklyGoldStream:
    """Maintains weekly aggregates per symbol, accounting for duplicate and revised bars.

    A week's state holds the latest bar for each of its seven days, so a revision replaces that
    day's contribution and the state does not grow with the number of duplicates or revisions.
    """

    spark: SparkSession
    location: str

    @property
    def table(self) -> Table:
        """The weekly aggregates table, keyed by symbol and week start (Monday)."""
        schema = (
            "symbol string, week_start date, trading_days bigint, avg_close double, "
            "total_volume bigint"
        )
        by_month = Partitioning.by_month("week_start")
        keys = ("symbol", "week_start")
        path = join_path(self.location, "weeks")
        return Table(self.spark, path, schema, by_month, keys, buckets=_BY_SYMBOL)

    def start(self, history: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a silver bar stream with ``ingest_date`` and ``bar_id``."""

        def get_latest_bar(weekday: int) -> Column:
            bar_version = struct(*LOAD_ORDER, "close", "volume")
            return F.max(when(F.weekday("trade_date") == weekday, bar_version))

        weeks = (
            history.filter(has_bar_key())
            .groupBy("symbol", monday_week_start("trade_date").alias("week_start"))
            .agg(array(*map(get_latest_bar, range(7))).alias("days"))
        )
        return start_foreach_batch(weeks, self._store, self.location, every)

    def read(self) -> DataFrame:
        """Return the stored weekly aggregates."""
        return self.table.read()

    def _store(self, weeks: DataFrame) -> None:
        self.table.upsert_changed(
            weeks.select("symbol", "week_start", inline(array_compact("days")))
            .groupBy("symbol", "week_start")
            .agg(count("*").alias("trading_days"), *weekly_aggregates())
        )
