"""Streaming jobs for headlines that mention watchlist symbols.

Spark's session windows and stream-stream outer joins only emit after the watermark passes, and drop
late data. These jobs persist their input instead and recompute only the time range that each
micro-batch can affect.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions.cards import LATEST_NEWS_LAYOUT, CardLayout
from tickerlake.functions.dates import to_microseconds, month_start, utc_day
from tickerlake.operators.coverage import bursts, join_next_quote
from tickerlake.operators.lookups import join_lookup
from tickerlake.operators.mentions import TickerMatcher
from tickerlake.operators.responses import classify_responses
from tickerlake.operators.scraping import scrape
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.partitioning import (
    Partitioning,
    day_partitions,
    month_partitions,
)
from tickerlake.sources.scratch import materialize
from tickerlake.sources.table import Table
from tickerlake.streaming.runner import start_foreach_batch

_SIGHTING_COLUMNS = ("page_id", "position", "symbol", "link", "seen_at")
_QUOTE_COLUMNS = ("symbol", "response_id", "quoted_at")


@dataclass(frozen=True)
class MentionBurstStream:
    """Sessionizes each symbol's mentions into bursts, split by inactivity longer than ``gap``."""

    spark: SparkSession
    location: str
    gap: timedelta = timedelta(hours=6)

    @property
    def table(self) -> Table:
        """The output table, with one row per symbol and burst."""
        schema = (
            "symbol string, burst_start timestamp, burst_end timestamp, "
            "document_count bigint, link_count bigint"
        )
        by_month = Partitioning.by_utc_month("burst_end")
        return Table(self.spark, join_path(self.location, "bursts"), schema, by_month)

    @property
    def mentions(self) -> Table:
        """The mention history, with one row per document and mentioned symbol."""
        schema = "symbol string, news_id string, collected_at timestamp, link string"
        by_month = Partitioning.by_utc_month("collected_at")
        keys = ("symbol", "news_id")
        return Table(
            self.spark, join_path(self.location, "mentions"), schema, by_month, keys
        )

    def start(
        self, news_df: DataFrame, watchlist_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of silver news and a static watchlist."""
        matcher = TickerMatcher.of(watchlist_df)
        candidates_df = matcher.candidates(news_df.dropna(subset=["collected_at"]))
        stream_df = candidates_df.select("ticker", "news_id", "collected_at", "link")
        return start_foreach_batch(
            stream_df, partial(self._store, matcher), self.location, every
        )

    def read(self) -> DataFrame:
        """Read the stored bursts, including each symbol's latest, which may still be open."""
        return self.table.read()

    def _store(self, matcher: TickerMatcher, candidates_df: DataFrame) -> None:
        incoming_df = matcher.watched(candidates_df)
        self.mentions.insert_missing(incoming_df)
        ranges_df = materialize(self._spans_to_redo(incoming_df))
        first_day, last_day = ranges_df.agg(
            utc_day(F.min("since")), utc_day(F.max("until"))
        ).first()
        if first_day is None:
            return
        months = month_partitions(first_day, last_day)

        def is_in_range(time_column: str) -> Column:
            return coalesce(
                col(time_column).between(col("since"), col("until")), lit(False)
            )

        mentions_df = join_lookup(self.mentions.read(months), ranges_df, "symbol")
        recomputed_df = bursts(
            materialize(mentions_df.filter(is_in_range("collected_at"))), self.gap
        )

        def replace_bursts(existing_df: DataFrame) -> DataFrame:
            joined_df = join_lookup(existing_df, ranges_df, "symbol", how="left")
            unaffected_df = joined_df.filter(~is_in_range("burst_start")).select(
                existing_df.columns
            )
            return unaffected_df.unionByName(recomputed_df)

        self.table.rewrite(replace_bursts, months)

    def _spans_to_redo(self, incoming_df: DataFrame) -> DataFrame:
        """Return each symbol's time range covering new mentions and any bursts within ``gap``."""
        batch_ranges_df = incoming_df.groupBy("symbol").agg(
            F.min("collected_at").alias("since"), F.max("collected_at").alias("until")
        )
        is_within_gap = (
            unix_micros("burst_end") >= unix_micros("since") - to_microseconds(self.gap)
        ) & (
            unix_micros("burst_start")
            <= unix_micros("until") + to_microseconds(self.gap)
        )
        return (
            batch_ranges_df.join(
                self._bursts_ending_after(incoming_df), "symbol", "left"
            )
            .groupBy("symbol")
            .agg(
                F.min(least("since", when(is_within_gap, col("burst_start")))).alias(
                    "since"
                ),
                F.max(greatest("until", when(is_within_gap, col("burst_end")))).alias(
                    "until"
                ),
            )
        )

    def _bursts_ending_after(self, incoming_df: DataFrame) -> DataFrame:
        """Read bursts, pruning ``burst_end`` month partitions too old for the batch to affect."""
        cutoff = timestamp_micros(
            unix_micros(F.min("collected_at")) - to_microseconds(self.gap)
        )
        first_month = incoming_df.agg(
            month_start(utc_day(cutoff)).cast("string")
        ).first()[0]
        table = self.table
        months = [
            month
            for month in table.stored_partitions()
            if first_month and month >= first_month
        ]
        return table.read(months)


@dataclass(frozen=True)
class NextQuoteStream:
    """Joins each scraped headline mention to the symbol's next successful quote response."""

    spark: SparkSession
    location: str
    patience: timedelta = timedelta(hours=24)
    layout: CardLayout = LATEST_NEWS_LAYOUT

    @property
    def table(self) -> Table:
        """One row per page, position and symbol; the quote is null if none is within ``patience``."""
        schema = (
            "page_id bigint, position int, symbol string, link string, seen_at timestamp, "
            "response_id bigint, quoted_at timestamp"
        )
        keys = ("page_id", "position", "symbol", "seen_at")
        by_day = Partitioning.by_utc_day("seen_at")
        return Table(
            self.spark, join_path(self.location, "pairs"), schema, by_day, keys
        )

    @property
    def quotes(self) -> Table:
        """The history of successful quote responses, without their payloads."""
        schema = "symbol string, response_id bigint, quoted_at timestamp"
        by_day = Partitioning.by_utc_day("quoted_at")
        return Table(
            self.spark,
            join_path(self.location, "quotes"),
            schema,
            by_day,
            ("response_id",),
        )

    def start(
        self,
        pages_df: DataFrame,
        responses_df: DataFrame,
        watchlist_df: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on listing page and quote response streams and a watchlist."""
        headlines_df = scrape(pages_df, self.layout).select(
            "page_id", col("fetched_at").alias("seen_at"), inline("headlines")
        )
        matcher = TickerMatcher.of(watchlist_df)
        sightings_df = matcher.candidates(headlines_df).drop("title", "category")
        successful_df = classify_responses(responses_df).filter(col("status") == "ok")
        quotes_df = successful_df.withColumnRenamed("fetched_at", "quoted_at").select(
            *_QUOTE_COLUMNS
        )
        events_df = sightings_df.unionByName(quotes_df, allowMissingColumns=True)
        return start_foreach_batch(
            events_df, partial(self._store, matcher), self.location, every
        )

    def read(self) -> DataFrame:
        """Read the stored headline-quote pairs."""
        return self.table.read()

    def _store(self, matcher: TickerMatcher, events_df: DataFrame) -> None:
        pairs, quotes = self.table, self.quotes
        new_quotes_df = events_df.dropna(subset=["response_id"]).select(*_QUOTE_COLUMNS)
        quotes.insert_missing(new_quotes_df)
        join_window = timedelta(days=math.ceil(self.patience / timedelta(days=1)))

        quoted_symbols_df = materialize(new_quotes_df.select("symbol").distinct())
        existing_df = pairs.read(
            _expand_day_partitions(
                quotes.partitions_of(new_quotes_df), before=join_window
            )
        )
        affected_df = join_lookup(existing_df, quoted_symbols_df, "symbol", how="semi")
        new_sightings_df = matcher.watched(
            events_df.dropna(subset=["page_id"]).drop("symbol")
        )
        sightings_df = new_sightings_df.unionByName(affected_df).select(
            *_SIGHTING_COLUMNS
        )
        candidates_df = quotes.read(
            _expand_day_partitions(pairs.partitions_of(sightings_df), after=join_window)
        )
        pairs.upsert(
            materialize(
                join_next_quote(sightings_df.distinct(), candidates_df, self.patience)
            )
        )


def _expand_day_partitions(
    days: list[str], before: timedelta = timedelta(0), after: timedelta = timedelta(0)
) -> list[str]:
    date_ranges = (
        day_partitions(day - before, day + after)
        for day in map(date.fromisoformat, days)
    )
    return sorted({day for date_range in date_ranges for day in date_range})
