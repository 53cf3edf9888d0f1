"""Run the daily incremental load, applying only bronze changes to three downstream tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.news import parse_news_exports
from tickerlake.operators.quotes import parse_snapshot_bars
from tickerlake.plans import article_register, current_quotes, incremental_gold
from tickerlake.session import run_concurrently
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.ledger import SnapshotLedger
from tickerlake.sources.scratch import (
    drop_scratch_tables,
    materialize,
    scratch_parquet_options,
)
from tickerlake.sources.table import Table


@dataclass(frozen=True)
class IncrementalLake:
    """The current quotes, article registry and weekly gold tables under one root ``location``."""

    spark: SparkSession
    location: str

    @property
    def current_quotes(self) -> Table:
        """The current quotes table, with one bar per symbol and trade date."""
        return current_quotes.current_quotes_table(
            self.spark, self._folder("current_quotes")
        )

    @property
    def articles(self) -> Table:
        """The article registry table, with one row per link."""
        return article_register.article_registry_table(
            self.spark, self._folder("articles")
        )

    @property
    def weekly_gold(self) -> Table:
        """The weekly gold table, with one row per symbol, year and week."""
        return incremental_gold.weekly_table(self.spark, self._folder("weekly_gold"))

    def seed(self, bars: DataFrame, news: DataFrame) -> None:
        """Initialize the tables from silver history. Raise if snapshots were already applied."""
        gold_path = self._folder("weekly_gold")
        has_ledger = any(
            self._ledger(feed).table.exists() for feed in ("quotes", "news")
        )
        if has_ledger or incremental_gold.last_load(self.spark, gold_path):
            raise FileExistsError(
                f"The tables at {self.location} have already received snapshots."
            )
        run_concurrently(
            self.spark,
            lambda: current_quotes.load_current_quotes(
                bars, self.current_quotes.location
            ),
            lambda: article_register.load_article_registry(
                news, self.articles.location
            ),
            lambda: incremental_gold.load_weekly_gold(bars, gold_path),
        )

    def catch_up(self, quote_files: DataFrame, news_files: DataFrame) -> None:
        """Apply all snapshots added or replaced since the last run as a single batch.

        This is a no-op if nothing changed. Every step is idempotent and snapshots are marked as
        applied only at the end, so an interrupted run is safe to retry.
        """
        run_concurrently(
            self.spark,
            lambda: self._apply_quotes(quote_files),
            lambda: self._apply_news(news_files),
        )

    def _apply_quotes(self, files: DataFrame) -> None:
        ledger = self._ledger("quotes")
        if pending := ledger.pending(files):
            batch = pending.among_compared(files)
            quotes_path = self.current_quotes.location
            parsed = parse_snapshot_bars(batch)
            unkeyed_path = self._folder("unkeyed_bars")
            bars = materialize(parsed, **scratch_parquet_options(parsed))
            run_concurrently(
                self.spark,
                lambda: current_quotes.merge_snapshots(
                    batch, quotes_path, unkeyed_path, bars
                ),
                lambda: incremental_gold.add_snapshots(
                    batch, self._folder("weekly_gold"), bars
                ),
            )
            drop_scratch_tables(bars)
            ledger.record(pending)

    def _apply_news(self, files: DataFrame) -> None:
        ledger = self._ledger("news")
        if pending := ledger.pending(files):
            news = parse_news_exports(pending.among_compared(files))
            article_register.merge_articles(news, self.articles.location)
            ledger.record(pending)

    def _ledger(self, feed: str) -> SnapshotLedger:
        return SnapshotLedger(self.spark, self._folder(f"applied_{feed}"))

    def _folder(self, name: str) -> str:
        return join_path(self.location, name)
