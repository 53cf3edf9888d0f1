"""Gold layer aggregates: weekly quotes and daily news.

Neither deduplicates silver rows, so a bar or document is counted once per snapshot containing it.
``quote_quality.compute_weekly_overcount`` measures the effect; ``prices.compute_weekly_candles``
and ``headlines.count_daily_new_articles`` are the deduplicated alternatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, weekofyear, year


def gold_week_columns() -> tuple[Column, Column]:
    """Return the calendar ``year`` and ISO ``week`` of ``trade_date``.

    This combination puts 30 December 2024 into week 1 of 2024, together with early January 2024.
    Published gold tables are keyed this way.
    """
    return year("trade_date").alias("year"), weekofyear("trade_date").alias("week")


def weekly_aggregates() -> tuple[Column, Column]:
    """Return the ``avg_close`` and ``total_volume`` aggregate expressions. Both ignore nulls."""
    return avg("close").alias("avg_close"), F.sum("volume").alias("total_volume")


def weekly_quotes(bars: DataFrame) -> DataFrame:
    """Compute mean close and total volume per symbol, year and week, keeping null keys."""
    return bars.groupBy("symbol", *gold_week_columns()).agg(*weekly_aggregates())


def daily_news(news: DataFrame) -> DataFrame:
    """Count rows per collection day and category, keeping null keys."""
    return news.groupBy("partition_day", "category").agg(count("*").alias("news_count"))
