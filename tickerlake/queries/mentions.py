"""Analytics that join headlines to the symbols they mention."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import mentions
from tickerlake.queries.shared_sql import (
    ARTICLES_CTE,
    CURRENT_BARS_CTE,
    PRICED_BARS_CTE,
    build_mentions_cte,
)
from tickerlake.sources.inputs import read_input


def weekly_quotes_with_news(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly price, volume and news coverage for each watchlist symbol."""
    history = read_input(spark, folder, "quote_history")
    return mentions.join_weekly_quotes_with_news(
        history, *_read_news_and_watchlist(spark, folder)
    )


WEEKLY_QUOTES_WITH_NEWS_SQL = f"""
WITH {CURRENT_BARS_CTE}, {ARTICLES_CTE}, {build_mentions_cte("articles")}
SELECT symbol, date_trunc('week', coalesce(trade_date, news_day))::DATE AS week_start,
    count(trade_date) AS trading_days, avg(close) AS avg_close, sum(volume)::BIGINT AS total_volume,
    count(link) AS article_count, count(DISTINCT source) AS source_count
FROM (FROM current_bars UNION ALL BY NAME FROM mentions)
WHERE symbol IN (SELECT symbol FROM watchlist)
GROUP BY 1, 2
"""


def headline_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return from the last close before each mention date to the first close after."""
    history = read_input(spark, folder, "quote_history")
    return mentions.compute_price_reaction(
        history, *_read_news_and_watchlist(spark, folder)
    )


HEADLINE_PRICE_REACTION_SQL = f"""
WITH {PRICED_BARS_CTE}, {ARTICLES_CTE}, {build_mentions_cte("articles")}
SELECT link, m.symbol, news_day, b.trade_date AS before_date, b.close AS before_close,
    a.trade_date AS after_date, a.close AS after_close, a.close / b.close - 1 AS reaction
FROM mentions AS m
ASOF LEFT JOIN priced_bars AS b ON b.symbol = m.symbol AND b.trade_date < news_day
ASOF LEFT JOIN priced_bars AS a ON a.symbol = m.symbol AND a.trade_date > news_day
"""


def quote_known_at_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest quote ingested before each headline, avoiding backtest look-ahead bias."""
    history = read_input(spark, folder, "quote_history")
    return mentions.get_point_in_time_quotes(
        history, *_read_news_and_watchlist(spark, folder)
    )


QUOTE_KNOWN_AT_HEADLINE_SQL = f"""
WITH {ARTICLES_CTE}, {build_mentions_cte("articles")},
known AS (
    SELECT asked.symbol, news_day, trade_date, close, ingest_date
    FROM (SELECT DISTINCT symbol, news_day FROM mentions) AS asked
    JOIN quote_history ON quote_history.symbol = asked.symbol AND ingest_date < news_day
    WHERE trade_date IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asked.symbol, news_day
        ORDER BY trade_date DESC, ingest_date DESC, bar_id DESC) = 1
)
SELECT link, symbol, news_day, trade_date, close, ingest_date,
    (news_day - trade_date)::INT AS age_days
FROM mentions LEFT JOIN known USING (symbol, news_day)
"""


def news_volume_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's trading volume lift on days when a new article mentions it."""
    history = read_input(spark, folder, "quote_history")
    return mentions.compute_news_volume_lift(
        history, *_read_news_and_watchlist(spark, folder)
    )


NEWS_VOLUME_LIFT_SQL = f"""
WITH {CURRENT_BARS_CTE}, {ARTICLES_CTE}, {build_mentions_cte("articles")},
days AS (
    SELECT symbol, trade_date, ln(volume) AS level,
        EXISTS (FROM mentions WHERE mentions.symbol = bar.symbol AND news_day = trade_date) AS named
    FROM current_bars AS bar
    WHERE volume > 0
),
covered AS (
    SELECT symbol, named, level - avg(level) OVER same_month AS excess
    FROM days
    WINDOW same_month AS (PARTITION BY symbol, date_trunc('month', trade_date))
    QUALIFY bool_or(named) OVER same_month
)
SELECT symbol, count(*) FILTER (named) AS news_days, count(*) FILTER (NOT named) AS quiet_days,
    exp(avg(excess) FILTER (named) - avg(excess) FILTER (NOT named)) AS volume_lift
FROM covered
GROUP BY symbol
"""


def headline_sentiment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily sentiment index from the headlines that mention each symbol."""
    return mentions.compute_sentiment_index(*_read_news_and_watchlist(spark, folder))


def co_mention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank symbols by centrality in the headline co-mention graph."""
    return mentions.compute_co_mention_rank(*_read_news_and_watchlist(spark, folder))


def _read_news_and_watchlist(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, folder, "news_history"), read_input(
        spark, folder, "watchlist"
    )
