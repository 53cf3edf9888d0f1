"""Extract ticker mentions from news headlines and join them to quote data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    length,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    unix_date,
    when,
)

from tickerlake.functions.binding import pushdown_barrier
from tickerlake.functions.dates import monday_week_start, month_start
from tickerlake.functions.tone import extract_ticker_clauses, tone
from tickerlake.operators.gold import weekly_aggregates
from tickerlake.operators.graphs import compute_co_occurrence_rank
from tickerlake.operators.lookups import fits_broadcast, join_lookup
from tickerlake.operators.news import articles
from tickerlake.operators.ordered import with_adjacent_days
from tickerlake.operators.quotes import (
    LOAD_ORDER,
    current_bars,
    has_bar_key,
    priced_bars,
)
from tickerlake.sources.scratch import materialize

EXCHANGE_SUFFIX = ".SA"

_TOKEN_CHARACTER = "[A-Za-z0-9]"
_NEVER_MATCH_PATTERN = "(?!)"


@dataclass(frozen=True)
class TickerMatcher:
    """Matches watchlist tickers against whole tokens in article titles."""

    tickers: DataFrame
    candidate_pattern: str

    @classmethod
    def of(cls, watchlist: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> "TickerMatcher":
        """Build a matcher for a watchlist.

        Pre-filtering on the tickers' character set and lengths drops nearly every ordinary word,
        so the join stays cheap when the watchlist is too large to broadcast.
        """
        ticker = regexp_extract("symbol", rf"\A({_TOKEN_CHARACTER}+)\Q{suffix}\E\z", 1)
        tickers = watchlist.select("symbol", ticker.alias("ticker")).filter(
            col("ticker") != ""
        )
        charset, min_length, max_length = (
            tickers.select(
                length("ticker").alias("length"), explode(split("ticker", ""))
            )
            .agg(array_join(collect_set("col"), ""), F.min("length"), F.max("length"))
            .first()
        )
        ticker_pattern = f"[{charset}]{{{min_length},{max_length}}}+"
        token_pattern = f"(?<!{_TOKEN_CHARACTER}){ticker_pattern}(?!{_TOKEN_CHARACTER})"
        return cls(tickers, token_pattern if charset else _NEVER_MATCH_PATTERN)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Explode batch or streaming rows by each distinct candidate ``ticker`` in the title."""
        tokens = regexp_extract_all("title", lit(self.candidate_pattern), 0)
        return df.withColumn("ticker", explode(array_distinct(tokens)))

    def watched(self, candidates: DataFrame) -> DataFrame:
        """Filter candidates to the watchlist and replace ``ticker`` with ``symbol``."""
        if not fits_broadcast(self.tickers):
            candidates = materialize(candidates)
        return join_lookup(candidates, self.tickers, "ticker").drop("ticker")


def extract_article_mentions(
    news: DataFrame, watchlist: DataFrame, *value_cols: str
) -> DataFrame:
    """Return one row per article and symbol mentioned in its first title, with ``value_cols``."""
    matcher = TickerMatcher.of(watchlist)
    candidates = matcher.candidates(
        articles(news, *dict.fromkeys(("title", *value_cols)))
    )
    return matcher.watched(candidates.select("link", "news_day", "ticker", *value_cols))


def join_weekly_quotes_with_news(
    history: DataFrame, news: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Join weekly trading aggregates with news coverage counts for each watchlist symbol."""
    weekly_quotes = (
        current_bars(history, "close", "volume")
        .groupBy("symbol", monday_week_start("trade_date").alias("week_start"))
        .agg(count("*").alias("trading_days"), *weekly_aggregates())
        .join(watchlist.select("symbol"), "symbol")
    )
    weekly_news = (
        extract_article_mentions(news, watchlist, "source")
        .groupBy("symbol", monday_week_start("news_day").alias("week_start"))
        .agg(
            count("*").alias("article_count"),
            count_distinct("source").alias("source_count"),
        )
    )
    joined = weekly_quotes.join(weekly_news, ["symbol", "week_start"], "full")
    return joined.fillna(0, ["trading_days", "article_count", "source_count"])


def compute_price_reaction(
    history: DataFrame, news: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute the return from the last close before each mention's day to the first after it."""
    closes = priced_bars(history).select(
        "symbol",
        col("trade_date").alias("news_day"),
        struct("trade_date", "close").alias("value"),
    )
    return _join_mentions_to_adjacent_days(closes, news, watchlist).select(
        "link",
        "symbol",
        "news_day",
        col("before.trade_date").alias("before_date"),
        col("before.close").alias("before_close"),
        col("after.trade_date").alias("after_date"),
        col("after.close").alias("after_close"),
        (col("after.close") / col("before.close") - 1).alias("reaction"),
    )


def get_point_in_time_quotes(
    history: DataFrame, news: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the latest close ingested before the day of each mention."""
    running_window = Window.partitionBy("symbol").orderBy("news_day")
    as_of_quotes = (
        history.filter(has_bar_key() & col("close").isNotNull())
        .groupBy("symbol", col("ingest_date").alias("news_day"))
        .agg(F.max(struct("trade_date", *LOAD_ORDER, "close")).alias("value"))
        .withColumn("value", F.max("value").over(running_window))
    )
    return _join_mentions_to_adjacent_days(as_of_quotes, news, watchlist).select(
        "link",
        "symbol",
        "news_day",
        "before.trade_date",
        "before.close",
        "before.ingest_date",
        datediff("news_day", "before.trade_date").alias("age_days"),
    )


def compute_news_volume_lift(
    history: DataFrame, news: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute each watchlist symbol's volume lift on days with a new article versus other days.

    Daily volume is normalised by its monthly geometric mean, so that a volume trend is not
    mistaken for a news effect. Only months in which the symbol was mentioned are included.
    """
    mention_days = (
        extract_article_mentions(news, watchlist)
        .select("symbol", col("news_day").alias("trade_date"), lit(True).alias("named"))
        .distinct()
    )
    month_window = Window.partitionBy("symbol", month_start("trade_date"))
    has_mention = col("named").isNotNull()
    log_excess = col("excess")
    lift = exp(avg(when(has_mention, log_excess)) - avg(when(~has_mention, log_excess)))
    return (
        current_bars(history, "volume")
        .filter(col("volume") > 0)
        .join(mention_days, ["symbol", "trade_date"], "left")
        .withColumns(
            {
                "excess": log("volume") - avg(log("volume")).over(month_window),
                "covered": bool_or(has_mention).over(month_window),
            }
        )
        .filter("covered")
        .groupBy("symbol")
        .agg(
            count_if(has_mention).alias("news_days"),
            count_if(~has_mention).alias("quiet_days"),
            lift.alias("volume_lift"),
        )
    )


def compute_sentiment_index(
    news: DataFrame, watchlist: DataFrame, days: int = 7
) -> DataFrame:
    """Compute sentiment per symbol and mention day from the clauses that mention the symbol.

    ``sentiment`` is the day's mean tone, from -1 to 1. ``trailing_sentiment`` is the mean over
    all articles in the last ``days`` calendar days, which is less noisy for low-coverage symbols.
    """
    ticker_clauses = extract_ticker_clauses("title", substring_index("symbol", ".", 1))
    daily = (
        extract_article_mentions(news, watchlist, "title")
        .select(
            "symbol", "news_day", pushdown_barrier(tone(ticker_clauses)).alias("tone")
        )
        .groupBy("symbol", "news_day")
        .agg(
            count("*").alias("article_count"),
            count_if(col("tone") > 0).alias("positive_count"),
            count_if(col("tone") < 0).alias("negative_count"),
            F.sum("tone").alias("tone"),
        )
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("news_day"))
        .rangeBetween(1 - days, 0)
    )
    return daily.withColumns(
        {
            "sentiment": col("tone") / col("article_count"),
            "trailing_sentiment": F.sum("tone").over(window)
            / F.sum("article_count").over(window),
        }
    ).drop("tone")


def compute_co_mention_rank(news: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute each symbol's PageRank centrality in the article co-mention graph."""
    # Each article has one title, so the collected list is bounded by the size of one input row.
    symbols_by_article = (
        extract_article_mentions(news, watchlist)
        .groupBy("link")
        .agg(collect_list("symbol").alias("members"))
    )
    return compute_co_occurrence_rank(symbols_by_article).withColumnRenamed(
        "node", "symbol"
    )


def _join_mentions_to_adjacent_days(
    series: DataFrame, news: DataFrame, watchlist: DataFrame
) -> DataFrame:
    mentions = materialize(extract_article_mentions(news, watchlist))
    return with_adjacent_days(mentions, series, "symbol", "news_day")
