"""A per-symbol headline sentiment classifier, trained on manual ratings.

It uses only clauses that mention the symbol, and is stored and applied like the category model.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    nullif,
    signum,
    struct,
    substring_index,
    when,
)

from tickerlake.functions.dates import utc_day
from tickerlake.functions.tone import extract_ticker_clauses, tone
from tickerlake.models import categories
from tickerlake.sources.scratch import materialize

TONES = (-1, 0, 1)


def get_consensus_ratings(ratings: DataFrame) -> DataFrame:
    """Return the most frequent tone (``rated``) and the ``first_rated`` time per title and symbol.

    Ties go to the latest rating. Duplicate rows count once, and incomplete rows are ignored.
    """
    sort_key = struct("votes", "last_id", "tone")
    return (
        ratings.dropna(subset=["title", "symbol"])
        .filter(col("tone").isin(*TONES))
        .groupBy("title", "symbol", "tone")
        .agg(
            count_distinct("label_id").alias("votes"),
            F.max("label_id").alias("last_id"),
            F.min("labelled_at").alias("first_rated"),
        )
        .groupBy("title", "symbol")
        .agg(
            F.max(sort_key)["tone"].alias("rated"),
            F.min("first_rated").alias("first_rated"),
        )
    )


def train_and_predict(
    ratings: DataFrame, model_location: str, test_from: date
) -> DataFrame:
    """Train on headlines rated before ``test_from`` and save the model to a new location.

    Returns each title and symbol with its ``split`` and its ``rated``, ``predicted`` and
    ``lexicon`` tones, so both the model and the lexicon can be evaluated on the test split.
    """
    ticker_clauses = extract_ticker_clauses("title", substring_index("symbol", ".", 1))
    examples = materialize(
        get_consensus_ratings(ratings).select(
            col("title").alias("headline"),
            "symbol",
            when(utc_day("first_rated") < test_from, "train")
            .otherwise("test")
            .alias("split"),
            col("rated").alias("label"),
            coalesce(nullif(ticker_clauses, lit("")), "title").alias("title"),
        )
    )
    model = categories.train(examples.filter(col("split") == "train"), model_location)
    return categories.predict(model, examples).select(
        col("headline").alias("title"),
        "symbol",
        "split",
        col("label").alias("rated"),
        "predicted",
        signum(tone("title")).cast("int").alias("lexicon"),
    )
