"""A naive Bayes classifier that predicts a headline's category from its words.

The model is stored as two tables, and titles are scored by joining to them. This retains every
word and label, regardless of cardinality, without collecting them on a single machine.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log1p,
    md5,
    nullif,
    struct,
    when,
)

from tickerlake.functions.text import terms
from tickerlake.functions.unicode_forms import normalize_text
from tickerlake.operators.lookups import fits_broadcast, join_lookup
from tickerlake.operators.news import articles
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_SMOOTHING = 0.1


@dataclass(frozen=True)
class CategoryModel:
    """Log-space parameters. ``labels`` holds each label's ``prior`` and ``unseen`` word likelihood.

    ``weights`` holds the ``gain`` over an unseen word for each observed word and label pair.
    """

    labels: DataFrame
    weights: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "CategoryModel":
        """Load a model saved by ``train``."""
        return cls(
            *(
                spark.read.parquet(join_path(location, name))
                for name in ("labels", "weights")
            )
        )


@dataclass(frozen=True)
class CategoryRun:
    """Per-article predictions (``split``, ``label``, ``predicted``) and the test accuracy."""

    predictions: DataFrame
    accuracy: float | None


def label_and_split_articles(news: DataFrame, test_from: date) -> DataFrame:
    """Label titled articles with their normalized category and assign a time-based split."""
    label = nullif(normalize_text("category"), lit(""))
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("news_day") < test_from, "train")
        .otherwise("test")
    )
    return (
        articles(news, "title", "category")
        .filter(col("title").isNotNull())
        .withColumn("label", label)
        .select("link", "title", split.alias("split"), "label")
    )


def train(examples: DataFrame, location: str) -> CategoryModel:
    """Fit the model on ``title`` word counts per ``label`` and save it to a new ``location``."""
    counts = materialize(
        examples.select("label", _explode_title_words())
        .groupBy("word", "label")
        .count()
    )
    vocabulary_size = max(counts.select("word").distinct().count(), 1)
    smoothed_total = coalesce(F.sum("count"), lit(0)) + _SMOOTHING * vocabulary_size
    labels = (
        counts.unionByName(examples.select("label"), allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.log(count_if(col("word").isNull())).alias("prior"),
            F.log(_SMOOTHING / smoothed_total).alias("unseen"),
        )
    )
    weights = counts.select(
        "word", "label", log1p(col("count") / _SMOOTHING).alias("gain")
    )
    weights.write.parquet(join_path(location, "weights"))
    labels.write.parquet(join_path(location, "labels"))
    return CategoryModel.load(examples.sparkSession, location)


def predict(model: CategoryModel, headlines: DataFrame) -> DataFrame:
    """Add the ``predicted`` category for each row's ``title``, or null if the model is empty.

    Picks the most likely label seen with any of the title's words, or else the majority class.
    Each distinct title is scored once. Adaptive execution handles join skew from frequent words.
    """
    keyed = headlines.withColumn("title_key", md5(coalesce("title", lit(""))))
    words = materialize(
        keyed.select("title_key", "title")
        .distinct()
        .select("title_key", _explode_title_words())
    )
    known_words = join_lookup(
        words, materialize(model.weights.select("word").distinct()), "word"
    )
    with_counts = known_words.withColumn(
        "known", count("*").over(Window.partitionBy("title_key"))
    )
    weights = (
        broadcast(model.weights) if fits_broadcast(model.weights) else model.weights
    )
    score = F.round(col("prior") + col("known") * col("unseen") + col("gain"), 9)
    gains = materialize(
        materialize(with_counts)
        .join(weights, "word")
        .groupBy("title_key", "known", "label")
        .agg(F.sum("gain").alias("gain"))
    )
    best_labels = materialize(
        join_lookup(gains, model.labels, "label")
        .groupBy("title_key")
        .agg(_argmax_label(score))
    )
    majority_label = model.labels.agg(_argmax_label(col("prior"))).first().predicted
    predicted = coalesce("predicted", lit(majority_label)).alias("predicted")
    return join_lookup(keyed, best_labels, "title_key", how="left").select(
        *headlines.columns, predicted
    )


def predict_with_saved(model_location: str, headlines: DataFrame) -> DataFrame:
    """Run ``predict`` with a model saved by ``train_and_evaluate``."""
    return predict(
        CategoryModel.load(headlines.sparkSession, model_location), headlines
    )


def train_and_evaluate(
    news: DataFrame, model_location: str, test_from: date
) -> CategoryRun:
    """Train on articles before ``test_from``, save the model and evaluate it on the rest.

    ``model_location`` must be new. If there is no training data, every prediction is null.
    """
    dataset = materialize(label_and_split_articles(news, test_from))
    predictions = predict(
        train(dataset.filter(col("split") == "train"), model_location), dataset
    )
    is_correct = (col("predicted") == col("label")).cast("double")
    accuracy = (
        predictions.filter(col("split") == "test").agg(avg(is_correct)).first()[0]
    )
    log.info("Category accuracy on the articles from %s on: %s", test_from, accuracy)
    return CategoryRun(predictions, accuracy)


def _explode_title_words() -> Column:
    return explode(array_distinct(terms("title"))).alias("word")


def _argmax_label(score: Column) -> Column:
    """Return the highest-scoring label, breaking ties alphabetically."""
    return F.min(struct(-score, "label"))["label"].alias("predicted")
