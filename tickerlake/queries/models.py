"""Model training and prediction on the silver quote and news histories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerlake.models import categories, rated_tone, segments, topics, volume_forecast
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location

CATEGORY_TEST_START = date(2025, 12, 1)
FORECAST_TEST_START = date(2025, 7, 1)
TONE_TEST_START = date(2025, 12, 1)


def predict_headline_category(
    spark: SparkSession, folder: str, test_start: date = CATEGORY_TEST_START
) -> DataFrame:
    """Train a headline classifier to predict the categories that the scraper left empty."""
    news = read_input(spark, folder, "news_history")
    run = categories.train_and_evaluate(
        news, new_scratch_location(spark, "category-model"), test_start
    )
    return run.predictions.select("link", "split", "label", "predicted")


def predict_headline_tone(
    spark: SparkSession, folder: str, test_start: date = TONE_TEST_START
) -> DataFrame:
    """Train on manual labels to predict headline sentiment per symbol, with a lexicon baseline."""
    labels = read_input(spark, folder, "tone_labels")
    return rated_tone.train_and_predict(
        labels, new_scratch_location(spark, "tone-model"), test_start
    )


def forecast_trading_volume(
    spark: SparkSession, folder: str, test_start: date = FORECAST_TEST_START
) -> DataFrame:
    """Forecast each symbol's log volume one trading day ahead."""
    history = read_input(spark, folder, "quote_history")
    model_location = new_scratch_location(spark, "volume-model")
    return volume_forecast.train_and_evaluate(
        history, model_location, test_start
    ).forecasts


def cluster_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into four segments by volatility and trading activity."""
    return segments.cluster_symbols(read_input(spark, folder, "quote_history"))


def headline_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract headline topics and compute each topic's weekly share of articles."""
    return topics.compute_weekly_topic_shares(read_input(spark, folder, "news_history"))
