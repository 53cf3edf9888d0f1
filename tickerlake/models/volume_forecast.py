"""A one-session-ahead forecast of log trading volume, from one linear model for all symbols.

Volume is mean-reverting. The features are the differences between the moving averages of log
volume over several horizons and its last value. They are independent of a symbol's scale, so all
symbols can share the coefficients.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
)

from tickerlake.operators.quotes import BAR_KEY, by_symbol_and_date, current_bars
from tickerlake.sources.scratch import materialize

log = logging.getLogger(__name__)

MIN_HISTORY = 20

_HORIZONS = (2, 5, 20, 60)
_FEATURES = [f"pull_{horizon}" for horizon in _HORIZONS]


@dataclass(frozen=True)
class ForecastRun:
    """Test set forecasts, with the RMSE of the model and of the naive (no change) baseline."""

    forecasts: DataFrame
    model_error: float | None
    naive_error: float | None


def build_volume_features(history: DataFrame) -> DataFrame:
    """Build ``actual``, ``naive`` and lagged features for each traded bar with enough history."""
    window = by_symbol_and_date()
    naive = col("naive")
    prior_count = col("seen")
    prior_sum = col("total")
    bars = (
        current_bars(history, "volume")
        .filter(col("volume") > 0)
        .select(*BAR_KEY, F.log("volume").alias("actual"))
        .withColumns(
            {
                "naive": lag("actual").over(window),
                "seen": row_number().over(window) - 1,
                "total": F.sum("actual").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
    )

    def reversion_feature(horizon: int) -> Column:
        rolling_sum = prior_sum - coalesce(
            lag(prior_sum, horizon).over(window), lit(0.0)
        )
        return try_divide(rolling_sum, least(prior_count, lit(horizon))) - naive

    features = bars.withColumns(
        dict(zip(_FEATURES, map(reversion_feature, _HORIZONS), strict=True))
    )
    return features.filter(prior_count >= MIN_HISTORY).drop("seen", "total")


def train(features: DataFrame) -> LinearRegressionModel | None:
    """Fit a model of the change in log volume, or return None if ``features`` is empty."""
    if features.isEmpty():
        return None
    examples = features.select(
        *_FEATURES, (col("actual") - col("naive")).alias("change")
    )
    regression = LinearRegression(labelCol="change", regParam=1e-4, solver="normal")
    return regression.fit(_assemble_features(examples))


def forecast(model: LinearRegressionModel | None, features: DataFrame) -> DataFrame:
    """Return the ``predicted``, ``actual`` and ``naive`` log volume of each bar.

    Falls back to the naive forecast if ``model`` is None.
    """
    if model is None:
        changes = features.withColumn("prediction", lit(0.0))
    else:
        changes = model.transform(_assemble_features(features))
    predicted = (col("naive") + col("prediction")).alias("predicted")
    return changes.select(*BAR_KEY, "actual", "naive", predicted)


def forecast_with_saved(
    model_location: str, history: DataFrame, start: date
) -> DataFrame:
    """Forecast the bars from ``start`` on with the model that ``train_and_evaluate`` saved."""
    features = build_volume_features(history).filter(col("trade_date") >= start)
    return forecast(LinearRegressionModel.load(model_location), features)


def train_and_evaluate(
    history: DataFrame, model_location: str, test_from: date
) -> ForecastRun:
    """Train on the bars before ``test_from``, save the model and evaluate it on the rest.

    ``model_location`` must not already exist.
    """
    features = materialize(build_volume_features(history))
    is_test = col("trade_date") >= test_from
    model = train(features.filter(~is_test))
    if model is None:
        log.warning("No bars to fit before %s; no model was saved.", test_from)
    else:
        model.save(model_location)
    forecasts = forecast(model, features.filter(is_test))

    def rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual")) ** 2))

    errors = forecasts.agg(rmse("predicted"), rmse("naive")).first()
    log.info("Log-volume error from %s on: model %s, naive %s", test_from, *errors)
    return ForecastRun(forecasts, *errors)


def _assemble_features(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features
    )
