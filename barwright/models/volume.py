"""Predicting a symbol's next daily volume from its earlier bars."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.analytics.returns import daily_window
from barwright.session import checkpoint_frame

MIN_HISTORY_BARS = 5

# Keeps the regression well-posed when features are collinear, as they are on short histories.
_RIDGE_PENALTY = 1e-3


def build_volume_features(daily_bars: DataFrame) -> DataFrame:
    """Build `features` and the log volume label `actual` for each bar with enough history.

    Features use only information available the day before. `naive` is the baseline forecast, the
    previous bar's log volume. A single day is noisy, so the features are mostly trailing averages
    of volume and of the more stable trade count.
    """
    history_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    windows = [
        daily_window().rowsBetween(-length, -1) for length in (1, MIN_HISTORY_BARS, 20)
    ] + [history_window]
    weekday = F.weekday("day")
    is_weekend = (weekday >= 5).cast("double")
    features = [
        *(
            F.avg(column).over(window)
            for column in ("actual", "activity")
            for window in windows
        ),
        *((weekday == i).cast("double") for i in range(4)),
        is_weekend,
        is_weekend * F.avg("actual").over(history_window),
    ]
    return (
        daily_bars.selectExpr(
            "ticker", "ts AS day", "log1p(volume) actual", "ln(count) activity"
        )
        .select(
            "ticker",
            "day",
            "actual",
            F.lag("actual").over(daily_window()).alias("naive"),
            F.count("*").over(history_window).alias("history"),
            F.array(*features).alias("features"),
        )
        .filter(F.col("history") >= MIN_HISTORY_BARS)
        .withColumn("features", array_to_vector(F.col("features")))
        .drop("history")
    )


def train_volume_model(features: DataFrame, path: str) -> None:
    """Fit one linear model over all symbols, in closed form, and save it under a new `path`."""
    regression = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        solver="normal",
        regParam=_RIDGE_PENALTY,
    )
    regression.fit(features).save(path)


def predict_volume(features: DataFrame, path: str) -> DataFrame:
    """Score feature rows with the model saved under `path`."""
    scored = LinearRegressionModel.load(path).transform(features)
    # Round for reproducibility: floating-point summation order changes the last digits across runs.
    return scored.withColumn("predicted", F.round("predicted", 6)).drop("features")


def backtest_volume_model(
    daily_bars: DataFrame, first_test_day: date, path: str
) -> DataFrame:
    """Train on the bars before `first_test_day` and predict all bars from then on.

    Falls back to the naive forecast if the training set is empty.
    """
    features = checkpoint_frame(build_volume_features(daily_bars))
    train_df = features.filter(F.col("day") < first_test_day)
    test_df = features.filter(F.col("day") >= first_test_day)
    if train_df.isEmpty():
        return test_df.withColumn("predicted", F.col("naive")).drop("features")
    train_volume_model(train_df, path)
    return predict_volume(test_df, path)
