"""Detection of trading days that are anomalous relative to a symbol's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.feeds import OFF_EXCHANGE_VENUE, Conventions
from barwright.operators.slices import add_running_aggregates
from barwright.operators.trades import is_eligible
from barwright.session import checkpoint_frame

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def compute_daily_features(trades: DataFrame, conventions: Conventions) -> DataFrame:
    """Compute volume, price range, off-exchange share and correction share per symbol and day."""
    price = F.when(is_eligible(conventions) & (F.col("price") > 0), F.col("price"))
    is_off_exchange = F.col("exchange") == OFF_EXCHANGE_VENUE
    return trades.groupBy("ticker", "day").agg(
        F.count("*").alias("trades"),
        F.sum(F.when(is_eligible(conventions), F.col("size")).otherwise(0)).alias(
            "volume"
        ),
        F.zeroifnull(F.log(F.max(price)) - F.log(F.min(price))).alias("price_range"),
        F.avg(is_off_exchange.cast("int")).alias("off_exchange_share"),
        F.avg((F.col("correction") != 0).cast("int")).alias("corrected_share"),
    )


def rank_anomalous_days(
    daily_features: DataFrame, min_days: int = 20, threshold: float = 4.0
) -> DataFrame:
    """Rank all days of all symbols by the largest robust z-score among their features.

    `score` is the largest absolute z-score, `reason` names its feature, and a day is `unusual` if
    the score exceeds `threshold`. `normal` names the baseline: 'own' if the symbol has at least
    `min_days` days, and otherwise 'pooled' over the whole market. Medians keep outliers from
    distorting the baseline. Each scale estimate has a floor, since a nearly constant feature would
    otherwise be flagged on the slightest change. The floors scale with the sampling error, so one
    trade in three scores lower than a hundred in three hundred.
    """
    daily_features = checkpoint_frame(daily_features)
    ticker_window = Window.partitionBy("ticker")
    features = {
        "volume": F.log1p("volume"),
        "price_range": F.col("price_range"),
        "off_exchange": F.col("off_exchange_share"),
        "corrections": F.col("corrected_share"),
    }
    scale_floors = {
        "volume": F.greatest(F.lit(0.25), 2 / F.sqrt("trades")),
        "price_range": F.lit(0.01),
        "off_exchange": 0.5 / F.sqrt("trades"),
        "corrections": 0.25 / F.sqrt("trades"),
    }
    global_medians = _approx_global_medians(daily_features, features)
    abs_deviations = {
        name: F.abs(features[name] - global_medians[name]) for name in features
    }
    global_mads = _approx_global_medians(daily_features, abs_deviations)
    has_history = F.col("days") >= min_days

    def baseline_median(value: Column, fallback: Column) -> Column:
        return F.when(has_history, F.median(value).over(ticker_window)).otherwise(
            fallback
        )

    offsets, z_scores, feature_scores = {}, {}, []
    for name, feature in features.items():
        offsets[f"{name}_offset"] = feature - baseline_median(
            feature, global_medians[name]
        )
        scale = (
            baseline_median(F.abs(f"{name}_offset"), global_mads[name]) * _MAD_TO_SIGMA
        )
        z_scores[f"{name}_z"] = F.col(f"{name}_offset") / F.greatest(
            scale, scale_floors[name]
        )
        feature_scores.append(
            F.struct(F.abs(f"{name}_z").alias("score"), F.lit(name).alias("reason"))
        )

    scored = (
        daily_features.withColumn("days", F.count("*").over(ticker_window))
        .withColumns(offsets)
        .withColumns(z_scores)
        .withColumn("worst", F.greatest(*feature_scores))
        .select(
            "worst.*",
            (F.col("worst.score") > threshold).alias("unusual"),
            *daily_features.columns,
            "days",
            F.when(has_history, "own").otherwise("pooled").alias("normal"),
            *z_scores,
        )
    )
    ranked = add_running_aggregates(scored, [], [F.desc("score"), "ticker", "day"])
    return ranked.selectExpr("position + 1 AS place", *scored.columns)


def _approx_global_medians(
    daily_features: DataFrame, exprs: dict[str, Column]
) -> dict[str, Column]:
    """Approximate each expression's median over all symbols and days with a mergeable sketch."""
    medians = daily_features.agg(
        *(F.percentile_approx(expr, 0.5) for expr in exprs.values())
    ).first()
    return {name: F.lit(median).cast("double") for name, median in zip(exprs, medians)}
