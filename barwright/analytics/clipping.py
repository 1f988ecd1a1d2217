"""Daily price statistics with outlier trades removed by sigma clipping."""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.joins import lookup_join
from barwright.session import materialize_frame

# Prevents rounding error from flagging outliers on a day when all prices are equal.
_FLOAT_TOLERANCE = 1e-6

_GROUP_KEYS = ["ticker", "day"]


def compute_sigma_clipped_vwap(trades: DataFrame, num_sigmas: float = 3.0) -> DataFrame:
    """Compute each symbol's daily high, low and VWAP, iteratively removing all outliers.

    An outlier is more than `num_sigmas` standard deviations from the mean of the remaining prices.
    `rounds` counts the iterations that removed at least one. Trades at the same price are kept or
    removed together, so each day is first aggregated by price level. Each iteration reprocesses
    only the days that lost a price level in the previous one, a set that shrinks quickly. A day
    whose sums overflow is treated as having no outliers.
    """
    if num_sigmas < 1:
        raise ValueError(
            "clipping within one standard deviation could remove every trade"
        )
    price_levels = trades.groupBy(*_GROUP_KEYS, "price").agg(
        F.count("*").alias("trades"),
        F.sum("size").alias("volume"),
        F.lit(None).cast("bigint").alias("all_trades"),
    )
    has_outliers = _is_outlier("low") | _is_outlier("high")
    converged_dfs = []
    for iteration in itertools.count():
        # A checkpoint would propagate Spark's size estimate, which each iteration's join squares
        # until the number itself exhausts driver memory. A table's size comes from its files.
        price_levels = materialize_frame(price_levels, "rungs")
        daily_stats = materialize_frame(
            _compute_daily_stats(price_levels, num_sigmas), "clipped-days"
        )
        converged_dfs.append(
            daily_stats.filter(~has_outliers).withColumn("rounds", F.lit(iteration))
        )
        unconverged_days = daily_stats.filter(has_outliers).select(
            *_GROUP_KEYS, "all_trades", "mean", "reach"
        )
        if unconverged_days.isEmpty():
            break
        price_levels = (
            lookup_join(
                price_levels.drop("all_trades"),
                unconverged_days,
                _GROUP_KEYS,
                spread_by="price",
            )
            .filter(~_is_outlier("price"))
            .drop("mean", "reach")
        )
    removed_count = F.expr("all_trades - kept_trades AS removed_trades")
    return reduce(DataFrame.union, converged_dfs).select(
        *_GROUP_KEYS, "rounds", "kept_trades", removed_count, "high", "low", "vwap"
    )


def _is_outlier(price: str) -> Column:
    return (F.col("reach") < math.inf) & (
        F.abs(F.col(price) - F.col("mean")) > F.col("reach")
    )


def _compute_daily_stats(price_levels: DataFrame, num_sigmas: float) -> DataFrame:
    """Compute daily statistics, including the `mean` price and the maximum deviation `reach`.

    Spark has no weighted variance, and a single extreme price would make a sum of squares lose
    precision. Instead, price levels with the same trade count are aggregated together and their
    variances are pooled. For n trades there are fewer than sqrt(2n) distinct counts.
    """
    day_window = Window.partitionBy(*_GROUP_KEYS)
    variance = F.expr("sum(weight * (variance + pow(centre - mean, 2))) / sum(weight)")
    return (
        price_levels.groupBy(*_GROUP_KEYS, "all_trades", "trades")
        .agg(
            F.sum("trades").alias("weight"),
            F.avg("price").alias("centre"),
            F.var_pop("price").alias("variance"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("volume").alias("volume"),
            F.expr("sum(price * volume) AS liquidity"),
        )
        .withColumn("total", F.sum(F.col("weight") * F.col("centre")).over(day_window))
        .withColumn("mean", F.col("total") / F.sum("weight").over(day_window))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("coalesce(max(all_trades), sum(weight)) AS all_trades"),
            F.sum("weight").alias("kept_trades"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.expr("try_divide(sum(liquidity), sum(volume)) AS vwap"),
            F.max("mean").alias("mean"),
            (num_sigmas * F.sqrt(variance) + _FLOAT_TOLERANCE).alias("reach"),
        )
    )
