"""Trading cost estimates and execution benchmark prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.analytics.returns import daily_window
from barwright.functions.market_time import (
    REGULAR_CLOSE,
    market_day,
    second_of_day,
    trading_session,
)


def compute_execution_benchmarks(minute_bars: DataFrame) -> DataFrame:
    """Compute each symbol's daily open, close, VWAP and TWAP over regular trading hours.

    For TWAP, each close is weighted by the time until the next bar or the end of the session.
    """
    bar_second = second_of_day(F.col("ts"))
    day_window = Window.partitionBy("ticker", "day").orderBy("ts")
    return (
        minute_bars.filter(trading_session(F.col("ts")) == "regular")
        .withColumn("day", market_day(F.col("ts")))
        .withColumn(
            "stands_for",
            F.lead(bar_second, default=REGULAR_CLOSE).over(day_window) - bar_second,
        )
        .groupBy("ticker", "day")
        .agg(
            F.count("*").alias("traded_minutes"),
            F.min_by("open", "ts").alias("open"),
            F.max_by("close", "ts").alias("close"),
            F.expr("try_divide(sum(liquidity), sum(volume)) AS vwap"),
            F.expr("sum(close * stands_for) / sum(stands_for) AS twap"),
        )
    )


def estimate_trading_costs(
    daily_bars: DataFrame, min_reliable_days: int = 10
) -> DataFrame:
    """Estimate each symbol's monthly bid-ask spread and price impact without quote data.

    `spread` is a fraction of the price, derived from the distance between a close and the midpoints
    of that day's and the next day's high-low ranges (Abdi and Ranaldo, 2017). `impact_per_million`
    is the mean absolute log return per million dollars traded (Amihud, 2002).

    Every month with a bar has a row. `days` counts the month's bars with positive prices that
    follow another such bar. `status` is 'few days' if that count is below `min_reliable_days`, or
    'no estimate', with null estimates, if it is zero.
    """
    log_prices = F.when(
        F.col("low") > 0,
        F.expr("struct(ln(close) AS close, (ln(high) + ln(low)) / 2 AS mid)"),
    )
    deviation_product = F.expr("(prior.close - prior.mid) * (prior.close - own.mid)")
    spread = 2 * F.sqrt(F.when(deviation_product < 0, 0).otherwise(deviation_product))
    impact = F.expr("try_divide(abs(own.close - prior.close), liquidity / 1e6)")
    past_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    day_count = F.col("days")
    status = F.when(day_count == 0, "no estimate").when(
        day_count < min_reliable_days, "few days"
    )
    return (
        daily_bars.select(
            "ticker", F.col("ts").alias("day"), "liquidity", log_prices.alias("own")
        )
        .withColumn("prior", F.last("own", ignorenulls=True).over(past_window))
        .groupBy("ticker", F.trunc("day", "month").alias("month"))
        .agg(
            F.count(spread).alias("days"),
            F.avg(spread).alias("spread"),
            F.avg(impact).alias("impact_per_million"),
        )
        .withColumn("status", status.otherwise("estimated"))
    )
