"""Intraday analytics: session bars, gap filling, running VWAP, volume profiles and volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.arithmetic import floor_div
from barwright.functions.market_time import (
    HALF_HOUR,
    REGULAR_CLOSE,
    REGULAR_OPEN,
    market_day,
    market_timestamp,
    second_of_day,
    trading_session,
)
from barwright.operators.bars import finalize_bars, merge_states, to_single_trade_states

_OHLC_COLUMNS = ("open", "high", "low", "close")


def session_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades into pre-market, regular and after-hours bars per symbol and day."""
    session = trading_session(F.col("ts")).alias("session")
    session_states = merge_states(
        to_single_trade_states(trades), ["ticker", "day", session]
    )
    return finalize_bars(session_states, ["ticker", "day", "session"])


def forward_fill_bars(half_hour_bars: DataFrame) -> DataFrame:
    """Return all 13 regular-session half-hour bars for every day on which a symbol traded.

    An interval with no trades is flagged as `filled` and forward-filled with the most recent close,
    which may come from any session or an earlier day.
    """
    bar_struct = F.struct("ts", *_OHLC_COLUMNS, "volume", "count")
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    slot_start = F.explode(F.lit(list(range(REGULAR_OPEN, REGULAR_CLOSE, HALF_HOUR))))
    slots = (
        _with_day(half_hour_bars)
        .groupBy("ticker", "day")
        .agg(F.sort_array(F.collect_list(bar_struct), asc=False).alias("bars"))
        .withColumn("overnight", F.lag(F.col("bars")[0]["close"]).over(ticker_window))
        .withColumn("second", slot_start)
        .withColumn("ts", market_timestamp(F.col("day"), F.col("second")))
        .withColumn(
            "latest", F.get(F.filter("bars", lambda bar: bar.ts <= F.col("ts")), 0)
        )
        .withColumn("filled", ~F.col("latest.ts").eqNullSafe(F.col("ts")))
    )
    last_close = F.coalesce("latest.close", "overnight")
    fill_values = {**dict.fromkeys(_OHLC_COLUMNS, last_close), "volume": 0, "count": 0}
    value_columns = [
        F.when(F.col("filled"), fill_value).otherwise(F.col("latest")[name]).alias(name)
        for name, fill_value in fill_values.items()
    ]
    return slots.select("ticker", "ts", *value_columns, "filled")


def compute_running_vwap(minute_bars: DataFrame) -> DataFrame:
    """Compute the cumulative intraday volume, high, low and VWAP at each bar."""
    running_window = _intraday_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day_volume = F.sum("volume").over(running_window)
    return _with_day(minute_bars).select(
        "ticker",
        "ts",
        "close",
        day_volume.alias("day_volume"),
        F.max("high").over(running_window).alias("day_high"),
        F.min("low").over(running_window).alias("day_low"),
        F.try_divide(F.sum("liquidity").over(running_window), day_volume).alias(
            "day_vwap"
        ),
    )


def compute_volume_profile(half_hour_bars: DataFrame) -> DataFrame:
    """Compute each symbol's mean share of daily volume in each half-hour slot of the day."""
    slot = floor_div(second_of_day(F.col("ts")), HALF_HOUR).cast("int")
    day_window = Window.partitionBy("ticker", "day")
    day_count = F.sum("days_opened").over(Window.partitionBy("ticker"))
    return (
        _with_day(half_hour_bars)
        .withColumns(
            {
                "day_volume": F.sum("volume").over(day_window),
                "opens_day": F.col("ts") == F.min("ts").over(day_window),
            }
        )
        .filter("day_volume > 0")
        .groupBy("ticker", slot.alias("slot"))
        .agg(
            F.count_if("opens_day").alias("days_opened"),
            F.sum("volume").alias("volume"),
            F.sum(F.col("volume") / F.col("day_volume")).alias("shares"),
        )
        .withColumn("days", day_count)
        .selectExpr("ticker", "slot", "days", "volume", "shares / days AS mean_share")
    )


def compute_realized_volatility(minute_bars: DataFrame) -> DataFrame:
    """Compute daily volatility as the square root of summed squared log returns, not annualised."""
    return (
        _with_day(minute_bars.filter("close > 0"))
        .withColumn(
            "move", F.log(F.col("close") / F.lag("close").over(_intraday_window()))
        )
        .filter("move IS NOT NULL")
        .groupBy("ticker", "day")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("realized_vol"),
            F.max(F.abs("move")).alias("largest_move"),
        )
    )


def _with_day(bars: DataFrame) -> DataFrame:
    return bars.withColumn("day", market_day(F.col("ts")))


def _intraday_window() -> WindowSpec:
    return Window.partitionBy("ticker", "day").orderBy("ts")
