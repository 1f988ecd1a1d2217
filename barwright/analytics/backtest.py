"""Backtest of a channel breakout strategy over the full history of minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.arithmetic import floor_div, relative_change
from barwright.functions.market_time import DAY
from barwright.operators.slices import add_running_aggregates
from barwright.session import checkpoint_frame


def backtest_breakout(
    bars: DataFrame, entry_bars: int = 20, exit_bars: int = 10, block_bars: int = 10_000
) -> DataFrame:
    """Buy on a close above the last `entry_bars` highs; sell below the last `exit_bars` lows.

    Orders are filled at the next bar's open with no transaction costs. Open positions have null
    exit columns. A bar cannot trigger both signals, so a position is open exactly when the latest
    signal was a buy, and no state needs to be carried between bars. Signals are computed in blocks
    of `block_bars` bars, and only the few that change the position are shuffled to a single task
    per symbol.
    """
    if not 1 <= min(entry_bars, exit_bars) <= max(entry_bars, exit_bars) < block_bars:
        raise ValueError(
            "entry_bars and exit_bars must be at least 1 and less than block_bars"
        )
    block_window = Window.partitionBy("ticker", "block").orderBy("position")
    is_breakout = F.col("close") > F.max("high").over(
        block_window.rowsBetween(-entry_bars, -1)
    )
    is_breakdown = F.col("close") < F.min("low").over(
        block_window.rowsBetween(-exit_bars, -1)
    )
    signal = F.when(is_breakout & (F.col("position") >= entry_bars), True).when(
        is_breakdown, False
    )
    orders = (
        _split_into_overlapping_blocks(
            bars.filter("low > 0"), block_bars, lead_in=max(entry_bars, exit_bars) + 1
        )
        .withColumn("signal", signal)
        .withColumn("buys", F.lag("signal").over(block_window))
        .filter(
            F.isnotnull("buys") & (F.col("position") >= F.col("block") * block_bars)
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy("position")
    return (
        _filter_direction_changes(
            _filter_direction_changes(orders, block_window), ticker_window
        )
        .select(
            "ticker",
            F.col("ts").alias("entry_ts"),
            F.col("open").alias("entry_price"),
            F.lead("ts").over(ticker_window).alias("exit_ts"),
            F.lead("open").over(ticker_window).alias("exit_price"),
            "buys",
        )
        .filter("buys")
        .withColumn("ret", relative_change("exit_price", "entry_price"))
        .drop("buys")
    )


def _split_into_overlapping_blocks(
    bars: DataFrame, block_size: int, lead_in: int
) -> DataFrame:
    """Number each symbol's bars and assign them to blocks with `lead_in` bars of lookback."""
    week = floor_div(F.unix_seconds("ts"), 7 * DAY).alias("week")
    bars_with_week = checkpoint_frame(
        bars.select("ticker", "ts", "open", "high", "low", "close", week)
    )
    position = F.col("position")
    block_ids = F.sequence(
        floor_div(position, block_size), floor_div(position + lead_in, block_size)
    )
    return add_running_aggregates(
        bars_with_week, ["ticker"], ["ts"], "week"
    ).withColumn("block", F.explode(block_ids))


def _filter_direction_changes(orders: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep only the orders whose side differs from that of the previous order."""
    previous_side = F.lag("buys").over(window)
    return orders.withColumn("previous", previous_side).filter(
        "buys IS DISTINCT FROM previous"
    )
