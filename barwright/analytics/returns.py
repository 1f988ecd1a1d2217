"""Daily time series per symbol: returns, rolling statistics and market beta."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.arithmetic import relative_change
from barwright.operators.bars import get_most_traded_symbols
from barwright.session import checkpoint_frame


def daily_window() -> WindowSpec:
    """Return a per-symbol window ordered by day. Each symbol has at most one row per day."""
    return Window.partitionBy("ticker").orderBy("day")


def has_variation(column: str) -> Column:
    """Return an aggregate testing whether values differ. Unlike a variance check, it is exact."""
    return F.min(column) < F.max(column)


def daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute close-to-close and overnight returns between successive bars with a positive close.

    Prices are not adjusted for splits or dividends, and missing days are not filled.
    """
    return (
        daily_bars.withColumnRenamed("ts", "day")
        .filter("close > 0")
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(daily_window())
                for name in ("day", "close")
            }
        )
        .filter("previous_day IS NOT NULL")
        .select(
            "ticker",
            "day",
            "previous_day",
            "close",
            "previous_close",
            "volume",
            relative_change("close", "previous_close").alias("ret"),
            relative_change("open", "previous_close").alias("overnight_ret"),
        )
    )


def collect_return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect each symbol's returns into `days` and `rets` arrays, ordered by day.

    Symbols with constant returns or fewer than `min_returns` are dropped. Dates are encoded as days
    since the epoch for use in NumPy.
    """
    observation = F.struct(F.unix_date("day").alias("days"), F.col("ret").alias("rets"))
    return (
        returns.groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(observation)).alias("series"),
            has_variation("ret").alias("varies"),
        )
        .filter(F.col("varies") & (F.size("series") >= min_returns))
        .select("ticker", "series.days", "series.rets")
    )


def compute_rolling_stats(daily_bars: DataFrame, length: int = 20) -> DataFrame:
    """Compute moving averages, price channel, VWAP and relative volume over the last `length` bars.

    All statistics are null until a symbol has that many bars.
    """
    rolling_window = daily_window().rowsBetween(1 - length, Window.currentRow)
    rolling_volume = F.sum("volume").over(rolling_window)
    statistics = {
        f"sma_{length}": F.avg("close").over(rolling_window),
        f"high_{length}": F.max("high").over(rolling_window),
        f"low_{length}": F.min("low").over(rolling_window),
        f"avg_volume_{length}": rolling_volume / length,
        f"vwap_{length}": F.try_divide(
            F.sum("liquidity").over(rolling_window), rolling_volume
        ),
        "relative_volume": F.try_divide("volume", rolling_volume / length),
    }
    has_full_window = F.row_number().over(daily_window()) >= length
    return daily_bars.withColumnRenamed("ts", "day").select(
        "ticker",
        "day",
        "close",
        *(
            F.when(has_full_window, value).alias(name)
            for name, value in statistics.items()
        ),
    )


def compute_market_beta(daily_bars: DataFrame, min_days: int = 10) -> DataFrame:
    """Regress each symbol's returns on the most traded symbol's, over matching date intervals."""
    bars = checkpoint_frame(daily_bars)
    benchmark = F.lit(next(iter(get_most_traded_symbols(bars, 1)), ""))
    returns = daily_returns(bars)
    # Safe to broadcast: a single symbol has at most one return per calendar day.
    benchmark_returns = F.broadcast(returns.filter(F.col("ticker") == benchmark))
    market_returns = benchmark_returns.selectExpr(
        "day", "previous_day", "ret AS market"
    )
    correlation = F.try_divide(
        F.covar_pop("ret", "market"), F.stddev_pop("ret") * F.stddev_pop("market")
    )
    return (
        returns.filter(F.col("ticker") != benchmark)
        .join(market_returns, ["day", "previous_day"])
        .groupBy("ticker")
        .agg(
            benchmark.alias("benchmark"),
            F.count("*").alias("days"),
            F.when(has_variation("market"), F.regr_slope("ret", "market")).alias(
                "beta"
            ),
            F.when(has_variation("market"), F.regr_intercept("ret", "market")).alias(
                "alpha"
            ),
            F.when(has_variation("market") & has_variation("ret"), correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("days") >= min_days)
    )
