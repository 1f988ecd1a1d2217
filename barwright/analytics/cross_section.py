"""Daily and monthly cross-sectional analytics: rankings, market breadth and index weights.

Each period has one row per symbol, so ranks and medians are computed in range slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.arithmetic import floor_div, relative_change
from barwright.operators.slices import add_running_aggregates
from barwright.session import checkpoint_frame

QUINTILES = 5


def top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Spark keeps only the top rows of each partition."""
    rank_window = Window.partitionBy("day", "side").orderBy(
        F.abs("ret").desc(), F.desc("volume"), "ticker"
    )
    return (
        returns.filter("ret != 0")
        .withColumn("side", F.when(F.col("ret") > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("day", "side", "place", "ticker", "close", "volume", "ret")
    )


def compute_market_breadth(returns: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, their volumes, median return and advance-decline line."""
    moves = returns.selectExpr(
        "day", "ret", "volume", "sign(close - previous_close) AS move"
    )
    daily_breadth = (
        add_running_aggregates(moves, ["day"], ["ret"])
        .groupBy("day")
        .agg(
            F.expr("count_if(move > 0) AS advancers"),
            F.expr("count_if(move < 0) AS decliners"),
            F.expr("count_if(move = 0) AS unchanged"),
            F.expr("sum(if(move > 0, volume, 0)) AS up_volume"),
            F.expr("sum(if(move < 0, volume, 0)) AS down_volume"),
            F.expr(
                "avg(ret) FILTER (WHERE abs(2 * position + 1 - group_size) <= 1) AS median_ret"
            ),
        )
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    ad_line = F.sum(F.col("advancers") - F.col("decliners")).over(Window.orderBy("day"))
    return daily_breadth.withColumn("ad_line", ad_line)


def select_liquid_universe(daily_bars: DataFrame, min_days: int = 10) -> DataFrame:
    """Select each month's top liquidity quintile of symbols traded on at least `min_days` days."""
    candidates = (
        daily_bars.groupBy(F.trunc("ts", "month").alias("month"), "ticker")
        .agg(
            F.count("*").alias("days"), F.median("liquidity").alias("median_liquidity")
        )
        .filter(F.col("days") >= min_days)
    )
    # Round so that floating-point error, which depends on summation order, cannot break ties.
    rounded_liquidity = F.format_string("%.11e", "median_liquidity").cast("double")
    previous_month = F.lag("month").over(Window.partitionBy("ticker").orderBy("month"))
    return (
        add_running_aggregates(
            candidates.withColumn("key", -rounded_liquidity),
            ["month"],
            ["key", "ticker"],
        )
        .filter(F.col("position") * QUINTILES < F.col("group_size"))
        .select(
            "month",
            "ticker",
            (F.col("position") + 1).cast("int").alias("place"),
            "days",
            "median_liquidity",
            (~previous_month.eqNullSafe(F.add_months("month", -1))).alias("is_new"),
        )
    )


def compute_momentum_quintiles(monthly_bars: DataFrame) -> DataFrame:
    """Bucket symbols into quintiles by monthly return and compute their mean next-month return."""
    ticker_window = Window.partitionBy("ticker").orderBy("ts")
    has_next_month = F.lead("ts").over(ticker_window) == F.add_months("ts", 1)
    signals = (
        monthly_bars.filter("open > 0 AND close > 0")
        .withColumn(
            "next_close", F.when(has_next_month, F.lead("close").over(ticker_window))
        )
        .select(
            F.col("ts").alias("month"),
            "ticker",
            relative_change("close", "open").alias("signal"),
            relative_change("next_close", "close").alias("next_ret"),
        )
    )
    quintile = 1 + floor_div(F.col("position") * QUINTILES, F.col("group_size"))
    return (
        add_running_aggregates(signals, ["month"], ["signal", "ticker"])
        .groupBy("month", quintile.cast("int").alias("quintile"))
        .agg(
            F.count("*").alias("members"),
            F.avg("signal").alias("mean_signal"),
            F.count("next_ret").alias("survivors"),
            F.avg("next_ret").alias("mean_next_ret"),
        )
    )


def capped_index_weights(
    market_caps: DataFrame, cap_multiple: float = 5.0
) -> DataFrame:
    """Compute daily market-cap weights, capped at `cap_multiple` times the equal weight.

    Iteratively redistributing the excess weight converges to the largest symbols at the cap and the
    rest weighted proportionally. This computes that result directly: a symbol is capped if and only
    if it would exceed the cap with all larger symbols capped and the remaining weight allocated pro
    rata across it and the smaller symbols.
    """
    if cap_multiple <= 1:
        raise ValueError("weights cannot add up to 1 below a cap of the equal weight")
    constituents = checkpoint_frame(
        market_caps.filter("market_cap IS NOT NULL").select(
            "day", "ticker", "market_cap"
        )
    )
    market_cap = F.col("market_cap")
    max_weight = cap_multiple / F.col("group_size")
    remaining_weight = 1 - max_weight * (F.col("group_size") - 1 - F.col("position"))
    is_capped = market_cap * remaining_weight > max_weight * (
        market_cap + F.zeroifnull("smaller")
    )
    daily_totals = (
        add_running_aggregates(
            constituents, ["day"], ["market_cap"], smaller=(F.sum, market_cap)
        )
        .groupBy("day", max_weight.alias("cap"))
        .agg(
            F.sum(market_cap).alias("total"),
            F.count_if(is_capped).alias("at_cap"),
            F.sum(F.when(~is_capped, market_cap)).alias("below_cap"),
        )
    )
    # `daily_totals` has one row per calendar day, so it is small enough to broadcast.
    return constituents.join(F.broadcast(daily_totals), "day").selectExpr(
        *constituents.columns,
        "try_divide(market_cap, total) AS raw_weight",
        "least(cap, try_divide(market_cap * (1 - at_cap * cap), below_cap)) AS weight",
    )
