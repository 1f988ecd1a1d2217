"""Split and cash dividend adjustments for daily bars, and validation of splits against prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.arithmetic import is_positive_finite


def get_effective_corporate_actions(corporate_actions: DataFrame) -> DataFrame:
    """Return the latest positive, finite `split` and `cash` values per symbol and ex-date `ts`."""

    def get_latest_valid(name: str) -> Column:
        return F.max_by(
            name, F.when(is_positive_finite(F.col(name)), F.col("action_id"))
        )

    return (
        corporate_actions.dropna(subset=["ticker", "ex_date"])
        .groupBy("ticker", F.col("ex_date").alias("ts"))
        .agg(
            get_latest_valid("split_ratio").alias("split"),
            get_latest_valid("cash_amount").alias("cash"),
        )
    )


def adjust_daily_bars(daily_bars: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Back-adjust daily bars as of each symbol's last bar and include the adjustment factors.

    A corporate action adjusts the bars before its ex-date. A dividend is measured as a fraction of
    the last positive close, adjusted for any splits since, and is ignored unless that fraction is
    below 1. Bars and actions are joined into one time series with at most one row per symbol and
    calendar day.
    """
    ticker_window = Window.partitionBy("ticker")
    preceding_rows = (Window.unboundedPreceding, -1)
    past_window = ticker_window.orderBy("ts").rowsBetween(*preceding_rows)
    future_window = ticker_window.orderBy(F.desc("ts")).rowsBetween(*preceding_rows)
    since_close_window = Window.partitionBy("ticker", "last_close.ts").orderBy("ts")

    is_bar = F.isnotnull("count")
    positive_close = F.when(F.col("close") > 0, F.struct("ts", "close"))
    dividend_multiplier = 1 - F.col("cash") * _cumulative_product(
        "split", since_close_window
    ) / F.col("last_close.close")
    price_factor = F.try_divide("dividend_factor", "split_factor")
    return (
        daily_bars.join(
            get_effective_corporate_actions(corporate_actions), ["ticker", "ts"], "full"
        )
        .withColumn("last_bar", F.max(F.when(is_bar, F.col("ts"))).over(ticker_window))
        .filter("ts <= last_bar")
        .withColumn(
            "last_close", F.last(positive_close, ignorenulls=True).over(past_window)
        )
        .withColumn("kept", dividend_multiplier)
        .withColumns(
            {
                "split_factor": _cumulative_product("split", future_window),
                "dividend_factor": _cumulative_product(
                    F.when(F.col("kept") > 0, F.col("kept")), future_window
                ),
            }
        )
        .filter(is_bar)
        .select(
            "ts",
            "ticker",
            *(
                (F.col(name) * price_factor).alias(name)
                for name in ("open", "high", "low", "close")
            ),
            (F.col("volume") * F.col("split_factor")).alias("volume"),
            (F.col("vwap") * price_factor).alias("vwap"),
            "count",
            "split_factor",
            "dividend_factor",
        )
    )


def audit_splits(
    daily_bars: DataFrame, corporate_actions: DataFrame, min_jump_ratio: float = 1.4
) -> DataFrame:
    """Reconcile announced splits with overnight price jumps.

    Returns each overnight interval with an announced split or a price move, up or down, by a factor
    of at least `min_jump_ratio`. An interval runs from one bar with a positive open and close to
    the symbol's next such bar, dated `ts`. `announced_ratio` is the product of the split ratios in
    the interval, and `ex_date` is their earliest ex-date. `finding` is one of:

    - `confirmed`: adjusting for the splits narrows the price gap and leaves no jump
    - `not_shown`: splits are announced, but the price does not jump
    - `other_ratio`: the price jumps, but not by the announced ratio
    - `unannounced`: the price jumps without an announced split
    - `no_prices`: the symbol has no bar before the splits, or none on or after them

    Bars and actions are joined into one time series with at most one row per symbol and calendar
    day.
    """
    open_price, previous_close, announced_ratio = map(
        F.col, ("open", "previous_close", "announced_ratio")
    )
    valid_bars = daily_bars.filter(
        is_positive_finite(open_price) & is_positive_finite(F.col("close"))
    )
    splits = (
        get_effective_corporate_actions(corporate_actions)
        .filter("split != 1")
        .withColumn("ex_date", F.col("ts"))
    )
    ticker_window = Window.partitionBy("ticker")
    next_bar_ts = F.min(F.when(open_price.isNotNull(), F.col("ts"))).over(
        ticker_window.orderBy(F.desc("ts"))
    )
    ordered_window = ticker_window.orderBy(F.asc_nulls_last("ts"))

    implied_ratio = previous_close / open_price
    inverse_ratio = open_price / previous_close
    jump_ratio = F.greatest(implied_ratio, inverse_ratio)
    residual_ratio = F.greatest(
        F.try_divide(implied_ratio, announced_ratio), inverse_ratio * announced_ratio
    )
    finding = (
        F.when(
            announced_ratio.isNull(),
            F.when(jump_ratio >= min_jump_ratio, "unannounced"),
        )
        .when(jump_ratio.isNull(), "no_prices")
        .when(
            (residual_ratio <= jump_ratio) & (residual_ratio < min_jump_ratio),
            "confirmed",
        )
        .when(jump_ratio < min_jump_ratio, "not_shown")
        .otherwise("other_ratio")
    )
    return (
        valid_bars.join(splits, ["ticker", "ts"], "full")
        .withColumn("ts", next_bar_ts)
        .groupBy("ticker", "ts")
        .agg(
            *(F.min(name).alias(name) for name in ("open", "close", "ex_date")),
            F.product("split").alias("announced_ratio"),
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(ordered_window)
                for name in ("ts", "close")
            }
        )
        .select(
            *(
                "ticker",
                "previous_ts",
                "ts",
                "ex_date",
                previous_close,
                open_price,
                announced_ratio,
            ),
            implied_ratio.alias("implied_ratio"),
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )


def _cumulative_product(factor: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(F.product(factor).over(window), F.lit(1.0))
