"""Point-in-time joins of prices with symbol snapshots, avoiding look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.arithmetic import is_positive_finite
from barwright.operators.asof import join_as_of
from barwright.operators.bars import finalize_bars, merge_states
from barwright.operators.snapshots import deduplicate_snapshots, sector_from_sic_code

_SHARES_COLUMN = "weighted_shares_outstanding"
INDEX_BASE = 100


def compute_market_caps(daily_bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute daily market cap and share turnover, both null until a share count is available."""
    bars = daily_bars.filter("close > 0").selectExpr(
        "ticker", "ts AS day", "close", "volume"
    )
    valid_snapshots = snapshots.filter(is_positive_finite(F.col(_SHARES_COLUMN)))
    return _join_snapshot_as_of(
        "day", bars, valid_snapshots, _SHARES_COLUMN
    ).selectExpr(
        "ticker",
        "day",
        "close",
        "snapshot_date",
        f"{_SHARES_COLUMN} AS shares",
        f"close * {_SHARES_COLUMN} AS market_cap",
        f"volume / {_SHARES_COLUMN} AS turnover",
    )


def build_security_monthly_bars(
    daily_states: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build monthly bars per security ID, merging renamed symbols and separating reused ones."""
    valid_snapshots = snapshots.filter("ticker != '' AND composite_figi != ''")
    matched_states = _join_snapshot_as_of(
        "ts", daily_states, valid_snapshots, "composite_figi"
    ).filter("composite_figi IS NOT NULL")
    month = F.trunc("ts", "month").alias("ts")
    ticker_states = merge_states(matched_states, [month, "composite_figi", "ticker"])
    security_states = merge_states(
        ticker_states, ["ts", "composite_figi"], tickers=F.count("*")
    )
    return finalize_bars(security_states, ["ts", "composite_figi", "tickers"])


def sector_returns(returns: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute daily sector returns and index levels, weighted by previous-close market cap."""
    valid_snapshots = snapshots.filter(
        F.isnotnull("sic_code") & is_positive_finite(F.col(_SHARES_COLUMN))
    )
    weight = F.col("previous_close") * F.col(_SHARES_COLUMN)
    cumulative_growth = F.product(1 + F.col("weighted_ret")).over(
        Window.partitionBy("sector").orderBy("day")
    )
    return (
        _join_snapshot_as_of(
            "previous_day", returns, valid_snapshots, "sic_code", _SHARES_COLUMN
        )
        .filter("sic_code IS NOT NULL")
        .groupBy(sector_from_sic_code(F.col("sic_code")).alias("sector"), "day")
        .agg(
            F.count("*").alias("members"),
            F.avg("ret").alias("equal_ret"),
            F.try_divide(F.sum(weight * F.col("ret")), F.sum(weight)).alias(
                "weighted_ret"
            ),
        )
        .withColumn("index_level", cumulative_growth * INDEX_BASE)
    )


def _join_snapshot_as_of(
    date_column: str, df: DataFrame, snapshots: DataFrame, *columns: str
) -> DataFrame:
    history = deduplicate_snapshots(snapshots, columns).withColumnRenamed(
        "ts", "snapshot_date"
    )
    return join_as_of(df, history, ["ticker"], date_column, "snapshot_date")
