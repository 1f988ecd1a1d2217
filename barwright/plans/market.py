"""Daily and monthly analytics jobs, per symbol and market-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import cross_section, fundamentals, peers, returns
from barwright.operators.levels import DAILY_BARS, MONTHLY_BARS
from barwright.plans.inputs import load_market_data


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close and overnight returns."""
    return returns.daily_returns(load_market_data(spark, data_dir).bars(DAILY_BARS))


def rolling_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day moving average, price channel, VWAP and relative volume."""
    return returns.compute_rolling_stats(
        load_market_data(spark, data_dir).bars(DAILY_BARS)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's returns on those of the most traded symbol."""
    return returns.compute_market_beta(
        load_market_data(spark, data_dir).bars(DAILY_BARS)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return cross_section.top_movers(daily_returns(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners and the advance-decline line."""
    return cross_section.compute_market_breadth(daily_returns(spark, data_dir))


def liquid_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each month's top liquidity quintile of regularly traded symbols."""
    return cross_section.select_liquid_universe(
        load_market_data(spark, data_dir).bars(DAILY_BARS)
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month performance for each quintile of symbols ranked by monthly return."""
    return cross_section.compute_momentum_quintiles(
        load_market_data(spark, data_dir).bars(MONTHLY_BARS)
    )


def market_cap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time market capitalization and share turnover."""
    data = load_market_data(spark, data_dir)
    return fundamentals.compute_market_caps(
        data.bars(DAILY_BARS), data.stored_snapshots()
    )


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weights for a value-weighted index with a per-symbol weight cap."""
    return cross_section.capped_index_weights(market_cap_daily(spark, data_dir))


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily value-weighted sector returns and indexes."""
    data = load_market_data(spark, data_dir)
    returns_df = returns.daily_returns(data.bars(DAILY_BARS))
    return fundamentals.sector_returns(returns_df, data.stored_snapshots())


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top three industry peers by return correlation."""
    data = load_market_data(spark, data_dir)
    returns_df = returns.daily_returns(data.bars(DAILY_BARS))
    return peers.find_correlated_peers(returns_df, data.stored_snapshots())
