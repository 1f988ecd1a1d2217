"""Jobs that build bars at each resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import intraday, microstructure
from barwright.operators import levels
from barwright.plans.inputs import load_market_data


def bars_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-second bars."""
    return load_market_data(spark, data_dir).bars(levels.SECOND_BARS)


def bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute bars."""
    return load_market_data(spark, data_dir).bars(levels.MINUTE_BARS)


def bars_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-minute bars."""
    return load_market_data(spark, data_dir).bars(levels.HALF_HOUR_BARS)


def bars_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars, spanning midnight to midnight in New York time."""
    return load_market_data(spark, data_dir).bars(levels.DAILY_BARS)


def bars_1mo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly bars."""
    return load_market_data(spark, data_dir).bars(levels.MONTHLY_BARS)


def bars_1y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly bars."""
    return load_market_data(spark, data_dir).bars(levels.YEARLY_BARS)


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars for the pre-market, regular and after-hours sessions."""
    return intraday.session_bars(load_market_data(spark, data_dir).eligible_trades())


def filled_bars_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-hours 30-minute bars with gaps forward-filled."""
    return intraday.forward_fill_bars(bars_30m(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume bars of about 10,000 shares each."""
    return microstructure.volume_bars(
        load_market_data(spark, data_dir).eligible_trades()
    )
