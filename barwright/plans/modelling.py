"""Jobs that fit models to bars, trades and symbol profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.models import activity, anomalies, factors, sectors, volatility, volume
from barwright.operators.levels import DAILY_BARS
from barwright.operators.snapshots import snapshots_to_profiles, merge_profiles
from barwright.plans.inputs import load_market_data
from barwright.plans.market import daily_returns
from barwright.session import new_work_folder


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's top three statistical factors and each symbol's loadings on them."""
    return factors.return_factors(daily_returns(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast next-day variance."""
    return volatility.forecast_variance(
        load_market_data(spark, data_dir).bars(DAILY_BARS)
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, first_test_day: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict daily volume from `first_test_day` onward with a model trained on earlier bars."""
    bars = load_market_data(spark, data_dir).bars(DAILY_BARS)
    return volume.backtest_volume_model(
        bars, first_test_day, new_work_folder(spark, "volume-model")
    )


def sector_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors from symbol descriptions, training on symbols that have a SIC code."""
    snapshots = load_market_data(spark, data_dir).stored_snapshots()
    return sectors.predict_sectors(merge_profiles(snapshots_to_profiles(snapshots)))


def activity_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by their intraday trading activity profile."""
    trades = load_market_data(spark, data_dir).eligible_trades()
    return activity.cluster_profiles(activity.build_activity_profiles(trades))


def unusual_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's trading days by anomalies in volume, range, venue mix or corrections."""
    data = load_market_data(spark, data_dir)
    return anomalies.rank_anomalous_days(
        anomalies.compute_daily_features(data.stored_trades(), data.conventions)
    )
