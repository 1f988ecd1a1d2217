"""Plans for symbol reference data: profiles, listings, renames and ticker reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.analytics import fundamentals, listings
from barwright.operators.levels import DAILY_BARS
from barwright.plans.inputs import load_market_data
from barwright.session import new_work_folder
from barwright.warehouse.maintenance import upsert_profiles
from barwright.warehouse.store import Store


def latest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current profiles table from earlier snapshots, then upsert the latest snapshot."""
    snapshots = load_market_data(spark, data_dir).stored_snapshots()
    is_latest = F.col("ts") == snapshots.agg(F.max("ts")).first()[0]
    store = Store(spark, new_work_folder(spark, "profiles"))
    upsert_profiles(store, snapshots.filter(~is_latest))
    return upsert_profiles(store, snapshots.filter(is_latest))


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history of each symbol for point-in-time lookups."""
    return listings.build_ticker_history(
        load_market_data(spark, data_dir).stored_snapshots()
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect symbols that enter or leave the active universe."""
    return listings.detect_listing_changes(
        load_market_data(spark, data_dir).stored_snapshots()
    )


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are linked by renames or ticker reuse."""
    return listings.build_symbol_lineage(
        load_market_data(spark, data_dir).stored_snapshots()
    )


def unlisted_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading in symbols that the as-of snapshot does not list as active."""
    data = load_market_data(spark, data_dir)
    return listings.find_unlisted_trading(
        data.bars(DAILY_BARS), data.stored_snapshots()
    )


def security_bars_1mo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly bars per security instead of per symbol."""
    data = load_market_data(spark, data_dir)
    return fundamentals.build_security_monthly_bars(
        data.states(DAILY_BARS), data.stored_snapshots()
    )
