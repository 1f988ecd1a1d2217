"""Data quality reports for the input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import clipping, delivery, quality, sketches, spikes
from barwright.plans.inputs import load_market_data
from barwright.sources.raw_tables import RawTables


def exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the rows of each daily file by processing outcome."""
    raw = RawTables(spark, data_dir)
    return quality.exclusion_report(raw.read("raw_trades"), raw.conventions)


def condition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly trading activity by sale condition."""
    data = load_market_data(spark, data_dir)
    return quality.compute_condition_usage(data.stored_trades(), data.conventions)


def reconcile_live_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that differ between the live feed and the official files."""
    raw = RawTables(spark, data_dir)
    return quality.reconcile_trades(
        raw.stored_trades("live_trades"), raw.stored_trades()
    )


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each day's trades were delivered and which days lack a trade or snapshot file."""
    data = load_market_data(spark, data_dir)
    return delivery.delivery_calendar(data.stored_trades(), data.stored_snapshots())


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill rate of each snapshot field and the dates on which it drops."""
    return delivery.compute_snapshot_completeness(
        load_market_data(spark, data_dir).stored_snapshots()
    )


def live_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which the live feed had no data while the market was trading."""
    raw = RawTables(spark, data_dir)
    return delivery.find_live_feed_outages(
        raw.read("live_trades"), raw.stored_trades(), raw.conventions
    )


def live_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data that finalized minute bars would miss, by day and allowed lateness."""
    return delivery.compute_late_arrival_rates(
        RawTables(spark, data_dir).eligible_trades("live_trades")
    )


def out_of_sequence_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose timestamps are out of order relative to their sequence numbers."""
    return quality.find_out_of_sequence_trades(
        load_market_data(spark, data_dir).stored_trades()
    )


def correction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link corrected and cancelled trades to their follow-up reports."""
    return quality.link_corrections(RawTables(spark, data_dir).stored_trades())


def official_close_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each official closing print with the last regular-hours trade."""
    data = load_market_data(spark, data_dir)
    return quality.official_close_check(data.stored_trades(), data.conventions)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect eligible trades whose prices are outliers relative to neighbouring trades."""
    return spikes.detect_price_spikes(
        load_market_data(spark, data_dir).eligible_trades()
    )


def clipped_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily high, low and VWAP after removing outliers by sigma clipping."""
    return clipping.compute_sigma_clipped_vwap(
        load_market_data(spark, data_dir).eligible_trades()
    )


def approx_reporting_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each venue's daily reporting latency to the consolidated feed."""
    return sketches.estimate_reporting_latency(
        load_market_data(spark, data_dir).stored_trades()
    )


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter symbols by message count."""
    return sketches.find_heavy_hitter_tickers(
        load_market_data(spark, data_dir).stored_trades()
    )
