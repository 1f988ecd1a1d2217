"""Jobs that validate, normalize, filter and deduplicate the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import quality, rule_review
from barwright.feeds import TRADE_FEED, Conventions
from barwright.operators import snapshots, trades
from barwright.session import new_work_folder
from barwright.sources import manifest
from barwright.sources.raw_tables import RawTables
from barwright.warehouse.store import Store
from barwright.warehouse.tables import QUARANTINE_TABLES


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily files in the landing inventory that still need to be loaded."""
    raw = RawTables(spark, data_dir)
    files = manifest.select_feed_files(
        raw.read("landing_files"), manifest.DEFAULT_FOLDERS
    )
    return manifest.get_pending_files(files, raw.read("load_log"))


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trade reports and return them with their rejection reason."""
    reports = RawTables(spark, data_dir).read("raw_trades")
    store = Store(spark, new_work_folder(spark, "quarantine"))
    quarantine_table = QUARANTINE_TABLES[TRADE_FEED.name]
    store.append(quarantine_table, trades.get_invalid_reports(reports, Conventions()))
    return trades.fill_defaults(store.read(quarantine_table)).select(
        "file_name", "ticker", "sip_timestamp", "sequence_number", "reason"
    )


def validate_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid ticker snapshots with their raw values and rejection reason."""
    raw_snapshots = RawTables(spark, data_dir).read("raw_tickers")
    return (
        snapshots.screened_snapshots(raw_snapshots, Conventions(rules=()))
        .filter("reason IS NOT NULL")
        .select("file_name", "ticker", "sic_code", "total_employees", "reason")
    )


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all valid reports to the trades table columns, including test symbols."""
    raw = RawTables(spark, data_dir)
    conventions = Conventions(venues=raw.venues)
    valid_trades = trades.get_valid_trades(raw.read("raw_trades"), conventions)
    return trades.format_for_export(
        trades.decode_trades(valid_trades, conventions)
    ).drop("day")


def trade_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw trade ID to its unsigned 64-bit value."""
    return quality.build_id_mapping(RawTables(spark, data_dir).read("raw_trades"))


def is_test_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the test-symbol check as a SQL function and count its matches in both feeds."""
    raw = RawTables(spark, data_dir)
    rules = raw.conventions.rules
    return rule_review.count_matched_rows(
        raw.read("raw_trades"), raw.read("raw_tickers"), rules
    )


def is_test_ticker_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partial and full matches of the test-symbol rules for each listed symbol."""
    raw = RawTables(spark, data_dir)
    return rule_review.compare_partial_and_full_matches(
        raw.read("raw_tickers"), raw.conventions.rules
    )


def eligible_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that are eligible for bar aggregation."""
    eligible = RawTables(spark, data_dir).eligible_trades()
    return eligible.select(
        "ticker", "day", "ts_ns", "seqnum", "price", "size", "exchange"
    )


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid trade reports within and across files."""
    reports = RawTables(spark, data_dir).read("raw_trades")
    key_columns = (
        "ticker",
        "sip_timestamp",
        "sequence_number",
        "exchange",
        "id",
        "price",
        "size",
    )
    return quality.deduplicate_reports(reports, Conventions()).select(
        *key_columns, "file_name", "copies"
    )
