"""Analytics jobs that combine trades and bars with the raw quote and corporate action tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import adjustments, quotes
from barwright.functions.symbol_rules import is_test_symbol_at_time
from barwright.operators.levels import DAILY_BARS
from barwright.sources.raw_tables import RawTables


def effective_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective spread by symbol and venue, relative to the prevailing quote."""
    raw = RawTables(spark, data_dir)
    return quotes.compute_effective_spread(raw.eligible_trades(), _read_quotes(raw))


def realized_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute realized spread earned by liquidity providers by symbol and venue."""
    raw = RawTables(spark, data_dir)
    return quotes.compute_realized_spread(raw.eligible_trades(), _read_quotes(raw))


def signed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each eligible trade as buyer-initiated or seller-initiated."""
    raw = RawTables(spark, data_dir)
    return quotes.signed_trades(raw.eligible_trades(), _read_quotes(raw))


def quoted_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted spread and depth per non-test symbol and session."""
    return quotes.compute_quoted_liquidity(
        _read_non_test_quotes(RawTables(spark, data_dir))
    )


def venue_quote_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's share of regular hours at the best bid and offer per non-test symbol."""
    return quotes.compute_venue_quote_leadership(
        _read_non_test_quotes(RawTables(spark, data_dir))
    )


def locked_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locked or crossed intervals (best bid >= best offer) for non-test symbols."""
    return quotes.find_locked_or_crossed_markets(
        _read_non_test_quotes(RawTables(spark, data_dir))
    )


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars adjusted for splits and cash dividends."""
    raw = RawTables(spark, data_dir)
    return adjustments.adjust_daily_bars(
        raw.bars(DAILY_BARS), raw.read("corporate_actions")
    )


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overnight jumps with no matching split and check announced splits against prices."""
    raw = RawTables(spark, data_dir)
    return adjustments.audit_splits(raw.bars(DAILY_BARS), raw.read("corporate_actions"))


def _read_quotes(raw: RawTables) -> DataFrame:
    return quotes.prepare_quotes(raw.read("raw_quotes"))


def _read_non_test_quotes(raw: RawTables) -> DataFrame:
    return _read_quotes(raw).filter(
        ~is_test_symbol_at_time(raw.conventions.rules, "ticker", "ts_ns")
    )
