"""Date parsing, validation, deduplication and aggregation of daily symbol snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.feeds import TEST_SYMBOL, TICKER_FEED, Conventions
from barwright.functions.parsing import file_date, default_for_type
from barwright.functions.symbol_rules import is_test_symbol_on_date

PROFILE_COLUMNS = tuple(name for name in TICKER_FEED.columns if name != "ticker")


def add_snapshot_date(snapshots: DataFrame) -> DataFrame:
    """Add `ts`, parsed from the date prefix of `file_name`, or null if there is none."""
    return snapshots.withColumn("ts", file_date(F.col("file_name")))


def screened_snapshots(snapshots: DataFrame, conventions: Conventions) -> DataFrame:
    """Add the snapshot date and a rejection `reason`, which is null for accepted rows."""
    reason = (
        F.when(F.col("ts").isNull(), "date")
        .when(~F.col("sic_code").between(0, 2**16 - 1), "sic_code")
        .when(~F.col("total_employees").between(0, 2**32 - 1), "total_employees")
        .when(is_test_symbol_on_date(conventions.rules, "ticker", "ts"), TEST_SYMBOL)
    )
    return add_snapshot_date(snapshots).withColumn("reason", reason)


def select_valid_snapshots(screened: DataFrame) -> DataFrame:
    """Return the snapshots that passed validation, projected to the tickers table schema."""
    columns = [
        (
            name
            if name in TICKER_FEED.optional
            else F.coalesce(name, default_for_type(sql_type)).alias(name)
        )
        for name, sql_type in TICKER_FEED.columns.items()
    ]
    return screened.filter("reason IS NULL").select("ts", *columns)


def stored_snapshots(snapshots: DataFrame, conventions: Conventions) -> DataFrame:
    """Return the snapshots to store: dated, valid and non-test, including duplicates."""
    return select_valid_snapshots(screened_snapshots(snapshots, conventions))


def sector_from_sic_code(sic_code: Column) -> Column:
    """Derive the sector from a SIC code by dropping its last two digits."""
    return F.floor(sic_code / 100).cast("int")


def deduplicate_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per symbol and date, resolving conflicts with each column's maximum."""
    return snapshots.groupBy("ticker", "ts").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def snapshots_to_profiles(snapshots: DataFrame) -> DataFrame:
    """Convert each stored snapshot to a symbol profile with `first_seen` set to its date."""
    return snapshots.select(
        "ts", F.col("ts").alias("first_seen"), "ticker", *PROFILE_COLUMNS
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Return each symbol's latest profile and the date it was first seen.

    Every column is a min or max aggregate, so the result is unaffected by partitioning, ordering
    or duplicates. Nulls sort first in a struct, so a column is null only if it has no non-null
    value on the latest date.
    """
    latest_values = [
        F.max(F.struct("ts", name))[name].alias(name) for name in PROFILE_COLUMNS
    ]
    return (
        profiles.groupBy("ticker")
        .agg(
            F.max("ts").alias("ts"),
            F.min("first_seen").alias("first_seen"),
            *latest_values,
        )
        .select("ts", "first_seen", "ticker", *PROFILE_COLUMNS)
    )
