"""Warehouse maintenance jobs that need only the stored tables, not the source files."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.feeds import TRADE_FEED
from barwright.functions.parsing import date_of_name
from barwright.functions.symbol_rules import (
    is_test_symbol_at_time,
    is_test_symbol_on_date,
    matches_any,
)
from barwright.operators.levels import Level
from barwright.operators.snapshots import snapshots_to_profiles, merge_profiles
from barwright.warehouse.cascade import apply_trade_changes, collect_distinct_days
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.loads import get_loaded_file_names
from barwright.warehouse.store import Store, Table, retried
from barwright.warehouse.tables import (
    PROFILES,
    ROW_TABLES,
    TICKERS,
    TRADES,
    get_bar_table,
)


def purge_test_symbols(warehouse: Warehouse) -> DataFrame:
    """Delete trades and snapshots matching the current test symbol rules, and update all levels.

    Returns the deleted trades, which may be backed by a scratch table in the shared folder. Bars
    with no remaining trades are removed.
    """
    rules = warehouse.conventions.rules
    is_test_trade = is_test_symbol_at_time(rules, "ticker", "ts_ns")
    is_test_snapshot = is_test_symbol_on_date(rules, "ticker", "ts")
    with warehouse.store.update() as update:
        symbol_filter = matches_any(rules, "ticker")
        deleted = apply_trade_changes(
            update, warehouse.conventions, remove=is_test_trade, symbols=symbol_filter
        )
        if days := collect_distinct_days(
            update.read(TICKERS).filter(is_test_snapshot).selectExpr("ts AS day")
        ):
            partitions = TICKERS.holding(days)
            update.replace(
                TICKERS,
                update.read(TICKERS, partitions).filter(~is_test_snapshot),
                partitions,
            )
    return deleted


@retried
def drop_superseded_live_trades(warehouse: Warehouse) -> None:
    """Delete live trades for every day whose official file is loaded, and update all levels.

    Loading a file already does this for its day. This job handles messages that arrive afterwards.
    """
    with warehouse.store.update() as update:
        loaded_days = set(
            map(date_of_name, get_loaded_file_names(update, TRADE_FEED))
        ) - {None}
        is_live = F.col("file_name").isNull()
        apply_trade_changes(
            update, warehouse.conventions, None, is_live, TRADES.holding(loaded_days)
        )


@retried
def compact_table(store: Store, table: Table, min_batches: int = 2) -> None:
    """Rewrite each partition that has at least `min_batches` batches as a single batch."""
    with store.update() as update:
        batch_counts = Counter(update.version.periods_of(table))
        fragmented_periods = [
            period for period, count in batch_counts.items() if count >= min_batches
        ]
        if fragmented_periods:
            df = update.read(table, table.holding(fragmented_periods))
            merged_df = table.merge(df) if table.merge else df
            update.retire(table, table.holding(fragmented_periods))
            update.append(table, merged_df, merged=table.merge is not None)


def compact_level(warehouse: Warehouse, level: Level, min_batches: int = 2) -> None:
    """Merge a level's partial states into one per bar, which stays mergeable with later loads."""
    compact_table(warehouse.store, get_bar_table(level), min_batches)


def compact(warehouse: Warehouse, min_batches: int = 2) -> None:
    """Compact the small batches in all row and bar tables. Query results are unchanged."""
    for table in ROW_TABLES:
        compact_table(warehouse.store, table, min_batches)
    for level in warehouse.levels:
        compact_level(warehouse, level, min_batches)


def upsert_profiles(store: Store, snapshots: DataFrame) -> DataFrame:
    """Upsert stored snapshots into the current profiles table and return that table.

    Snapshots may be duplicated or out of order: an older one never overwrites a newer one.
    """
    with store.update() as update:
        profiles = update.read(PROFILES).unionByName(snapshots_to_profiles(snapshots))
        update.replace(PROFILES, update.cache(merge_profiles(profiles)))
    return store.read(PROFILES)
