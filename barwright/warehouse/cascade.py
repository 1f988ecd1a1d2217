"""Incremental maintenance of all bar levels as trades change, within a single store update."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.feeds import Conventions
from barwright.functions.market_time import nanos_to_timestamp
from barwright.operators.bars import (
    BAR_KEY,
    STATE_COLUMNS,
    TRADE_ORDER,
    roll_up,
    roll_up_within_blocks,
    states_in_blocks,
    aggregate_trade_states,
)
from barwright.operators.levels import Level, get_rollup_sources
from barwright.operators.trades import decode_trades, is_eligible
from barwright.session import materialize_frame
from barwright.warehouse.settings import save_conventions, get_levels
from barwright.warehouse.store import PeriodFilter, Update
from barwright.warehouse.tables import TRADES, get_bar_table

# Full trade rows are wider than the rows shuffled for bars. Above this fraction of the trades,
# materializing the affected symbols would write about as much as it saves by skipping the others.
_MAX_PARTIAL_REBUILD_FRACTION = 1 / 3


def update_levels(
    update: Update,
    eligible: DataFrame,
    rebuilt_days: Collection[date] = (),
    symbols: Column | None = None,
    bucket_sizes: Sequence[int] | None = None,
) -> None:
    """Append the states of eligible trades to every level, rolling each up from a finer level.

    Inserts only append states, to buckets of any age, and read no stored data. Deletes are harder
    because a high or an open cannot be retracted. Each level's partitions covering `rebuilt_days`
    are therefore rebuilt from the next finer level, and `eligible` must contain all remaining
    trades in those partitions of the finest level. If `symbols`, a predicate on `ticker`, is given,
    `eligible` contains only the matching trades, and other symbols' states are copied unchanged.

    Intraday levels can have nearly as many rows as the trades, so they share a single shuffle. Only
    alternate levels are cached, since a cache spills to disk and one roll-up is cheap to recompute.
    `bucket_sizes` describes `eligible`; see `states_in_blocks`.
    """
    levels = get_levels(update.version)
    sources = get_rollup_sources(levels)
    block_states: dict[Level, DataFrame] = {}
    shuffled_states: dict[Level, DataFrame] = {}
    unchanged_states: dict[Level, DataFrame] = {}

    def write_level(
        level: Level, states: DataFrame, in_ranges: bool = False
    ) -> DataFrame:
        is_source_cached = (
            in_ranges and level in sources and block_states[sources[level]].is_cached
        )
        states = (
            update.cache(states)
            if level in sources.values() and not is_source_cached
            else states
        )
        _append_states(
            update, level, states, in_ranges, unchanged_states.pop(level, None)
        )
        if states.is_cached:
            # Wait for this write to populate the cache; a concurrent one would recompute the stage.
            update.wait_for(get_bar_table(level))
        return states

    for level in levels:
        table = get_bar_table(level)
        source_level = sources.get(level)
        is_stale = table.holding(rebuilt_days)
        if symbols is not None:
            unchanged_states[level] = update.carry_over(
                table, is_stale, ~symbols.eqNullSafe(True)
            )
        update.retire(table, is_stale)
        if level.intraday and source_level:
            states = roll_up_within_blocks(block_states[source_level], level)
            block_states[level] = write_level(level, states, in_ranges=True)
        elif level.intraday:
            states = states_in_blocks(eligible, level, bucket_sizes)
            block_states[level] = write_level(level, states, in_ranges=True)
        elif not source_level:
            shuffled_states[level] = write_level(
                level, aggregate_trade_states(eligible, level)
            )

        rollup_inputs = (
            [shuffled_states[source_level]] if source_level in shuffled_states else []
        )
        if source_level in block_states and not level.intraday:
            rollup_inputs.append(block_states[source_level])
        if source_level and update.version.folders_of(
            get_bar_table(source_level), is_stale
        ):
            existing_states = update.read(get_bar_table(source_level), is_stale)
            rollup_inputs.append(
                existing_states if symbols is None else existing_states.filter(symbols)
            )
        if rollup_inputs:
            frames = (df.select(*BAR_KEY, *STATE_COLUMNS) for df in rollup_inputs)
            shuffled_states[level] = write_level(
                level, roll_up(reduce(DataFrame.union, frames), source_level, level)
            )


def apply_trade_changes(
    update: Update,
    conventions: Conventions,
    add: DataFrame | None = None,
    remove: Column | None = None,
    remove_from: PeriodFilter | None = None,
    in_ranges: bool | Column = False,
    shuffled_rows: int = 0,
    resent_days: Collection[date] = (),
    symbols: Column | None = None,
    bucket_sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Insert the trades in `add`, delete stored trades matching `remove`, and update the bars.

    `remove_from` limits the days scanned for deletes (all by default), and only days with matches
    are rewritten. Their files are already range-partitioned, so this needs no shuffle. Neither do
    added trades marked by `in_ranges`. `shuffled_rows` counts the others; see `Update.append`.
    `bucket_sizes` counts the eligible trades among all those added; see `states_in_blocks`.

    On `resent_days`, `add` is likely to reinsert the removed trades, so the two sets are diffed.
    Such a day's bars are rebuilt only if it loses a trade; otherwise only new trades are added.

    A delete can be scoped with `symbols`, a predicate on `ticker` that every removed trade meets.
    Unless those symbols make up a large fraction of the affected days, their trades are
    materialized in a scratch table and only their bars are rebuilt.

    Returns the deleted trades.
    """
    if symbols is not None and add is not None:
        raise ValueError("only a deletion can be limited to some symbols")
    save_conventions(update, conventions)
    bar_inputs = []
    added = None if add is None else _select_bar_inputs(add, conventions)
    if symbols is None:
        affected_days = (
            set()
            if remove is None
            else collect_distinct_days(update.read(TRADES, remove_from).filter(remove))
        )
    else:
        affected_days, fraction = _get_affected_days_and_fraction(
            update.read(TRADES, remove_from), remove, symbols
        )
        symbols = symbols if fraction <= _MAX_PARTIAL_REBUILD_FRACTION else None
    rebuilt_days = (
        affected_days if add is None else affected_days.difference(resent_days)
    )
    # If the finest level's partitions span several days, a rebuild needs all of those days.
    finest_table = get_bar_table(get_levels(update.version)[0])
    if days_to_diff := affected_days - rebuilt_days:
        removed = update.read(TRADES, TRADES.holding(days_to_diff)).filter(remove)
        before = update.cache(_select_bar_inputs(removed, conventions))
        after = update.cache(added.filter(F.col("day").isin(days_to_diff)))
        rebuilt_days |= collect_distinct_days(before.exceptAll(after))
        is_stale = finest_table.holding(rebuilt_days)
        is_incremental = F.col("day").isin(
            [day for day in days_to_diff if not is_stale(day)]
        )
        added = added.filter(~is_incremental).union(
            after.exceptAll(before).filter(is_incremental)
        )
    candidates = trades_to_rewrite = update.read(TRADES, TRADES.holding(affected_days))
    if affected_days:
        is_retained = ~remove.eqNullSafe(True)
        rebuild_trades = update.read(TRADES, finest_table.holding(rebuilt_days))
        if symbols is not None:
            candidates = rebuild_trades = materialize_frame(
                rebuild_trades.filter(symbols), "repaired"
            )
        bar_inputs.append(
            _select_bar_inputs(rebuild_trades.filter(is_retained), conventions)
        )
        update.retire(TRADES, TRADES.holding(affected_days))
        update.append(TRADES, trades_to_rewrite.filter(is_retained), in_ranges=True)
    if add is not None:
        finalize = partial(_finalize_trades, conventions=conventions)
        update.append(TRADES, add, finalize, in_ranges, shuffled_rows=shuffled_rows)
        bar_inputs.append(added)
    if bar_inputs:
        # `bucket_sizes` counts only added trades, so it is invalid if stored ones are reaggregated.
        known_bucket_sizes = None if affected_days else bucket_sizes
        update_levels(
            update,
            reduce(DataFrame.union, bar_inputs),
            rebuilt_days,
            symbols,
            known_bucket_sizes,
        )
    return candidates.filter(remove) if affected_days else candidates


def collect_distinct_days(rows: DataFrame) -> set[date]:
    """Collect the distinct values of `day`. The result is small regardless of the row count."""
    return {row.day for row in rows.select("day").distinct().collect()}


def _get_affected_days_and_fraction(
    trades: DataFrame, remove: Column, symbols: Column
) -> tuple[set[date], float]:
    """Return the days with trades to remove and the fraction of their trades matching `symbols`."""
    daily_counts = (
        trades.withColumn("matches", symbols)
        .groupBy("day")
        .agg(
            F.count("*").alias("stored"),
            F.count_if("matches").alias("matching"),
            F.count_if(F.col("matches") & remove).alias("removed"),
        )
        .filter("removed > 0")
        .collect()
    )
    total_count = sum(row.stored for row in daily_counts)
    return {row.day for row in daily_counts}, sum(
        row.matching for row in daily_counts
    ) / max(total_count, 1)


def _append_states(
    update: Update,
    level: Level,
    states: DataFrame,
    in_ranges: bool,
    unchanged_states: DataFrame | None,
) -> None:
    """Append merged states. `unchanged_states` go into the same write but skip its shuffle."""
    if unchanged_states is not None:
        new_states = states.select(
            *BAR_KEY, *STATE_COLUMNS, F.lit(False).alias("carried")
        )
        states = new_states.union(
            unchanged_states.select(*BAR_KEY, *STATE_COLUMNS, F.lit(True))
        )
        in_ranges = in_ranges or F.col("carried")
    update.append(get_bar_table(level), states, in_ranges=in_ranges, merged=True)


def _select_bar_inputs(trades: DataFrame, conventions: Conventions) -> DataFrame:
    """Filter to eligible trades and select only `day` and the columns needed to build bars."""
    eligible = trades.filter(is_eligible(conventions))
    return eligible.select("day", "ticker", "ts", *TRADE_ORDER, "size")


def _finalize_trades(trades: DataFrame, conventions: Conventions) -> DataFrame:
    """Decode trades after the shuffle. Recomputing `ts` here keeps it out of the shuffle."""
    return decode_trades(
        trades.withColumn("ts", nanos_to_timestamp(trades.ts_ns)), conventions
    )
