"""Warehouse reports for reconciling tables and tracking changes to bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.bars import BAR_KEY, MEASURES, finalize_bars, merge_states
from barwright.operators.levels import DAILY_BARS, MONTHLY_BARS, Level, truncate_date
from barwright.operators.trades import is_eligible
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.store import Version
from barwright.warehouse.tables import get_bar_table


def audit_levels(warehouse: Warehouse) -> DataFrame:
    """Reconcile each level's count and volume against the eligible trades, per symbol and year."""
    warehouse = warehouse.pinned()
    levels = warehouse.levels

    def level_year_key(level: Level) -> Column:
        # A weekly bar and all of its trades are assigned to the year in which the week starts.
        start = truncate_date("day" if level.intraday else level.span, F.col("day"))
        return F.struct(F.lit(level.name).alias("level"), F.year(start).alias("year"))

    expected_df = (
        warehouse.trades()
        .filter(is_eligible(warehouse.conventions))
        .groupBy("ticker", "day")
        .agg(F.count("*").alias("trade_count"), F.sum("size").alias("trade_volume"))
        .select(
            "ticker",
            "trade_count",
            "trade_volume",
            F.inline(F.array(*map(level_year_key, levels))),
        )
    )
    actual_dfs = [
        warehouse.states(level).select(
            "ticker",
            F.lit(level.name).alias("level"),
            F.year(level.start_day(F.col("ts"))).alias("year"),
            F.col("count").alias("bar_count"),
            F.col("volume").alias("bar_volume"),
        )
        for level in levels
    ]
    sum_columns = ("trade_count", "trade_volume", "bar_count", "bar_volume")
    return _union_and_sum(
        [expected_df, *actual_dfs], ["level", "ticker", "year"], sum_columns
    ).withColumn(
        "consistent", F.expr("trade_count = bar_count AND trade_volume = bar_volume")
    )


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals per day for all stored trades and daily bars (eligible trades only)."""
    warehouse = warehouse.pinned()
    trades = warehouse.trades().selectExpr(
        "day", "1L AS stored_rows", "size AS stored_volume"
    )
    bars = warehouse.bars(DAILY_BARS).selectExpr(
        "ts AS day", "1L AS bars", "count AS bar_count", "volume AS bar_volume"
    )
    sum_columns = ("stored_rows", "stored_volume", "bars", "bar_count", "bar_volume")
    return _union_and_sum([trades, bars], ["day"], sum_columns)


def get_revised_bars(warehouse: Warehouse, level: Level, since: Version) -> DataFrame:
    """Return the current values of bars that received trades after version `since`.

    `new_count` is the number of added trades. `open_before`, `close_before` and `volume_before`
    hold the previous values, or null for a new bar. Only partitions with appended data are read.
    """
    store = warehouse.store
    table = get_bar_table(level)
    old_folders = set(since.folders_of(table))
    current_folders = set(store.current().folders_of(table))
    if not old_folders <= current_folders:
        raise ValueError(
            f"{level.name} was rewritten, not just added to, since that version"
        )
    increment = Version(folders={table.name: sorted(current_folders - old_folders)})
    new_states = store.read(table, version=increment).withColumn("old", F.lit(False))
    old_states = store.read(table, table.holding(increment.periods_of(table)), since)
    revision_aggs = {
        "new_count": F.expr("sum(count) FILTER (WHERE NOT old)"),
        "open_before": F.expr(
            "min_by(open, (open_ts_ns, open_seqnum, open)) FILTER (WHERE old)"
        ),
        "close_before": F.expr(
            "max_by(close, (close_ts_ns, close_seqnum, close)) FILTER (WHERE old)"
        ),
        "volume_before": F.expr("sum(volume) FILTER (WHERE old)"),
    }
    merged = merge_states(
        new_states.union(old_states.withColumn("old", F.lit(True))),
        BAR_KEY,
        **revision_aggs,
    )
    return finalize_bars(merged.filter("new_count > 0"), extra=list(revision_aggs))


def add_previous_count(bars: DataFrame, previous_bars: DataFrame) -> DataFrame:
    """Add `count_before`, each bar's trade count in `previous_bars`, or 0 if the bar is new."""
    previous_counts = previous_bars.select(
        *BAR_KEY, F.col("count").alias("count_before")
    )
    return _join_counts(bars, previous_counts, "count_before")


def add_previous_state_count(bars: DataFrame, previous_states: DataFrame) -> DataFrame:
    """Add `states_before`, the number of partial states each bar had before compaction."""
    state_counts = previous_states.groupBy(*BAR_KEY).agg(
        F.count("*").alias("states_before")
    )
    return _join_counts(bars, state_counts, "states_before")


def get_provisional_daily_bars(warehouse: Warehouse) -> DataFrame:
    """Return daily bars with `live_count`, the number of trades unconfirmed by an official file."""
    warehouse = warehouse.pinned()
    live_counts = (
        warehouse.trades()
        .filter(F.col("file_name").isNull() & is_eligible(warehouse.conventions))
        .groupBy("ticker", F.col("day").alias("ts"))
        .agg(F.count("*").alias("live_count"))
    )
    return _join_counts(warehouse.bars(DAILY_BARS), live_counts, "live_count")


def summarize_monthly_deletions(
    warehouse: Warehouse, deleted_trades: DataFrame
) -> DataFrame:
    """Count deleted trades per symbol and month, and join the remaining monthly bar, if any."""
    return (
        deleted_trades.groupBy(
            "ticker", truncate_date("month", F.col("day")).alias("ts")
        )
        .agg(F.count("*").alias("deleted_trades"))
        .join(warehouse.bars(MONTHLY_BARS), list(BAR_KEY), "left")
        .select("ts", "ticker", "deleted_trades", *MEASURES)
    )


def _join_counts(bars: DataFrame, counts: DataFrame, count_column: str) -> DataFrame:
    joined = bars.join(counts, list(BAR_KEY), "left")
    return joined.select(*bars.columns, F.zeroifnull(count_column).alias(count_column))


def _union_and_sum(
    dfs: list[DataFrame], keys: list[str], columns: tuple[str, ...]
) -> DataFrame:
    """Union the DataFrames by name and sum `columns` by `keys`, treating missing values as 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in columns)
    )
