"""Public API for setting up the warehouse and reading its trades, snapshots and bars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.feeds import Conventions
from barwright.functions.market_time import to_market_timezone, nanos_to_timestamp
from barwright.operators.bars import BAR_KEY, finalize_bars, merge_states, union_levels
from barwright.operators.levels import STANDARD_LEVELS, Level
from barwright.operators.trades import is_eligible, encode_labels
from barwright.warehouse.cascade import update_levels
from barwright.warehouse.settings import (
    save_conventions,
    get_conventions,
    get_levels,
    reset_levels,
)
from barwright.warehouse.store import PeriodFilter, Store, Table, Version
from barwright.warehouse.tables import TICKERS, TRADES, get_bar_table

# A time range bound. A date means midnight on that day; a naive datetime is in New York time.
TimeBound = date | datetime | None


class Warehouse:
    """The tables under `root`, created on first use with the six standard bar levels.

    `conventions` defaults to those used for the warehouse's last update. Returned DataFrames have
    snapshot isolation: they keep reading the table version that was current at the time of the call.
    """

    def __init__(
        self, spark: SparkSession, root: str, conventions: Conventions | None = None
    ):
        self.spark = spark
        self.store = Store(spark, root)
        self.conventions = conventions or get_conventions(self.store.current())
        self._pinned: Version | None = None

    def pinned(self) -> Warehouse:
        """Return a view pinned to this version, for consistent multi-table reads during writes."""
        reader = copy(self)
        reader._pinned = self.version
        return reader

    @property
    def version(self) -> Version:
        return self._pinned or self.store.current()

    @property
    def levels(self) -> tuple[Level, ...]:
        return get_levels(self.version)

    @property
    def venues(self) -> Mapping[int, str]:
        return self.conventions.venues

    def level(self, name: str) -> Level:
        """Return the configured level with the given name."""
        for level in self.levels:
            if level.name == name:
                return level
        raise ValueError(f"the warehouse does not keep {name} bars")

    def set_up(self, levels: Sequence[Level] = STANDARD_LEVELS) -> None:
        """Build `levels` from the stored trades, replacing all existing bars."""
        with self.store.update() as update:
            reset_levels(update, levels)
            save_conventions(update, self.conventions)
            if update.version.folders_of(TRADES):
                update_levels(
                    update, update.read(TRADES).filter(is_eligible(self.conventions))
                )

    def add_to_bars(self, eligible: DataFrame) -> None:
        """Aggregate eligible trades into each level of a warehouse that stores bars but no trades."""
        with self.store.update() as update:
            if update.version.folders_of(TRADES):
                raise ValueError(
                    "the bars of a warehouse that stores trades come from those alone"
                )
            update_levels(update, eligible)

    def trades(
        self,
        tickers: Sequence[str] | None = None,
        start: TimeBound = None,
        end: TimeBound = None,
    ) -> DataFrame:
        """Return the stored trades in [`start`, `end`), including ineligible ones."""
        return self._read_range(TRADES, F.col("ts"), tickers, start, end).withColumns(
            {
                name: nanos_to_timestamp(F.col(f"{name}_ns"))
                for name in ("ts_participant", "ts_trf")
            }
        )

    def stored_trades(self) -> DataFrame:
        """Return all trades with codes instead of labels, as the analytics functions expect."""
        return encode_labels(self._read(TRADES), self.conventions)

    def eligible_trades(self) -> DataFrame:
        return self.stored_trades().filter(is_eligible(self.conventions))

    def stored_snapshots(self) -> DataFrame:
        return self._read(TICKERS).select(TICKERS.columns)

    def states(
        self,
        level: Level,
        tickers: Sequence[str] | None = None,
        start: TimeBound = None,
        end: TimeBound = None,
    ) -> DataFrame:
        """Return the stored states, one or more per bar, for the bars that `bars` would return."""
        if level not in self.levels:
            raise ValueError(f"the warehouse does not keep {level.name} bars")
        bar_start = level.start_instant(F.col("ts"))
        return self._read_range(get_bar_table(level), bar_start, tickers, start, end)

    def merged_states(
        self,
        level: Level,
        tickers: Sequence[str] | None = None,
        start: TimeBound = None,
        end: TimeBound = None,
    ) -> DataFrame:
        """Return `states` merged to one per bar, shuffling only partitions that may be unmerged."""
        version = self.version
        table = get_bar_table(level)
        merged_periods = version.merged_periods(table)

        def read_states(periods: PeriodFilter) -> DataFrame:
            reader = copy(self)
            folders = version.folders_of(table, periods)
            reader._pinned = replace(version, folders={table.name: folders})
            return reader.states(level, tickers, start, end)

        keys = [*BAR_KEY, table.period] if table.period else BAR_KEY
        merged = merge_states(
            read_states(lambda period: period not in merged_periods), keys
        )
        return merged.unionByName(read_states(lambda period: period in merged_periods))

    def bars(
        self,
        level: Level,
        tickers: Sequence[str] | None = None,
        start: TimeBound = None,
        end: TimeBound = None,
    ) -> DataFrame:
        """Return the finalized bars whose start time is in [`start`, `end`)."""
        return finalize_bars(self.merged_states(level, tickers, start, end))

    def all_bars(self) -> DataFrame:
        """Return the finalized bars of every level in a single DataFrame."""
        pinned = self.pinned()
        return union_levels({level: pinned.bars(level) for level in pinned.levels})

    def _read(self, table: Table, periods: PeriodFilter | None = None) -> DataFrame:
        return self.store.read(table, periods, self._pinned)

    def _read_range(
        self,
        table: Table,
        time_col: Column,
        tickers: Sequence[str] | None,
        start: TimeBound,
        end: TimeBound,
    ) -> DataFrame:
        """Read a time range, pruning partitions here as Spark cannot infer them from the filter."""
        first_day = last_day = None
        predicate = (
            F.lit(True) if tickers is None else F.col("ticker").isin(list(tickers))
        )
        if start is not None:
            first_day = to_market_timezone(start).date()
            predicate &= time_col >= to_market_timezone(start)
        if end is not None:
            last_day = (to_market_timezone(end) - timedelta.resolution).date()
            predicate &= time_col < to_market_timezone(end)
        return self._read(table, table.covering(first_day, last_day)).filter(predicate)
