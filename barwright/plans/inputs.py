"""Common interface for reading job inputs from raw tables or a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from barwright.feeds import Conventions
from barwright.operators.levels import Level
from barwright.sources.raw_tables import RawTables
from barwright.warehouse.catalog import Warehouse


class MarketData(Protocol):
    """A source of cleaned trades, bars and snapshots."""

    conventions: Conventions
    venues: Mapping[int, str]

    def stored_trades(self) -> DataFrame: ...

    def eligible_trades(self) -> DataFrame: ...

    def states(self, level: Level) -> DataFrame: ...

    def bars(self, level: Level) -> DataFrame: ...

    def stored_snapshots(self) -> DataFrame: ...


def load_market_data(spark: SparkSession, data_dir: str) -> MarketData:
    """Open `data_dir` as a warehouse (precomputed bars) or raw tables (bars computed on demand)."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.store.current().number else RawTables(spark, data_dir)
