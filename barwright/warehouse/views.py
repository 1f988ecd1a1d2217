"""SQL access to the warehouse: auto-refreshing views and partition-pruning range functions."""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import DataFrame

from barwright.functions.market_time import MARKET_ZONE, to_market_timezone
from barwright.functions.parsing import format_code_list
from barwright.functions.symbol_rules import register_sql_function
from barwright.operators.bars import finalize_bars
from barwright.operators.levels import Level
from barwright.operators.trades import is_eligible
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.settings import get_conventions
from barwright.warehouse.store import Table
from barwright.warehouse.tables import TICKERS, TRADES, get_bar_table

TIME_AND_SALES_SQL = """
    WITH sales AS (
        SELECT *, timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), 60)) AS bar_ts
        FROM trades_between(:start, :end)
    )
    SELECT sales.*, bar.high AS bar_high, bar.low AS bar_low, bar.count AS bar_count
    FROM sales LEFT JOIN agg1m_between(:first_minute, :end) AS bar
        ON bar.ticker = sales.ticker AND bar.ts = sales.bar_ts
"""


class SqlViews:
    """Registers `trades`, `tickers`, a view per bar level, and `is_test_ticker` in a session.

    The views refresh as soon as this Spark application commits an update. Call `follow` to also
    pick up commits from other applications. A session exposes one warehouse at a time.

    The last column of a partitioned table's view is its `day`, `month` or `year`, and filtering on
    it prunes partitions. Spark cannot derive that filter from one on `ts`, so each table keyed by a
    timestamp also has a table function that does: `trades_between(start, end)`,
    `agg1m_between(start, end)` and so on, with `start` inclusive and `end` exclusive.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._shown: dict[str, list[str]] = {}
        self._rules = None
        self._refreshing = threading.Lock()
        warehouse.store.on_publish(self.refresh)
        self.refresh()

    def refresh(self) -> None:
        """Recreate the views of changed tables from the latest version."""
        with self._refreshing:
            snapshot = self._warehouse.pinned()
            level_by_table = {get_bar_table(level): level for level in snapshot.levels}
            tables = (TRADES, TICKERS, *level_by_table)
            folders = {
                table.name: snapshot.version.folders_of(table) for table in tables
            }
            # File listing is the slow part, so build all DataFrames before replacing any view.
            changed_views = {
                table: _build_view(snapshot, table, level_by_table.get(table))
                for table in tables
                if folders[table.name] != self._shown.get(table.name)
            }
            for table, view_df in changed_views.items():
                view_df.createOrReplaceTempView(f"`{table.name}`")
                if (
                    table.name not in self._shown
                    and dict(view_df.dtypes)["ts"] == "timestamp"
                ):
                    snapshot.spark.sql(_build_range_function_sql(table))
            for name in self._shown.keys() - folders.keys():
                snapshot.spark.catalog.dropTempView(name)
            self._shown = folders

            rules = get_conventions(
                snapshot.version, default=snapshot.conventions
            ).rules
            if rules != self._rules:
                register_sql_function(snapshot.spark, rules)
                self._rules = rules

    def follow(self, every_seconds: float = 10) -> threading.Event:
        """Poll for commits from other applications until the returned event is set."""
        stop_event = threading.Event()

        def poll() -> None:
            while not stop_event.wait(every_seconds):
                self.refresh()

        threading.Thread(target=poll, name="warehouse-views", daemon=True).start()
        return stop_event

    def time_and_sales(self, start: datetime, end: datetime) -> DataFrame:
        """Return a range's trades joined to their minute bars. Naive times are New York time."""
        params = {"start": to_market_timezone(start), "end": to_market_timezone(end)}
        params["first_minute"] = params["start"].replace(second=0, microsecond=0)
        sales_df = self._warehouse.spark.sql(TIME_AND_SALES_SQL, params)
        return sales_df.select(
            *("ticker", "ts_ns", "seqnum", "price", "size"),
            format_code_list(sales_df.conditions).alias("conditions"),
            *("correction", "exchange"),
            is_eligible(self._warehouse.conventions).alias("eligible"),
            *("bar_ts", "bar_high", "bar_low", "bar_count"),
        )


def _build_view(warehouse: Warehouse, table: Table, level: Level | None) -> DataFrame:
    if table is TRADES:
        return warehouse.trades()
    if level is None:
        return warehouse.store.read(table, version=warehouse.version)
    partition_cols = [table.period] if table.period else []
    return finalize_bars(warehouse.merged_states(level), extra=partition_cols)


def _build_range_function_sql(table: Table) -> str:
    def build_partition_expr(ts_expr: str) -> str:
        local_seconds = f"unix_seconds(from_utc_timestamp({ts_expr}, '{MARKET_ZONE}'))"
        day_expr = f"date_from_unix_date(int(floor({local_seconds} / 86400)))"
        return (
            day_expr
            if table.period == "day"
            else f"trunc({day_expr}, '{table.period}')"
        )

    return f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            `{table.name}_between`(since TIMESTAMP, until TIMESTAMP)
        RETURNS TABLE RETURN
        SELECT * FROM `{table.name}`
        WHERE ts >= since AND ts < until
            AND {table.period} >= {build_partition_expr("since")}
            AND {table.period} <= {build_partition_expr("timestamp_micros(unix_micros(until) - 1)")}
    """
