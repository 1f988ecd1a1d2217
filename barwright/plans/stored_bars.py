"""Plans that build a warehouse from the raw tables, then update and query its bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.feeds import TICKER_FEED, TRADE_FEED
from barwright.functions.market_time import HOUR, MINUTE, market_day
from barwright.functions.parsing import file_date
from barwright.operators.bars import (
    MEASURES,
    get_most_traded_symbols,
    build_rollup_bars,
    union_levels,
    aggregate_trade_states,
)
from barwright.operators.levels import (
    DAILY_BARS,
    HALF_HOUR_BARS,
    MINUTE_BARS,
    STANDARD_LEVELS,
    Level,
)
from barwright.session import new_work_folder
from barwright.sources.raw_tables import RawTables
from barwright.warehouse import reports
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.loads import load_live, load_rows
from barwright.warehouse.maintenance import compact_level
from barwright.warehouse.store import Store, Version
from barwright.warehouse.tables import FILE_MINUTE_STATES, get_bar_table
from barwright.warehouse.views import SqlViews

CHART_LEVELS = (
    Level("5m", 5 * MINUTE),
    Level("1h", HOUR),
    Level("1w", "week"),
    Level("1q", "quarter"),
)


def bar_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse with the six standard levels and query them through their SQL views."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(
        spark, new_work_folder(spark, "warehouse"), raw.labelled_conventions
    )
    warehouse.set_up(STANDARD_LEVELS)
    load_rows(warehouse, TRADE_FEED, raw.read("raw_trades"))
    SqlViews(warehouse)
    columns = ", ".join(("ts", "ticker", *MEASURES))
    return union_levels(
        {
            level: spark.sql(f"SELECT {columns} FROM {level.name}")
            for level in STANDARD_LEVELS
        }
    )


def sql_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register SQL views once on an empty warehouse and summarize them after each of two loads."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(
        spark, new_work_folder(spark, "warehouse"), raw.labelled_conventions
    )
    SqlViews(warehouse)
    feeds = [
        (TRADE_FEED, raw.read("raw_trades")),
        (TICKER_FEED, raw.read("raw_tickers")),
    ]
    latest_files = {
        feed.name: df.agg(F.max("file_name")).first()[0] for feed, df in feeds
    }
    volume_exprs = {"trades": "size", "tickers": "bigint(NULL)"}
    volume_exprs |= {level.name: "volume" for level in STANDARD_LEVELS}
    summaries = []
    for stage in (1, 2):
        for feed, df in feeds:
            is_latest = F.col("file_name") == latest_files[feed.name]
            load_rows(
                warehouse, feed, df.filter(is_latest if stage == 2 else ~is_latest)
            )
        summaries += [
            _summarize_view(spark, stage, *view) for view in volume_exprs.items()
        ]
    return reduce(DataFrame.union, summaries)


def time_and_sales(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 7, 9, 30),
    end: datetime = datetime(2025, 3, 10, 16),
) -> DataFrame:
    """Query the SQL views for the stored trades in a time range, joined to their minute bars."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(
        spark, new_work_folder(spark, "warehouse"), raw.labelled_conventions
    )
    load_rows(warehouse, TRADE_FEED, raw.read("raw_trades"))
    return SqlViews(warehouse).time_and_sales(start, end)


def bar_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each file's partial minute bars, which can be merged later in any order."""
    trades = RawTables(spark, data_dir).eligible_trades()
    store = Store(spark, new_work_folder(spark, "states"))
    store.append(
        FILE_MINUTE_STATES,
        aggregate_trade_states(trades, MINUTE_BARS, by=["file_name"]),
    )
    return store.read(FILE_MINUTE_STATES).select(FILE_MINUTE_STATES.columns)


def incremental_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest file incrementally after all earlier ones and return the affected bars."""
    raw = RawTables(spark, data_dir)
    latest_file = raw.read("raw_trades").agg(F.max("file_name")).first()[0]
    warehouse, base_version = _load_in_two_batches(
        raw, F.col("file_name") == latest_file
    )
    revised_bars = {
        level: reports.get_revised_bars(warehouse, level, base_version)
        for level in warehouse.levels
    }
    return union_levels(revised_bars).select(
        "level", "ts", "ticker", *MEASURES, "new_count"
    )


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trades delivered after their trading day and report how they revised each daily bar."""
    is_late = (file_date(F.col("file_name")) > F.col("day")).eqNullSafe(True)
    warehouse, base_version = _load_in_two_batches(RawTables(spark, data_dir), is_late)
    return reports.get_revised_bars(warehouse, DAILY_BARS, base_version).selectExpr(
        "ts",
        "ticker",
        "new_count AS late_count",
        "open_before",
        "close_before",
        "volume_before",
        *MEASURES,
    )


def custom_bar_levels(
    spark: SparkSession, data_dir: str, levels: Sequence[Level] = CHART_LEVELS
) -> DataFrame:
    """Roll up stored minute bars to the given levels."""
    minute_states = _build_minute_bar_warehouse(RawTables(spark, data_dir)).states(
        MINUTE_BARS
    )
    return build_rollup_bars(minute_states, MINUTE_BARS, levels)


def read_bar_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 30, 9, 30),
    end: datetime = datetime(2025, 1, 3, 19, 30),
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Read minute bars in a time range for `tickers`, by default the three most traded symbols."""
    warehouse = _build_minute_bar_warehouse(RawTables(spark, data_dir))
    if tickers is None:
        tickers = get_most_traded_symbols(warehouse.states(MINUTE_BARS), 3)
    return warehouse.bars(MINUTE_BARS, tickers, start, end)


def compact_bar_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store half-hour states per file, then compact them into one row per bar."""
    trades = RawTables(spark, data_dir).eligible_trades()
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    warehouse.set_up([HALF_HOUR_BARS])
    per_file_states = aggregate_trade_states(trades, HALF_HOUR_BARS, by=["file_name"])
    warehouse.store.append(get_bar_table(HALF_HOUR_BARS), per_file_states)
    uncompacted_states = warehouse.states(HALF_HOUR_BARS)
    compact_level(warehouse, HALF_HOUR_BARS, min_batches=1)
    return reports.add_previous_state_count(
        warehouse.bars(HALF_HOUR_BARS), uncompacted_states
    )


def replace_live_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded live feed, then overwrite the days that the official files cover."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(
        spark, new_work_folder(spark, "warehouse"), raw.labelled_conventions
    )
    with warehouse.store.update() as update:
        load_live(update, warehouse.conventions, raw.read("live_trades"))
    load_rows(warehouse, TRADE_FEED, raw.read("raw_trades"))
    return reports.get_provisional_daily_bars(warehouse)


def _summarize_view(
    spark: SparkSession, stage: int, view: str, volume: str
) -> DataFrame:
    totals = spark.sql(f"""
        SELECT {stage} AS stage, '{view}' AS view_name, ticker,
            count(*) AS row_count, max(ts) AS last_day, sum({volume}) AS volume
        FROM {view} GROUP BY ticker
    """)
    is_date_type = dict(totals.dtypes)["last_day"] == "date"
    return (
        totals
        if is_date_type
        else totals.withColumn("last_day", market_day(F.col("last_day")))
    )


def _build_minute_bar_warehouse(raw: RawTables) -> Warehouse:
    warehouse = Warehouse(
        raw.spark, new_work_folder(raw.spark, "warehouse"), raw.conventions
    )
    warehouse.set_up([MINUTE_BARS])
    warehouse.add_to_bars(raw.eligible_trades())
    return warehouse


def _load_in_two_batches(
    raw: RawTables, in_second_batch: Column
) -> tuple[Warehouse, Version]:
    """Aggregate trades in two batches, returning the warehouse and its version after the first."""
    warehouse = Warehouse(
        raw.spark, new_work_folder(raw.spark, "warehouse"), raw.conventions
    )
    trades = raw.eligible_trades()
    warehouse.add_to_bars(trades.filter(~in_second_batch))
    base_version = warehouse.store.current()
    warehouse.add_to_bars(trades.filter(in_second_batch))
    return warehouse, base_version
