"""Live tables for a trading dashboard: last prices, rolling VWAP and activity bursts.

Each batch is reduced to partial aggregates that can be merged in any order, so results do not
depend on late messages or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.feeds import Conventions
from barwright.functions.market_time import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_timestamp,
    market_day,
)
from barwright.operators.bars import BAR_KEY, TRADE_ORDER, aggregate_trade_states
from barwright.operators.levels import MINUTE_BARS
from barwright.operators.trades import eligible_trades
from barwright.streaming.runner import start_update_query
from barwright.warehouse.cascade import collect_distinct_days
from barwright.warehouse.store import PeriodFilter, Store, Table, Update

LAST_PRICES = Table(
    "last_prices",
    """
    ticker string, day date, ts_ns bigint, seqnum bigint, price double, day_volume bigint,
    day_trades bigint
    """,
    order=("ticker",),
)

# Partial aggregates: one row per symbol, window and contributing batch.
ROLLING_WINDOWS = Table(
    "rolling_windows",
    """
    ticker string, ts timestamp, high double, low double, volume bigint, liquidity double,
    count bigint
    """,
    order=BAR_KEY,
    period="day",
)

# Bursts are split at midnight so that a batch rewrites only the partitions for its own days.
DAILY_BURSTS = Table(
    "daily_bursts",
    """
    ticker string, day date, first_ts timestamp, last_ts timestamp, trades bigint, volume bigint,
    high double, low double
    """,
    order=("ticker", "first_ts"),
    period="day",
    dated_by="day",
)

MAX_BURST_GAP_SECONDS = MINUTE


def track_last_prices(
    messages: DataFrame,
    conventions: Conventions,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert into `LAST_PRICES` each symbol's latest trade and its totals for that trade's day.

    A late trade from the same day is added to the totals; one from an earlier day is ignored.
    """

    def process_batch(update: Update, batch: DataFrame) -> None:
        new_trades = eligible_trades(batch, conventions).selectExpr(
            "ticker", "day", *TRADE_ORDER, "size AS day_volume", "1L AS day_trades"
        )
        total_columns = ("day_volume", "day_trades")
        latest = (
            new_trades.unionByName(update.read(LAST_PRICES))
            .groupBy("ticker", "day")
            .agg(
                F.max(F.struct(*TRADE_ORDER)).alias("trade"),
                *(F.sum(name).alias(name) for name in total_columns),
            )
            .groupBy("ticker")
            .agg(F.max(F.struct("day", "trade.*", *total_columns)).alias("latest"))
            .select("ticker", "latest.*")
        )
        update.replace(LAST_PRICES, latest)

    return start_update_query(messages, store, LAST_PRICES.name, process_batch, every)


def track_rolling_vwap(
    messages: DataFrame,
    conventions: Conventions,
    store: Store,
    minutes: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain windows of `minutes` that slide by one minute. Late trades update their windows."""

    def process_batch(update: Update, batch: DataFrame) -> None:
        # Pre-aggregate by minute to avoid copying every trade into each overlapping window.
        bars = aggregate_trade_states(eligible_trades(batch, conventions), MINUTE_BARS)
        windowed = bars.withColumn(
            "ts", F.window("ts", f"{minutes} minutes", "1 minute")["start"]
        )
        update.append(ROLLING_WINDOWS, merge_windows(windowed))

    return start_update_query(
        messages, store, ROLLING_WINDOWS.name, process_batch, every
    )


def merge_windows(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates per symbol and window. Also used to compact `ROLLING_WINDOWS`."""
    return partials.groupBy(*BAR_KEY).agg(
        *_high_low_aggregates(), *_sum_aggregates("volume", "liquidity", "count")
    )


def read_rolling_vwap(store: Store, days: PeriodFilter | None = None) -> DataFrame:
    """Read each window's high, low, volume and VWAP, keyed by window start time."""
    return merge_windows(store.read(ROLLING_WINDOWS, days)).selectExpr(
        *BAR_KEY,
        "high",
        "low",
        "volume",
        "try_divide(liquidity, volume) AS vwap",
        "count",
    )


def track_bursts(
    messages: DataFrame,
    conventions: Conventions,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each symbol's trades into bursts: runs with no gap longer than a minute.

    A late trade that bridges a gap merges the bursts on either side.
    """

    def process_batch(update: Update, batch: DataFrame) -> None:
        # Pre-aggregation is safe: trades in the same minute bucket are at most a minute apart.
        intervals = update.cache(
            eligible_trades(batch, conventions)
            .groupBy(
                "ticker", "day", floor_timestamp(F.col("ts"), MAX_BURST_GAP_SECONDS)
            )
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("trades"),
                F.sum("size").alias("volume"),
                F.max("price").alias("high"),
                F.min("price").alias("low"),
            )
            .select(DAILY_BURSTS.columns)
        )
        partition_filter = DAILY_BURSTS.holding(collect_distinct_days(intervals))
        combined = intervals.unionByName(update.read(DAILY_BURSTS, partition_filter))
        update.replace(
            DAILY_BURSTS,
            _merge_intervals(combined, ["ticker", "day"]),
            partition_filter,
        )

    return start_update_query(messages, store, DAILY_BURSTS.name, process_batch, every)


def read_bursts(store: Store) -> DataFrame:
    """Read all bursts. Only the few near midnight need to be merged across days."""
    max_gap = F.expr(f"INTERVAL {MAX_BURST_GAP_SECONDS} SECONDS")
    within_day = market_day(F.col("first_ts") - max_gap) == market_day(
        F.col("last_ts") + max_gap
    )
    bursts = store.read(DAILY_BURSTS).drop("day")
    return _merge_intervals(bursts.filter(~within_day), ["ticker"]).unionByName(
        bursts.filter(within_day)
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `MAX_BURST_GAP_SECONDS` apart."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_ts") - F.unix_micros(previous_end)
    return (
        intervals.withColumn(
            "after_pause", gap_micros > MAX_BURST_GAP_SECONDS * MICROS_PER_SECOND
        )
        .withColumn("burst", F.count_if("after_pause").over(window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *_sum_aggregates("trades", "volume"),
            *_high_low_aggregates(),
        )
        .drop("burst")
    )


def _sum_aggregates(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _high_low_aggregates() -> list[Column]:
    return [F.max("high").alias("high"), F.min("low").alias("low")]
