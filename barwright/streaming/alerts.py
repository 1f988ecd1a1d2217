"""Alerts for live prices that move outside a band around the previous close."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.functions.arithmetic import relative_change
from barwright.operators.joins import lookup_join
from barwright.operators.levels import DAILY_BARS
from barwright.operators.slices import add_running_aggregates
from barwright.operators.trades import eligible_trades
from barwright.session import checkpoint_frame
from barwright.streaming.runner import ARRIVAL_ORDER, start_update_query
from barwright.warehouse.cascade import collect_distinct_days
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.store import Store, Table, Update, Version
from barwright.warehouse.tables import get_bar_table

PRICE_ALERTS = Table(
    "price_alerts",
    """
    message_id bigint, ticker string, day date, ts_ns bigint, price double, previous_close double,
    zone string
    """,
    order=("ticker", "ts_ns"),
    period="day",
    dated_by="day",
)

# State table: the latest zone per symbol and day, and the message that set it.
PRICE_ZONES = Table(
    "price_zones",
    "ticker string, day date, received_at timestamp, message_id bigint, zone string",
    order=("ticker",),
    period="day",
    dated_by="day",
)

_SYMBOL_DAY_KEY = ["ticker", "day"]


def start_price_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    store: Store,
    band: float = 0.05,
    every: str | None = None,
) -> StreamingQuery:
    """Append to `PRICE_ALERTS` every message that moves its symbol 'above' or 'below' the band.

    Each symbol starts each day 'inside', and a late message is evaluated against its own trading
    day. Batches must be in arrival order. Each uses the daily bars available when it is processed.
    """
    close_cache = PreviousCloseCache(warehouse)

    def process_batch(update: Update, batch: DataFrame) -> None:
        trades = eligible_trades(batch, warehouse.conventions).select(
            *ARRIVAL_ORDER, *_SYMBOL_DAY_KEY, "ts_ns", "price"
        )
        days = collect_distinct_days(trades)
        if not days:
            return
        change = relative_change("price", "previous_close")
        zone = (
            F.when(change > band, "above")
            .when(change < -band, "below")
            .otherwise("inside")
        )
        partition_filter = PRICE_ZONES.holding(days)
        zone_events = update.cache(
            lookup_join(
                trades,
                close_cache.in_force(days),
                _SYMBOL_DAY_KEY,
                spread_by="message_id",
            )
            .withColumn("zone", zone)
            .unionByName(
                update.read(PRICE_ZONES, partition_filter), allowMissingColumns=True
            )
        )
        update.append(PRICE_ALERTS, _detect_band_crossings(zone_events))
        update.replace(PRICE_ZONES, _get_latest_zones(zone_events), partition_filter)

    return start_update_query(messages, store, PRICE_ALERTS.name, process_batch, every)


class PreviousCloseCache:
    """Cache of each symbol's last positive close before a day, invalidated when bars change."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._folders: set[str] = set()
        self._by_day: dict[date, DataFrame] = {}

    def in_force(self, days: Collection[date]) -> DataFrame:
        """Return `ticker`, `day` and `previous_close` for one or more days."""
        pinned = self._warehouse.pinned()
        self._forget_outdated(pinned)
        if missing := sorted(set(days) - self._by_day.keys()):
            self._by_day |= dict.fromkeys(
                missing, checkpoint_frame(_closes_before(pinned, missing))
            )
        frames = {id(self._by_day[day]): self._by_day[day] for day in days}
        return reduce(DataFrame.union, frames.values()).filter(
            F.col("day").isin(list(days))
        )

    def _forget_outdated(self, pinned: Warehouse) -> None:
        """Evict stale entries. New bars only affect later days, so today's trades evict nothing."""
        table = get_bar_table(DAILY_BARS)
        folders = set(pinned.version.folders_of(table))
        if not self._folders <= folders:
            self._by_day = {}
        elif self._by_day and (added := sorted(folders - self._folders)):
            new_bars = pinned.store.read(
                table, version=Version(folders={table.name: added})
            )
            earliest = new_bars.agg(F.min("ts")).first()[0]
            self._by_day = {
                day: closes for day, closes in self._by_day.items() if day <= earliest
            }
        self._folders = folders


def _closes_before(warehouse: Warehouse, days: list[date]) -> DataFrame:
    next_bar_day = F.lead("ts").over(Window.partitionBy("ticker").orderBy("ts"))
    effective_days = F.filter(
        F.lit(days),
        lambda day: (day > F.col("ts")) & (day <= F.coalesce("replaced_on", day)),
    )
    return (
        warehouse.bars(DAILY_BARS, end=max(days))
        .filter("close > 0")
        .withColumn("replaced_on", next_bar_day)
        .select(
            "ticker",
            F.explode(effective_days).alias("day"),
            F.col("close").alias("previous_close"),
        )
    )


def _detect_band_crossings(zone_events: DataFrame) -> DataFrame:
    """Return band crossings. Stored zones seed the scan but have no price, so never alert again."""
    previous_agg = (F.max, F.struct(*ARRIVAL_ORDER, "zone"))
    by_second = zone_events.withColumn("second", F.unix_seconds("received_at"))
    return add_running_aggregates(
        by_second, _SYMBOL_DAY_KEY, ARRIVAL_ORDER, "second", before=previous_agg
    ).filter(
        "price IS NOT NULL AND zone != 'inside' AND zone IS DISTINCT FROM before.zone"
    )


def _get_latest_zones(zone_events: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*ARRIVAL_ORDER, "zone")).alias("latest")
    return (
        zone_events.groupBy(*_SYMBOL_DAY_KEY)
        .agg(latest)
        .select(*_SYMBOL_DAY_KEY, "latest.*")
    )
