"""Deduplication of live trade messages, which the feed replays after a reconnect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.operators.trades import report_day
from barwright.sources.raw_tables import LIVE_MESSAGE_SCHEMA
from barwright.streaming.runner import ARRIVAL_ORDER, start_update_query
from barwright.warehouse.store import Store, Table, Update

# Messages with the same raw values in all of these columns report the same trade.
TRADE_DEDUP_KEY = ("ticker", "sip_timestamp", "sequence_number", "exchange", "id")

FIRST_MESSAGES = Table(
    "first_messages",
    f"{LIVE_MESSAGE_SCHEMA}, day date",
    order=("sip_timestamp",),
    period="day",
    dated_by="day",
)


def start_message_deduplication(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the first message for each trade, with all its columns, to `FIRST_MESSAGES`.

    Batches must be in arrival order.
    """
    return start_update_query(messages, store, FIRST_MESSAGES.name, drop_replays, every)


def drop_replays(update: Update, batch: DataFrame) -> DataFrame:
    """Deduplicate a batch against itself and earlier batches, then store and return new messages.

    The output table is also the deduplication state, so keys never expire. A replay has the same
    timestamp as its original, so only the time ranges covered by the batch need to be read back.
    """
    deduped = update.cache(
        batch.groupBy(*TRADE_DEDUP_KEY)
        .agg(
            F.min_by(F.struct(*batch.columns), F.struct(*ARRIVAL_ORDER)).alias(
                "message"
            )
        )
        .select("message.*", report_day().alias("day"))
    )
    event_time = F.zeroifnull("sip_timestamp")
    time_ranges = (
        deduped.groupBy("day").agg(F.min(event_time), F.max(event_time)).collect()
    )
    range_filters = [
        f"sip_timestamp BETWEEN {min_ts} AND {max_ts}"
        for _, min_ts, max_ts in time_ranges
    ]
    existing = update.read(
        FIRST_MESSAGES, FIRST_MESSAGES.holding(row.day for row in time_ranges)
    ).filter(" OR ".join(["sip_timestamp IS NULL", *range_filters]))
    join_condition = [
        deduped[name].eqNullSafe(existing[name]) for name in TRADE_DEDUP_KEY
    ]
    new_messages = deduped.join(existing, join_condition, "anti")
    update.append(FIRST_MESSAGES, new_messages)
    return new_messages.drop("day")
