"""Schemas, sort orders and partitioning of the warehouse tables."""

from __future__ import annotations

from barwright.feeds import FEEDS, TICKER_FEED
from barwright.functions.market_time import HALF_HOUR
from barwright.functions.trade_ids import ID_TYPE
from barwright.operators.bars import BAR_KEY, STATE_COLUMNS, merge_states
from barwright.operators.levels import Level
from barwright.warehouse.store import Table

_STATE_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in STATE_COLUMNS.items()
)

# `file_name` is the trade's daily source file, or null for a trade from the live feed.
TRADES = Table(
    "trades",
    f"""
    seqnum bigint, tape string, id {ID_TYPE}, ticker string, ts timestamp, ts_ns bigint,
    ts_participant_ns bigint, ts_trf_ns bigint, price double, size bigint,
    conditions array<smallint>, correction smallint, exchange string, trf string,
    file_name string, day date
    """,
    order=("ticker", "ts_ns", "seqnum"),
    period="day",
    dated_by="day",
)

TICKERS = Table(
    "tickers", f"ts date, {TICKER_FEED.schema}", order=("ticker", "ts"), period="year"
)

PROFILES = Table(
    "profiles", f"ts date, first_seen date, {TICKER_FEED.schema}", order=("ticker",)
)

# Minute bar states per source file, for consumers that merge a subset of the files.
FILE_MINUTE_STATES = Table(
    "file_minute_states",
    f"file_name string, ticker string, ts timestamp, {_STATE_SCHEMA}",
    order=BAR_KEY,
    period="day",
)

SYMBOL_SKETCHES = Table(
    "symbol_sketches",
    "day date, exchange smallint, trades bigint, sketch binary",
    order=("day", "exchange"),
    period="year",
    dated_by="day",
)

MALFORMED_RECORDS = Table(
    "malformed_records", "file_path string, problem string, record string"
)

# `load_status` is 'started', 'failed' or 'done'. `problem` is the failure reason. `days` lists the
# days on which a loaded file has rows, so that a reload avoids a full table scan.
# `stamp` is the file's size and modification time at the start of the attempt.
LOAD_LOG = Table(
    "load_log",
    """
    feed string, file_name string, load_status string, logged_at timestamp, problem string,
    days array<date>, stamp string
    """,
)

# Each feed's invalid rows, unmodified, with the rejection reason.
QUARANTINE_TABLES = {
    name: Table(f"invalid_{name}", f"{feed.schema}, file_name string, reason string")
    for name, feed in FEEDS.items()
}

# Tables that loads append plain rows to, as opposed to the aggregation states of a bar level.
ROW_TABLES = (TRADES, TICKERS, LOAD_LOG, MALFORMED_RECORDS, *QUARANTINE_TABLES.values())


def get_bar_table(level: Level) -> Table:
    """Return the table of a level's partial aggregates. Coarser levels use coarser partitions."""
    if level.intraday:
        key_type = "timestamp"
        period = "day" if level.span < HALF_HOUR else "month"
    else:
        key_type = "date"
        period = "year" if level.span == "day" else None
    return Table(
        level.name,
        f"ticker string, ts {key_type}, {_STATE_SCHEMA}",
        BAR_KEY,
        period,
        merge=lambda states: merge_states(states, BAR_KEY),
        compact=not level.intraday,
    )
