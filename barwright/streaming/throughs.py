"""Detection of trade-throughs (trades outside the best bid and offer) from trade and quote streams.

Quotes arrive in event-time order, so a trade is buffered until the quote stream reaches its
timestamp, when the result is final. Trades can be arbitrarily late, so quotes are persisted. The
last quote of each minute is also stored, to avoid scanning a full day for a rarely quoted symbol.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.analytics.quotes import (
    QUOTE_ORDER_COLUMNS,
    QUOTE_PRICE_COLUMNS,
    prepare_quotes,
    find_trade_throughs,
)
from barwright.feeds import Conventions
from barwright.functions.arithmetic import floor_div
from barwright.functions.market_time import MINUTE, NANOS_PER_SECOND
from barwright.operators.trades import eligible_trades
from barwright.streaming.runner import start_update_query
from barwright.warehouse.store import Store, Table, Update

TRADE_THROUGHS = Table(
    "trade_throughs",
    """
    message_id bigint, ticker string, ts_ns bigint, price double, exchange smallint,
    quote_id bigint, bid_price double, ask_price double, breach string, day date
    """,
    order=("ticker", "ts_ns"),
    period="day",
    dated_by="day",
)

PENDING_TRADES = Table(
    "waiting_trades",
    """
    message_id bigint, ticker string, day date, ts_ns bigint, seqnum bigint, price double,
    exchange smallint
    """,
)

_QUOTE_SCHEMA = """
    ticker string, day date, minute bigint, ts_ns bigint, quote_id bigint, bid_price double,
    ask_price double
"""
QUOTES = Table("quotes", _QUOTE_SCHEMA, ("ts_ns",), period="day", dated_by="day")
LAST_QUOTES = Table(
    "last_quotes", _QUOTE_SCHEMA, ("ts_ns",), period="day", dated_by="day"
)


def start_trade_through_detection(
    messages: DataFrame,
    quotes: DataFrame,
    conventions: Conventions,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append each eligible trade outside its valid prevailing quote to `TRADE_THROUGHS`, once.

    A quote without a symbol is a heartbeat that only advances the quote watermark. The receiver
    sends one to release pending trades when the market is quiet or closed.
    """
    minute = floor_div(F.col("ts_ns"), MINUTE * NANOS_PER_SECOND).alias("minute")

    def process_batch(update: Update, batch: DataFrame) -> None:
        new_quotes = batch.filter("quote IS NOT NULL").select("quote.*")
        if max_quote_ts := new_quotes.agg(F.max("sip_timestamp")).first()[0]:
            update.progress["quoted_until"] = max(
                max_quote_ts, update.progress.get("quoted_until", 0)
            )
        is_ready = F.col("ts_ns") <= update.progress.get("quoted_until", 0)
        new_trades = eligible_trades(
            batch.filter("trade IS NOT NULL").select("trade.*"), conventions
        )
        pending_trades = update.read(PENDING_TRADES)
        trades = update.cache(
            new_trades.select(pending_trades.columns).union(pending_trades)
        )
        ready_trades = trades.filter(is_ready)

        new_quotes = update.cache(
            prepare_quotes(new_quotes).select("*", minute).select(QUOTES.columns)
        )
        if max_quote_ts:
            update.append(QUOTES, new_quotes)
            update.append(LAST_QUOTES, _get_last_quote_per_minute(new_quotes))
        update.replace(PENDING_TRADES, trades.filter(~is_ready))
        # Safe to collect: the row count is bounded by the time range, not the number of trades.
        if trade_minutes := ready_trades.select("day", minute).distinct().collect():
            candidate_quotes = new_quotes.union(
                _read_candidate_quotes(update, trade_minutes)
            )
            update.append(
                TRADE_THROUGHS,
                update.cache(find_trade_throughs(ready_trades, candidate_quotes)),
            )

    combined = messages.select(F.struct("*").alias("trade")).unionByName(
        quotes.select(F.struct("*").alias("quote")), allowMissingColumns=True
    )
    return start_update_query(
        combined, store, TRADE_THROUGHS.name, process_batch, every
    )


def _read_candidate_quotes(update: Update, trade_minutes: Sequence[Row]) -> DataFrame:
    """Read the stored quotes within `trade_minutes`, plus the last quotes of earlier minutes.

    Quotes before each day's first trade minute are reduced to one per symbol before any shuffle.
    """
    first_by_day = dict(sorted(trade_minutes, reverse=True))
    day_filter = QUOTES.holding(first_by_day)
    minutes = ", ".join(str(row.minute) for row in trade_minutes)
    first_minute = F.map_from_arrays(
        F.lit(list(first_by_day)), F.lit(list(first_by_day.values()))
    )[F.col("day")]
    last_quotes = update.read(LAST_QUOTES, day_filter).withColumn(
        "minute", F.greatest("minute", first_minute - 1)
    )
    same_minute_quotes = update.read(QUOTES, day_filter).filter(
        f"minute IN ({minutes})"
    )
    return same_minute_quotes.union(_get_last_quote_per_minute(last_quotes))


def _get_last_quote_per_minute(quotes: DataFrame) -> DataFrame:
    keys = ["ticker", "day", "minute"]
    last_quote = F.max(F.struct(*QUOTE_ORDER_COLUMNS, *QUOTE_PRICE_COLUMNS)).alias(
        "last"
    )
    return quotes.groupBy(*keys).agg(last_quote).select(*keys, "last.*")
