"""Test data builders. All symbols, prices and companies are synthetic."""

from __future__ import annotations

import csv
import gzip
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barwright.feeds import TICKER_FEED, TRADE_FEED, Conventions, Feed
from barwright.functions.market_time import to_market_timezone
from barwright.operators.snapshots import stored_snapshots
from barwright.operators.trades import eligible_trades
from barwright.session import create_local_frame
from barwright.sources.raw_tables import SCHEMAS

EPOCH = datetime.fromtimestamp(0, UTC)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, assuming New York time unless it has a UTC offset."""
    return to_market_timezone(datetime.fromisoformat(text))


def epoch_nanos(text: str, nanos: int = 0) -> int:
    return (parse_timestamp(text) - EPOCH) // timedelta(microseconds=1) * 1000 + nanos


def report(
    at: str = "2024-01-02 09:30", price: float = 10.0, nanos: int = 0, **fields
) -> dict:
    """Build a trade report in the daily file for its trade date. `fields` override the defaults."""
    defaults = {
        "ticker": "AAA",
        "exchange": 10,
        "id": "1",
        "sequence_number": 1,
        "size": 100.0,
    }
    return {
        **dict.fromkeys(TRADE_FEED.columns),
        **defaults,
        "tape": 1,
        "price": price,
        "sip_timestamp": epoch_nanos(at, nanos),
        "file_name": f"{at[:10]}.csv.gz",
        **fields,
    }


def make_message(
    message_id: int, received: str, at: str | None = None, *args, **fields
) -> dict:
    """Build a live trade message. The trade time defaults to the arrival time."""
    trade = report(at or received, *args, **fields)
    return {"message_id": message_id, "received_at": parse_timestamp(received), **trade}


def make_quote(
    quote_id: int, at: str, bid: float | None, ask: float | None, **fields
) -> dict:
    prices = {"bid_price": bid, "ask_price": ask}
    return {
        "quote_id": quote_id,
        "ticker": "AAA",
        "sip_timestamp": epoch_nanos(at),
        **prices,
        **fields,
    }


def make_snapshot(ticker: str, day: str, **fields) -> dict:
    null_fields = dict.fromkeys(TICKER_FEED.columns)
    return {
        **null_fields,
        "ticker": ticker,
        "active": True,
        "file_name": f"{day}.csv.gz",
        **fields,
    }


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    columns = create_local_frame(spark, [], SCHEMAS[table_name]).columns
    return create_local_frame(
        spark, [[row.get(key) for key in columns] for row in rows], SCHEMAS[table_name]
    )


def make_reports_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return make_raw_df(spark, "raw_trades", rows)


def trades(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return eligible_trades(make_reports_df(spark, rows), Conventions())


def make_snapshots_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return stored_snapshots(make_raw_df(spark, "raw_tickers", rows), Conventions())


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return rows if len(columns) > 1 else [value for (value,) in rows]


def write_gzip(path: Path, text: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    return path


def write_daily_files(
    output_dir: Path, rows: Sequence[Mapping], feed: Feed = TRADE_FEED
) -> str:
    """Write one gzipped CSV file per distinct `file_name` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_name in {row["file_name"] for row in rows}:
        with gzip.open(
            output_dir / file_name, "wt", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, list(feed.columns), None, "ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(row for row in rows if row["file_name"] == file_name)
    return str(output_dir)
