"""Read raw feed data from a folder of Parquet tables and derive common DataFrames from it."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barwright.feeds import TICKER_FEED, TRADE_FEED, VENUES, Conventions
from barwright.operators import snapshots, trades
from barwright.operators.bars import build_bars, aggregate_trade_states
from barwright.operators.levels import Level
from barwright.session import collect_bounded
from barwright.sources.filesystem import FileSystem, escape_glob
from barwright.sources.rule_file import collect_rules

LIVE_MESSAGE_SCHEMA = f"message_id bigint, received_at timestamp, {TRADE_FEED.schema}"

QUOTE_SCHEMA = """
    quote_id bigint, ticker string, sip_timestamp bigint, bid_price double, ask_price double,
    bid_size bigint, ask_size bigint, bid_exchange smallint, ask_exchange smallint
"""

SCHEMAS = {
    "raw_trades": f"{TRADE_FEED.schema}, file_name string",
    "raw_tickers": f"{TICKER_FEED.schema}, file_name string",
    "live_trades": LIVE_MESSAGE_SCHEMA,
    "raw_quotes": QUOTE_SCHEMA,
    "corporate_actions": (
        "action_id bigint, ticker string, ex_date date, split_ratio double, cash_amount double"
    ),
    "landing_files": "file_id bigint, file_path string, modified_at timestamp, header_line string",
    "landing_records": "record_id bigint, file_id bigint, record_text string",
    "load_log": (
        "entry_id bigint, feed string, file_name string, load_status string, logged_at timestamp"
    ),
    "symbol_rules": "regex string, valid_from date, valid_to date",
    "venues": "venue_code bigint, venue_name string",
}

# A venue code is one byte on the wire.
MAX_VENUES = 256


class RawTables:
    """A reader for the tables at `<folder>/<name>.parquet`, using fixed schemas.

    If the `symbol_rules` or `venues` table is missing, the built-in defaults are used.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def has(self, name: str) -> bool:
        return FileSystem(self.spark, self.folder).exists(
            f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        path = escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    @cached_property
    def conventions(self) -> Conventions:
        """The default code lists, combined with this folder's test-symbol rules."""
        if not self.has("symbol_rules"):
            return Conventions()
        return Conventions(rules=collect_rules(self.read("symbol_rules")))

    @cached_property
    def venues(self) -> dict[int, str]:
        """This folder's mapping from venue code to label."""
        if not self.has("venues"):
            return VENUES
        return dict(sorted(collect_bounded(self.read("venues"), MAX_VENUES, "venues")))

    @cached_property
    def labelled_conventions(self) -> Conventions:
        """`conventions` plus this folder's venue labels, for jobs that decode venues."""
        return replace(self.conventions, venues=self.venues)

    def stored_trades(self, table: str = "raw_trades") -> DataFrame:
        return trades.stored_trades(self.read(table), self.conventions)

    def eligible_trades(self, table: str = "raw_trades") -> DataFrame:
        return trades.eligible_trades(self.read(table), self.conventions)

    def states(self, level: Level) -> DataFrame:
        return aggregate_trade_states(self.eligible_trades(), level)

    def bars(self, level: Level) -> DataFrame:
        return build_bars(self.eligible_trades(), level)

    def stored_snapshots(self) -> DataFrame:
        return snapshots.stored_snapshots(self.read("raw_tickers"), self.conventions)
