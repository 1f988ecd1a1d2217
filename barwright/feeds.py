"""Schemas, code lookups and test-symbol rules for the two daily feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from barwright.functions.symbol_rules import SymbolRule

FILE_SUFFIX = ".csv.gz"


@dataclass(frozen=True)
class Feed:
    """Schema of a daily file, as a mapping from column name to SQL type.

    Empty fields become null in `optional` columns and the type's default value in all others.
    """

    name: str
    columns: Mapping[str, str]
    optional: frozenset[str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


# Schema of a daily trade file. The three timestamp columns are epoch nanoseconds.
TRADE_FEED = Feed(
    name="trades",
    columns={
        "ticker": "string",
        "conditions": "array<smallint>",
        "correction": "smallint",
        "exchange": "smallint",
        "id": "string",
        "participant_timestamp": "bigint",
        "price": "double",
        "sequence_number": "bigint",
        "sip_timestamp": "bigint",
        "size": "double",
        "tape": "smallint",
        "trf_id": "smallint",
        "trf_timestamp": "bigint",
    },
    optional=frozenset({"correction", "trf_id"}),
)

# Schema of a daily snapshot file. The snapshot date appears only in the file name.
TICKER_FEED = Feed(
    name="tickers",
    columns={
        "ticker": "string",
        "active": "boolean",
        "name": "string",
        "primary_exchange": "string",
        "list_date": "date",
        "delisted_utc": "string",
        "description": "string",
        "homepage_url": "string",
        "address1": "string",
        "address2": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "postal_code": "string",
        "icon_url": "string",
        "logo_url": "string",
        "accent_color": "string",
        "light_color": "string",
        "dark_color": "string",
        "cik": "string",
        "composite_figi": "string",
        "phone_number": "string",
        "share_class_figi": "string",
        "share_class_shares_outstanding": "double",
        "sic_code": "int",
        "sic_description": "string",
        "total_employees": "bigint",
        "weighted_shares_outstanding": "double",
    },
    optional=frozenset(
        {
            "list_date",
            "share_class_shares_outstanding",
            "sic_code",
            "total_employees",
            "weighted_shares_outstanding",
        }
    ),
)

FEEDS = {feed.name: feed for feed in (TRADE_FEED, TICKER_FEED)}

# Labels of the three consolidated tapes, by code.
TAPES = {1: "A-NYSE", 2: "B-ARCA", 3: "C-NASD"}

# Labels of the exchanges and reporting facilities, by code. Code 0 is the string "None", not null.
VENUES = {
    0: "None",
    1: "NYSE American LLC",
    2: "Nasdaq OMX BX Inc.",
    3: "NYSE National Inc.",
    4: "FINRA Alternative Display Facility",
    5: "Unlisted Trading Privileges",
    6: "International Securities Exchange LLC - Stocks",
    7: "Cboe EDGA",
    8: "Cboe EDGX",
    9: "NYSE Chicago Inc.",
    10: "New York Stock Exchange",
    11: "NYSE Arca Inc.",
    12: "Nasdaq",
    13: "Consolidated Tape Association",
    14: "Long-Term Stock Exchange",
    15: "Investors Exchange",
    16: "Cboe Stock Exchange",
    17: "Nasdaq Philadelphia Exchange LLC",
    18: "Cboe BYX",
    19: "Cboe BZX",
    20: "MIAX Pearl",
    21: "Members Exchange",
    62: "OTC Equity Security",
}
OFF_EXCHANGE_VENUE = 4

# Sale conditions excluded from bars: bunched trades (4, 5), sold out of sequence (13, 32, 33),
# official close and open (15, 16), prior reference price (22), seller's option (29), sold last (30)
# and corrected close (38). None of them reflects a tradable price at the reported time.
EXCLUDED_CONDITIONS = (4, 5, 13, 15, 16, 22, 29, 30, 32, 33, 38)
OFFICIAL_CLOSE_CONDITION = 15

# Rejection reason for valid rows that are dropped. Rows with any other reason are quarantined.
TEST_SYMBOL = "test_symbol"

# Patterns for the symbols that US exchanges use to test their systems.
TEST_SYMBOL_RULES = (
    SymbolRule("CBO", valid_from=date(2010, 1, 1)),
    SymbolRule("CBX"),
    SymbolRule("IBO"),
    SymbolRule("IGZ"),
    SymbolRule("ZBZX"),
    SymbolRule("ZEXIT"),
    SymbolRule("ZIEXT"),
    SymbolRule("ZVV"),
    SymbolRule("ZXIET"),
    SymbolRule("Z[A-Z]ZZT"),
    SymbolRule("ZVZZC"),
    SymbolRule("ZWZZT"),
    SymbolRule("ZXZZT"),
    SymbolRule("[A-Z][A-Z]ZST"),
    SymbolRule("ZTST"),
    SymbolRule("ZZK"),
    SymbolRule("ZZV"),
    SymbolRule("ZZZ", valid_to=date(2023, 1, 1)),
    SymbolRule(".*TEST.*"),
)


@dataclass(frozen=True)
class Conventions:
    """Configuration that determines which rows are stored and which are aggregated into bars."""

    rules: tuple[SymbolRule, ...] = TEST_SYMBOL_RULES
    venues: Mapping[int, str] = field(default_factory=VENUES.copy)
    excluded_conditions: tuple[int, ...] = EXCLUDED_CONDITIONS
