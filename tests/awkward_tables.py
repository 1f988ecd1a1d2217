"""Randomly generated raw tables that cover the edge cases the schemas allow.

Timestamps cluster around midnights, DST transitions and rule boundaries, with frequent ties. Trades
are skewed toward one symbol, one day and one duplicated row. Every column is sometimes null or out
of range.
"""

from __future__ import annotations

import csv
import io
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.feeds import TICKER_FEED, TRADE_FEED, VENUES
from barwright.functions.market_time import HOUR, NANOS_PER_SECOND, midnight_ns
from barwright.sources.raw_tables import SCHEMAS

RULES = [
    {"regex": "DRILL"},
    {"regex": "DRILL"},
    {"regex": "Q[A-Z]Q", "valid_to": date(9999, 12, 31)},
    {"regex": "KQJ", "valid_from": date(2024, 11, 4), "valid_to": date(2024, 12, 31)},
    {"regex": "KQ", "valid_from": date(2024, 12, 30)},
    {"regex": r"(O'|\d)X$", "valid_from": date(1000, 1, 1)},
]
SYMBOLS = ["HOT"] * 4 + [
    "AA",
    "BB",
    "CC",
    "DD",
    "aa",
    "AA ",
    "Ä",
    "\U0001d400",
    "Ａ",
    "KQJ",
]
EDGE_CASE_SYMBOLS = [
    "",
    "DRILL",
    "DRILL.A",
    "DRILL.WS",
    "DRILL\n",
    "QAQpB",
    "O'X",
    'A,"B"',
    "#A",
    "A\\",
]
DAYS = sorted(
    start + timedelta(days=offset)
    for start, length in (
        (date(2024, 11, 1), 14),
        (date(2024, 12, 19), 17),
        (date(2025, 3, 7), 5),
    )
    for offset in range(length)
)
OUTAGE_RANGE_NS = range(
    midnight_ns(DAYS[-4]), midnight_ns(DAYS[-4]) + 3 * HOUR * NANOS_PER_SECOND
)
SECOND_OFFSETS = [
    0,
    1.5 * HOUR,
    2.5 * HOUR,
    9.5 * HOUR,
    9.5 * HOUR + 60,
    10 * HOUR,
    16 * HOUR,
    19 * HOUR,
]
NANO_OFFSETS = [
    -1,
    0,
    0,
    1,
    999,
    999_999_999,
    60 * NANOS_PER_SECOND,
    60 * NANOS_PER_SECOND + 1000,
]
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "Größe",
    "007",
]
EDGE_CASE_IDS = [
    "",
    "007",
    " 7",
    "-1",
    "1e3",
    "٣",
    str(2**64 - 1),
    str(2**64),
    "0" * 40 + "5",
    "x" * 300,
]

EDGE_CASE_TRADE_VALUES = {
    "ticker": EDGE_CASE_SYMBOLS,
    "conditions": [[15], [15, 15], [12, None], [256], [-1], [0, 255], [38]],
    "correction": [1, 7, 255, 256, -1],
    "exchange": [0, 22, 62, -1],
    "id": EDGE_CASE_IDS,
    "participant_timestamp": [0, -1, 2**63 - 1],
    "price": [0.0, -0.0, -1.25, 5000.0, 1e-4, math.nan, math.inf, -math.inf],
    "sequence_number": [0, -1, 2**63 - 1],
    "sip_timestamp": [0, -1, 1, midnight_ns(date(2200, 1, 1))],
    "size": [0.0, 0.4, -0.5, 2**32 - 0.5, 2.0**32, 25_000.0, math.nan, math.inf],
    "tape": [0, 4],
    "trf_id": [12, 63],
    "trf_timestamp": [5, -5],
}
EDGE_CASE_SNAPSHOT_VALUES = {
    "ticker": EDGE_CASE_SYMBOLS,
    "active": [False],
    "list_date": [date(1, 1, 1), date(1955, 9, 4), date(9999, 12, 31)],
    "sic_code": [-1, 0, 65535, 65536],
    "total_employees": [-1, 2**32 - 1, 2**32],
    "share_class_shares_outstanding": [math.nan, 1e22],
    "weighted_shares_outstanding": [0.0, -1.0, math.nan, math.inf, 1e13],
}
EDGE_CASE_NUMBERS = [0.0, -1.0, 5000.0, math.nan, math.inf]
EDGE_CASE_QUOTE_VALUES = {
    "ticker": EDGE_CASE_SYMBOLS,
    "sip_timestamp": [0, -1, 1, 2**63 - 1],
    "bid_price": EDGE_CASE_NUMBERS,
    "ask_price": EDGE_CASE_NUMBERS,
    "bid_size": [0, 2**63 - 1],
    "ask_size": [-1],
}
EDGE_CASE_ACTION_VALUES = {
    "ticker": EDGE_CASE_SYMBOLS,
    "ex_date": [date(1, 1, 1), date(2025, 2, 1), date(9999, 12, 31)],
    "split_ratio": EDGE_CASE_NUMBERS,
    "cash_amount": EDGE_CASE_NUMBERS,
}

# Landing file paths with the fault injected into each, and load log entries for some of the files.
LANDING_FILES = {
    "csv/trades/2024-12-01.csv.gz": None,
    "csv/trades/a b/2024-12-02.csv.gz": None,
    "csv/trades/B/2024-12-02.csv.gz": None,
    "csv/trades/2024-12-03.csv.gz": "garbled",
    "csv/trades/2024-12-04.csv.gz": "column missing",
    "csv/trades/2024-12-05.csv.gz": "no records",
    "csv/trades/undated.csv.gz": None,
    "csv/trades/2024-12-06.csv": None,
    "csv/trades_old/2024-12-07.csv.gz": None,
    "csv/tickers/2024-12-01.csv.gz": None,
    "csv/tickers/2024-12-02.csv.gz": "garbled",
    "csv/tickers/2024-02-30.csv.gz": None,
}
LOAD_LOG_ENTRIES = [
    ("trades", "2024-12-01.csv.gz", "started"),
    ("trades", "2024-12-01.csv.gz", "done"),
    ("trades", "2024-12-02.csv.gz", "started"),
    ("trades", "2024-12-02.csv.gz", "failed"),
    ("trades", "undated.csv.gz", "DONE"),
]


def write_edge_case_tables(folder: Path, seed: int, trades: int = 6000) -> str:
    rng = Random(seed)
    tables = {
        "raw_trades": _reports(rng, trades, DAYS),
        "live_trades": [],
        "raw_tickers": _generate_snapshots(rng) if trades else [],
        "symbol_rules": RULES if trades else [],
        "venues": [
            {"venue_code": code, "venue_name": name} for code, name in VENUES.items()
        ],
    }
    if trades:
        recent_trades = [
            row for row in tables["raw_trades"] if row["file_name"] > "2025-03"
        ]
        sent_trades = recent_trades[::2] + _reports(rng, 400, DAYS[-3:])
        received_trades = [
            row
            for row in sent_trades
            if (row["sip_timestamp"] or 0) not in OUTAGE_RANGE_NS
        ]
        tables["live_trades"] = _generate_messages(rng, received_trades)
        tables |= _generate_landing_tables(rng, tables)
        tables |= {
            "raw_quotes": _generate_quotes(rng, trades),
            "corporate_actions": _generate_corporate_actions(rng),
        }
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


def _inject_edge_cases(
    rng: Random, row: dict, columns: dict, edge_cases: dict, rate: float
) -> dict:
    for name in columns:
        if rng.random() < rate:
            row[name] = rng.choice([None, *edge_cases.get(name, EDGE_CASE_TEXTS)])
    return row


def _reports(rng: Random, count: int, days: list[date]) -> list[dict]:
    rows = []
    for _ in range(count):
        day = days[2] if rng.random() < 0.2 else rng.choice(days)
        ts_ns = midnight_ns(day) + int(rng.choice(SECOND_OFFSETS)) * NANOS_PER_SECOND
        ts_ns += rng.choice(NANO_OFFSETS)
        file_dates = rng.choices(
            [day, day + timedelta(days=1), DAYS[-2], "0-undated"], [90, 5, 4, 1]
        )
        row = {
            "ticker": rng.choice(SYMBOLS),
            "conditions": rng.choice([None, [], [12], [37, 12], [12, 37]]),
            "exchange": rng.choice([4, 4, 10, 12]),
            "id": str(rng.randrange(30)),
            "participant_timestamp": ts_ns - rng.randrange(-50, 5000),
            "price": 50 + rng.randrange(-16, 17) / 4,
            "sequence_number": rng.randrange(1, 6),
            "sip_timestamp": ts_ns,
            "size": rng.choice([1.0, 50.9, 100.0, 2500.0]),
            "tape": rng.randint(1, 3),
            "file_name": f"{min(str(file_dates[0]), str(DAYS[-2]))}.csv.gz",
        }
        rows.append(
            _inject_edge_cases(
                rng, row, TRADE_FEED.columns, EDGE_CASE_TRADE_VALUES, 0.03
            )
        )
    hot_key_rows = [
        row for row in rows if row["ticker"] == "HOT" and row["size"] == 2500
    ][:2]
    rows += hot_key_rows * (count // 8) + rng.sample(rows, count // 20)
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: Random, trades: list[dict]) -> list[dict]:
    start = midnight_ns(DAYS[-5]) // 1000
    end = midnight_ns(DAYS[-1]) // 1000 + 10**11
    messages = []
    for message_id, row in enumerate(trades):
        micros = min(max((row["sip_timestamp"] or 0) // 1000, start), end)
        delay = timedelta(seconds=rng.choice([0, 0, 1, 299, 300, 360, -900, 100_000]))
        received_at = (
            datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros) + delay
        )
        messages.append({**row, "message_id": message_id, "received_at": received_at})
    return messages


def _generate_quotes(rng: Random, count: int) -> list[dict]:
    rows = []
    for quote_id in range(count):
        offset_ns = int(rng.choice(SECOND_OFFSETS)) * NANOS_PER_SECOND
        bid = 50 + rng.randrange(-16, 17) / 4
        row = {
            "quote_id": quote_id,
            "ticker": rng.choice(SYMBOLS),
            "sip_timestamp": midnight_ns(rng.choice(DAYS))
            + offset_ns
            + rng.choice(NANO_OFFSETS),
            "bid_price": bid,
            "ask_price": bid + rng.choice([-0.25, 0, 0.25, 0.5, 0.5, 3]),
            "bid_size": rng.randrange(900),
            "ask_size": 100,
        }
        rows.append(
            _inject_edge_cases(
                rng, row, EDGE_CASE_QUOTE_VALUES, EDGE_CASE_QUOTE_VALUES, 0.03
            )
        )
    return rows


def _generate_corporate_actions(rng: Random) -> list[dict]:
    rows = []
    for action_id in range(150):
        row = {
            "action_id": action_id,
            "ticker": rng.choice(SYMBOLS),
            "ex_date": rng.choice(DAYS[::3]) + timedelta(days=rng.choice([0, 0, 5])),
            "split_ratio": rng.choice([None, None, 2.0, 0.5]),
            "cash_amount": rng.choice([None, 0.25, 30.0]),
        }
        rows.append(
            _inject_edge_cases(
                rng, row, EDGE_CASE_ACTION_VALUES, EDGE_CASE_ACTION_VALUES, 0.08
            )
        )
    return rows


def _generate_snapshots(rng: Random) -> list[dict]:
    rows = []
    for day in [*DAYS[3::2], "2025-02-30", "latest"]:
        for symbol_index, ticker in rng.choices(list(enumerate(SYMBOLS)), k=20):
            row = {
                "ticker": ticker,
                "active": True,
                "name": f"Company {symbol_index}",
                "description": ["drills wells", "sells shoes"][symbol_index % 2]
                + "." * (symbol_index % 5),
                "composite_figi": f"F{symbol_index + (rng.random() < 0.02)}",
                "sic_code": [1301, 5301][symbol_index % 2],
                "weighted_shares_outstanding": 1e4 * 3.0**symbol_index,
                "file_name": f"{day}.csv.gz",
            }
            rows.append(
                _inject_edge_cases(
                    rng, row, TICKER_FEED.columns, EDGE_CASE_SNAPSHOT_VALUES, 0.06
                )
            )
    return rows


def _generate_landing_tables(rng: Random, tables: dict) -> dict:
    now = datetime(2025, 4, 1, tzinfo=UTC)
    files, records = [], []
    for file_id, (path, fault) in enumerate(LANDING_FILES.items()):
        feed = TICKER_FEED if "tickers" in path else TRADE_FEED
        header = rng.sample(
            list(feed.columns), len(feed.columns) - (fault == "column missing")
        )
        header.insert(file_id, "extra")
        files.append(_make_row("landing_files", file_id, path, now, ",".join(header)))
        for row in rng.sample(
            tables[f"raw_{feed.name}"], 0 if fault == "no records" else 80
        ):
            fields = [_to_csv_value(row.get(name)) for name in header]
            if fault == "garbled":
                field_index = rng.randrange(len(fields))
                fields[field_index : field_index + 1] = rng.choice(
                    [[], ["1.5"], ["?"], ["", ""]]
                )
            buffer = io.StringIO()
            csv.writer(buffer).writerow(fields)
            records.append(
                _make_row(
                    "landing_records", len(records), file_id, buffer.getvalue()[:-2]
                )
            )
    log_rows = [
        _make_row("load_log", entry_id, *entry, now)
        for entry_id, entry in enumerate(LOAD_LOG_ENTRIES)
    ]
    return {"landing_files": files, "landing_records": records, "load_log": log_rows}


def _make_row(table_name: str, *values) -> dict:
    return dict(
        zip((column.split()[0] for column in SCHEMAS[table_name].split(",")), values)
    )


def _to_csv_value(value):
    return str(value).lower() if isinstance(value, bool) else value
