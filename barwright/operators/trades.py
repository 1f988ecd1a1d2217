"""Validate and normalize raw trade reports into stored trades and bar-eligible trades.

A *report* has the 13 columns of the trade feed, with nulls for empty fields. A *trade* is a valid
report with defaults filled in, an integer `size`, and the time columns `ts_ns`, `ts` and `day` (the
New York date). Extra columns, such as a file name or message ID, pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.feeds import TAPES, TEST_SYMBOL, TRADE_FEED, Conventions
from barwright.functions.market_time import nanos_to_timestamp, market_day
from barwright.functions.parsing import format_code_list, default_for_type
from barwright.functions.symbol_rules import is_test_symbol_at_time
from barwright.functions.trade_ids import normalize_trade_id

_TRADE_COLUMN_RENAMES = {
    "id": "raw_id",
    "sequence_number": "seqnum",
    "sip_timestamp": "ts_ns",
    "participant_timestamp": "ts_participant_ns",
    "trf_timestamp": "ts_trf_ns",
}


def _get_validation_rules(conventions: Conventions) -> dict[str, str]:
    """Return the SQL predicates that a valid report must satisfy, keyed by rejection reason."""
    tapes = ", ".join(f"{code}S" for code in TAPES)
    venues = ", ".join(f"{code}S" for code in conventions.venues)
    # array_contains returns null when there is no match and the array contains a null. This detects
    # null codes without a higher-order function, which would disable codegen for the whole filter.
    return {
        "tape": f"tape IS NOT NULL AND tape IN ({tapes})",
        "venue": f"coalesce(exchange, 0S) IN ({venues}) AND coalesce(trf_id, 0S) IN ({venues})",
        "size": f"coalesce(size, 0D) >= 0 AND coalesce(size, 0D) < {2**32}",
        "price": "abs(coalesce(price, 0D)) < double('Infinity')",
        "range": """
            least(sequence_number, sip_timestamp, participant_timestamp, trf_timestamp, 0L) = 0
            AND coalesce(correction, 0S) BETWEEN 0 AND 255
            AND coalesce(array_min(conditions), 0S) >= 0
            AND coalesce(array_max(conditions), 0S) <= 255
            AND (conditions IS NULL OR array_contains(conditions, -1S) IS NOT NULL)
        """,
    }


def is_valid(conventions: Conventions) -> Column:
    """Return whether a report conforms to the types and allowed codes of the trades table."""
    return F.expr(
        " AND ".join(
            f"({predicate})"
            for predicate in _get_validation_rules(conventions).values()
        )
    )


def invalid_reason(conventions: Conventions) -> Column:
    """Return the name of the first validation rule a report fails, or null if it is valid."""
    cases = [
        f"WHEN NOT ({predicate}) THEN '{reason}'"
        for reason, predicate in _get_validation_rules(conventions).items()
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def is_test_report(conventions: Conventions) -> Column:
    """Return whether a report's symbol was a test symbol at the time of the trade."""
    return is_test_symbol_at_time(conventions.rules, "ticker", "sip_timestamp")


def report_day() -> Column:
    """Return the New York date of a report, valid or not. A null timestamp gives 1969-12-31."""
    return market_day(nanos_to_timestamp(F.zeroifnull("sip_timestamp")))


def get_invalid_reports(reports: DataFrame, conventions: Conventions) -> DataFrame:
    """Return the invalid reports with all raw columns unchanged and a rejection `reason`."""
    return reports.filter(~is_valid(conventions)).withColumn(
        "reason", invalid_reason(conventions)
    )


def screened_reports(reports: DataFrame, conventions: Conventions) -> DataFrame:
    """Add a rejection `reason`, which is null for reports that will be stored."""
    test_symbol_reason = F.when(is_test_report(conventions), TEST_SYMBOL)
    return reports.withColumn(
        "reason", F.coalesce(invalid_reason(conventions), test_symbol_reason)
    )


def fill_defaults(reports: DataFrame) -> DataFrame:
    """Replace nulls in the feed columns with 0, '' or an empty array, depending on type."""
    return reports.withColumns(
        {
            name: F.coalesce(name, default_for_type(sql_type))
            for name, sql_type in TRADE_FEED.columns.items()
        }
    )


def reports_to_trades(valid_reports: DataFrame) -> DataFrame:
    """Convert already validated reports to trades."""
    return (
        fill_defaults(valid_reports)
        .withColumnsRenamed(_TRADE_COLUMN_RENAMES)
        .withColumns(
            {"size": F.floor("size"), "ts": nanos_to_timestamp(F.col("ts_ns"))}
        )
        .withColumn("day", market_day(F.col("ts")))
    )


def get_valid_trades(reports: DataFrame, conventions: Conventions) -> DataFrame:
    """Return all valid reports as trades, including test symbols."""
    return reports_to_trades(reports.filter(is_valid(conventions)))


def stored_trades(reports: DataFrame, conventions: Conventions) -> DataFrame:
    """Return the trades to store in the warehouse: valid and non-test, including duplicates."""
    return get_valid_trades(reports.filter(~is_test_report(conventions)), conventions)


def get_bar_exclusions(conventions: Conventions) -> dict[str, Column]:
    """Return the predicates that exclude a stored trade from bars, keyed by reason."""
    excluded_conditions = F.lit(list(conventions.excluded_conditions)).cast(
        "array<smallint>"
    )
    return {
        "corrected": F.col("correction") != 0,
        "zero_price": F.col("price") == 0,
        "bad_condition": F.arrays_overlap("conditions", excluded_conditions),
    }


def is_eligible(conventions: Conventions) -> Column:
    """Return whether a stored trade is bar-eligible. A correction never retracts another row."""
    corrected, zero_price, bad_condition = get_bar_exclusions(conventions).values()
    return ~(corrected | zero_price | bad_condition)


def eligible_trades(reports: DataFrame, conventions: Conventions) -> DataFrame:
    """Return the stored trades that are eligible for bar aggregation."""
    return stored_trades(reports, conventions).filter(is_eligible(conventions))


def decode_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Look up the label of a small non-negative code by indexing into a literal array."""
    return F.get(_build_label_array(labels), code.cast("int"))


def decode_trades(trades: DataFrame, conventions: Conventions) -> DataFrame:
    """Convert trades to the table schema, with a numeric `id` and tape and venue labels."""
    return trades.withColumns(
        {
            "id": normalize_trade_id(F.col("raw_id")),
            "tape": decode_label(F.col("tape"), TAPES),
            "exchange": decode_label(F.col("exchange"), conventions.venues),
            "trf": decode_label(F.col("trf_id"), conventions.venues),
        }
    ).drop("raw_id", "trf_id")


def encode_labels(decoded_trades: DataFrame, conventions: Conventions) -> DataFrame:
    """Convert the `tape` and `exchange` labels back to their numeric codes."""
    return decoded_trades.withColumns(
        {
            name: (F.array_position(_build_label_array(labels), F.col(name)) - 1).cast(
                "smallint"
            )
            for name, labels in (("tape", TAPES), ("exchange", conventions.venues))
        }
    )


def format_for_export(decoded_trades: DataFrame) -> DataFrame:
    """Format `id` and `conditions` as strings for tools without uint64 or array types."""
    return decoded_trades.select(
        "seqnum",
        "tape",
        F.col("id").cast("string").alias("id"),
        "ticker",
        "ts",
        "ts_ns",
        "ts_participant_ns",
        "ts_trf_ns",
        "price",
        "size",
        format_code_list(F.col("conditions")).alias("conditions"),
        "correction",
        "exchange",
        "trf",
        "day",
    )


def _build_label_array(labels: Mapping[int, str]) -> Column:
    return F.lit([labels.get(code) for code in range(max(labels) + 1)])
