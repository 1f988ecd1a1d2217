"""Match diagnostics for maintainers of the test-symbol rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.feeds import TICKER_FEED, TRADE_FEED
from barwright.functions.symbol_rules import (
    SymbolRule,
    is_test_symbol_at_time,
    is_test_symbol_on_date,
    register_sql_function,
    to_full_match_rules,
)
from barwright.operators.snapshots import add_snapshot_date
from barwright.operators.trades import report_day, fill_defaults
from barwright.session import create_local_frame


def count_matched_rows(
    reports: DataFrame, snapshots: DataFrame, rules: Sequence[SymbolRule]
) -> DataFrame:
    """Register the rules as a SQL function and count matching rows per feed, symbol and day."""
    register_sql_function(reports.sparkSession, rules)
    trades = fill_defaults(reports).select(
        F.lit(TRADE_FEED.name).alias("feed"),
        "ticker",
        report_day().alias("day"),
        F.expr("is_test_ticker(ticker, sip_timestamp) AS is_test"),
    )
    listings = _get_symbol_dates(snapshots).selectExpr(
        f"'{TICKER_FEED.name}' AS feed",
        "ticker",
        "ts AS day",
        "is_test_ticker(ticker, ts)",
    )
    return (
        trades.union(listings)
        .groupBy("feed", "ticker", "day")
        .agg(F.count("*").alias("total_rows"), F.count_if("is_test").alias("test_rows"))
    )


def compare_partial_and_full_matches(
    snapshots: DataFrame, rules: Sequence[SymbolRule]
) -> DataFrame:
    """Flag whether the rules match each listed symbol as a substring and as a full match.

    A symbol with only a partial match is probably a false positive: a real symbol being dropped.
    """
    return (
        _get_symbol_dates(snapshots)
        .distinct()
        .withColumns(
            {
                "loose_match": is_test_symbol_on_date(rules, "ticker", "ts"),
                "exact_match": is_test_symbol_on_date(
                    to_full_match_rules(rules), "ticker", "ts"
                ),
            }
        )
    )


def count_rule_hits(reports: DataFrame, rules: Sequence[SymbolRule]) -> DataFrame:
    """Count the reports and symbols each distinct rule matches, and the reports only it matches.

    A rule is unused if it has no matches, redundant if it has no exclusive matches, and too broad
    if it matches many symbols.
    """
    match_flags = F.array(
        *(is_test_symbol_at_time([rule], "ticker", "sip_timestamp") for rule in rules)
    )
    is_exclusive_match = F.size(F.array_remove("flags", False)) == 1
    hit_counts = (
        fill_defaults(reports)
        .filter(is_test_symbol_at_time(rules, "ticker", "sip_timestamp"))
        .groupBy("ticker", match_flags.cast("array<boolean>").alias("flags"))
        .count()
        .select(
            "ticker",
            "count",
            is_exclusive_match.alias("alone"),
            F.posexplode("flags").alias("rule", "hit"),
        )
        .filter("hit")
        .groupBy("rule")
        .agg(
            F.sum("count").alias("trades"),
            F.count_distinct("ticker").alias("tickers"),
            F.sum(F.when(F.col("alone"), F.col("count"))).alias("sole_trades"),
        )
    )
    indexed_rules = create_local_frame(
        reports.sparkSession,
        [(index, *astuple(rule)) for index, rule in enumerate(rules)],
        "rule int, regex string, valid_from date, valid_to date",
    )
    return indexed_rules.join(hit_counts, "rule", "left").drop("rule").fillna(0)


def _get_symbol_dates(snapshots: DataFrame) -> DataFrame:
    return (
        add_snapshot_date(snapshots)
        .filter("ts IS NOT NULL")
        .select("ticker", "ts")
        .fillna("")
    )
