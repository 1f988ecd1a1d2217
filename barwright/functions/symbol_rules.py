"""Rules that identify the symbols exchanges use only to test their systems.

The rule list is small and manually maintained, so it compiles to a single native predicate instead
of a join. The predicate is a SQL string so DataFrame filters and the SQL function can share it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barwright.functions.market_time import MARKET_ZONE, midnight_ns

# Suffixes that mark a class, preferred share, warrant, right or similar issue of a root symbol.
# "@" is a placeholder for one uppercase letter.
SECURITY_SUFFIXES = """
    p p@ .@ .WS.@ .WD p.WD .CL .@CL p.CL p.@CL p@w .EC .PP .CV .@CV p@.CV p@.WD
    r w rw pw rpw .Aw .WSw
""".split()


@dataclass(frozen=True)
class SymbolRule:
    """Flags symbols containing a match of `regex` as test symbols during a validity period.

    Both bounds are exclusive and fall at New York midnight. None means unbounded.
    """

    regex: str
    valid_from: date | None = None
    valid_to: date | None = None


def to_full_match_rules(rules: Iterable[SymbolRule]) -> tuple[SymbolRule, ...]:
    """Anchor each rule to match the whole symbol, allowing at most one security suffix.

    Unanchored patterns also match ordinary symbols: CBO matches CBOE.
    """
    suffix_regex = "|".join(SECURITY_SUFFIXES).replace(".", r"\.").replace("@", "[A-Z]")
    return tuple(
        replace(rule, regex=rf"\A(?:{rule.regex})(?:{suffix_regex})?\z")
        for rule in rules
    )


def is_test_symbol_at_time(
    rules: Iterable[SymbolRule], ticker_col: str, epoch_ns_col: str
) -> Column:
    """Check whether `ticker_col` is a test symbol at the epoch nanoseconds in `epoch_ns_col`."""
    return F.expr(_build_timestamp_predicate(rules, ticker_col, epoch_ns_col))


def is_test_symbol_on_date(
    rules: Iterable[SymbolRule], ticker_col: str, date_col: str
) -> Column:
    """Check whether `ticker_col` is a test symbol on the date in `date_col`."""
    return F.expr(
        _build_predicate(
            rules, ticker_col, date_col, lambda bound: f"DATE '{bound.isoformat()}'"
        )
    )


def matches_any(rules: Iterable[SymbolRule], ticker_col: str) -> Column:
    """Check whether `ticker_col` matches any rule's pattern, ignoring validity periods."""
    patterns = [rule.regex for rule in rules]
    return F.expr(_build_regex_predicate(ticker_col, patterns) if patterns else "false")


def register_sql_function(spark: SparkSession, rules: Iterable[SymbolRule]) -> None:
    """Register the SQL function `is_test_ticker(ticker, moment)`, replacing any previous rules.

    `moment` is either an instant (a timestamp or bigint epoch nanoseconds) or a New York date or
    wall-clock time (a date, `TIMESTAMP_NTZ` or string). It is passed as a variant because SQL
    functions cannot be overloaded and would implicitly cast between these types. Spark inlines the
    function into the calling query, and `moment` is decoded only for the few symbols that match a
    date-bounded rule. `is_test_ticker_ns` accepts only nanoseconds and needs no variant.
    """
    rules = tuple(rules)
    bounded_patterns = [
        rule.regex for rule in rules if rule.valid_from or rule.valid_to
    ]
    matches_bounded_rule = (
        _build_regex_predicate("ticker", bounded_patterns)
        if bounded_patterns
        else "false"
    )
    utc_expr = f"convert_timezone('{MARKET_ZONE}', 'UTC', moment::TIMESTAMP_NTZ)"
    epoch_seconds_expr = (
        f"CAST({utc_expr} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(19, 6))"
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION is_test_ticker_ns(ticker STRING, ts_ns DECIMAL(22))
        RETURNS BOOLEAN RETURN {_build_timestamp_predicate(rules, "ticker", "ts_ns")}
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION is_test_ticker(ticker STRING, moment VARIANT)
        RETURNS BOOLEAN RETURN is_test_ticker_ns(
            ticker,
            CASE WHEN {matches_bounded_rule} THEN
                CASE coalesce(schema_of_variant(moment), 'BIGINT')
                    WHEN 'BIGINT' THEN moment::BIGINT
                    WHEN 'TIMESTAMP' THEN 1000BD * unix_micros(moment::TIMESTAMP)
                    ELSE 1000000000BD * {epoch_seconds_expr}
                END
            END
        )
    """)


def _build_timestamp_predicate(
    rules: Iterable[SymbolRule], ticker_col: str, epoch_ns_col: str
) -> str:
    return _build_predicate(
        rules,
        ticker_col,
        f"coalesce({epoch_ns_col}, 0)",
        lambda day: str(midnight_ns(day)),
    )


def _build_predicate(
    rules: Iterable[SymbolRule],
    ticker_col: str,
    time_expr: str,
    format_bound: Callable[[date], str],
) -> str:
    patterns_by_period = defaultdict(list)
    for rule in rules:
        patterns_by_period[rule.valid_from, rule.valid_to].append(rule.regex)
    period_predicates = []
    for (valid_from, valid_to), patterns in patterns_by_period.items():
        conditions = [_build_regex_predicate(ticker_col, patterns)]
        if valid_from:
            conditions.append(f"{time_expr} > {format_bound(valid_from)}")
        if valid_to:
            conditions.append(f"{time_expr} < {format_bound(valid_to)}")
        period_predicates.append(" AND ".join(conditions))
    matches_active_rule = " OR ".join(period_predicates) or "false"
    if len(period_predicates) < 2:
        return matches_active_rule
    # Almost all symbols match no pattern in any period, so short-circuit on one combined search.
    return f"{_build_regex_predicate(ticker_col, chain(*patterns_by_period.values()))} AND ({matches_active_rule})"


def _build_regex_predicate(ticker_col: str, patterns: Iterable[str]) -> str:
    """Build a SQL predicate that matches any of the patterns with as few searches as possible.

    Patterns with groups or escapes stay separate, as their flags and backreferences would conflict.
    """
    unique_patterns = sorted(set(patterns))
    complex_patterns = [
        pattern for pattern in unique_patterns if "(" in pattern or "\\" in pattern
    ]
    simple_patterns = [
        pattern for pattern in unique_patterns if pattern not in complex_patterns
    ]
    merged_patterns = (
        ["|".join(simple_patterns), *complex_patterns]
        if simple_patterns
        else complex_patterns
    )
    # (?d) enables UNIX_LINES, so "." excludes only line feeds, as in non-Java regex engines.
    regex_literals = (_string_literal(f"(?d){regex}") for regex in merged_patterns)
    predicate = " OR ".join(
        f"coalesce({ticker_col}, '') RLIKE {regex}" for regex in regex_literals
    )
    return f"({predicate})"


def _string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
