"""Tests for test symbol detection through the DataFrame API and SQL."""

from datetime import date, timedelta

import pytest

from barwright.feeds import TEST_SYMBOL_RULES
from barwright.functions.symbol_rules import (
    SymbolRule,
    is_test_symbol_at_time,
    is_test_symbol_on_date,
    register_sql_function,
    to_full_match_rules,
)
from barwright.session import create_local_frame, overridden
from barwright.sources.rule_file import read_rule_file
from tests.builders import epoch_nanos, values


def find_test_tickers(spark, rules, tickers, day=date(2024, 1, 2)):
    tickers_df = create_local_frame(
        spark, [(ticker, day) for ticker in tickers], "ticker string, day date"
    )
    return set(
        values(
            tickers_df.filter(is_test_symbol_on_date(rules, "ticker", "day")), "ticker"
        )
    )


def test_full_match_rules_avoid_substring_false_positives(spark):
    test_symbols = {"ZVZZT", "ABZST", "NTEST", "ZVZZT.A", "ZVZZTpA", "ZVZZT.WS.A"}
    false_positives = {"ZVZZT.WS", "ZTSTF", "CBOE", "ZVZZT\n"}
    tickers = test_symbols | false_positives | {"AAA", "ntest", None}
    assert (
        find_test_tickers(spark, TEST_SYMBOL_RULES, tickers)
        == test_symbols | false_positives
    )
    assert (
        find_test_tickers(spark, to_full_match_rules(TEST_SYMBOL_RULES), tickers)
        == test_symbols
    )


@pytest.mark.parametrize(
    "day, expected",
    [
        (date(2010, 1, 1), {"ZZZ"}),
        (date(2010, 1, 2), {"CBO", "ZZZ"}),
        (date(2022, 12, 31), {"CBO", "ZZZ"}),
        (date(2023, 1, 1), {"CBO"}),
    ],
)
def test_date_bounds_are_exclusive(spark, day, expected):
    assert find_test_tickers(spark, TEST_SYMBOL_RULES, ["CBO", "ZZZ"], day) == expected


def test_timestamp_is_compared_with_new_york_midnight_at_nanosecond_precision(spark):
    midnight_ns = epoch_nanos("2010-01-01")
    rows = [("CBO", midnight_ns + offset_ns) for offset_ns in (-1, 0, 1)]
    trades_df = create_local_frame(spark, rows, "ticker string, ts_ns bigint")
    matched_df = trades_df.filter(
        is_test_symbol_at_time(TEST_SYMBOL_RULES, "ticker", "ts_ns")
    )
    assert values(matched_df, "ts_ns") == [midnight_ns + 1]


def test_regex_flags_and_backreferences_are_scoped_to_their_rule(spark):
    rules = [
        SymbolRule(regex) for regex in ("(?i)abc", r"(X)\1", r"(Y)\1", "Q'Q", "ZZ")
    ]
    tickers = ["ABC", "XX", "YY", "YX", "Q'Q", "zz"]
    assert find_test_tickers(spark, rules, tickers) == {"ABC", "XX", "YY", "Q'Q"}


def test_many_dated_rules_combine_into_single_predicate(spark):
    start_date = date(2020, 1, 1)
    rules = [
        SymbolRule(f"T{days}X", start_date + timedelta(days=days))
        for days in range(500)
    ]
    tickers_df = spark.range(1000).selectExpr(
        "'T' || id || 'X' AS ticker", "DATE '2020-01-31' AS day"
    )
    assert (
        tickers_df.filter(~is_test_symbol_on_date(rules, "ticker", "day")).count()
        == 970
    )


def test_sql_function_accepts_epoch_nanos_dates_and_timestamps_and_uses_latest_rules(
    spark,
):
    query = f"""
        SELECT
            is_test_ticker('CBO', {epoch_nanos("2010-01-01", 1)}),
            is_test_ticker('CBO', {epoch_nanos("2010-01-01")}),
            is_test_ticker('CBO', DATE '9999-12-31'),
            is_test_ticker('CBO', DATE '2010-01-01'),
            is_test_ticker('ZZZ', TIMESTAMP '2023-01-01 04:59:59.999999Z'),
            is_test_ticker('ZZZ', TIMESTAMP '2023-01-01 05:00:00Z'),
            is_test_ticker('ZZZ', NULL),
            is_test_ticker(NULL, NULL)
    """
    register_sql_function(spark, TEST_SYMBOL_RULES)
    assert tuple(spark.sql(query).first()) == (True, False) * 4
    register_sql_function(spark, [])
    assert not any(spark.sql(query).first())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_sql_function_treats_ntz_and_strings_as_new_york_time_in_any_session_zone(
    spark, zone
):
    query = """
        SELECT
            is_test_ticker('ZZZ', TIMESTAMP_NTZ '2022-12-31 23:59:59.999999'),
            is_test_ticker('ZZZ', TIMESTAMP_NTZ '2023-01-01 00:00:00'),
            is_test_ticker('CBO', '2010-01-02'),
            is_test_ticker('CBO', '2010-01-01')
    """
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        register_sql_function(spark, TEST_SYMBOL_RULES)
        assert tuple(spark.sql(query).first()) == (True, False) * 2
        with pytest.raises(Exception, match="INVALID_VARIANT_CAST"):
            spark.sql("SELECT is_test_ticker('ZZZ', 'soon')").collect()


def test_read_rule_file_allows_missing_bounds_and_removes_duplicates(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text(
        'regex,from,to\nAB,2020-01-31,\n"C{1,2}",,2021-02-28\nAB,2020-01-31,\n'
    )
    assert read_rule_file(spark, str(path)) == (
        SymbolRule("AB", valid_from=date(2020, 1, 31)),
        SymbolRule("C{1,2}", valid_to=date(2021, 2, 28)),
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "regex,from,to\n[A-,,\n",
        "regex,from,to\nAB,2021-02-30,\n",
        "regex,from,to\nAB,,2021\n",
        "regex,from,to\n,2021-01-01,\n",
        "regex,from,to\nAB,,,\n",
        "regex,to,from\nAB,,\n",
    ],
)
def test_read_rule_file_rejects_malformed_file(spark, tmp_path, text):
    path = tmp_path / "rules.csv"
    path.write_text(text)
    with pytest.raises(ValueError, match="not a valid rule file"):
        read_rule_file(spark, str(path))
