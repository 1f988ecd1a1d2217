"""Tests for bar aggregation: hand-computed examples and merge and rollup invariants of partial states."""

from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barwright.operators.bars import (
    BAR_KEY,
    MEASURES,
    build_bars,
    finalize_bars,
    merge_states,
    roll_up,
    build_rollup_bars,
    aggregate_trade_states,
)
from barwright.operators.levels import (
    DAILY_BARS,
    HALF_HOUR_BARS,
    MINUTE_BARS,
    SECOND_BARS,
    STANDARD_LEVELS,
    YEARLY_BARS,
    Level,
    get_rollup_sources,
)
from barwright.session import overridden
from tests.builders import parse_timestamp, report, trades, values
from tests.comparison import assert_same_rows

TRADE_REPORTS = [
    report(price=10.5, nanos=2, sequence_number=1),
    report(price=10.0, nanos=1, sequence_number=2, size=200.0, conditions=[12, 37]),
    report(price=99.0, nanos=500, conditions=[12, 15]),
    report(price=1.0, nanos=600, correction=1),
    report(price=0.0, nanos=700),
    report(price=11.0, nanos=999_999_999, sequence_number=6, size=50.9),
    report(price=10.75, nanos=999_999_999, sequence_number=7, size=50.0),
    report("2024-01-02 09:30:01", 9.5),
    report("2024-01-02 10:00", 12.0),
    report("2024-01-02 19:30", 12.5, size=200.0),
    report("2024-03-11 00:30", 13.0),
    report("2024-12-31 19:59", 14.0),
    report(price=5.0, ticker="BBB", size=0.4),
    report(ticker="ZVZZT"),
]


def test_second_bars_order_trades_by_nanosecond_then_sequence_number(spark):
    bars_df = build_bars(trades(spark, TRADE_REPORTS), SECOND_BARS)
    expected_first_bar = (
        "AAA",
        parse_timestamp("2024-01-02 09:30"),
        10,
        11,
        10,
        10.75,
        400,
        4137.5,
        10.34375,
        4,
    )
    assert values(bars_df, *BAR_KEY, *MEASURES)[0] == expected_first_bar


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_daily_bars_use_new_york_time_in_any_session_time_zone(spark, zone):
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        bars = values(
            build_bars(trades(spark, TRADE_REPORTS), DAILY_BARS), *BAR_KEY, *MEASURES
        )
    assert bars == [
        ("AAA", date(2024, 1, 2), 10, 12.5, 9.5, 12.5, 800, 8787.5, 10.984375, 7),
        ("AAA", date(2024, 3, 11), 13, 13, 13, 13, 100, 1300, 13, 1),
        ("AAA", date(2024, 12, 31), 14, 14, 14, 14, 100, 1400, 14, 1),
        ("BBB", date(2024, 1, 2), 5, 5, 5, 5, 0, 0, None, 1),
    ]


def test_yearly_bars_use_local_year_and_map_null_timestamp_to_1969(spark):
    bars_df = build_bars(
        trades(spark, [*TRADE_REPORTS, report(sip_timestamp=None)]), YEARLY_BARS
    )
    assert values(bars_df, *BAR_KEY, "count") == [
        ("AAA", date(1969, 1, 1), 1),
        ("AAA", date(2024, 1, 1), 9),
        ("BBB", date(2024, 1, 1), 1),
    ]


def test_repeated_dst_hour_yields_two_half_hour_bars_and_one_daily_bar(spark):
    trades_df = trades(
        spark, [report("2024-11-03 01:30-04:00"), report("2024-11-03 01:30-05:00")]
    )
    assert values(build_bars(trades_df, HALF_HOUR_BARS), "count") == [1, 1]
    assert values(build_bars(trades_df, DAILY_BARS), "count") == [2]


def test_price_breaks_ties_on_timestamp_and_sequence_number(spark):
    tied_df = trades(spark, [report(price=price) for price in (2.0, 3.0, -1.0, 1.0)])
    assert values(build_bars(tied_df, SECOND_BARS), "open", "close") == [(-1.0, 3.0)]


def test_rollup_produces_expected_bar_count_per_level(spark):
    second_states_df = aggregate_trade_states(trades(spark, TRADE_REPORTS), SECOND_BARS)
    counts_df = (
        build_rollup_bars(second_states_df, SECOND_BARS, STANDARD_LEVELS[1:])
        .groupBy("level")
        .count()
    )
    assert dict(counts_df.collect()) == {
        "agg1m": 6,
        "agg30m": 6,
        "agg1d": 4,
        "agg1mo": 4,
        "agg1y": 2,
    }


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.builds(
            report,
            at=st.sampled_from(
                ["2024-11-02 23:59:59", "2024-11-03 01:30", "2024-11-03 23:59:59"]
            ),
            price=st.sampled_from([-1.0, 0.25, 7.5]),
            nanos=st.sampled_from([0, 1, 10**9]),
            sequence_number=st.integers(0, 2),
            file_name=st.sampled_from("abc"),
        ),
        min_size=5,
        max_size=30,
    )
)
def test_merged_partial_states_match_direct_aggregation(spark, rows):
    trades_df = trades(spark, rows)
    partial_states_df = aggregate_trade_states(trades_df, MINUTE_BARS, by=["file_name"])
    assert_same_rows(
        finalize_bars(merge_states(partial_states_df, BAR_KEY)),
        build_bars(trades_df, MINUTE_BARS),
    )
    daily_bars_df = finalize_bars(roll_up(partial_states_df, MINUTE_BARS, DAILY_BARS))
    assert_same_rows(daily_bars_df, build_bars(trades_df, DAILY_BARS))


def test_rollup_source_is_nearest_nested_level():
    hourly = Level("h", 3600)
    weekly = Level("w", "week")
    quarterly = Level("q", "quarter")
    assert get_rollup_sources([hourly, weekly, quarterly]) == {
        weekly: hourly,
        quarterly: hourly,
    }


@pytest.mark.parametrize(
    "finer, coarser", [("week", "quarter"), (120, 300), ("day", 60)]
)
def test_rejects_levels_that_do_not_nest(spark, finer, coarser):
    levels = Level("finer", finer), Level("coarser", coarser)
    with pytest.raises(ValueError, match="nest"):
        roll_up(
            aggregate_trade_states(trades(spark, TRADE_REPORTS), levels[0]), *levels
        )
    with pytest.raises(ValueError, match="nest"):
        get_rollup_sources(levels)


@pytest.mark.parametrize("span", [0, 7, 7200, "fortnight"])
def test_rejects_invalid_level_span(span):
    with pytest.raises(ValueError):
        Level("odd", span)
