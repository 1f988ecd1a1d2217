"""Tests for the analytics on three days of synthetic market data, with hand-computed expected values.

AAA has one busy day and is later renamed to NEW. BBB keeps trading after it is marked inactive.
"""

import math
from datetime import date

import pytest

from barwright.analytics import cross_section, returns, spikes
from barwright.operators.bars import build_bars
from barwright.operators.levels import DAILY_BARS
from tests.builders import (
    make_message,
    make_raw_df,
    report,
    make_snapshot,
    trades,
    values,
)

TRADE_REPORTS = [
    report("2024-01-30 09:00", 10.0),
    report("2024-01-30 09:30", 12.0),
    report("2024-01-30 09:30:30", 13.0, size=200.0, exchange=4, sequence_number=3),
    report("2024-01-30 10:30", 9.0, sequence_number=2),
    report("2024-01-30 16:00", 10.0, conditions=[15, 15], sequence_number=4),
    report("2024-01-30 16:01", 10.0, size=500.0, sequence_number=5),
    report("2024-01-30 12:00", ticker="ZVZZT"),
    report("2024-01-30 12:00", tape=7),
    report("2024-01-31 10:00", 15.0),
    report("2024-02-01 10:00", 18.0, ticker="NEW"),
    report("2024-01-30 10:00", 20.0, ticker="BBB"),
    report("2024-01-31 10:00", 15.0, ticker="BBB"),
    *[report("2024-02-01 10:00", 30.0, ticker="BBB", size=20_000.0)] * 2,
]
LIVE_MESSAGES = [
    make_message(1, "2024-01-31 10:00", None, 15.5),
    make_message(2, "2024-01-31 11:00"),
]

FIRST_COMPANY_FIELDS = {
    "composite_figi": "F1",
    "sic_code": 1301,
    "weighted_shares_outstanding": 1000.0,
}
SECOND_COMPANY_FIELDS = {
    "composite_figi": "F2",
    "sic_code": 1399,
    "weighted_shares_outstanding": 1500.0,
}
SNAPSHOTS = [
    make_snapshot("AAA", "2024-01-30", **FIRST_COMPANY_FIELDS),
    make_snapshot("BBB", "2024-01-30", **SECOND_COMPANY_FIELDS),
    make_snapshot("NEW", "2024-02-01", **FIRST_COMPANY_FIELDS),
    make_snapshot("BBB", "2024-02-01", **SECOND_COMPANY_FIELDS, active=False),
]

AAA = "ticker = 'AAA'"
BBB = "ticker = 'BBB'"
FIRST_DAY = "day = '2024-01-30'"
BUSY_DAY_FILTER = f"{AAA} AND ts < '2024-01-31 05:00:00Z'"


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("market")
    for name, rows in (
        ("raw_trades", TRADE_REPORTS),
        ("live_trades", LIVE_MESSAGES),
        ("raw_tickers", SNAPSHOTS),
    ):
        make_raw_df(spark, name, rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_rolling_stats_are_null_until_window_is_full(spark):
    stats_df = returns.compute_rolling_stats(
        build_bars(trades(spark, TRADE_REPORTS), DAILY_BARS), length=2
    ).filter(AAA)
    assert values(stats_df, "close", "sma_2", "low_2") == [
        (10, None, None),
        (15, 12.5, 9),
    ]


def test_liquid_universe_is_top_quintile_rounded_up(spark):
    universe_df = cross_section.select_liquid_universe(
        build_bars(trades(spark, TRADE_REPORTS), DAILY_BARS), 2
    )
    assert values(universe_df, "ticker", "median_liquidity", "is_new") == [
        ("AAA", 6100, True)
    ]


def test_beta_is_two_when_returns_are_double_the_market(spark):
    closes = {"AAA": [100.0, 110.0, 99.0], "BBB": [100.0, 120.0, 96.0]}
    reports = [
        report(f"2024-01-0{day} 10:00", close, ticker=ticker)
        for ticker, series in closes.items()
        for day, close in enumerate(series, start=2)
    ]
    betas_df = returns.compute_market_beta(
        build_bars(trades(spark, reports), DAILY_BARS), min_days=2
    )
    assert values(betas_df, "ticker", "beta", "correlation") == [
        pytest.approx(("BBB", 2, 1))
    ]


def test_detects_spikes_more_than_ten_percent_from_neighbour_median(spark):
    reports = [
        report(price=price, nanos=i)
        for i, price in enumerate([10.0, 11.0, 10.0, 11.5, 10.0])
    ]
    spikes_df = spikes.detect_price_spikes(trades(spark, reports))
    assert values(spikes_df, "price", "median_price", "neighbours") == [(11.5, 10, 4)]
