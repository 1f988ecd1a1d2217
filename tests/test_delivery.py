"""Tests for feed quality and trading cost reports, with hand-computed expected values."""

import math
import re
from datetime import date

import pytest

from barwright.analytics import clipping, delivery, execution, quality
from barwright.feeds import Conventions
from barwright.operators.bars import build_bars
from barwright.operators.levels import DAILY_BARS, MINUTE_BARS
from barwright.operators.snapshots import screened_snapshots
from barwright.operators.trades import eligible_trades, stored_trades
from tests.builders import (
    make_message,
    make_raw_df,
    report,
    make_reports_df,
    make_snapshot,
    make_snapshots_df,
    trades,
    values,
)


def test_delivery_calendar_includes_days_without_files(spark):
    reports = [
        report("2024-01-04 10:00"),
        report("2023-06-01 10:00", file_name="2024-01-04.csv.gz"),
    ]
    snapshots_df = make_snapshots_df(spark, [make_snapshot("AAA", "2024-01-07")])
    calendar_df = delivery.delivery_calendar(trades(spark, reports), snapshots_df)
    assert values(
        calendar_df, "day", "on_time_trades", "late_trades", "snapshots", "weekend"
    ) == [
        (date(2023, 6, 1), 0, 1, 0, False),
        (date(2024, 1, 4), 1, 0, 0, False),
        (date(2024, 1, 5), 0, 0, 0, False),
        (date(2024, 1, 6), 0, 0, 0, True),
        (date(2024, 1, 7), 0, 0, 1, True),
    ]


def test_detects_single_trade_and_full_day_outages(spark):
    received_times = ["2024-01-02 10:00", "2024-01-02 10:05", "2024-01-04 10:00"]
    missed_times = ["2024-01-02 10:01", "2024-01-03 10:00", "2024-01-03 15:00"]
    file_trades_df = trades(
        spark,
        map(
            report,
            [*received_times, *missed_times, "2023-12-29 10:00", "2024-01-05 10:00"],
        ),
    )
    messages_df = make_raw_df(
        spark, "live_trades", [make_message(1, ts) for ts in received_times]
    )
    outages_df = delivery.find_live_feed_outages(
        messages_df, file_trades_df, Conventions()
    )
    assert values(outages_df, "day", "missed_trades") == [
        (date(2024, 1, 2), 1),
        (date(2024, 1, 3), 2),
    ]


def test_missed_volume_share_decreases_with_wait_time(spark):
    size_by_arrival = {"10:00:59": 100.0, "10:01": 100.0, "10:02": 200.0}
    rows = [
        make_message(1, f"2024-01-02 {arrival}", "2024-01-02 10:00", size=size)
        for arrival, size in size_by_arrival.items()
    ]
    live_trades_df = eligible_trades(
        make_raw_df(spark, "live_trades", rows), Conventions()
    )
    late_rates_df = delivery.compute_late_arrival_rates(
        live_trades_df, waits=[0, 60, 61]
    )
    assert values(late_rates_df, "wait_seconds", "missed_volume_share") == [
        (0, 0.75),
        (60, 0.5),
        (61, 0),
    ]


def test_snapshot_completeness_counts_lost_and_regained_fields(spark):
    city_by_day = {2: "Town", 3: None, 4: "Town"}
    rows = [
        make_snapshot("AAA", f"2024-01-0{day}", city=city)
        for day, city in city_by_day.items()
    ]
    completeness_df = delivery.compute_snapshot_completeness(
        make_snapshots_df(spark, rows)
    ).filter("field = 'city'")
    changes = [
        row[1:] for row in values(completeness_df, "ts", "filled", "lost", "gained")
    ]
    assert changes == [(1, 0, 0), (0, 1, 0), (1, 0, 1)]


def test_invalid_snapshot_reports_first_failed_check(spark):
    rows = [
        make_snapshot("A", "latest", sic_code=-1),
        make_snapshot("B", "2024-01-02", sic_code=2**16, total_employees=-1),
        make_snapshot("C", "2024-01-02", total_employees=2**32),
        make_snapshot("D", "2024-01-02", sic_code=0),
    ]
    screened_df = screened_snapshots(
        make_raw_df(spark, "raw_tickers", rows), Conventions()
    )
    reasons = [reason for _, reason in values(screened_df, "ticker", "reason")]
    assert reasons == ["date", "sic_code", "total_employees", None]


def test_vwap_is_volume_weighted_and_twap_is_time_weighted(spark):
    price_by_time = {"09:29": 99.0, "15:00": 10.0, "15:45": 14.0, "16:00": 99.0}
    trades_df = trades(
        spark,
        [
            report(f"2024-01-02 {trade_time}", price)
            for trade_time, price in price_by_time.items()
        ],
    )
    benchmarks_df = execution.compute_execution_benchmarks(
        build_bars(trades_df, MINUTE_BARS)
    )
    assert values(benchmarks_df, "open", "close", "vwap", "twap") == [
        (10.0, 14.0, 12.0, 11.0)
    ]


def test_each_traded_month_has_cost_estimate_or_reason(spark):
    reports = [report("2024-01-02 10:00", 1.0), report("2024-01-02 11:00", 4.0)]
    reports += [
        report("2024-01-03 10:00", 2.0, size=5e5),
        report(price=-1.0, ticker="BBB"),
    ]
    costs = sorted(
        execution.estimate_trading_costs(
            build_bars(trades(spark, reports), DAILY_BARS)
        ).collect()
    )
    assert costs[0][2:] == (
        1,
        pytest.approx(math.log(4)),
        pytest.approx(math.log(2)),
        "few days",
    )
    assert costs[1][2:] == (0, None, None, "no estimate")


def test_sigma_clipping_iterates_until_no_outliers_and_handles_overflow(spark):
    reports = [report(price=price) for price in [10.0] * 20 + [11.0, 1e15]]
    reports += [
        report(price=price, ticker="HUGE", size=1.0) for price in (1e308, 1e308, 5.0)
    ]
    clipped_df = clipping.compute_sigma_clipped_vwap(trades(spark, reports))
    assert values(
        clipped_df, "ticker", "rounds", "kept_trades", "removed_trades", "high"
    ) == [
        ("AAA", 2, 20, 2, 10.0),
        ("HUGE", 0, 3, 0, 1e308),
    ]


def test_sigma_clipping_iterations_do_not_inflate_plan_size_estimates(
    spark, monkeypatch, capsys
):
    def explain_and_join(df, *args, **kwargs):
        df.explain("cost")
        return original_join(df, *args, **kwargs)

    original_join = clipping.lookup_join
    monkeypatch.setattr(clipping, "lookup_join", explain_and_join)
    reports = [
        report(price=price) for price in [10.0] * 20 + [1e3, 1e5, 1e7, 1e9, 1e11]
    ]
    clipped_df = clipping.compute_sigma_clipped_vwap(trades(spark, reports))
    assert values(clipped_df, "rounds", "kept_trades", "removed_trades") == [(5, 20, 5)]
    size_units = re.findall(r"sizeInBytes=[0-9.]+ ?([^,)]+)", capsys.readouterr().out)
    assert len(size_units) >= 5 and set(size_units) <= {"B", "KiB"}


def test_correction_links_only_to_reports_from_same_exchange(spark):
    reports = [
        report(),
        report(price=9.0, nanos=5, correction=12),
        report(price=1.0, exchange=4),
    ]
    links_df = quality.link_corrections(
        stored_trades(make_reports_df(spark, reports), Conventions())
    )
    assert values(links_df, "reports", "first_price", "last_price", "delay_ns") == [
        (2, 10.0, 9.0, 5)
    ]
