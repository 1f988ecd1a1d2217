"""Tests for quote analytics, corporate actions and the backtest, using hand-computed cases."""

from datetime import date, timedelta
from random import Random

import pytest

from barwright.analytics import adjustments, backtest, quotes
from barwright.functions.market_time import HOUR, NANOS_PER_SECOND
from barwright.operators.bars import build_bars
from barwright.operators.levels import DAILY_BARS
from barwright.session import create_local_frame
from tests.builders import (
    parse_timestamp,
    make_quote,
    make_raw_df,
    report,
    trades,
    values,
)


def create_timed_quotes_df(spark, rows):
    return quotes.prepare_quotes(make_raw_df(spark, "raw_quotes", rows))


def test_effective_spread_uses_last_quote_strictly_before_trade(spark):
    quote_rows = [
        make_quote(2, "2024-01-02 09:30", 9.0, 11.0),
        make_quote(1, "2024-01-02 09:30", 1.0, 2.0),
        make_quote(3, "2024-01-02 09:31", 12.0, 11.0),
    ]
    trade_rows = [
        report("2024-01-02 09:30", 10.0),
        report("2024-01-02 09:30", 10.5, nanos=1, size=300.0),
        report("2024-01-02 09:31", 10.0),
        report("2024-01-02 09:32", 10.0),
        report("2024-01-03 09:30", 10.0, exchange=4),
    ]
    assert sorted(
        quotes.compute_effective_spread(
            trades(spark, trade_rows), create_timed_quotes_df(spark, quote_rows)
        ).collect()
    ) == [
        ("AAA", 4, 1, 0, 0, None, None, None),
        ("AAA", 10, 4, 2, 400, 2.0, 0.75, 750.0),
    ]


def test_spread_decomposition_uses_prevailing_quote_five_minutes_later(spark):
    quote_rows = [
        make_quote(1, "2024-01-02 09:30", 9.0, 11.0),
        make_quote(2, "2024-01-02 09:36", 9.25, 11.25),
        make_quote(3, "2024-01-02 09:39", 12.0, 11.0),
    ]
    trade_rows = [
        report("2024-01-02 09:31", 11.0, exchange=1),
        report("2024-01-02 09:31", 11.0, nanos=1, size=300.0),
        report("2024-01-02 09:32", 9.0),
        report("2024-01-02 09:33", 10.0),
        report("2024-01-02 09:35", 11.0, exchange=4),
        report("2024-01-02 09:29", 11.0, exchange=4),
    ]
    assert sorted(
        quotes.compute_realized_spread(
            trades(spark, trade_rows), create_timed_quotes_df(spark, quote_rows)
        ).collect()
    ) == [
        ("AAA", 1, 1, 1, 100, 2000.0, 2000.0, 0.0),
        ("AAA", 4, 2, 0, 0, None, None, None),
        ("AAA", 10, 3, 2, 400, 2000.0, 1750.0, 250.0),
    ]


def test_trade_direction_uses_quote_rule_with_tick_rule_fallback(spark):
    prices = [11.0, 12.0, 12.0, 10.5, 10.0, 10.0, 9.5, 10.0]
    trade_rows = [
        report(f"2024-01-02 09:3{minute}", price) for minute, price in enumerate(prices)
    ]
    quotes_df = create_timed_quotes_df(
        spark, [make_quote(1, "2024-01-02 09:32:30", 9.0, 11.0)]
    )
    classified_df = quotes.signed_trades(
        trades(spark, [*trade_rows, trade_rows[-1]]), quotes_df
    )
    assert [
        " ".join(row[1:]) for row in values(classified_df, "ts_ns", "side", "basis")
    ] == [
        *(
            "unsigned none",
            "buy tick",
            "buy tick",
            "buy quote",
            "sell tick",
            "sell tick",
        ),
        *("sell quote", "buy tick", "buy tick"),
    ]


def test_venue_leadership_counts_only_valid_quotes_in_regular_hours(spark):
    def make_venue_quote(quote_id, time, bid, venue, size):
        side_fields = {
            "bid_exchange": venue,
            "bid_size": size,
            "ask_exchange": None,
            "ask_size": None,
        }
        return make_quote(quote_id, f"2024-01-02 {time}", bid, 11.0, **side_fields)

    quote_rows = [
        make_venue_quote(1, "08:00", 9.0, 1, 100),
        make_venue_quote(2, "10:30", 9.0, 3, 900),
        make_venue_quote(3, "10:30", 9.0, 2, 500),
        make_venue_quote(4, "11:30", 12.0, 3, 900),
        make_venue_quote(5, "14:00", 9.0, 1, 400),
        make_venue_quote(6, "17:00", 9.0, 3, 900),
    ]
    hour_ns = HOUR * NANOS_PER_SECOND
    assert sorted(
        quotes.compute_venue_quote_leadership(
            create_timed_quotes_df(spark, quote_rows)
        ).collect()
    ) == [
        ("AAA", "ask", None, 3, 4 * hour_ns, 0.0, 1.0),
        ("AAA", "bid", 1, 2, 3 * hour_ns, 300.0, 0.75),
        ("AAA", "bid", 2, 1, hour_ns, 500.0, 0.25),
    ]


def test_locked_or_crossed_episode_ends_at_next_other_quote_or_end_of_day(
    spark, many_slices
):
    bids = [9.0, 10.0, 10.5, 10.0, float("nan"), 10.0]
    quote_rows = [
        make_quote(i, f"2024-01-02 10:0{i}", bid, 10.0, bid_exchange=i)
        for i, bid in enumerate(bids)
    ]
    quote_rows.append(make_quote(9, "2024-01-03 10:00", 9.0, 0.0))
    episodes_df = quotes.find_locked_or_crossed_markets(
        create_timed_quotes_df(spark, quote_rows)
    ).selectExpr("bid_exchange", "kind", "quotes", "max_cross", "end_ns - start_ns")
    assert sorted(episodes_df.collect()) == [
        (1, "crossed", 3, 0.5, 180 * NANOS_PER_SECOND),
        (5, "locked", 1, 0.0, None),
    ]


def test_quoted_liquidity_weights_quotes_by_elapsed_time_per_session(spark):
    # Daylight saving time starts on this date, so the clocks go forward an hour.
    quote_rows = [
        make_quote(1, "2024-03-10 00:30", 9.0, 11.0, bid_size=100, ask_size=300),
        make_quote(2, "2024-03-10 10:30", 8.0, 12.0, bid_size=100),
        make_quote(3, "2024-03-10 13:30", 8.0, None),
    ]
    hour_ns = HOUR * NANOS_PER_SECOND
    assert [
        row[2:]
        for row in sorted(
            quotes.compute_quoted_liquidity(
                create_timed_quotes_df(spark, quote_rows)
            ).collect()
        )
    ] == [
        ("post", 0, 8 * hour_ns, None, None, None),
        ("pre", 8 * hour_ns, 0, 2.0, 2000.0, 400.0),
        ("regular", 4 * hour_ns, 2.5 * hour_ns, 3.5, 3500.0, 175.0),
    ]


def test_bars_are_adjusted_for_latest_corporate_actions_up_to_last_bar(spark):
    close_by_day = {2: 100.0, 5: 45.0, 8: 46.0}
    trade_rows = [
        report(f"2024-01-0{day} 10:00", close) for day, close in close_by_day.items()
    ]
    action_terms = [
        (3, 4.0, None),
        (3, 2.0, None),
        (3, -1.0, None),
        (5, None, 5.0),
        (8, None, 45.0),
    ]
    action_rows = [
        {"action_id": action_id, "ticker": "AAA", "ex_date": date(2024, 1, day)}
        | {"split_ratio": split_ratio, "cash_amount": cash_amount}
        for action_id, (day, split_ratio, cash_amount) in enumerate(
            [*action_terms, (9, 10.0, 1.0)]
        )
    ]
    adjusted_df = adjustments.adjust_daily_bars(
        build_bars(trades(spark, trade_rows), DAILY_BARS),
        make_raw_df(spark, "corporate_actions", action_rows),
    )
    assert values(
        adjusted_df, "close", "volume", "split_factor", "dividend_factor"
    ) == [
        (45.0, 100.0, 1.0, 1.0),
        (45.0, 200.0, 2.0, 0.9),
        (46.0, 100.0, 1.0, 1.0),
    ]


def test_split_audit_reports_every_split_and_price_jump(spark):
    price_by_day = {2: 120.0, 5: 20.0, 8: 20.0, 9: 200.0, 10: 20.0, 11: 21.0}
    trade_rows = [
        report(f"2024-01-{day:02} 10:00", price) for day, price in price_by_day.items()
    ]
    split_ratio_by_day = {1: 2.0, 3: 2.0, 5: 3.0, 8: 2.0, 10: 2.0, 11: 1.0, 12: 4.0}
    action_rows = [
        {
            "action_id": day,
            "ticker": "AAA",
            "ex_date": date(2024, 1, day),
            "split_ratio": split_ratio,
        }
        for day, split_ratio in split_ratio_by_day.items()
    ]
    findings_df = adjustments.audit_splits(
        build_bars(trades(spark, trade_rows), DAILY_BARS),
        make_raw_df(spark, "corporate_actions", action_rows),
    )
    sorted_df = findings_df.orderBy(findings_df.ts.asc_nulls_last())
    assert sorted_df.select(
        "announced_ratio", "implied_ratio", "finding"
    ).collect() == [
        (2.0, None, "no_prices"),
        (6.0, 6.0, "confirmed"),
        (2.0, 1.0, "not_shown"),
        (None, 0.1, "unannounced"),
        (2.0, 10.0, "other_ratio"),
        (4.0, None, "no_prices"),
    ]


@pytest.mark.parametrize("block_bars", [21, 10_000])
def test_backtest_matches_sequential_reference_implementation(spark, block_bars):
    rng, close, bars = Random(1), 500.0, []
    for i in range(1500):
        open_price = close
        close = close + rng.randint(-3, 3)
        ts = parse_timestamp("2024-01-01 00:00Z") + timedelta(minutes=37 * i)
        bars.append(
            (
                "AAA",
                ts,
                open_price,
                max(open_price, close),
                min(open_price, close),
                close,
            )
        )
    fills = []
    for i in range(20, len(bars) - 1):
        close, in_position = bars[i][5], len(fills) % 2
        entry_signal = close > max(bar[3] for bar in bars[i - 20 : i])
        exit_signal = close < min(bar[4] for bar in bars[i - 10 : i])
        if exit_signal if in_position else entry_signal:
            fills.append(bars[i + 1][1:3])
    expected = [
        (*entry_fill, *exit_fill)
        for entry_fill, exit_fill in zip(fills[::2], [*fills[1::2], (None, None)])
    ]

    schema = "ticker string, ts timestamp, open double, high double, low double, close double"
    positions_df = backtest.backtest_breakout(
        create_local_frame(spark, bars, schema), block_bars=block_bars
    )
    assert (
        values(positions_df, "entry_ts", "entry_price", "exit_ts", "exit_price")
        == expected
    )
    assert len(expected) > 10
