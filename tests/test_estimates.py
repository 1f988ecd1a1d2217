"""Check that approximate results stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from barwright.analytics import sketches
from barwright.plans.definitions import build_definition_sql
from barwright.plans.registry import JOBS
from tests.comparison import run_duckdb_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact_trades(definition_name, data_dir):
    columns = "ticker, day, exchange, size, ts_ns, ts_participant_ns"
    trades = run_duckdb_sql(
        f"SELECT {columns} FROM ({build_definition_sql(definition_name)})", data_dir
    ).to_pandas()
    trades["month"] = [day.replace(day=1) for day in trades.day]
    trades["year"] = [month.replace(month=1) for month in trades.month]
    return trades


def index_by_key(df, *key_columns):
    rows = df.collect()
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_quantile(estimate, observations, quantile, rank_error):
    sorted_values = sorted(observations)
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)), len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_reporting_latency(spark, folder):
    estimates = index_by_key(
        JOBS["approx_reporting_latency"](spark, folder), "day", "exchange"
    )
    timestamped_trades = exact_trades("stored_trades", folder).query(
        "ts_ns > 0 and ts_participant_ns > 0"
    )
    for key, group in timestamped_trades.groupby(["day", "exchange"]):
        row = estimates.pop(key)
        latency = group.ts_ns - group.ts_participant_ns
        expected = len(latency), (latency < 0).sum(), latency.max()
        assert (row.trades, row.negative_trades, row.max_ns) == expected
        assert_quantile(row.p50_ns, latency, 0.5, 0.002)
        assert_quantile(row.p99_ns, latency, 0.99, 0.002)
    assert not estimates


def assert_heavy_tickers(heavy_hitters_df, trades):
    estimates = index_by_key(heavy_hitters_df, "month", "ticker")
    monthly_totals = trades.month.value_counts()
    for (month, ticker), count in trades.groupby(["month", "ticker"]).size().items():
        row = estimates.pop((month, ticker), None)
        if row is None:
            assert count < 0.01 * monthly_totals[month]
        else:
            assert count >= 0.005 * monthly_totals[month] >= abs(row.trades - count)
            assert row.month_trades == monthly_totals[month]
    assert not estimates


def test_heavy_hitter_tickers(spark, folder):
    heavy_hitters_df = JOBS["approx_heavy_tickers"](spark, folder)
    assert_heavy_tickers(heavy_hitters_df, exact_trades("stored_trades", folder))


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    trades_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 66 = 1 THEN 'MID' ELSE string(id) END AS ticker",
        "DATE '2024-01-02' AS day",
        "4S AS exchange",
        "pmod(xxhash64(id), 1000000) AS size",
    )
    trades_pdf = (
        trades_df.withColumn("month", F.trunc("day", "month")).toArrow().to_pandas()
    )
    assert_heavy_tickers(sketches.find_heavy_hitter_tickers(trades_df), trades_pdf)
    for row in sketches.estimate_active_tickers(
        sketches.build_daily_symbol_sketches(trades_df)
    ).collect():
        assert row.tickers == pytest.approx(trades_pdf.ticker.nunique(), rel=0.03)
    top_ticker_quantiles = sketches.estimate_size_quantiles(
        trades_df.where("ticker = ''")
    ).first()
    assert_quantile(
        top_ticker_quantiles.size_p90,
        trades_pdf[trades_pdf.ticker == ""]["size"],
        0.9,
        0.001,
    )
