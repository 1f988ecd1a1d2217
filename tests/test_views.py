"""Tests for the warehouse SQL views."""

import time
from datetime import date, datetime

import pytest

from barwright.feeds import TICKER_FEED, TRADE_FEED
from barwright.operators.levels import Level
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.loads import load_rows
from barwright.warehouse.views import SqlViews
from tests.builders import make_raw_df, report, make_reports_df, make_snapshot, values

TRADE_REPORTS = [
    report("2024-12-30 09:30", 10.0, ticker="BBB"),
    report("2024-12-30 09:31", 11.0),
    report("2024-12-30 09:30", 12.0),
    report("2024-12-31 23:59", 13.0),
    report("2024-12-31 23:59:30", 99.0, correction=1),
    report("2025-01-02 00:00", 14.0),
]


def load(warehouse, rows):
    load_rows(warehouse, TRADE_FEED, make_reports_df(warehouse.spark, rows))


def count_scanned_partitions(df):
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().partitionCount()


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    load(warehouse, TRADE_REPORTS)
    return warehouse


def test_views_expose_every_table_to_sql(spark, loaded):
    SqlViews(loaded)
    sql = spark.sql
    assert values(sql("SELECT * FROM agg1m WHERE day = '2024-12-31'"), "close") == [
        13.0
    ]
    assert values(
        sql("SELECT * FROM agg1y WHERE ticker = 'AAA'"), "ts", "open", "vwap"
    ) == [
        (date(2024, 1, 1), 12.0, 12.0),
        (date(2025, 1, 1), 14.0, 14.0),
    ]
    assert sql(
        "SELECT * FROM trades WHERE NOT is_test_ticker(ticker, ts)"
    ).count() == len(TRADE_REPORTS)
    assert sql("SELECT * FROM tickers").isEmpty()


@pytest.mark.parametrize(("table", "rows"), [("trades", 2), ("agg1s", 1), ("agg1m", 1)])
def test_time_range_query_prunes_to_single_day_partition(spark, loaded, table, rows):
    SqlViews(loaded)
    result_df = spark.sql(
        f"FROM {table}_between('2024-12-31 05:00:00Z', '2025-01-02 05:00:00Z')"
    )
    assert (result_df.count(), count_scanned_partitions(result_df)) == (rows, 1)


def test_time_and_sales_joins_each_trade_to_its_bar(loaded):
    start = datetime(2024, 12, 31, 23, 59, 15)
    end = datetime(2025, 1, 2, 0, 0, 1)
    sales_df = SqlViews(loaded).time_and_sales(start, end)
    assert values(sales_df, "price", "eligible", "bar_high", "bar_count") == [
        (14.0, True, 14.0, 1),
        (99.0, False, 13.0, 1),
    ]


def test_views_created_on_empty_warehouse_refresh_after_each_change(spark, warehouse):
    SqlViews(warehouse)
    writer = Warehouse(spark, warehouse.store.root + "/")
    assert spark.table("agg1y").isEmpty()
    for rows, expected_closes in (
        (TRADE_REPORTS[1:3], [11.0]),
        (TRADE_REPORTS[3:], [13.0, 14.0]),
    ):
        load(writer, rows)
        assert values(spark.table("agg1y"), "close") == expected_closes
    assert spark.sql("FROM trades_between('2024-01-01', '2026-01-01')").count() == 5

    tickers_df = make_raw_df(spark, "raw_tickers", [make_snapshot("AAA", "2025-01-02")])
    load_rows(writer, TICKER_FEED, tickers_df)
    writer.set_up([Level("weekly", "week")])
    assert (spark.table("tickers").count(), spark.table("weekly").count()) == (1, 1)
    assert not spark.catalog.tableExists("agg1y")


def test_views_can_poll_for_changes_from_external_writer(spark, tmp_path):
    (tmp_path / "root").mkdir()
    (tmp_path / "alias").symlink_to(tmp_path / "root")
    stop_event = SqlViews(Warehouse(spark, str(tmp_path / "alias"))).follow(
        every_seconds=0.2
    )
    try:
        load(Warehouse(spark, str(tmp_path / "root")), TRADE_REPORTS)
        deadline = time.monotonic() + 60
        while spark.table("agg1y").isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        stop_event.set()
    assert spark.table("trades").count() == len(TRADE_REPORTS)
