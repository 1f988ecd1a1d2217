"""Tests that each built-in job with a SQL definition matches the result of that SQL in DuckDB."""

import pytest

from barwright.feeds import TICKER_FEED, TRADE_FEED
from barwright.plans.definitions import SQL_FOLDER, build_definition_sql
from barwright.plans.registry import JOBS
from barwright.sources.raw_tables import RawTables
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.loads import load_rows
from tests.comparison import assert_same_rows, run_duckdb_sql

SQL_JOB_NAMES = [name for name in JOBS if (SQL_FOLDER / f"{name}.sql").exists()]


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_duckdb_sql(build_definition_sql(name), sample_dir)
    assert len(expected) > 0
    assert_same_rows(JOBS[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, awkward_dir, many_slices, name
):
    expected = run_duckdb_sql(build_definition_sql(name), awkward_dir)
    assert len(expected) > 0
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_dir, tmp_path_factory):
    raw_tables = RawTables(spark, awkward_dir)
    root = str(tmp_path_factory.mktemp("warehouse"))
    warehouse = Warehouse(spark, root, raw_tables.labelled_conventions)
    load_rows(warehouse, TICKER_FEED, raw_tables.read("raw_tickers"))
    for file_filter in ("file_name >= '2025'", "true"):
        load_rows(
            warehouse, TRADE_FEED, raw_tables.read("raw_trades").filter(file_filter)
        )
    return root


@pytest.mark.parametrize(
    "name",
    [
        "bars_1s",
        "bars_1y",
        "delivery_calendar",
        "official_close_check",
        "sector_returns",
        "security_bars_1mo",
    ],
)
def test_job_matches_sql_on_incrementally_loaded_warehouse(
    spark, awkward_dir, awkward_warehouse, name
):
    expected = run_duckdb_sql(build_definition_sql(name), awkward_dir)
    assert_same_rows(JOBS[name](spark, awkward_warehouse), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
