"""Invariants that must hold across jobs for any input, checked on randomly generated tables."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwright.plans.registry import JOBS
from tests.builders import epoch_nanos, values
from tests.comparison import assert_same_rows

CUTOFF_DATE = "2024-12-27"


@pytest.fixture(scope="module")
def run(spark, awkward_dir):
    return lambda job_name, data_dir=awkward_dir: JOBS[job_name](spark, data_dir)


@pytest.fixture(scope="module")
def past_dir(awkward_dir, tmp_path_factory):
    """Copy the tables, keeping only trades and quotes before `CUTOFF_DATE`, in reverse row order."""
    data_dir = shutil.copytree(awkward_dir, tmp_path_factory.mktemp("past") / "tables")
    for table_name in ("raw_trades", "raw_quotes"):
        table = pq.read_table(data_dir / f"{table_name}.parquet")[::-1]
        is_before_cutoff = pc.less(
            table["sip_timestamp"].fill_null(0), epoch_nanos(CUTOFF_DATE)
        )
        pq.write_table(
            table.filter(is_before_cutoff), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "volume"),
    [
        ("session_bars", "volume"),
        ("volume_bars", "volume"),
        ("signed_trades", "size"),
    ],
)
def test_total_volume_matches_daily_bars(run, name, volume):
    def sum_volume_by_ticker(job_name, volume_expr):
        return (
            run(job_name)
            .groupBy("ticker")
            .agg(F.sum(F.expr(volume_expr)).alias("shares"))
        )

    assert_same_rows(
        sum_volume_by_ticker(name, volume), sum_volume_by_ticker("bars_1d", "volume")
    )


@pytest.mark.parametrize(
    ("name", "is_past", "left_open"),
    [
        ("signed_trades", f"ts_ns < {epoch_nanos(CUTOFF_DATE)}", ()),
        ("rolling_daily_stats", f"day < '{CUTOFF_DATE}'", ()),
        ("out_of_sequence_trades", f"day < '{CUTOFF_DATE}'", ()),
    ],
)
def test_results_do_not_depend_on_future_data_or_row_order(
    run, past_dir, name, is_past, left_open
):
    full_history_df, point_in_time_df = (
        df.filter(is_past).drop(*left_open) for df in (run(name), run(name, past_dir))
    )
    assert not full_history_df.isEmpty()
    assert_same_rows(full_history_df, point_in_time_df)


@pytest.mark.parametrize(
    ("name", "whole", "share"),
    [
        ("capped_index_weights", "day", "weight"),
    ],
)
def test_weights_sum_to_one(run, name, whole, share):
    totals = values(run(name).groupBy(whole).agg(F.sum(share).alias("total")), "total")
    assert (totals[0], totals[-1]) == pytest.approx((1, 1))


def test_exclusion_report_row_counts_reconcile(run):
    raw_count, invalid_count, *valid_counts = (
        run("exclusion_report").drop("file_name").groupBy().sum().first()
    )
    assert (
        raw_count - invalid_count
        == sum(valid_counts)
        == sum(values(run("dedupe_trades"), "copies"))
    )
    assert (invalid_count, valid_counts[-1]) == (
        run("validate_trades").count(),
        run("eligible_trades").count(),
    )


def test_exact_symbol_match_implies_substring_match(run):
    assert (
        run("is_test_ticker_exact").filter("exact_match AND NOT loose_match").isEmpty()
    )
