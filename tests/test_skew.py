"""Tests that skewed groups are distributed across tasks without changing the results."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwright.analytics import peers, quality
from barwright.feeds import Conventions
from barwright.operators import slices
from barwright.operators.components import find_connected_components
from barwright.operators.joins import apply_bloom_filter, salted_join
from barwright.operators.levels import MINUTE_BARS
from barwright.operators.slices import (
    SLICE_COLUMN,
    assign_range_slices,
    add_running_aggregates,
)
from barwright.plans.registry import JOBS
from barwright.session import create_local_frame, overridden
from tests.builders import (
    report,
    make_reports_df,
    make_snapshot,
    make_snapshots_df,
    values,
)
from tests.comparison import assert_same_rows


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_range_slicing_splits_identical_rows_across_slices(spark, many_slices):
    df = spark.range(0, 23_000, 1, 46).selectExpr(
        "'A' AS ticker", "if(id % 2 = 0, 7, id) AS ts"
    )
    slice_sizes = values(
        assign_range_slices(df, ["ticker"], ["ts"]).groupBy(SLICE_COLUMN).count(),
        "count",
    )
    assert sum(slice_sizes) == 23_000
    assert max(slice_sizes) < 2_000


def test_sliced_running_aggregates_match_window_functions(spark, many_slices):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "hash(id) AS value"
    )
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = df.withColumns(
        {
            "position": F.count("*").over(preceding_window),
            "total": F.sum("value").over(preceding_window),
            "group_size": F.count("*").over(group_window),
        }
    )
    actual_df = add_running_aggregates(
        df, ["key"], ["value"], total=(F.sum, F.col("value"))
    )
    assert_same_rows(actual_df, expected_df)


def test_running_aggregates_scale_partition_count_instead_of_size(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 200, raising=False)
    df = spark.range(8000).selectExpr(
        "if(id % 10 = 0, 0, id % 500) AS key", "id AS value"
    )
    result_df = add_running_aggregates(df, ["key"], ["value"])
    partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("position"), F.max("position")
    )
    partition_sizes, max_positions = zip(
        *values(partition_stats_df, "count(position)", "max(position)")
    )
    assert (sum(partition_sizes), max(max_positions)) == (8000, 799)
    assert max(partition_sizes) < 1000


@pytest.mark.parametrize("copies", [2, 300])
def test_deduplication_repartitions_reports_before_sorting(
    spark, monkeypatch, capsys, copies
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 100, raising=False)
    trade_rows = [report(sequence_number=n) for n in range(1, 400)]
    trade_rows += [
        report(sequence_number=None, file_name=f"{n:03}.csv.gz") for n in range(copies)
    ]
    deduplicated_df = quality.deduplicate_reports(
        make_reports_df(spark, trade_rows), Conventions()
    )
    stages = get_query_plan(deduplicated_df, capsys).split("Exchange")
    assert "Sort" not in stages[-1] and len(stages) == (2 if copies == 2 else 3)
    assert values(deduplicated_df, "copies", "file_name") == [
        *[(1, "2024-01-02.csv.gz")] * 399,
        (copies, "000.csv.gz"),
    ]


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain_nodes = Random(1).sample(range(300), 300)
    hub_edges = [(2000, spoke) for spoke in range(1000, 1500)]
    edges_df = create_local_frame(
        spark,
        [*zip(chain_nodes, chain_nodes[1:]), *hub_edges, (5000, 5000)],
        "a int, b int",
    )
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 1500), 2000]]
    assert values(find_connected_components(edges_df), "node", "root") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, many_slices, how
):
    key_expr = "if(id % 2 = 0, 0, nullif(id % 90, 3)) AS key"
    skewed_df = spark.range(6000).selectExpr(key_expr, "id AS salt")
    lookup_df = spark.range(100).selectExpr("id % 50 AS key", "id AS value")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], spread_by="salt", how=how
        )
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = set(
        values(
            apply_bloom_filter(spark.range(200_000), spark.range(20_000), ["id"]), "id"
        )
    )
    assert matched_ids >= set(range(20_000)) and len(matched_ids) < 20_010


def test_tiled_peer_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    series = np.where(rng.random((40, 30)) < 0.15, np.nan, rng.normal(size=(40, 30)))
    series[1:4] = series[0]
    # Zero variance on the days that overlap with the next symbol, but not over the full series.
    series[4] = [0.1] * 10 + [0.7] * 20
    series[5] = [*rng.normal(size=10), *[np.nan] * 20]
    tickers = [f"S{i:02}" for i in range(len(series))]
    rows = [
        (
            tickers[ticker_index],
            date(2024, 1, 1) + timedelta(days=int(day)),
            series[ticker_index, day],
        )
        for ticker_index, day in np.argwhere(np.isfinite(series))
    ]
    expected = []
    for ticker, ticker_returns in zip(tickers, series):
        scores = []
        for peer, peer_returns in zip(tickers, series):
            pair = np.stack([ticker_returns, peer_returns])[
                :, np.isfinite(ticker_returns + peer_returns)
            ]
            if peer != ticker and pair.shape[1] >= 10 and np.ptp(pair, axis=1).all():
                scores.append((-round(np.corrcoef(pair)[0, 1], 9), peer))
        expected += [
            (ticker, rank, peer) for rank, (_, peer) in enumerate(sorted(scores)[:3], 1)
        ]

    returns_df = create_local_frame(spark, rows, "ticker string, day date, ret double")
    snapshots_df = make_snapshots_df(
        spark, [make_snapshot(ticker, "2024-01-01", sic_code=1) for ticker in tickers]
    )
    peers_df = peers.find_correlated_peers(
        returns_df, snapshots_df, min_days=10, tile_size=6
    )
    assert values(peers_df, "ticker", "place", "peer") == expected


def test_bars_are_partially_aggregated_before_single_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(JOBS["bars_1d"](spark, sample_dir), capsys)
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan.split("Exchange")[1]
    assert "Python" not in plan and "file_name" not in plan


def test_top_movers_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(JOBS["top_movers"](spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in plan
