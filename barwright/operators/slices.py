"""Skew-resistant running totals and ranks for groups that are too large for one task.

A window function shuffles an entire group to a single task, and one symbol can account for a third
of all trades. This module splits each group into consecutive *slices* instead. Each slice is
scanned independently, starting from a seed row that aggregates the preceding slices. Only the
partial aggregates, one per slice, have to be combined in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.session import checkpoint_frame

SLICE_COLUMN = "slice"

# Spark sizes tasks by compressed bytes, but the data takes ten times as much memory when sorted.
# Tasks that sort individual trades are therefore sized by row count.
ROWS_PER_TASK = 500_000

_HISTOGRAM_BUCKETS = 1024

# An aggregate function that can merge its own partial results (e.g. sum, min, max) and its input.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def census(
    rows: DataFrame,
    keys: Sequence[str | Column],
    bucket_sizes: Sequence[int] | None = None,
) -> tuple[int, bool]:
    """Return the row count and whether any key appears too skewed for a single task.

    Rows are counted in a fixed number of hash buckets, so a hot key shows up as an oversized
    bucket. Pass `bucket_sizes` from an earlier pass to avoid rescanning the input.
    """
    if bucket_sizes is None:
        bucket_sizes = [
            size for _, size in rows.groupBy(histogram_bucket(keys)).count().collect()
        ]
    return (
        sum(bucket_sizes),
        max(bucket_sizes, default=0)
        > sum(bucket_sizes) / _HISTOGRAM_BUCKETS + ROWS_PER_TASK,
    )


def histogram_bucket(keys: Sequence[str | Column]) -> Column:
    """Return the hash bucket that `census` assigns to a row."""
    return F.pmod(F.xxhash64(*keys), F.lit(_HISTOGRAM_BUCKETS))


def spread(
    rows: DataFrame, count: int, keys: Sequence[str | Column], in_ranges: bool = False
) -> DataFrame:
    """Repartition by `keys`, scaling partitions with the row `count` to keep task size bounded."""
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    if count <= ROWS_PER_TASK:
        return repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return repartition(max(math.ceil(count / ROWS_PER_TASK), parallelism), *keys)


def assign_range_slices(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add a `slice` column that splits the rows into even ranges of `group` and `order`.

    Spark's range partitioner samples the data to choose boundaries, so it adapts to skew in any
    symbol, day or timestamp. The input partition ID breaks ties, which allows a boundary to fall
    even between duplicate rows. Boundaries are nondeterministic, so a plan that reads the result
    twice must checkpoint it first.
    """
    with_partition_id = rows.withColumn(SLICE_COLUMN, F.spark_partition_id())
    sliced = spread(
        with_partition_id, rows.count(), [*group, *order, SLICE_COLUMN], in_ranges=True
    )
    return sliced.withColumn(SLICE_COLUMN, F.spark_partition_id())


def add_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    sliced_by: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each row's zero-based `position` in its group, `group_size` and running `aggregates`.

    The aggregates cover only the preceding rows of the group, so they are null for its first row.
    Spark prunes any columns that are not used downstream.

    `sliced_by` names a column that is non-decreasing in `order` and is known to split every group
    into bounded slices, such as the week for minute bars. In that case `rows` is scanned three
    times, so it should be materialized or checkpointed. If omitted, the rows are range-partitioned
    into even slices and checkpointed here.
    """
    if sliced_by is None:
        sliced = checkpoint_frame(assign_range_slices(rows, group, order))
        return add_running_aggregates(
            sliced, group, order, SLICE_COLUMN, **aggregates
        ).drop(SLICE_COLUMN)
    aggregates = {"position": (F.sum, F.lit(1)), **aggregates}

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in aggregates.items()
        }

    with_inputs = rows.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    group_window = Window.partitionBy(*group)
    seeds = (
        with_inputs.groupBy(*group, sliced_by)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumn("group_size", F.sum("position").over(group_window))
        .withColumns(aggregate_preceding(group_window.orderBy(sliced_by)))
    )
    slice_window = Window.partitionBy(*group, sliced_by).orderBy(
        F.desc("is_seed"), *order
    )
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_seeds = with_inputs.withColumn("is_seed", F.lit(False)).unionByName(
        seeds.withColumn("is_seed", F.lit(True)), allowMissingColumns=True
    )
    return (
        spread(with_seeds, rows.count(), [*group, sliced_by])
        .withColumns(
            {
                **aggregate_preceding(slice_window),
                "group_size": F.max("group_size").over(cumulative_window),
            }
        )
        .filter("NOT is_seed")
        .withColumn("position", F.zeroifnull("position"))
        .drop("is_seed")
    )
