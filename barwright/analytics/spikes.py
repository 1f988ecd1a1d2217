"""Detect price outliers: trades that pass the bar filters but are far from neighbouring prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.operators.bars import TRADE_ORDER
from barwright.operators.slices import SLICE_COLUMN, assign_range_slices

# Prevents rounding error from flagging a price that is exactly at the tolerance.
_FLOAT_TOLERANCE = 1e-7


def detect_price_spikes(
    trades: DataFrame, radius: int = 10, min_neighbours: int = 4, tolerance: float = 0.1
) -> DataFrame:
    """Return trades that deviate from their neighbours' median price by more than `tolerance`.

    Neighbours are the `radius` trades on either side within the same symbol and day. Each range
    slice is evaluated independently. Only trades near a slice boundary, whose neighbours may be in
    another slice, are then shuffled together and re-evaluated.
    """
    group_keys = ["ticker", "day"]
    sliced_trades = assign_range_slices(
        trades.select(*group_keys, *TRADE_ORDER), ["ticker"], TRADE_ORDER
    )
    slice_window = Window.partitionBy(*group_keys, SLICE_COLUMN).orderBy(*TRADE_ORDER)
    row_number = F.row_number().over(slice_window)
    row_count = F.count("*").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Use twice the radius so that re-evaluated trades also retain their neighbours in the slice.
    is_near_boundary = F.col("depth") < 2 * radius
    is_spike = (F.size("around") >= min_neighbours) & _exceeds_tolerance(
        _median("around"), tolerance
    )
    candidates = sliced_trades.withColumns(
        {
            "place": row_number,
            "depth": F.least(row_number - 1, row_count - row_number),
            "around": _collect_neighbour_prices(slice_window, radius),
        }
    ).filter(is_near_boundary | (_may_exceed_tolerance("around", tolerance) & is_spike))

    # Spikes in a slice's interior need no re-evaluation, so they stay partitioned by slice.
    interior_slice = F.when(~is_near_boundary, F.col(SLICE_COLUMN))
    boundary_window = Window.partitionBy(*group_keys, interior_slice).orderBy(
        SLICE_COLUMN, "place"
    )
    recomputed_neighbours = F.when(
        F.col("depth") < radius, _collect_neighbour_prices(boundary_window, radius)
    )
    return (
        candidates.withColumn(
            "around", recomputed_neighbours.otherwise(F.col("around"))
        )
        .filter(is_spike)
        .select(
            *group_keys,
            *TRADE_ORDER,
            _median("around").alias("median_price"),
            F.size("around").alias("neighbours"),
        )
    )


def _collect_neighbour_prices(window: WindowSpec, radius: int) -> Column:
    frames = window.rowsBetween(-radius, -1), window.rowsBetween(1, radius)
    return F.concat(*(F.collect_list("price").over(frame) for frame in frames))


def _median(prices_column: str) -> Column:
    sorted_prices = F.sort_array(prices_column)
    count = F.size(prices_column)
    return (
        F.get(sorted_prices, F.shiftright(count - 1, 1))
        + F.get(sorted_prices, F.shiftright(count, 1))
    ) / 2


def _exceeds_tolerance(reference_price: Column, tolerance: float) -> Column:
    return (
        F.abs(F.col("price") - reference_price)
        > F.abs(reference_price) * tolerance + _FLOAT_TOLERANCE
    )


def _may_exceed_tolerance(prices_column: str, tolerance: float) -> Column:
    """Prefilter on the minimum and maximum price to skip the median's sort for most trades.

    A price within tolerance of both extremes is also within tolerance of the median.
    """
    return _exceeds_tolerance(
        F.array_min(prices_column), tolerance
    ) | _exceeds_tolerance(F.array_max(prices_column), tolerance)
