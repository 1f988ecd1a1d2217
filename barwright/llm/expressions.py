"""Helpers for operators implemented entirely as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element of an array whose lambda references it.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(start: Column | int, stop: Column) -> Column:
    """Return the integers in `[start, stop)`, or an empty array if the range is empty."""
    start = F.lit(start)
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def indexes_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indexes of the items that satisfy `predicate`."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index))
    )


def count_below(sorted_items: Column, limit: Column) -> Column:
    """Count the items of a sorted array that are less than `limit`, using binary search."""
    highest_bit = F.floor(F.log2(F.size(sorted_items) + 1)).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_items, next_count - 1) < limit, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )
