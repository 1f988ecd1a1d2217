"""Arithmetic helpers that avoid Spark operator pitfalls with timestamps, prices and ratios."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity.

    `/` casts to double, which loses precision on epoch nanoseconds, and `div` alone truncates
    toward zero.
    """
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def is_positive_finite(value: Column) -> Column:
    """Check that a value is positive and finite. Rejects NaN, which Spark orders above infinity."""
    return (value > 0) & (value < math.inf)


def relative_change(value_col: str, base_col: str) -> Column:
    """Return the change from `base_col` to `value_col` as a fraction of `base_col`."""
    return F.try_divide(F.col(value_col) - F.col(base_col), F.col(base_col))
