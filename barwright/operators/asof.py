"""Point-in-time lookups between daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    df: DataFrame, history: DataFrame, keys: Sequence[str], on: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest `history` row for its key with `valid_from` <= `on`.

    Unmatched rows get nulls. `history` must have at most one row per key and date. Both sides are
    unioned and forward-filled in a single scan by date, which avoids a range join. Both must be at
    daily grain, so that a task holds at most two rows per key and calendar day: aggregate trades to
    daily rows first.
    """
    values = F.struct(*(name for name in history.columns if name not in keys))
    versions = history.select(
        *keys, F.col(valid_from).alias(on), values.alias("version")
    )
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(on, F.col("version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(versions, allowMissingColumns=True)
        .withColumn("in_force", F.last("version", ignorenulls=True).over(as_of_window))
        .filter("version IS NULL")
        .select(*df.columns, "in_force.*")
    )
