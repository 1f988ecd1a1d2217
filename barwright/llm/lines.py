"""Deduplicate runs of lines across a corpus using a sliding window.

Every window of consecutive lines is hashed, and one aggregation finds the first occurrence of each
hash. Only the positions of first occurrences are joined back to a document; all its other windows
are duplicates. This avoids skew: even a window shared by a third of the corpus contributes only one
row per partition to the shuffle and is never used as a join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.expressions import index_range, let, indexes_where
from barwright.operators.joins import unique_column_name

_TRIM_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, column: str = "removed_lines"
) -> DataFrame:
    """Remove duplicate runs of `window` lines from `text`, keeping the first occurrence.

    Occurrences are ordered by `doc_id` and then by position, so duplicates within a document are
    also removed. Lines are trimmed before comparison. Blank lines are ignored when matching and are
    removed only if they fall inside a removed span.

    All rows and columns are preserved, with `text` updated. `column` is added or replaced and holds
    the merged spans of removed lines, each with a zero-based `start` and an exclusive `stop`.
    Null texts and texts with fewer than `window` lines are unchanged, and a text whose lines are
    all removed becomes empty. Null ids sort last. Rows with the same id are ordered by text hash,
    and get the same result if their hashes also match.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    doc_key_col = unique_column_name("owner", docs)
    positions_col = unique_column_name("firsts", docs)
    first_occurrences = (
        docs.select(
            _document_key().alias("owner"), _window_hashes(window).alias("hashes")
        )
        .select("owner", F.posexplode_outer("hashes").alias("place", "hash"))
        .filter("place IS NOT NULL")
        .groupBy("hash.high", "hash.low")
        .agg(F.min(F.struct("owner", "place")).alias("first"))
        .groupBy(F.col("first.owner").alias(doc_key_col))
        .agg(F.collect_list("first.place").alias(positions_col))
    )
    first_positions = F.coalesce(positions_col, F.array().cast("array<int>"))
    return (
        docs.join(first_occurrences, _document_key() == F.col(doc_key_col), "left")
        .withColumn(column, _merge_repeated_spans(first_positions, window))
        .withColumn("text", _remove_spans(F.col(column)))
        .drop(doc_key_col, positions_col)
    )


def _document_key() -> Column:
    """Build the composite key used to identify and order documents."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _window_hashes(window: int) -> Column:
    """Hash each window of non-blank lines to 128 bits, as 64 would collide on a large corpus."""

    def hash_lines(lines: Column) -> Column:
        return F.struct(
            F.xxhash64(lines).alias("high"), F.xxhash64(F.lit(1), lines).alias("low")
        )

    def hash_windows(nonblank_lines: Column) -> Column:
        starts = index_range(0, F.size(nonblank_lines) - window + 1)
        return F.transform(
            starts, lambda start: hash_lines(F.slice(nonblank_lines, start + 1, window))
        )

    return let(
        F.array_remove(F.transform(_split_lines(), _trim_line), ""), hash_windows
    )


def _merge_repeated_spans(first_positions: Column, window: int) -> Column:
    """Merge overlapping or adjacent duplicate windows into line spans."""

    def build_spans(nonblank_indexes: Column) -> Column:
        def build_span(first_window: Column, last_window: Column) -> Column:
            stop = nonblank_indexes[last_window + window - 1] + 1
            return F.struct(
                nonblank_indexes[first_window].alias("start"), stop.alias("stop")
            )

        def merge_windows(duplicate_starts: Column) -> Column:
            def find_boundaries(direction: int) -> Column:
                def is_boundary(start: Column, index: Column) -> Column:
                    distance = F.abs(F.get(duplicate_starts, index + direction) - start)
                    return distance.isNull() | (distance > window)

                return F.filter(duplicate_starts, is_boundary)

            return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)

        starts = index_range(0, F.size(nonblank_indexes) - window + 1)
        return let(F.sort_array(F.array_except(starts, first_positions)), merge_windows)

    return let(
        indexes_where(_split_lines(), lambda line: _trim_line(line) != ""), build_spans
    )


def _remove_spans(spans: Column) -> Column:
    """Return `text` with the given line spans removed."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(lines))
        segments = F.zip_with(
            starts, stops, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    return F.when(
        F.size(spans) > 0, let(_split_lines(), join_remaining_lines)
    ).otherwise(F.col("text"))
