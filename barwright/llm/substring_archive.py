"""Incremental substring deduplication for a corpus that arrives in batches, one per run.

State is persisted between runs as log-structured levels in a folder. Each level holds the distinct
fragments of 1, 2, 4 or more consecutive batches, keyed by anchor. A new batch scans the levels for
fragments that share an anchor with it, and only those are added to its suffix arrays, ahead of its
own text. It is then compacted with levels of equal size, like a carry in a binary counter.

The active levels are derived from the binary representation of the batch id, so no manifest is
needed. A batch reads at most log n + 1 levels, and a fragment is rewritten at most log n times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.arrays import split_batches
from barwright.llm.substrings import (
    extract_anchored_fragments,
    remove_repeated_substrings,
)
from barwright.operators.joins import apply_bloom_filter, salted_join
from barwright.session import materialize_frame
from barwright.sources.filesystem import FileSystem, escape_glob

_FRAGMENT_SCHEMA = "anchor bigint, text binary"


def get_level_ranges(num_batches: int) -> list[range]:
    """Return the range of batch ids in each level after `num_batches` batches, oldest first."""
    sizes = (
        1 << bit
        for bit in reversed(range(num_batches.bit_length()))
        if num_batches >> bit & 1
    )
    return [
        range(num_batches // size * size - size, num_batches // size * size)
        for size in sizes
    ]


class SubstringArchive:
    """An archive of the `length`-byte substrings of all batches added so far, stored in `folder`.

    At the default length, a level of prose is about twice the size of its source texts. Compacted
    levels are not deleted, but are only needed to rerun the batches that read them.
    """

    def __init__(self, spark: SparkSession, folder: str, length: int = 50) -> None:
        self._spark, self._length = spark, length
        self._folder = f"{folder.rstrip('/')}/length-{length}"
        self._files = FileSystem(spark, folder)

    def add(self, batch_id: int, docs: DataFrame) -> DataFrame:
        """Archive a batch and return it deduplicated against itself and all earlier batches.

        The result is that of `remove_repeated_substrings` with the earlier batches ordered first.
        Nulls and duplicate ids are handled as in that function, but a negative `doc_id` is an error.

        Batch ids must be consecutive from 0, though a batch may be empty. The call is idempotent:
        adding a batch again with the same documents, after a crash or later, gives the same result.
        """
        if batch_id < 0:
            raise ValueError("batches are numbered from 0")
        levels = {level: self._read(level) for level in get_level_ranges(batch_id)}
        docs = _deduplicate_by_doc_id(docs)
        if not docs.filter("doc_id < 0").isEmpty():
            raise ValueError("the ids of an archived batch must not be negative")
        fragments = materialize_frame(self._fragments_of(docs), "fragments")
        if levels:
            docs = docs.union(
                _find_matching_archived_fragments(
                    reduce(DataFrame.union, levels.values()), fragments
                )
            )
        result = remove_repeated_substrings(docs, self._length).filter("doc_id >= 0")

        target_level = get_level_ranges(batch_id + 1)[-1]
        if not self._is_stored(target_level):
            levels_to_merge = (
                df for level, df in levels.items() if level.start in target_level
            )
            merged = reduce(DataFrame.union, levels_to_merge, fragments).distinct()
            # Appending is safe: files left by an interrupted write only add duplicate fragments.
            merged.write.parquet(
                self._path(target_level), mode="append", compression="zstd"
            )
        return result

    def _fragments_of(self, docs: DataFrame) -> DataFrame:
        length = self._length

        def extract_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                anchors, texts = extract_anchored_fragments(batch["text"], length)
                yield pa.record_batch({"anchor": anchors.view(np.int64), "text": texts})

        return docs.select("text").mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)

    def _read(self, level: range) -> DataFrame:
        if not self._is_stored(level):
            raise ValueError(f"batch {level[-1]} has not been added")
        return self._spark.read.schema(_FRAGMENT_SCHEMA).parquet(
            escape_glob(self._path(level))
        )

    def _is_stored(self, level: range) -> bool:
        return self._files.exists(f"{self._path(level)}/_SUCCESS")

    def _path(self, level: range) -> str:
        return f"{self._folder}/batches-{level[0]}-to-{level[-1]}"


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null `doc_id`, so that only documents in the result are archived."""
    grouped = docs.filter("doc_id IS NOT NULL").groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    )
    return materialize_frame(grouped.agg(F.max("text").alias("text")), "batch")


def _find_matching_archived_fragments(
    archived: DataFrame, fragments: DataFrame
) -> DataFrame:
    """Return archived fragments sharing an anchor with `fragments`, as documents with negative ids.

    The result is materialized so that a task retry cannot assign different ids.
    """
    anchors = materialize_frame(fragments.select("anchor").distinct(), "anchors")
    candidates = materialize_frame(
        apply_bloom_filter(archived, anchors, ["anchor"]), "suspects"
    )
    matches = salted_join(candidates, anchors, ["anchor"], "text", "left_semi").select(
        (-1 - F.monotonically_increasing_id()).alias("doc_id"), "text"
    )
    return materialize_frame(matches, "precedents").withColumn(
        "text", F.col("text").cast("string")
    )
