"""Skew-resistant global counts for keys that are as numerous as the words in the corpus.

Joining every shingle to its count would send a third of the rows to one task if a third of the
documents shared a shingle. Instead, documents are hash-partitioned into evenly sized *chunks*. Each
chunk pre-aggregates its keys and sends the partial counts to *counters* (reducers), which sum them
and return only the totals. Each key is sent once per chunk, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barwright.llm.arrays import MAX_BATCH_BYTES, release_memory, find_run_starts
from barwright.llm.parcels import (
    MAX_FAN_OUT,
    PACKED_RECORDS_SCHEMA,
    RecordShuffle,
    get_group_id,
    make_record_dtype,
    build_records,
    unpack_records,
)
from barwright.session import get_shuffle_partitions

_MAX_CHUNKS_PER_TASK = 32

_PARTIAL_COUNT_DTYPE = make_record_dtype(("mark", "<u4"), ("count", "<u4"))
_TOTAL_COUNT_DTYPE = make_record_dtype(("count", "<u4"))
_HALF_KEY_BITS = np.uint64(32)


class Chunk(NamedTuple):
    """A group of documents sorted by ID. Texts are never null."""

    number: int
    doc_ids: np.ndarray
    texts: pa.Array


class ChunkedCorpus:
    """Documents hash-partitioned by ID into chunks of about `chunk_bytes`.

    `shuffle` exchanges records between chunks. All passes in one query reuse the same shuffle of
    the texts. Rows with a null ID are dropped, and rows that share an ID are deduplicated by
    keeping the lexicographically greatest text. Null texts are treated as empty.
    """

    def __init__(self, docs_df: DataFrame, chunk_bytes: int = MAX_BATCH_BYTES) -> None:
        total_bytes = (
            docs_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 0
        )
        num_chunks = max(1, math.ceil(total_bytes / chunk_bytes))
        num_tasks = max(
            get_shuffle_partitions(docs_df.sparkSession),
            num_chunks // _MAX_CHUNKS_PER_TASK,
        )
        self.shuffle = RecordShuffle(num_chunks, num_tasks, MAX_FAN_OUT)
        self._chunks = self.shuffle.grouped(
            docs_df.filter("doc_id IS NOT NULL").select(
                F.pmod(F.xxhash64("doc_id"), F.lit(num_chunks))
                .cast("int")
                .alias("group"),
                F.col("doc_id").cast("bigint").alias("doc_id"),
                F.coalesce("text", F.lit("")).alias("text"),
            )
        )

    def count(self, key_func: Callable[[Chunk], np.ndarray]) -> GroupedData:
        """Count uniformly distributed 64-bit keys globally, for use by `lookup_global_counts`."""
        shuffle = self.shuffle

        def count_chunk_keys(rows: pa.Table) -> pa.Table:
            group_id = get_group_id(rows)
            keys, counts = np.unique(
                _to_counter_keys(key_func(_build_chunk(rows)), shuffle),
                return_counts=True,
            )
            counter_ids = keys >> _HALF_KEY_BITS
            records = build_records(
                _PARTIAL_COUNT_DTYPE,
                sender=group_id,
                receiver=counter_ids,
                mark=keys,
                count=counts,
            )
            return shuffle.pack(records, group_id)

        def merge_counts(packed: pa.Table) -> pa.Table:
            group_id = get_group_id(packed)
            partial_counts = unpack_records(packed, _PARTIAL_COUNT_DTYPE)
            key_indices = np.unique(partial_counts["mark"], return_inverse=True)[1]
            totals = np.minimum(
                np.bincount(key_indices, partial_counts["count"]), 2**32 - 1
            )[key_indices]
            records = build_records(
                _TOTAL_COUNT_DTYPE,
                sender=group_id,
                receiver=partial_counts["sender"],
                count=totals,
            )
            return shuffle.pack(records, group_id)

        partials_df = self._chunks.applyInArrow(
            lambda rows: _release_memory_and_return(count_chunk_keys(rows)),
            PACKED_RECORDS_SCHEMA,
        )
        grouped_partials = shuffle.send(partials_df, _PARTIAL_COUNT_DTYPE)
        totals_df = grouped_partials.applyInArrow(
            lambda packed: _release_memory_and_return(merge_counts(packed)),
            PACKED_RECORDS_SCHEMA,
        )
        return shuffle.send(totals_df, _TOTAL_COUNT_DTYPE)

    def deliver(
        self,
        grouped_records: GroupedData,
        func: Callable[[Chunk, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each chunk with the packed records sent to it (possibly none) and apply `func`."""
        return self._chunks.cogroup(grouped_records).applyInArrow(
            lambda rows, packed: _release_memory_and_return(
                func(_build_chunk(rows), packed)
            ),
            schema,
        )


def lookup_global_counts(
    keys: np.ndarray, packed: pa.Table, shuffle: RecordShuffle
) -> np.ndarray:
    """Return the corpus-wide count of each key that a chunk passed to `ChunkedCorpus.count`.

    Keys are identified by their counter ID and lower 32 bits. The number of counters scales with
    the corpus, so about one key in 8,000 collides with another at any corpus size. Counts are
    therefore never underestimated, and equal keys get equal counts in all chunks.
    """
    record_indices = np.unique(_to_counter_keys(keys, shuffle), return_inverse=True)[1]
    return unpack_records(packed, _TOTAL_COUNT_DTYPE)["count"][record_indices]


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to compute a group's result, then return the result."""
    release_memory()
    return result


def _build_chunk(rows: pa.Table) -> Chunk:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "descending")])
    rows = rows.take(find_run_starts(rows["doc_id"].to_numpy()))
    return Chunk(
        get_group_id(rows), rows["doc_id"].to_numpy(), rows["text"].combine_chunks()
    )


def _to_counter_keys(keys: np.ndarray, shuffle: RecordShuffle) -> np.ndarray:
    """Replace the upper 32 bits of each key with the ID of the counter they map to."""
    counter_ids = (
        (keys >> _HALF_KEY_BITS) * np.uint64(shuffle.groups)
    ) >> _HALF_KEY_BITS
    return (counter_ids << _HALF_KEY_BITS) | keys.astype(np.uint32)
