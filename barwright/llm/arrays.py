"""Executor-side NumPy and Arrow utilities shared by several operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Intermediate arrays can be tens of times larger.
MAX_BATCH_BYTES = 4 * 2**20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text n consists of `vocabulary[codes[bounds[n]:bounds[n + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_non_empty = pc.greater(pc.binary_length(tokens.values), 0)
    words = tokens.values.filter(is_non_empty).dictionary_encode()
    offsets = sizes_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return EncodedWords(words.dictionary, words.indices.to_numpy(), offsets)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `MAX_BATCH_BYTES` of `text`, plus one document.

    Unused memory is released before the first batch and after the last.
    """
    release_memory()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // MAX_BATCH_BYTES)
        for start, stop in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Return this process's freed memory to the operating system.

    Spark reuses Python workers across operators. Without this, Arrow's allocator and the C heap
    (used by NumPy and the tokenizer) would each retain the peak memory usage of any earlier task.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so similar inputs give dissimilar outputs."""
    # The multiplier is the odd integer nearest to 2^64 divided by the golden ratio.
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )
