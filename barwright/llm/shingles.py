"""Per-document word shingle sets, sorted in a global order of ascending document frequency."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from barwright.llm.arrays import (
    MAX_BATCH_BYTES,
    sizes_to_offsets,
    hash_strings,
    find_run_starts,
    mix64,
    split_words,
)
from barwright.llm.chunks import Chunk, ChunkedCorpus, lookup_global_counts


def build_ranked_shingles(
    docs: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    chunk_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, shingle set `size`, set `digest` and `shared` shingles.

    `shared` holds the shingles that also occur in other documents, encoded as ranks that increase
    with frequency. Unique shingles would sort first and cannot match, so they are only counted in
    `size`. If less than `threshold_pct` percent of a set is shared, it cannot reach that similarity
    with any other set, and `digest` and `shared` are null.
    """
    corpus = ChunkedCorpus(docs, chunk_bytes)
    shuffle = corpus.shuffle

    def rank_shingles(chunk: Chunk, global_counts: pa.Table) -> pa.Table:
        hashes, offsets = _build_shingle_sets(chunk.texts, shingle_size)
        frequencies = lookup_global_counts(hashes, global_counts, shuffle)
        is_shared = frequencies > 1
        ranks = _rank_by_frequency(hashes[is_shared], frequencies[is_shared])
        sizes = np.diff(offsets)
        shared_offsets = sizes_to_offsets(is_shared)[offsets]
        is_candidate = (sizes > 0) & (
            100 * np.diff(shared_offsets) >= threshold_pct * sizes
        )
        digests = [None] * len(sizes)
        shared = [None] * len(sizes)
        for i in np.flatnonzero(is_candidate):
            digests[i] = xxhash.xxh3_128_digest(
                hashes[offsets[i] : offsets[i + 1]].tobytes()
            )
            shared[i] = np.sort(ranks[shared_offsets[i] : shared_offsets[i + 1]])
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )

    global_counts = corpus.count(
        lambda chunk: _build_shingle_sets(chunk.texts, shingle_size)[0]
    )
    schema = "doc_id bigint, size bigint, digest binary, shared array<bigint>"
    return corpus.deliver(global_counts, rank_shingles, schema)


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the per-text offsets."""
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `shingle_size` words still yields a shingle.
    padded = np.insert(
        hash_strings(vocabulary)[codes], np.repeat(offsets[1:], shingle_size), 0
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])

    shingle_sets = []
    for i, (start, stop) in enumerate(pairwise(offsets.tolist())):
        num_shingles = max(stop - start - shingle_size + 1, 1) if stop > start else 0
        sorted_hashes = np.sort(hashes[start + i * shingle_size :][:num_shingles])
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return np.concatenate(shingle_sets), sizes_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _rank_by_frequency(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Return sort keys ordered by frequency bucket (four per doubling), then by 56 hash bits."""
    buckets = np.minimum(4 * np.log2(frequencies), 127).astype(np.int64)
    return (buckets << 56) | (hashes >> np.uint64(8)).astype(np.int64)
