"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a byte string of the minimum match length. Its *anchor* is its minimizer: the smallest
hash of the shorter substrings inside it. Equal windows have equal anchors, and adjacent windows
usually share one (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Suffixes are sharded by anchor, so matching windows land in the same shard:

1. Count the anchors. A window whose anchor occurs only once cannot match and is not indexed.
2. Shuffle the remaining windows to their shards as *fragments*, runs of windows with one anchor.
   To avoid skew, the windows of a hot anchor are sharded individually by a hash of all their bytes.
3. Each shard adds its fragments to a `SuffixIndex`, in batches ordered by document, and sends the
   spans that match an earlier document back to their source chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barwright.llm.arrays import (
    MAX_BATCH_BYTES,
    sizes_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
    mix64,
    expand_segments,
)
from barwright.llm.chunks import Chunk, ChunkedCorpus, lookup_global_counts
from barwright.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    RecordShuffle,
    get_group_id,
    make_record_dtype,
    build_records,
    unpack_records,
)
from barwright.llm.suffix_index import SuffixIndex

_WORD_BYTES = 8
_MAX_FRAGMENT_WINDOWS = 32

# A run of consecutive windows in a chunk's bytes that also occur in an earlier document.
_SPAN_DTYPE = make_record_dtype(("start", "<u4"), ("windows", "<u4"))

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, chunk_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Returns one row per document with `doc_id`, `n_bytes`, `removed` (the maximal half-open spans
    from `start` to `stop`) and `kept`. Texts are treated as UTF-8 bytes, and `kept` is binary
    because a span may end mid-character. Matching uses the original input, and repeats within a
    single document are not removed.

    Null texts are treated as empty. Rows with a null id are dropped, and rows with the same id are
    deduplicated to the maximum text. `chunk_bytes` sets the chunk size and never affects results.
    """
    _validate_length(length)
    corpus = ChunkedCorpus(docs, chunk_bytes)
    search = _RepeatedSubstringSearch(
        length,
        corpus.shuffle,
        common_count=chunk_bytes // 256,
        batch_windows=max(1, chunk_bytes // 32),
    )
    fragments = corpus.deliver(
        corpus.count(search.anchors), search.send_fragments, PACKED_RECORDS_SCHEMA
    )
    shards = corpus.shuffle.send(fragments, search.layout)
    spans = shards.applyInArrow(
        lambda shard: search.match(shard), PACKED_RECORDS_SCHEMA
    )
    return corpus.deliver(
        corpus.shuffle.send(spans, _SPAN_DTYPE), search.cut, _RESULT_SCHEMA
    )


def extract_anchored_fragments(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the anchor and bytes of each run of same-anchor windows. Runs cover every window."""
    _validate_length(length)
    data, offsets = get_bytes_and_offsets(texts)
    starts, window_counts, anchors = _find_anchored_runs(data, offsets, length)
    buffer = data.tobytes()
    spans = zip(starts.tolist(), (starts + window_counts + length - 1).tolist())
    return anchors, pa.array([buffer[start:stop] for start, stop in spans], pa.binary())


def _validate_length(length: int) -> None:
    if length < _WORD_BYTES:
        raise ValueError(f"length must be at least {_WORD_BYTES}")


@dataclass(frozen=True)
class _RepeatedSubstringSearch:
    """The executor-side stages of the search and the size settings that all tasks must share."""

    length: int
    shuffle: RecordShuffle
    common_count: int
    batch_windows: int

    @property
    def _width(self) -> int:
        return self.length + _MAX_FRAGMENT_WINDOWS - 1

    @property
    def layout(self) -> np.dtype:
        """The fragment record dtype. `known` duplicates have no text and pass through the shard."""
        fields = [("doc_id", "<i8"), ("known", "?"), ("text", f"S{self._width}")]
        return np.dtype(_SPAN_DTYPE.descr + fields)

    def anchors(self, chunk: Chunk) -> np.ndarray:
        """Return the anchor of each run of windows in the chunk."""
        return _find_anchored_runs(*get_bytes_and_offsets(chunk.texts), self.length)[2]

    def send_fragments(self, chunk: Chunk, global_counts: pa.Table) -> pa.Table:
        """Route candidate windows to their shards, first deduplicating within the chunk."""
        data, offsets = get_bytes_and_offsets(chunk.texts)
        starts, window_counts, anchors = _find_anchored_runs(data, offsets, self.length)
        anchor_counts = lookup_global_counts(anchors, global_counts, self.shuffle)
        is_hot_anchor = anchor_counts > self.common_count

        strides = np.where(is_hot_anchor, 1, _MAX_FRAGMENT_WINDOWS)
        run_idx, fragment_idx = expand_segments(
            np.where(anchor_counts > 1, -(-window_counts // strides), 0)
        )
        shifts = fragment_idx * strides[run_idx]
        starts = starts[run_idx] + shifts
        window_counts = np.minimum(window_counts[run_idx] - shifts, strides[run_idx])
        shard_keys = anchors[run_idx]
        needs_rehash = is_hot_anchor[run_idx]
        if needs_rehash.any():
            shard_keys[needs_rehash] = mix64(
                _hash_substrings(data, self.length)[starts[needs_rehash]]
            )

        padded = np.concatenate([data, np.zeros(self._width, np.uint8)])
        doc_ids = chunk.doc_ids[np.searchsorted(offsets, starts, "right") - 1]
        packed_tables = [self.shuffle.pack(np.empty(0, self.layout), chunk.number)]
        # Batch to bound memory: text made up entirely of hot anchors yields one fragment per byte.
        for batch_start in range(0, len(starts), 4 * self.batch_windows):
            batch = slice(batch_start, batch_start + 4 * self.batch_windows)
            fragments = build_records(
                self.layout,
                sender=chunk.number,
                receiver=shard_keys[batch] % np.uint64(self.shuffle.groups),
                start=starts[batch],
                windows=window_counts[batch],
                doc_id=doc_ids[batch],
                text=self._texts(padded, starts[batch], window_counts[batch]),
            )
            packed_tables.append(
                self.shuffle.pack(_merge_local_duplicates(fragments), chunk.number)
            )
        return pa.concat_tables(packed_tables)

    def match(self, packed_records: pa.Table) -> pa.Table:
        """Find the windows in one shard that also occur in an earlier document."""
        fragments = unpack_records(packed_records, self.layout)
        fragments = fragments.take(np.argsort(fragments["doc_id"], kind="stable"))
        is_duplicate = fragments["known"] | _flag_duplicate_fragments(fragments)
        rows, positions = self._repeated_windows(
            fragments, np.flatnonzero(~is_duplicate)
        )
        spans = build_records(
            _SPAN_DTYPE,
            receiver=np.concatenate(
                [fragments["sender"][is_duplicate], fragments["sender"][rows]]
            ),
            start=np.concatenate(
                [fragments["start"][is_duplicate], fragments["start"][rows] + positions]
            ),
            windows=np.concatenate(
                [fragments["windows"][is_duplicate], np.ones_like(rows)]
            ),
        )
        return self.shuffle.pack(spans, get_group_id(packed_records))

    def cut(self, chunk: Chunk, packed_records: pa.Table) -> pa.Table:
        """Merge each document's duplicate spans and remove them from its text."""
        data, offsets = get_bytes_and_offsets(chunk.texts)
        spans = unpack_records(packed_records, _SPAN_DTYPE)
        spans = spans.take(np.argsort(spans["start"]))
        doc_idx = np.searchsorted(offsets, spans["start"], "right") - 1
        # Insert a one-byte gap between documents so that spans never merge across a boundary.
        starts = spans["start"] + doc_idx
        first_idx, stops = _merged(starts, starts + spans["windows"] + self.length - 1)
        doc_idx = doc_idx[first_idx]
        starts = starts[first_idx] - doc_idx
        stops = stops - doc_idx

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        kept_offsets = offsets - sizes_to_offsets(stops - starts)[span_offsets]
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], stops - offsets[doc_idx]], ["start", "stop"]
        )
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), removed_spans
                ),
                "kept": [
                    kept_bytes[start:stop].tobytes()
                    for start, stop in pairwise(kept_offsets)
                ],
            }
        )

    def _texts(
        self, data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Return the bytes of each fragment, zero-padded to a fixed width."""
        rows = sliding_window_view(data, self._width)[starts]
        rows *= np.tri(self._width, dtype=np.uint8)[window_counts + self.length - 2]
        return rows.view(self.layout["text"]).ravel()

    def _repeated_windows(
        self, fragments: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and position of each window in `rows` found in an earlier document."""
        text = np.ascontiguousarray(fragments["text"]).view(np.uint8)
        index = SuffixIndex(text, self.length)
        doc_ids = fragments["doc_id"]
        window_counts = fragments["windows"][rows]
        batch_starts = find_run_starts(
            sizes_to_offsets(window_counts)[:-1] // self.batch_windows
        )
        matches = [np.empty(0, np.int64)]
        for batch_start, batch_stop in pairwise([*batch_starts, len(rows)]):
            local_idx, positions = expand_segments(
                window_counts[batch_start:batch_stop]
            )
            row_idx = rows[batch_start + local_idx]
            starts = row_idx * self._width + positions
            matches.append(
                starts[doc_ids[index.add(starts) // self._width] < doc_ids[row_idx]]
            )
        return np.divmod(np.concatenate(matches), self._width)


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size`-byte substring at each position, reading it as overlapping 64-bit words."""
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))
    hashes = np.zeros(len(data) - size + 1, np.uint64)
    for offset in (*range(0, size - _WORD_BYTES, _WORD_BYTES), size - _WORD_BYTES):
        hashes ^= words[offset : offset + len(hashes)]
        # Any large odd multiplier mixes the low bits into the high bits, which determine the order.
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each same-anchor run within a document."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    kmer_size = max(1, length // (2 * _WORD_BYTES)) * _WORD_BYTES
    anchors = _hash_substrings(data, kmer_size)
    covered = kmer_size
    while covered < length:
        shift = min(covered - kmer_size + 1, length - covered)
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
        covered = covered + shift

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[np.clip([offsets, offsets - length + 1], 0, len(anchors))] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    within_doc = starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    return (
        starts[within_doc],
        np.diff(boundaries)[within_doc],
        mix64(anchors[starts[within_doc]]),
    )


def _flag_duplicate_fragments(fragments: np.ndarray) -> np.ndarray:
    """Flag fragments that duplicate one in an earlier document. Input must be sorted by `doc_id`."""
    text = np.ascontiguousarray(fragments["text"])
    values = pa.Array.from_buffers(
        pa.binary(text.itemsize), len(text), [None, pa.py_buffer(text)]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    first_idx = np.unique(codes, return_index=True)[1][codes]
    doc_ids = fragments["doc_id"]
    window_counts = fragments["windows"]
    # Padding is indistinguishable from trailing zero bytes and from a `known` span's empty text.
    return (
        (doc_ids[first_idx] < doc_ids)
        & (window_counts[first_idx] >= window_counts)
        & ~fragments["known"][first_idx]
    )


def _merge_local_duplicates(fragments: np.ndarray) -> np.ndarray:
    """Return one chunk's fragments, with the duplicates among them merged into `known` spans."""
    is_duplicate = _flag_duplicate_fragments(fragments)
    starts = fragments["start"][is_duplicate]
    first_idx, stops = _merged(starts, starts + fragments["windows"][is_duplicate])
    starts = starts[first_idx]
    chunk_ids = fragments["sender"][first_idx]
    known_spans = build_records(
        fragments.dtype,
        sender=chunk_ids,
        receiver=chunk_ids,
        start=starts,
        windows=stops - starts,
        known=True,
    )
    return np.concatenate([fragments.compress(~is_duplicate), known_spans])


def _merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or touch. Return each group's first span index and stop."""
    max_stops = np.maximum.accumulate(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_stops[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], max_stops[boundaries[1:] - 1]
