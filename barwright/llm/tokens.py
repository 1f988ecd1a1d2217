"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwright.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    split_batches,
    split_words,
    expand_segments,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_MAX_CACHE_BYTES = 40 * 2**20
_WORDS_PER_CALL = 512
_WORD_SEPARATOR = "~"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split only those longer than `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset within the
    document), `length` and `ids` (little-endian uint32). A null text is treated as empty and yields
    only `eos_id`. Each row is a separate document, even if its id is null or duplicated.
    `tokenizer_path` is a `tokenizers` JSON file on the driver, which is broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = Path(tokenizer_path).read_text("utf-8")
    # Workers reuse broadcast values across tasks, so the encoder's word cache persists as well.
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only cause contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in split_batches(batches):
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = _CachingEncoder(
                    broadcast.value["definition"]
                )
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            row_idx, piece_idx = expand_segments(-(-token_counts // capacity))
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": _to_binary_array(ids, lengths).cast(pa.binary()),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = " One,  two\tthree 4 5\r\nsix's\v-\f-\n"
        self._by_word = self._ids_of([probe]) == [
            list(chain(*self._ids_of(probe.split())))
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._by_word:
            vocabulary, codes, offsets = split_words(texts)
            encoded = self._look_up(vocabulary.cast(pa.large_string())).take(codes)
        else:
            encoded = self._one_by_one(texts.fill_null("").to_pylist())
            offsets = np.arange(len(texts) + 1)
        data, byte_offsets = get_bytes_and_offsets(encoded)
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding cache misses. The words must be distinct."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        cache_misses = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        words = cache_misses.to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, cache_misses]),
            pa.concat_arrays([self._ids, *map(self._all_at_once, batches)]),
        )
        return self._ids.take(cache_idx)

    def _all_at_once(self, words: list[str]) -> pa.Array:
        """Encode the words as one text and split on a separator token. Faster than `_one_by_one`."""
        separator_ids, ids = self._ids_of(
            [_WORD_SEPARATOR, f" {_WORD_SEPARATOR} ".join([*words, ""])]
        )
        ids = np.array(ids, TOKEN_ID_DTYPE)
        split_points = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(split_points) != len(words):
            return self._one_by_one(words)
        return _to_binary_array(
            np.delete(ids, split_points), np.diff(split_points, prepend=-1) - 1
        )

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        ids = self._ids_of(texts)
        return _to_binary_array(
            np.fromiter(chain(*ids), TOKEN_ID_DTYPE), np.array(list(map(len, ids)))
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `ids` into consecutive segments of the given lengths, each as one binary value."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
