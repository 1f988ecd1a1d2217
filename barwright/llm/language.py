"""Language identification with a recurrent network that labels every byte of a text.

Each text is split into windows of `WINDOW_BYTES`, which run through the network in batches of
hundreds. A very long text therefore needs no more steps or hidden-state memory than many short
ones. The per-byte probabilities are then averaged over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    split_batches,
    expand_segments,
)
from barwright.llm.gru import PADDING, ByteGru, train
from barwright.llm.sampling import collect_labelled_sample
from barwright.operators.joins import unique_column_name

UNDETERMINED = "und"
WINDOW_BYTES = 64

_LETTER_PATTERN = r"\p{L}"

# Windows per batch, chosen so that each step's arrays fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64


class LanguageModel(NamedTuple):
    """A network and the language corresponding to each of its output labels."""

    languages: tuple[str, ...]
    network: ByteGru

    def label_bytes(self, text: str) -> np.ndarray:
        """Return per-byte language probabilities, for locating language switches in a text."""
        data, offsets = get_bytes_and_offsets(pa.array([text], pa.string()))
        batch_probs = [
            probs.transpose(2, 0, 1) for probs in self._label_windows(data, offsets)
        ]
        empty = np.empty((0, WINDOW_BYTES, len(self.languages)))
        return np.concatenate([empty, *batch_probs]).reshape(-1, len(self.languages))[
            : len(data)
        ]

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each language's mean probability over each text's bytes, or 0 if it has none."""
        data, offsets = get_bytes_and_offsets(texts)
        sizes = np.diff(offsets)
        totals = np.zeros((len(texts), len(self.languages)))
        if len(data):
            window_sums = np.hstack(
                [probs.sum(axis=0) for probs in self._label_windows(data, offsets)]
            )
            window_offsets = sizes_to_offsets(-(-sizes // WINDOW_BYTES))[:-1][sizes > 0]
            totals[sizes > 0] = np.add.reduceat(
                window_sums, window_offsets, axis=1, dtype=np.float64
            ).T
        return totals / np.maximum(sizes, 1)[:, None]

    def _label_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        text_indexes, window_indexes = expand_segments(
            -(-np.diff(offsets) // WINDOW_BYTES)
        )
        windows = _extract_windows(
            _pad_bytes(data),
            offsets[text_indexes] + window_indexes * WINDOW_BYTES,
            offsets[text_indexes + 1],
        )
        for start in range(0, len(text_indexes), _INFERENCE_BATCH_SIZE):
            yield self.network.probabilities(
                windows[:, start : start + _INFERENCE_BATCH_SIZE].copy()
            )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16 * 2**20,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` on a sample of at most `max_rows` texts and `max_bytes` bytes.

    The sample is balanced across languages. Rows with a null value or no letters are skipped. With
    no training examples, the model has no languages and labels every text as undetermined.
    """
    docs_with_letters = docs.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    ).filter(F.col("text").rlike(_LETTER_PATTERN))
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = collect_labelled_sample(
        docs_with_letters, labels, max_rows, max_bytes, balanced=True
    )
    languages, label_ids = np.unique([row.label for row in sample], return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(units, len(languages), rng)
    if not sample:
        return LanguageModel((), network)

    data, offsets = get_bytes_and_offsets(pa.array([row.text for row in sample]))
    data, sampling_probs = _pad_bytes(data), 1 / (
        len(languages) * np.bincount(label_ids)[label_ids]
    )

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        text_indexes = rng.choice(len(sample), _TRAINING_BATCH_SIZE, p=sampling_probs)
        text_starts = offsets[text_indexes]
        text_stops = offsets[text_indexes + 1]
        window_starts = rng.integers(
            text_starts,
            np.maximum(text_stops - WINDOW_BYTES, text_starts),
            endpoint=True,
        )
        return (
            _extract_windows(data, window_starts, text_stops),
            label_ids[text_indexes],
        )

    return LanguageModel(tuple(languages.tolist()), train(network, next_batch, steps))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and its probability `score`.

    A text that is null or has no letters gets `und` with a score of 0. Ties go to the language that
    sorts first. Each prediction depends only on the row's text. Existing `lang_pred` and `score`
    columns are overwritten, and all other columns are preserved.
    """
    languages = np.array([UNDETERMINED, *model.languages], object)

    @F.arrow_udf("struct<language: string, score: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            probs = np.zeros((len(batch), len(languages)))
            if model.languages:
                probs[:, 1:] = model.pooled(batch["text"])
            predicted_languages = pa.array(languages[probs.argmax(axis=1)], pa.string())
            scores = np.minimum(probs.max(axis=1), 1)
            yield pa.StructArray.from_arrays(
                [predicted_languages, scores], ["language", "score"]
            )

    prediction_col = unique_column_name("found", docs)
    text = F.col("text")
    return (
        docs.withColumn(
            prediction_col,
            predict_language(
                F.when(text.rlike(_LETTER_PATTERN), F.make_valid_utf8(text))
            ),
        )
        .withColumns(
            {
                "lang_pred": F.col(prediction_col)["language"],
                "score": F.col(prediction_col)["score"],
            }
        )
        .drop(prediction_col)
    )


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.full(WINDOW_BYTES, PADDING, np.uint8)])


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the bytes (step, window) from each start offset, padded past the end of its text."""
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    partial_indexes = np.flatnonzero(stops - starts < WINDOW_BYTES)
    padding_mask = np.arange(WINDOW_BYTES) >= (stops - starts)[partial_indexes, None]
    windows[partial_indexes] = np.where(padding_mask, PADDING, windows[partial_indexes])
    return windows.T
