"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). The
features are unigrams and bigrams of both the lowercased words and their word shapes: `Aa,` for
`Word,`, with a special shape for a word that repeats the previous one. Shape features let the model
detect all-caps text, symbol noise and repeated words even when the words are out of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    hash_strings,
    find_run_starts,
    mix64,
    split_batches,
    split_words,
)
from barwright.llm.sampling import collect_labelled_sample

FEATURE_BITS = 20

# Fixed intercept: a text with no known features is assumed to be of good quality.
PRIOR_LOG_ODDS = 2.0

_TRAINING_BATCH_SIZE = 100

_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)


class SparseFeatures(NamedTuple):
    """Unit vectors in CSR format. Text n's `indexes` and `values` are `bounds[n]:bounds[n + 1]`."""

    indexes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters.

    The learning rate is `alpha` / (`beta` + sqrt(sum of squared gradients)). `l1` and `l2` are the
    regularization strengths.
    """

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 4

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        """Run one update per (indexes, values, label) example per epoch and return the weights."""
        z, grad_sq_sum = np.zeros((2, 2**FEATURE_BITS))
        for indexes, values, label in examples * self.epochs:
            old_sum = grad_sq_sum[indexes]
            weights = self._weights(z[indexes], old_sum)
            gradient = (_probability(weights @ values) - label) * values
            new_sum = grad_sq_sum[indexes] = old_sum + gradient**2
            z[indexes] += (
                gradient - (np.sqrt(new_sum) - np.sqrt(old_sum)) / self.alpha * weights
            )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


class QualityModel(NamedTuple):
    """A sparse model: the indexes and values of the non-zero feature weights."""

    indexes: np.ndarray
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 * 2**20,
    optimizer: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train on `labels.quality`, using a sample of at most `max_rows` texts and `max_bytes` bytes.

    Labels other than 0 and 1, null ids and null texts are skipped, and examples are deduplicated.
    With no training examples, the model gives every text the prior score of 0.88.
    """
    valid_labels = labels.filter("quality IN (0, 1)").select(
        "doc_id", F.col("quality").alias("label")
    )
    sample = collect_labelled_sample(
        _with_valid_utf8_text(docs), valid_labels, max_rows, max_bytes, balanced=False
    )
    batches = (
        pa.array([row.text for row in sample[offset : offset + _TRAINING_BATCH_SIZE]])
        for offset in range(0, len(sample), _TRAINING_BATCH_SIZE)
    )
    vectors = (
        (indexes[start:stop], values[start:stop])
        for indexes, values, offsets in _iter_features(batches)
        for start, stop in pairwise(offsets)
    )
    weights = optimizer.fit(
        [(*vector, row.label) for vector, row in zip(vectors, sample)]
    )
    nonzero_idx = np.flatnonzero(weights)
    return QualityModel(nonzero_idx.astype(np.int32), weights[nonzero_idx])


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace `column` with the probability that the full `text` is of good quality.

    The score depends only on the text. Null or blank texts have no features and get the prior.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(2**FEATURE_BITS)
        weights[model.indexes] = model.weights
        for indexes, values, offsets in _iter_features(batches):
            row_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            dot_products = np.bincount(
                row_idx, weights[indexes] * values, len(offsets) - 1
            )
            yield pa.array(_probability(dot_products))

    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    return docs.withColumn(
        column, score.asNondeterministic()(F.make_valid_utf8("text"))
    )


def extract_ngram_features(texts: pa.Array) -> SparseFeatures:
    """Return each text's hashed n-gram features, as square roots of their relative frequencies."""
    vocabulary, codes, offsets = split_words(texts)
    shapes = vocabulary
    for pattern, symbol in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    row_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    same_row = row_idx[1:] == row_idx[:-1]

    word_hashes = hash_strings(pc.utf8_lower(vocabulary))[codes]
    shape_hashes = ~hash_strings(shapes)[codes]
    shape_hashes[1:][same_row & (codes[1:] == codes[:-1])] = 0
    row_bits = row_idx << np.uint64(FEATURE_BITS)
    hash_shift = np.uint64(64 - FEATURE_BITS)
    keys = []
    for unigrams in (word_hashes, shape_hashes):
        bigrams = mix64(~unigrams[:-1]) + unigrams[1:]
        keys += [
            row_bits | (unigrams >> hash_shift),
            (row_bits[1:] | (bigrams >> hash_shift))[same_row],
        ]
    keys = np.concatenate(keys).view(np.int64)
    keys.sort()

    run_starts = find_run_starts(keys)
    row_starts = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    row_totals = np.diff(row_starts)[keys[run_starts] >> FEATURE_BITS]
    return SparseFeatures(
        (keys[run_starts] % 2**FEATURE_BITS).astype(np.int32),
        np.sqrt(np.diff(run_starts, append=len(keys)) / row_totals).astype(np.float32),
        np.searchsorted(run_starts, row_starts),
    )


def _iter_features(batches: Iterable[pa.Array]) -> Iterator[SparseFeatures]:
    for batch in split_batches(pa.record_batch({"text": texts}) for texts in batches):
        yield extract_ngram_features(batch["text"])


def _with_valid_utf8_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.make_valid_utf8("text").alias("text"))


def _probability(dot_product: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((dot_product + PRIOR_LOG_ODDS) / 2)
