"""An incremental suffix index, stored as log-structured levels of suffix arrays.

Uses the logarithmic method of Bentley and Saxe, "Decomposable Searching Problems" (1980). Levels
hold 1, 2, 4 or more batches, like the digits of a binary counter, so n batches occupy at most
log n + 1 levels, and each suffix is sorted once and merged at most log n times.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from barwright.llm.arrays import find_run_starts


class SuffixArrayLevel(NamedTuple):
    """A suffix array over one or more batches: start offsets, sorted by suffix."""

    batches: int
    starts: np.ndarray


class SuffixIndex:
    """An index of `text` suffixes, compared by their first `depth` bytes (the match length)."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._suffixes = np.ndarray(
            len(text) - depth + 1, f"S{depth}", text, strides=(1,)
        )
        self.levels: list[SuffixArrayLevel] = []

    def add(self, starts: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return the start of each one's earliest indexed match."""
        suffixes = self._suffixes[starts]
        order = np.argsort(suffixes, kind="stable")
        run_starts = find_run_starts(suffixes[order])
        distinct_starts = starts[order[run_starts]]

        earliest = distinct_starts.copy()
        is_new = np.ones(len(distinct_starts), bool)
        for level in self.levels:
            level_idx, batch_idx = self._merge_scan(level.starts, distinct_starts)
            earliest[batch_idx], is_new[batch_idx] = level.starts[level_idx], False
        self._push(SuffixArrayLevel(1, distinct_starts[is_new]))

        matches = np.empty_like(starts)
        matches[order] = np.repeat(earliest, np.diff(run_starts, append=len(order)))
        return matches

    def _merge_scan(
        self, older: np.ndarray, newer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge-join two suffix arrays and return the indexes of the matching suffixes in each."""
        suffixes, order = self._merged(np.concatenate([older, newer]))
        pair_idx = np.flatnonzero((order[:-1] < len(older)) & (order[1:] >= len(older)))
        pair_idx = pair_idx[suffixes[order[pair_idx]] == suffixes[order[pair_idx + 1]]]
        return order[pair_idx], order[pair_idx + 1] - len(older)

    def _push(self, level: SuffixArrayLevel) -> None:
        """Append a level, merging it with the previous one while their batch counts are equal."""
        while self.levels and self.levels[-1].batches == level.batches:
            starts = np.concatenate([self.levels.pop().starts, level.starts])
            level = SuffixArrayLevel(2 * level.batches, starts[self._merged(starts)[1]])
        self.levels.append(level)

    def _merged(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes of two concatenated suffix arrays and their merged sort order.

        A stable sort merges the two sorted runs in a single pass.
        """
        suffixes = self._suffixes[starts]
        return suffixes, np.argsort(suffixes, kind="stable")
