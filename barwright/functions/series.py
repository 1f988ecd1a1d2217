"""Conversion of daily time series from Arrow list arrays to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_series_matrix(
    days: pa.Array | pa.ChunkedArray,
    values: pa.Array | pa.ChunkedArray,
    calendar: np.ndarray,
) -> np.ndarray:
    """Build a series-by-day matrix over the sorted `calendar`, with NaN for missing values."""
    row_indices = np.repeat(np.arange(len(days)), pc.list_value_length(days).to_numpy())
    column_indices = np.searchsorted(calendar, pc.list_flatten(days).to_numpy())
    matrix = np.full((len(days), len(calendar)), np.nan)
    matrix[row_indices, column_indices] = pc.list_flatten(values).to_numpy()
    return matrix
