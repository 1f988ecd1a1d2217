"""The leading statistical factors of the market, from a singular value decomposition of returns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.analytics.returns import collect_return_series
from barwright.functions.series import build_series_matrix
from barwright.session import checkpoint_frame, create_local_frame

# Relative tolerance for rounding error when detecting zero eigenvalues and tied entries.
_EIGENVALUE_TOLERANCE = 1e-12

# Extra search vectors per pass over the returns, beyond the requested number. They are cheap, and
# save many passes when the leading eigenvalues are close together.
_OVERSAMPLING_VECTORS = 29
_MAX_KRYLOV_BLOCKS = 6
_MAX_ITERATIONS = 200
_SYMBOLS_PER_BATCH = 256


def return_factors(
    returns: DataFrame, num_factors: int = 3, min_returns: int = 20
) -> DataFrame:
    """Compute each symbol's loadings on the leading factors, and their explained variance ratios.

    The matrix of standardized returns has a row per symbol and a column per day, with 0 where a
    return is missing. The factors are its right singular vectors. The matrix stays distributed:
    the driver collects only a fixed number of vectors with one entry per day.
    """
    ticker_window = Window.partitionBy("ticker")
    z_score = F.try_divide(
        F.col("ret") - F.avg("ret").over(ticker_window),
        F.stddev_pop("ret").over(ticker_window),
    )
    series = checkpoint_frame(
        collect_return_series(returns.withColumn("ret", z_score), min_returns)
    )
    exploded = series.select("ticker", F.inline(F.arrays_zip("days", "rets")))
    sum_squares_by_day = dict(
        exploded.groupBy("days").agg(F.sum(F.col("rets") ** 2)).collect()
    )
    calendar = np.array(sorted(sum_squares_by_day), dtype=np.int32)
    eigenpairs = _compute_top_eigenpairs(
        partial(_multiply_by_gram_matrix, series, calendar), len(calendar), num_factors
    )
    total_sum_squares = sum(sum_squares_by_day.values())
    weight_rows = [
        (day, factor, weight, eigenvalue / total_sum_squares)
        for factor, (eigenvalue, eigenvector) in enumerate(eigenpairs, 1)
        for day, weight in zip(calendar, eigenvector, strict=True)
    ]
    weights = create_local_frame(
        returns.sparkSession,
        weight_rows,
        "days int, factor int, weight double, variance_share double",
    )
    return (
        exploded.join(F.broadcast(weights), "days")
        .groupBy("ticker", "factor")
        .agg(
            F.sum(F.col("rets") * F.col("weight")).alias("loading"),
            F.max("variance_share").alias("variance_share"),
        )
    )


def _multiply_by_gram_matrix(
    series: DataFrame, calendar: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ vectors` for the returns matrix `A`, in one pass over the symbols."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(vectors)
        for batch in batches:
            for offset in range(0, len(batch), _SYMBOLS_PER_BATCH):
                chunk = batch.slice(offset, _SYMBOLS_PER_BATCH)
                z_scores = np.nan_to_num(
                    build_series_matrix(chunk["days"], chunk["rets"], calendar)
                )
                product += z_scores.T @ (z_scores @ vectors)
        yield pa.record_batch(
            {"day": np.arange(len(product)), "sums": product.tolist()}
        )

    product_rows = (
        series.mapInArrow(multiply_partition, "day long, sums array<double>")
        .groupBy("day")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
    )
    return np.array([sums.toArray() for _, sums in sorted(product_rows.collect())])


def _compute_top_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray], dim: int, k: int
) -> list[tuple[float, np.ndarray]]:
    """Return up to `k` leading non-zero eigenpairs of the linear operator `matmul`.

    Uses block Krylov iteration: each step solves the eigenproblem exactly within a small subspace
    (Rayleigh-Ritz), then extends the subspace with the residuals.
    """
    if not dim:
        return []
    block_size = k + _OVERSAMPLING_VECTORS
    basis = products = np.empty((dim, 0))
    directions = np.random.default_rng(0).normal(size=(dim, block_size))
    for _ in range(_MAX_ITERATIONS):
        new_basis = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_basis])
        products = np.hstack([products, matmul(new_basis)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigenvalues)[: _MAX_KRYLOV_BLOCKS * block_size]
        eigenvalues = eigenvalues[top_idx]
        basis = basis @ rotation[:, top_idx]
        products = products @ rotation[:, top_idx]
        directions = (products - basis * eigenvalues)[:, :block_size]
        if (
            np.abs(directions[:, :k]).max()
            <= _EIGENVALUE_TOLERANCE / 10 * eigenvalues[0]
            or len(rotation) == dim
        ):
            eigenpairs = zip(
                eigenvalues[eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues[0]][:k],
                basis.T,
            )
            return [(value, _normalize_sign(vector)) for value, vector in eigenpairs]
    raise ArithmeticError(f"the factors did not settle within {_MAX_ITERATIONS} passes")


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Flip the vector's sign if needed so that its first entry of largest magnitude is positive."""
    magnitude = np.abs(vector)
    return vector * np.sign(
        vector[np.argmax(magnitude >= (1 - _EIGENVALUE_TOLERANCE) * magnitude.max())]
    )
