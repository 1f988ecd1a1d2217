"""Find the symbols in each industry whose daily returns are most correlated.

The search is exact but never materializes all pairs as rows. Each industry is hash-partitioned into
tiles of bounded size, and each task compares two tiles by matrix multiplication and emits only the
top peers per symbol. A large industry therefore means more tasks, not larger ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.analytics.returns import collect_return_series
from barwright.functions.series import build_series_matrix
from barwright.session import checkpoint_frame

# Correlations equal to this many decimals are tied. Ties are broken by ascending peer symbol.
_RANKING_DECIMALS = 9

# A variance below this fraction of the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-4

_SCHEMA = "ticker string, peer string, sic_code int, days bigint, correlation double, score double"


def find_correlated_peers(
    returns: DataFrame,
    snapshots: DataFrame,
    top_k: int = 3,
    min_days: int = 20,
    tile_size: int = 500,
) -> DataFrame:
    """Return each symbol's `top_k` most correlated peers within its latest industry code.

    Correlations use the days on which both symbols have a return and require at least `min_days`.
    """
    industries = (
        snapshots.filter("sic_code IS NOT NULL")
        .groupBy("ticker")
        .agg(F.max(F.struct("ts", "sic_code"))["sic_code"].alias("sic_code"))
    )
    industry_series = checkpoint_frame(
        collect_return_series(returns, min_days).join(industries, "ticker")
    )
    # Safe to broadcast: stored industry codes fit in 16 bits, which bounds the row count.
    tile_counts = F.broadcast(
        industry_series.groupBy("sic_code").agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
    )

    def compare_tiles(tiles: pa.Table) -> pa.Table:
        return _find_top_peers(tiles, top_k, min_days)

    rank_window = Window.partitionBy("ticker").orderBy(F.desc("score"), "peer")
    return (
        industry_series.join(tile_counts, "sic_code")
        .withColumn("tile", F.pmod(F.xxhash64("ticker"), "tiles"))
        .withColumn("opposite", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn(
            "meeting",
            F.expr("least(tile, opposite) * tiles + greatest(tile, opposite)"),
        )
        .groupBy("sic_code", "meeting")
        .applyInArrow(compare_tiles, _SCHEMA)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
        .select("ticker", "place", "peer", "sic_code", "days", "correlation")
    )


def _find_top_peers(tiles: pa.Table, top_k: int, min_days: int) -> pa.Table:
    """Return each symbol's top peers in the paired tile. A tile may be paired with itself."""
    tiles = tiles.sort_by("ticker")
    calendar = np.unique(pc.list_flatten(tiles["days"]).to_numpy())
    returns = build_series_matrix(tiles["days"], tiles["rets"], calendar)
    tile_ids = tiles["tile"].to_numpy()
    left = np.flatnonzero(tile_ids == tile_ids.min())
    right = np.flatnonzero(tile_ids == tile_ids.max())

    def to_symmetric_matrix(block: np.ndarray) -> np.ndarray:
        matrix = np.full((len(tile_ids), len(tile_ids)), np.nan)
        matrix[np.ix_(left, right)] = block
        return np.fmax(matrix, matrix.T)

    days, correlation = map(
        to_symmetric_matrix,
        _compute_pairwise_correlations(returns[left], returns[right], min_days),
    )
    np.fill_diagonal(correlation, np.nan)

    score = np.round(correlation, _RANKING_DECIMALS)
    top_indices = np.argsort(-score, axis=1, kind="stable")[:, :top_k]
    ticker_idx, rank_idx = np.nonzero(
        ~np.isnan(np.take_along_axis(score, top_indices, axis=1))
    )
    peer_idx = top_indices[ticker_idx, rank_idx]
    return pa.table(
        {
            "ticker": tiles["ticker"].take(ticker_idx),
            "peer": tiles["ticker"].take(peer_idx),
            "sic_code": tiles["sic_code"].take(ticker_idx),
            "days": days[ticker_idx, peer_idx].astype(np.int64),
            "correlation": correlation[ticker_idx, peer_idx],
            "score": score[ticker_idx, peer_idx],
        }
    )


def _compute_pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's overlapping day count and correlation (NaN where undefined)."""
    has_x, has_y = (np.isfinite(rows).astype(float) for rows in (left, right))
    x, y = (
        np.nan_to_num(rows - np.nanmedian(rows, axis=1)[:, None])
        for rows in (left, right)
    )
    days = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / days
        sq_dev_y = sum_sq_y - sum_y**2 / days
        correlation = (x @ y.T - sum_x * sum_y / days) / np.sqrt(sq_dev_x * sq_dev_y)

    is_computable = (days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation[~is_computable] = np.nan
    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for row, column in np.argwhere(is_computable & is_unstable):
        pair = np.stack([left[row], right[column]])
        pair = pair[:, np.isfinite(pair).all(axis=0)]
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return days, correlation
