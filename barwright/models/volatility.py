"""Forecasting each symbol's next daily variance with a GARCH(1,1) model (Bollerslev, 1986).

Tomorrow's variance is omega + alpha * today's squared shock + beta * today's variance. Omega is
set by variance targeting, and alpha and beta maximize the Gaussian likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.analytics.returns import daily_returns, collect_return_series
from barwright.functions.series import build_series_matrix
from barwright.session import checkpoint_frame

# Upper bound on alpha + beta, so that the variance reverts to its long-run level.
MAX_PERSISTENCE = 0.999

# Cells per axis in each round of the grid search. Each grid is centered on the previous best point.
_GRID_CELLS = (15, 7, 7, 7)

# Symbols per vectorized fit: enough to amortize Python overhead, few enough to fit the CPU cache.
_SYMBOLS_PER_BATCH = 256

_FIT_RESULT_SCHEMA = """
    ticker string, omega double, alpha double, beta double, next_variance double,
    log_likelihood double
"""


def forecast_variance(daily_bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit a model per symbol and forecast the variance of its next log return after `last_day`.

    `status` is 'fitted', or the reason there is no model. For 'few returns' and 'constant returns'
    the forecast falls back to the historical variance. For 'no history' (fewer than two returns)
    it is null.
    """
    bars = checkpoint_frame(daily_bars)
    returns = daily_returns(bars).withColumn(
        "ret", F.log("close") - F.log("previous_close")
    )
    fit_results = collect_return_series(returns, min_returns).mapInArrow(
        _fit_batches, _FIT_RESULT_SCHEMA
    )
    return_stats = (
        bars.selectExpr("ticker", "ts AS day")
        .join(returns, ["ticker", "day"], "left")
        .groupBy("ticker")
        .agg(
            F.max("day").alias("last_day"),
            F.count("ret").cast("int").alias("returns"),
            F.when(F.count("ret") > 1, F.var_pop("ret")).alias("long_run_variance"),
        )
    )
    status = (
        F.when(F.isnotnull("omega"), "fitted")
        .when(F.col("returns") < 2, "no history")
        .when(F.col("returns") < min_returns, "few returns")
        .otherwise("constant returns")
    )
    return return_stats.join(fit_results, "ticker", "left").select(
        *(
            "ticker",
            "last_day",
            "returns",
            "omega",
            "alpha",
            "beta",
            "long_run_variance",
        ),
        F.coalesce("next_variance", "long_run_variance").alias("next_variance"),
        "log_likelihood",
        status.alias("status"),
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _SYMBOLS_PER_BATCH):
            yield _fit_garch(batch.slice(offset, _SYMBOLS_PER_BATCH))


def _fit_garch(series: pa.RecordBatch) -> pa.RecordBatch:
    days = series["days"].flatten()
    num_returns = series["days"].value_lengths().to_numpy()
    returns = build_series_matrix(
        series["days"], series["rets"], np.unique(days.to_numpy())
    )
    long_run_variance = np.nanvar(returns, axis=1)
    squared_shocks = (
        returns - np.nanmean(returns, axis=1)[:, None]
    ) ** 2 / long_run_variance[:, None]

    # Search the unit square, parameterized by persistence and alpha's share of it. Both axes are
    # quadratic, as the likelihood changes fastest where persistence is near 1 and the share near 0.
    center = np.full((2, len(series), 1), 0.5)
    width = 1.0
    for num_cells in _GRID_CELLS:
        offsets = ((np.arange(num_cells) + 0.5) / num_cells - 0.5) * width
        points = np.clip(
            center + np.reshape(np.meshgrid(offsets, offsets), (2, 1, -1)), 0, 1
        )
        persistence = MAX_PERSISTENCE * (1 - (1 - points[0]) ** 2)
        alpha = persistence * points[1] ** 2
        beta = persistence - alpha
        loss, forecast = _run_garch_filter(squared_shocks, alpha, beta)
        best_idx = np.arange(len(series)), loss.argmin(axis=1)
        center = points[:, *best_idx, None]
        width = 3 * width / num_cells

    return pa.record_batch(
        {
            "ticker": series["ticker"],
            "omega": long_run_variance * (1 - persistence[best_idx]),
            "alpha": alpha[best_idx],
            "beta": beta[best_idx],
            "next_variance": long_run_variance * forecast[best_idx],
            "log_likelihood": -0.5
            * (loss[best_idx] + num_returns * np.log(2 * np.pi * long_run_variance)),
        }
    )


def _run_garch_filter(
    squared_shocks: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the GARCH recursion for each symbol's candidate parameters, in units of its variance.

    Returns the loss (-2 * log-likelihood, up to an additive constant) and the variance forecast.
    """
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    for squared_shock in squared_shocks.T[:, :, None]:
        has_return = ~np.isnan(squared_shock)
        np.add(
            loss,
            np.log(variance) + squared_shock / variance,
            out=loss,
            where=has_return,
        )
        np.copyto(
            variance, omega + alpha * squared_shock + beta * variance, where=has_return
        )
    return loss, variance
