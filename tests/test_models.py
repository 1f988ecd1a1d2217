"""Validate models against brute-force results, synthetic data with known structure and held-out rows."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.feeds import Conventions
from barwright.models import activity, anomalies, factors, sectors, volatility, volume
from barwright.operators.levels import DAILY_BARS
from barwright.operators.trades import stored_trades
from barwright.plans.definitions import build_definition_sql
from barwright.plans.registry import JOBS
from barwright.session import create_local_frame
from barwright.sources.raw_tables import RawTables
from tests.builders import report, make_reports_df, trades, values
from tests.comparison import assert_same_rows, run_duckdb_sql

FIRST_DAY = date(2020, 1, 1)


def to_pandas(df):
    return df.toArrow().to_pandas()


def create_returns_df(spark, returns_by_ticker):
    """Create synthetic daily returns where `ret` also equals the log change in the close."""
    rows = [
        (ticker, FIRST_DAY + timedelta(days=day), ret, np.exp(ret), 1.0)
        for ticker, returns in returns_by_ticker.items()
        for day, ret in enumerate(returns)
        if ret is not None
    ]
    schema = "ticker string, day date, ret double, close double, previous_close double"
    return create_local_frame(spark, rows, schema)


def create_daily_bars_df(spark, returns_by_ticker):
    """Create daily bars from synthetic log returns, starting the day before `FIRST_DAY`."""
    rows = [
        (ticker, FIRST_DAY + timedelta(days=day), close, close, 1)
        for ticker, returns in returns_by_ticker.items()
        for day, close in enumerate(
            np.exp(np.nancumsum(np.array([0, *returns], float))), start=-1
        )
        if day < 0 or returns[day] is not None
    ]
    return create_local_frame(
        spark, rows, "ticker string, ts date, open double, close double, volume int"
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_factor_loadings_match_full_svd(spark, request, many_slices, tables):
    data_dir = request.getfixturevalue(tables)
    returns = run_duckdb_sql(
        build_definition_sql("daily_returns"), data_dir
    ).to_pandas()
    pivoted = returns.pivot(index="day", columns="ticker", values="ret")
    pivoted = pivoted.loc[:, (pivoted.count() >= 20) & (pivoted.nunique() > 1)]
    matrix = ((pivoted - pivoted.mean()) / pivoted.std(ddof=0)).fillna(0).T
    _, singular_values, singular_vectors = np.linalg.svd(matrix)

    actual = to_pandas(JOBS["return_factors"](spark, data_dir)).set_index(
        ["factor", "ticker"]
    )
    assert len(actual) == 3 * len(matrix)
    for i, vector in enumerate(singular_vectors[:3]):
        factor_rows = actual.loc[i + 1].loc[matrix.index]
        expected_loadings = matrix @ vector * np.sign(vector[np.abs(vector).argmax()])
        np.testing.assert_allclose(factor_rows.loading, expected_loadings, atol=1e-8)
        np.testing.assert_allclose(
            factor_rows.variance_share,
            singular_values[i] ** 2 / sum(singular_values**2),
        )


def test_drops_zero_variance_factors_and_breaks_sign_ties_by_earliest_day(spark):
    returns_by_ticker = {
        "UP": [0.1, -0.1] * 10,
        "DOWN": [-0.2, 0.2] * 10,
        "FLAT": [0.1] * 20,
        "NEW": [1, 2],
    }
    actual = values(
        factors.return_factors(create_returns_df(spark, returns_by_ticker)),
        "ticker",
        "factor",
        "loading",
    )
    assert actual == [
        ("DOWN", 1, pytest.approx(-(20**0.5))),
        ("UP", 1, pytest.approx(20**0.5)),
    ]


def test_factors_support_history_too_long_for_dense_gram_matrix(spark):
    returns = np.random.default_rng(1).normal(size=(5, 11_000))
    loadings_df = factors.return_factors(
        create_returns_df(spark, dict(zip("ABCDE", returns)))
    )
    expected_variance_shares = np.linalg.eigvalsh(np.corrcoef(returns))[2:] / 5
    assert values(loadings_df.where("ticker = 'A'"), "variance_share") == pytest.approx(
        expected_variance_shares
    )


def test_eigensolver_converges_with_nearly_equal_eigenvalues():
    noise = np.random.default_rng(1).normal(size=(900, 600))
    gram = noise.T @ noise
    exact_eigenvectors = np.linalg.eigh(gram).eigenvectors.T[::-1]
    for (_, vector), expected in zip(
        factors._compute_top_eigenpairs(gram.dot, 600, 3),
        exact_eigenvectors[:3],
        strict=True,
    ):
        np.testing.assert_allclose(
            vector * np.sign(vector @ expected), expected, atol=1e-9
        )


def test_volatility_fit_recovers_simulated_garch_parameters(spark):
    rng = np.random.default_rng(1)
    variance = 1e-4
    garch_returns = []
    for _ in range(4000):
        garch_returns.append(rng.normal() * variance**0.5)
        variance = 5e-6 + 0.15 * garch_returns[-1] ** 2 + 0.8 * variance
    returns_by_ticker = {
        "CLUSTERED": garch_returns,
        "GAPS": [
            ret if day % 3 else None for day, ret in enumerate(rng.normal(0, 0.02, 900))
        ],
        "ONE JUMP": [0.0] * 50 + [5.0],
        "FLAT": [0.0] * 50,
        "NEW": [0.1, 0.2],
        "LISTED TODAY": [],
    }
    forecasts_df = volatility.forecast_variance(
        create_daily_bars_df(spark, returns_by_ticker)
    )
    fits = {row.ticker: row for row in forecasts_df.collect()}
    unfitted = [fits.pop(ticker) for ticker in ("FLAT", "NEW", "LISTED TODAY")]
    assert [
        (row.status, row.returns, row.next_variance, row.alpha) for row in unfitted
    ] == [
        ("constant returns", 50, 0, None),
        ("few returns", 2, pytest.approx(0.0025), None),
        ("no history", 0, None, None),
    ]
    assert set(fits) == {"CLUSTERED", "GAPS", "ONE JUMP"}
    assert (fits["CLUSTERED"].alpha, fits["CLUSTERED"].beta) == pytest.approx(
        (0.15, 0.8), abs=0.04
    )
    assert fits["GAPS"].alpha < 0.08

    for ticker, fit in fits.items():
        returns = np.array(
            [ret for ret in returns_by_ticker[ticker] if ret is not None]
        )
        variance, log_likelihood = returns.var(), 0.0
        for squared_residual in (returns - returns.mean()) ** 2:
            log_likelihood -= (
                np.log(2 * np.pi * variance) + squared_residual / variance
            ) / 2
            variance = fit.omega + fit.alpha * squared_residual + fit.beta * variance
        assert (fit.next_variance, fit.log_likelihood) == pytest.approx(
            (variance, log_likelihood)
        )
        assert fit.last_day == FIRST_DAY + timedelta(
            days=len(returns_by_ticker[ticker]) - 1
        )


def test_volatility_fit_reaches_grid_search_log_likelihood(spark, sample_dir):
    fitted_log_likelihoods = dict(
        values(
            JOBS["volatility_forecast"](spark, sample_dir), "ticker", "log_likelihood"
        )
    )
    returns = (
        run_duckdb_sql(build_definition_sql("daily_returns"), sample_dir)
        .to_pandas()
        .sort_values("day")
    )
    alpha, beta = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    for ticker, ticker_returns in returns.groupby("ticker").ret:
        if len(ticker_returns) >= 30:
            squared_residuals = (
                np.log1p(ticker_returns) - np.log1p(ticker_returns).mean()
            ) ** 2
            variance = squared_residuals.mean()
            log_likelihood = 0.0
            for squared_residual in squared_residuals:
                log_likelihood = (
                    log_likelihood
                    - (np.log(2 * np.pi * variance) + squared_residual / variance) / 2
                )
                variance = (
                    squared_residuals.mean() * (1 - alpha - beta)
                    + alpha * squared_residual
                    + beta * variance
                )
            assert fitted_log_likelihoods.pop(ticker) >= log_likelihood.max() - 0.1
    assert set(fitted_log_likelihoods.values()) == {None}


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_volume_model_beats_naive_baseline_out_of_sample(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecast_df = JOBS["volume_forecast"](spark, data_dir)
    expected_sql = f"""
        SELECT ticker, ts AS day, ln(1 + volume) AS actual, lag(actual) OVER by_day AS naive
        FROM ({build_definition_sql("bars_1d")})
        WINDOW by_day AS (PARTITION BY ticker ORDER BY ts)
        QUALIFY row_number() OVER by_day > 5 AND ts >= '2025-03-01'
    """
    assert_same_rows(
        forecast_df.drop("predicted"), run_duckdb_sql(expected_sql, data_dir)
    )
    forecast_pdf = to_pandas(forecast_df)
    model_error = np.linalg.norm(forecast_pdf.predicted - forecast_pdf.actual)
    assert model_error <= 0.9 * np.linalg.norm(forecast_pdf.naive - forecast_pdf.actual)


def test_volume_predictions_have_no_lookahead_bias(spark, awkward_dir, tmp_path):
    bars_df = RawTables(spark, awkward_dir).bars(DAILY_BARS)
    split_date = date(2025, 3, 7)
    multiplier = F.when(F.col("ts") >= split_date, 1000).otherwise(1)
    altered_bars_df = bars_df.withColumns(
        {column: F.col(column) * multiplier for column in ("volume", "count")}
    )
    original_forecast_df, altered_forecast_df = (
        volume.backtest_volume_model(
            history_df, split_date, str(tmp_path / name)
        ).where(F.col("day") == split_date)
        for name, history_df in (("true", bars_df), ("altered", altered_bars_df))
    )
    assert (
        values(original_forecast_df, "ticker", "predicted")
        == values(altered_forecast_df, "ticker", "predicted")
        != []
    )
    assert np.isfinite(values(original_forecast_df, "predicted")).all()


def test_sector_classifier_generalizes_to_held_out_descriptions(
    spark, large_sample_dir
):
    predictions = to_pandas(JOBS["sector_from_description"](spark, large_sample_dir))
    accuracy = (
        (predictions.sector == predictions.predicted_sector)
        .groupby(predictions.split)
        .mean()
    )
    majority_baseline = (
        predictions[predictions.split == "test"]
        .sector.value_counts(normalize=True)
        .max()
    )
    assert accuracy["train"] >= 0.5
    assert accuracy["test"] >= majority_baseline + 0.2
    assert set(predictions.predicted_sector) <= set(
        predictions[predictions.split == "train"].sector
    )


def test_sector_classifier_uses_rare_words_in_large_vocabulary(spark):
    common_words = " ".join(map("".join, product("abcdefghijklmn", repeat=4)))
    rows = [
        ("A", f"{common_words} {common_words}", 1301),
        ("B", "cobbler", 5301),
        ("C", "cobbler", None),
    ]
    rows.append(("D", "driller", 1301))
    profiles_df = create_local_frame(
        spark, rows, "ticker string, description string, sic_code int"
    )
    assert values(sectors.predict_sectors(profiles_df), "predicted_sector") == [
        13,
        13,
        53,
        53,
    ]


@pytest.mark.parametrize(
    "labelled, expected",
    [
        ([], None),
        ([("T", "12345", 1301)], None),
        ([("T", "123", 1301), ("U", "12345", 5301)], 13),
    ],
)
def test_sector_classifier_learns_only_from_training_rows(spark, labelled, expected):
    rows = [*labelled, ("NEW", "Größe \n 東京", None), ("SILENT", "", 5301)]
    profiles_df = create_local_frame(
        spark, rows, "ticker string, description string, sic_code int"
    )
    predicted = values(sectors.predict_sectors(profiles_df), "predicted_sector")
    assert predicted == [expected] * (len(labelled) + 1)


def test_clusters_are_compact_and_independent_of_partitioning(spark, large_sample_dir):
    profiles_df = activity.build_activity_profiles(
        RawTables(spark, large_sample_dir).eligible_trades()
    )
    clusters_df = JOBS["activity_profile_clusters"](spark, large_sample_dir)
    assert_same_rows(activity.cluster_profiles(profiles_df.repartition(7)), clusters_df)

    assignments = to_pandas(
        clusters_df.join(profiles_df.drop("trades"), "ticker").orderBy("ticker")
    )
    points = np.stack(assignments.profile)
    centroids = np.stack(
        [
            points[assignments.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster],
    )
    assert list(assignments.cluster.unique()) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == assignments.cluster) >= 0.95
    assert sum(assignments.distance**2) <= 0.6 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    time_by_ticker = {
        "": "09:29:59",
        "B": "09:30",
        "C": "16:00",
        "D": "09:59:59",
        "E": "23:59",
    }
    rows = [
        report(f"2024-07-01 {time}", ticker=ticker)
        for ticker, time in time_by_ticker.items()
    ]
    profiles_df = activity.build_activity_profiles(
        trades(spark, rows * 50 + [report(ticker="RARE")] * 49)
    )
    actual = values(
        activity.cluster_profiles(profiles_df), "ticker", "cluster", "distance"
    )
    assert actual == [("", 0, 0), ("B", 1, 0), ("C", 2, 0), ("D", 1, 0), ("E", 2, 0)]


def test_detects_injected_anomalies_with_correct_reason(spark):
    injected_anomalies = {
        5: ("volume", {"size": 50_000.0}),
        10: ("off_exchange", {"exchange": 4}),
        15: ("corrections", {"correction": 1}),
        20: ("price_range", {"price": 30.0}),
    }
    rng = np.random.default_rng(1)
    rows = [report(sip_timestamp=None), report(ticker="NEW")]
    for day in range(1, 31):
        for i in range(40):
            baseline = {
                "price": 10 + rng.random() / 10,
                "size": float(rng.integers(50, 150)),
            }
            overrides = (
                injected_anomalies[day][1]
                if day in injected_anomalies and i < 20
                else {}
            )
            rows.append(report(f"2024-01-{day:02} 10:00", **baseline | overrides))
    features_df = anomalies.compute_daily_features(
        stored_trades(make_reports_df(spark, rows), Conventions()), Conventions()
    )
    ranked_df = anomalies.rank_anomalous_days(features_df)
    assert ranked_df.count() == 32
    assert values(
        ranked_df.where("normal = 'pooled' AND score > 0"), "ticker", "days"
    ) == [("NEW", 1)]
    anomalies_df = ranked_df.where("unusual")
    expected = [
        (date(2024, 1, day), reason) for day, (reason, _) in injected_anomalies.items()
    ]
    assert values(anomalies_df, "day", "reason") == expected
    assert [rank for _, rank in values(anomalies_df, "score", "place")] == [4, 3, 2, 1]
