"""Tests for forecast coefficient recovery, holdout accuracy and derived metrics."""

import numpy as np
import pytest

from tests.support import day, make_fact_row, rows, state
from wattledger.functions import sarima
from wattledger.operators import forecasts, series


def test_known_coefficients_are_recovered():
    ar, weekly_ar, ma, weekly_ma = true_coefficients = 0.4, 0.8, -0.7, -0.3
    e = np.random.default_rng(3).normal(size=8000)
    w = np.zeros(8000)
    for t in range(8, len(w)):
        w[t] = ar * w[t - 1] + weekly_ar * w[t - 7] - ar * weekly_ar * w[t - 8]
        w[t] += e[t] + ma * e[t - 1] + weekly_ma * e[t - 7] + ma * weekly_ma * e[t - 8]
    model, converged = sarima.fit(w)
    assert converged
    np.testing.assert_allclose(model.coefficients, true_coefficients, atol=0.05)


def dense_neg_log_likelihood(w, coefficients):
    """Compute the negative log-likelihood from the full covariance matrix, profiling out the variance."""
    ar, weekly_ar, ma, weekly_ma = coefficients

    def build_filter_matrix(daily_coef, weekly_coef):
        terms = {8: 1, 7: daily_coef, 1: weekly_coef, 0: daily_coef * weekly_coef}
        return sum(
            value * np.eye(len(w) - 8, len(w), shift) for shift, value in terms.items()
        )

    z = build_filter_matrix(-ar, -weekly_ar) @ w
    ma_matrix = build_filter_matrix(ma, weekly_ma)
    covariance = ma_matrix @ ma_matrix.T
    sum_of_squares = z @ np.linalg.solve(covariance, z)
    return (len(z) * np.log(sum_of_squares) + np.linalg.slogdet(covariance)[1]) / 2


@pytest.mark.parametrize("point", [(0.3, 0.8, -0.6, -0.9), (-0.2, 1.1, 1.6, -1.02)])
def test_cost_and_gradient_match_dense_likelihood(point):
    w, point = np.random.default_rng(4).normal(size=70), np.array(point)
    model = sarima.Model(w, point)
    deltas = np.eye(4) * 1e-6
    numerical_gradient = [
        (
            dense_neg_log_likelihood(w, point + d)
            - dense_neg_log_likelihood(w, point - d)
        )
        / 2e-6
        for d in deltas
    ]
    assert model.cost == pytest.approx(dense_neg_log_likelihood(w, point))
    np.testing.assert_allclose(model.gradient(), numerical_gradient, atol=1e-5)


@pytest.mark.parametrize(
    "whole",
    [
        np.zeros(90),
        np.full(90, 7.5),
        np.arange(90.0),
        np.resize([5.0, 6, 7, 6, 5, 2, 1], 90),
    ],
    ids=["zero", "constant", "line", "weekly"],
)
def test_forecast_extrapolates_noise_free_series(whole):
    predicted, converged = sarima.forecast(whole[:60], 30)
    assert converged
    np.testing.assert_allclose(predicted, whole[60:], atol=1e-6)


def weekly(day_offset: int) -> int:
    return 1000 - 100 * (day_offset % 7 == 6) + day_offset * 37 % 11


def test_holdout_is_excluded_from_training_and_unfitted_series_are_reported(make):
    facts = make.facts(
        *(make_fact_row(1, n, weekly(n)) for n in range(90)),
        *(make_fact_row(2, n, weekly(n) if n < 60 else 0) for n in range(90)),
        *(make_fact_row(3, n, weekly(n)) for n in range(89)),
        *(make_fact_row(4, n, weekly(n)) for n in range(90) if not 10 <= n < 14),
    )
    fits = forecasts.fit_holdout(series.daily_state_energy(facts), "state_id")
    holdout_df = forecasts.seasonal_forecast(fits, "state_id")
    forecast_rows = rows(holdout_df, "state_id", "horizon", "predicted_mu")
    assert [row[:2] for row in forecast_rows] == [
        (n, step) for n in (1, 2) for step in range(1, 31)
    ]
    assert [row[2] for row in forecast_rows[:30]] == [
        row[2] for row in forecast_rows[30:]
    ]
    skipped = rows(forecasts.get_unfitted_series(fits, "state_id"))
    assert skipped == [("3", "too_short", 89), ("4", "has_gaps", 90)]


def test_capacity_forecast_ignores_incomplete_days(make):
    incomplete_days = (20, 95, 96, 97, 98, 99)
    facts = [
        make_fact_row(first_state_id + state_offset, n, energy, grid_code=grid)
        for grid, first_state_id, partial_energy in (("G", 1, 3), ("H", 3, 9999))
        for n in range(100)
        for state_offset, energy in enumerate(
            [partial_energy, None] if n in incomplete_days else [weekly(n)] * 2
        )
    ]
    states = [state(n, grid_code="G" if n < 3 else "H") for n in (1, 2, 3, 4)]
    incomplete_grid = make_fact_row(5, 0, grid_code="I"), state(5, grid_code="I")
    fits = forecasts.fit_on_complete_days(
        make.facts(*facts, incomplete_grid[0]), make.states(*states, incomplete_grid[1])
    )
    forecast_rows = rows(forecasts.capacity_forecast(fits))
    assert [row[1:] for row in forecast_rows[:30]] == [
        row[1:] for row in forecast_rows[30:]
    ]
    for step, (_, forecast_date, horizon, training_days, _, predicted) in enumerate(
        forecast_rows[:30], 1
    ):
        assert (forecast_date, horizon, training_days) == (day(99 + step), step, 94)
        assert predicted == pytest.approx(2 * weekly(99 + step), rel=0.03)
    assert rows(forecasts.get_unfitted_series(fits, "grid_code")) == [
        ("I", "too_short", 0)
    ]


def median_relative_error(actual, predicted) -> float:
    return float((predicted / actual - 1)[actual != 0].abs().median())
