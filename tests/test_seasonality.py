"""Tests for gap filling and weekly STL decomposition against a pointwise reference."""

import numpy as np
import pandas as pd
import pytest

from tests.support import day, make_fact_row, rows, state
from wattledger.functions import stl
from wattledger.functions.dates import WEEKDAYS
from wattledger.operators import seasonality, series


def kernel_weight(u, power):
    return np.where(
        u <= 0.001, 1, np.where(u > 0.999, 0, (1 - np.minimum(u, 1) ** power) ** power)
    )


def loess_at(x, y, window, weights, fallback):
    neighbours = np.argsort(np.abs(np.arange(len(y)) - x), kind="stable")[:window]
    distance = np.abs(neighbours - x)
    w = (
        kernel_weight(distance / (distance.max() + max(window - len(y), 0) // 2), 3)
        * weights[neighbours]
    )
    if w.sum() <= 0:
        return fallback
    w = w / w.sum()
    centred = neighbours - w @ neighbours
    if np.sqrt(w @ centred**2) > 0.001 * (len(y) - 1):
        w = w * (1 + (x - w @ neighbours) * centred / (w @ centred**2))
    return w @ y[neighbours]


def loess(y, window, weights):
    return np.array([loess_at(x, y, window, weights, y[x]) for x in range(len(y))])


def reference_stl(y):
    trend, weights = np.zeros(len(y)), np.ones(len(y))
    for _ in range(16):
        for _ in range(2):
            cycle = np.zeros(len(y) + 14)
            for phase in range(7):
                subseries = (y - trend)[phase::7]
                w = weights[phase::7]
                smoothed = loess(subseries, 7, w)
                backcast = loess_at(-1, subseries, 7, w, smoothed[0])
                cycle[phase::7] = [
                    backcast,
                    *smoothed,
                    loess_at(len(subseries), subseries, 7, w, smoothed[-1]),
                ]
            low_pass = cycle
            for width in (7, 7, 3):
                low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
            seasonal = cycle[7:-7] - loess(low_pass, 9, np.ones(len(y)))
            trend = loess(y - seasonal, 15, weights)
        abs_residuals = np.abs(y - trend - seasonal)
        weights = kernel_weight(abs_residuals / (6 * np.median(abs_residuals)), 2)
    return trend, seasonal


def make_noisy_series(length, seed):
    rng = np.random.default_rng(seed)
    days = np.arange(length)
    y = 500 + 0.3 * days - 40 * (days % 7 == 6) + rng.normal(0, 5, length)
    y[rng.integers(0, length, length // 40)] = 0
    return y


@pytest.mark.parametrize("length", [40, 49, 53, 130])
def test_decomposition_matches_reference_stl(length):
    matrix = np.column_stack([make_noisy_series(length, seed) for seed in (1, 2)])
    trend, seasonal = stl.decompose(matrix)
    for column, y in enumerate(matrix.T):
        actual = trend[:, column], seasonal[:, column]
        np.testing.assert_allclose(actual, reference_stl(y), atol=1e-5)


def test_decomposes_two_week_series():
    pattern = np.resize([1.0, 2, 3, 0, -1, -2, -3], 14)
    trend, seasonal = stl.decompose((100 + np.arange(14) + pattern)[:, None])
    np.testing.assert_allclose(trend[:, 0], 100 + np.arange(14), atol=1e-6)
    np.testing.assert_allclose(seasonal[:, 0], pattern, atol=1e-6)


def test_fills_only_first_days_of_gap(make):
    facts = make.facts(
        make_fact_row(1, 0),
        make_fact_row(1, 1, 0),
        make_fact_row(1, 3),
        make_fact_row(1, 7, 60),
        make_fact_row(1, 11),
    )
    filled_df = series.regularize_series(series.daily_grid_energy(facts), "grid_code")
    expected = [None, 0, 10, 20, 30, None, None, 60, 60, 60, 60, None]
    assert rows(filled_df, "report_date", "filled_mu") == [
        (day(n), v) for n, v in enumerate(expected)
    ]


def test_recovers_trend_and_weekday_effect_despite_outlier(make):
    growing_rows = [
        make_fact_row(1, n, 0 if n == 50 else 100 + n - 20 * (n % 7 == 6))
        for n in range(140)
    ]
    constant_rows = [make_fact_row(2, n, 0.1) for n in range(20)]
    sparse_rows = [
        make_fact_row(3, 0, 1),
        make_fact_row(3, 12, 1),
        make_fact_row(4, 0, 1),
        make_fact_row(4, 13, 1),
    ]
    facts = make.facts(*growing_rows, *constant_rows, *sparse_rows)
    results = rows(
        seasonality.seasonality_study(series.daily_state_energy(facts), "state_id")
    )
    trend, _ = reference_stl(
        np.array([row["energy_met_mu"] for row in growing_rows], float)
    )
    assert np.median(np.diff(trend)) == pytest.approx(1, rel=1e-3)
    assert results[0][:5] == (
        1,
        "fitted",
        140,
        pytest.approx(yearly_slope(trend)),
        "Sunday",
    )
    assert results[1:] == [
        (2, "fitted", 20, 0, "Monday", "Monday"),
        (3, "too_short", 13, None, None, None),
        (4, "has_gaps", 14, None, None, None),
    ]
    slopes = seasonality.state_trend_slopes(facts, make.states(state(2), state(3)))
    means = rows(slopes, "state_name", "mean_energy_mu")
    assert means == [("S2", pytest.approx(0.1)), ("S3", None)]


def expected_fit_status(y: pd.Series) -> str:
    return "too_short" if len(y) < 14 else "has_gaps" if y.hasnans else "fitted"


def yearly_slope(trend) -> float:
    return np.polyfit(np.arange(len(trend)), trend, 1)[0] * 365.25
