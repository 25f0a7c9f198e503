"""Seasonal ARIMA (1,1,1)(1,0,1) forecasting for array columns, with a weekly period.

With backshift operator B, first differences w and innovations e, the model is

    (1 - ar B)(1 - seasonal_ar B^7) w = (1 + ma B)(1 + seasonal_ma B^7) e.

The four coefficients are unconstrained. They maximize the Gaussian likelihood conditional on the
first eight differences, with presample innovations integrated out (Box and Jenkins, 1970,
appendix 7.4). Each series is fitted independently from fixed initial parameters, so forecasts are
deterministic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD = 7

# (ar, seasonal_ar, ma, seasonal_ma) for a noisy level with persistent weekly seasonality.
_INITIAL_PARAMS = (0.2, 0.99, -0.7, -0.9)
_ORDER = PERIOD + 1
_MAX_STEPS = 200
_STEP_SIZES = 0.3 ** np.arange(20)
_LOG_LIKELIHOOD_TOLERANCE = 1e-3
_FORECAST_TYPE = pa.struct(
    {"predicted": pa.list_(pa.float64()), "converged": pa.bool_()}
)


def weekly_forecast(
    values: Column, horizon: int, gap_days: Column | None = None
) -> Column:
    """Forecast `horizon` days, skipping the first `gap_days` after the series ends.

    Returns a struct of the `predicted` means and a `converged` flag.
    """

    def forecast_batch(batch: pa.Array, gaps: pa.Array) -> pa.Array:
        results = [None] * len(batch)
        for row, (series, gap) in enumerate(zip(batch, gaps.to_pylist())):
            if series.is_valid:
                predicted, converged = forecast(series.values.to_numpy(), gap + horizon)
                results[row] = {"predicted": predicted[gap:], "converged": converged}
        return pa.array(results, _FORECAST_TYPE)

    forecast_udf = F.arrow_udf(
        forecast_batch, "predicted array<double>, converged boolean"
    )
    return forecast_udf(values, F.lit(0) if gap_days is None else gap_days)


def forecast(series: np.ndarray, steps: int) -> tuple[np.ndarray, bool]:
    """Return the forecast means and whether the fit converged.

    Falls back to a seasonal naive forecast (repeating the last week) if any mean is not finite.
    """
    diffs = np.diff(series)
    if np.allclose(
        diffs[PERIOD:], diffs[:-PERIOD], rtol=0, atol=1e-12 * np.abs(series).max()
    ):
        # The likelihood of a noise-free series has no maximum, but seasonal_ar = 1 fits exactly.
        return series[-1] + np.cumsum(np.resize(diffs[-PERIOD:], steps)), True
    with np.errstate(all="ignore"):
        model, converged = fit(diffs)
        predicted = series[-1] + np.cumsum(model.next_changes(steps))
    if np.isfinite(predicted).all():
        return predicted, converged
    return np.resize(series[-PERIOD:], steps), False


def fit(diffs: np.ndarray) -> tuple["Model", bool]:
    """Maximize the likelihood with BFGS, and return the model and whether it converged."""
    params = np.array(_INITIAL_PARAMS)
    model = Model(diffs, params)
    gradient = model.gradient()
    inverse_hessian = np.diag(1 - params**2) / len(diffs)
    for _ in range(_MAX_STEPS):
        direction = -inverse_hessian @ gradient
        for step_size in _STEP_SIZES:
            step = step_size * direction
            candidate = Model(diffs, params + step)
            if candidate.cost <= model.cost + 0.1 * gradient @ step:
                break
        else:
            return model, False
        improvement = model.cost - candidate.cost
        grad_delta = candidate.gradient() - gradient
        params = params + step
        model = candidate
        gradient = gradient + grad_delta
        if step @ grad_delta > 0:
            update_matrix = np.eye(len(params)) - np.outer(step, grad_delta) / (
                step @ grad_delta
            )
            inverse_hessian = update_matrix @ inverse_hessian @ update_matrix.T
            inverse_hessian += np.outer(step, step) / (step @ grad_delta)
        else:
            inverse_hessian *= 2
        if (
            max(improvement, gradient @ inverse_hessian @ gradient)
            < _LOG_LIKELIHOOD_TOLERANCE
        ):
            return model, True
    return model, False


class Model:
    """A SARIMA model of one series at fixed coefficients. `cost` is the negative log-likelihood.

    The presample innovations are unknown and affect the residuals through the impulse response
    (`echo`). Their maximum likelihood estimate is the one that minimizes the sum of squares.
    """

    def __init__(self, diffs: np.ndarray, params: np.ndarray):
        # An MA coefficient and its reciprocal are equivalent; use the invertible one for stability.
        self.flipped = (np.abs(params) > 1) & [False, False, True, True]
        self.coefficients = np.reciprocal(params, where=self.flipped, out=params.copy())
        ar, seasonal_ar, ma, seasonal_ma = self.coefficients.tolist()
        self.changes = diffs
        self.length = len(diffs) - _ORDER
        inputs = np.zeros((len(diffs) + PERIOD, 2))
        inputs[PERIOD, 0] = 1
        inputs[-self.length :, 1] = _apply_lag_filter(
            _apply_lag_filter(diffs, -ar, 1), -seasonal_ar, PERIOD
        )
        self.echo, residuals = _invert_lag_filter(
            _invert_lag_filter(inputs, ma, 1), seasonal_ma, PERIOD
        ).T
        responses = _build_impulse_response_matrix(self.echo)
        residuals = residuals[PERIOD:]
        gram_matrix = responses @ responses.T
        self.projection = np.linalg.inv(gram_matrix) @ responses
        self.innovations = residuals - self.projection @ residuals @ responses
        self.squares = self.innovations @ self.innovations
        self.cost = (
            self.length * np.log(self.squares) + np.linalg.slogdet(gram_matrix)[1]
        ) / 2

    def gradient(self) -> np.ndarray:
        """Return the gradient of the cost with respect to the parameters."""
        ar, seasonal_ar, ma, seasonal_ma = self.coefficients.tolist()
        w, e = self.changes, self.innovations
        adjoint = _invert_lag_filter(
            _invert_lag_filter(e[::-1], ma, 1), seasonal_ma, PERIOD
        )[self.length - 1 :: -1]
        lagged = [
            _apply_lag_filter(w[:-1], -seasonal_ar, PERIOD),
            _apply_lag_filter(w[:-PERIOD], -ar, 1),
            _apply_lag_filter(e[:-1], seasonal_ma, PERIOD),
            _apply_lag_filter(e[:-PERIOD], ma, 1),
        ]
        gradient = np.dot(lagged, adjoint) * (-self.length / self.squares)
        for index, coefficient, lag in ((2, ma, 1), (3, seasonal_ma, PERIOD)):
            sensitivity = np.concatenate(
                [np.zeros(lag), _invert_lag_filter(self.echo[:-lag], coefficient, lag)]
            )
            gradient[index] -= np.vdot(
                self.projection, _build_impulse_response_matrix(sensitivity)
            )
        return np.where(self.flipped, -gradient * self.coefficients**2, gradient)

    def next_changes(self, steps: int) -> list[float]:
        """Forecast the first differences for the next `steps` days."""
        ar, seasonal_ar, ma, seasonal_ma = self.coefficients
        w = list(self.changes[-_ORDER:])
        e = list(self.innovations[-_ORDER:])
        for _ in range(steps):
            ar_term = ar * w[-1] + seasonal_ar * (w[-PERIOD] - ar * w[-_ORDER])
            w.append(
                ar_term + ma * e[-1] + seasonal_ma * (e[-PERIOD] + ma * e[-_ORDER])
            )
            e.append(0.0)
        return w[-steps:]


def _build_impulse_response_matrix(response: np.ndarray) -> np.ndarray:
    """Stack shifted copies of the impulse response, one row per presample innovation."""
    return np.array(
        [response[start : len(response) - PERIOD + start] for start in range(_ORDER)]
    )


def _apply_lag_filter(y: np.ndarray, coefficient: float, lag: int) -> np.ndarray:
    """Return y[t] + coefficient * y[t - lag] for t >= lag."""
    return y[lag:] + coefficient * y[:-lag]


def _invert_lag_filter(x: np.ndarray, coefficient: float, lag: int) -> np.ndarray:
    """Invert `_apply_lag_filter` by recursive doubling, assuming zero initial conditions."""
    y, factor = x.copy(), -coefficient
    while lag < len(y) and 1 + abs(factor) > 1:
        y[lag:] += factor * y[:-lag]
        factor, lag = factor * factor, lag * 2
    return y
