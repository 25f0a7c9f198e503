"""Robust weekly seasonal-trend decomposition by loess (Cleveland et al., 1990) of array columns.

Series of equal length are batched into a matrix of shape (days, series) and decomposed together.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD = 7
SEASONAL_WINDOW = 7
TREND_WINDOW = 15
LOW_PASS_WINDOW = 9
INNER_ITERATIONS = 2
ROBUSTNESS_ITERATIONS = 15

_SERIES_PER_MATRIX = 32
_COMPONENTS_TYPE = pa.struct(
    {"trend": pa.list_(pa.float64()), "seasonal": pa.list_(pa.float64())}
)

Smoother = Callable[[np.ndarray], np.ndarray]


def weekly_components(values: Column) -> Column:
    """Decompose a daily series into `trend` and `seasonal` arrays.

    The series must span at least two weeks and contain no nulls.
    """

    def decompose_batch(batch: pa.Array) -> pa.Array:
        rows_by_length = defaultdict(list)
        for row, series in enumerate(batch):
            if series.is_valid:
                rows_by_length[len(series)].append(row)
        results = [None] * len(batch)
        for same_length_rows in rows_by_length.values():
            for start in range(0, len(same_length_rows), _SERIES_PER_MATRIX):
                rows = same_length_rows[start : start + _SERIES_PER_MATRIX]
                matrix = np.column_stack([batch[row].values.to_numpy() for row in rows])
                trend, seasonal = decompose(matrix)
                for column, row in enumerate(rows):
                    results[row] = {
                        "trend": trend[:, column],
                        "seasonal": seasonal[:, column],
                    }
        return pa.array(results, _COMPONENTS_TYPE)

    return F.arrow_udf(decompose_batch, "trend array<double>, seasonal array<double>")(
        values
    )


def decompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and weekly seasonal components of each column."""
    # Centre on the median so that a constant series has a seasonal component of exactly zero.
    level = np.median(matrix, axis=0)
    y = matrix - level
    weekday_loess = _WeekdayLoess(len(y))
    trend_loess = _Loess(len(y), TREND_WINDOW)
    weights, trend = np.ones_like(y), np.zeros_like(y)
    smooth_low_pass = _Loess(len(y), LOW_PASS_WINDOW).weighted(weights)
    for _ in range(ROBUSTNESS_ITERATIONS + 1):
        smooth_cycle = weekday_loess.weighted(weights)
        smooth_trend = trend_loess.weighted(weights)
        for _ in range(INNER_ITERATIONS):
            cycle = smooth_cycle(y - trend)
            low_pass = _moving_average(
                _moving_average(_moving_average(cycle, PERIOD), PERIOD), 3
            )
            seasonal = cycle[PERIOD:-PERIOD] - smooth_low_pass(low_pass)
            trend = smooth_trend(y - seasonal)
        weights = _robustness_weights(np.abs(y - trend - seasonal))
    return trend + level, seasonal


def _kernel_weight(distance: np.ndarray, power: int) -> np.ndarray:
    """Return the bisquare (power 2) or tricube (power 3) weight for a normalized distance."""
    weight = (1 - np.minimum(distance, 1) ** power) ** power
    weight[distance <= 0.001] = 1
    weight[distance > 0.999] = 0
    return weight


def _robustness_weights(abs_residuals: np.ndarray) -> np.ndarray:
    scale = 6 * np.median(abs_residuals, axis=0)
    return _kernel_weight(abs_residuals / np.where(scale > 0, scale, np.inf), 2)


def _moving_average(y: np.ndarray, window: int) -> np.ndarray:
    return (
        sum(y[shift : len(y) - window + shift + 1] for shift in range(window)) / window
    )


class _Loess:
    """Local linear smoother over `length` points, extrapolating `margin` points on each side."""

    def __init__(self, length: int, window: int, margin: int = 0):
        self.length = length
        self.margin = margin
        self.width = min(window, length)
        positions = np.arange(-margin, length + margin)
        starts = np.clip(positions - window // 2, 0, length - self.width)
        offset = (starts - positions)[:, None] + np.arange(self.width)
        radius = np.abs(offset).max(axis=1, keepdims=True) + (window - self.width) // 2
        tricube = _kernel_weight(np.abs(offset) / radius, 3)
        self.kernel = np.stack([tricube, tricube * offset, tricube * offset**2], axis=1)
        self.first_sliding = int(np.count_nonzero(starts == 0)) - 1

    def _moments(self, y: np.ndarray, count: int) -> np.ndarray:
        """Sum y * tricube weight * offset^k over each window, for each k < `count`."""
        windows = sliding_window_view(y, self.width, axis=0).swapaxes(1, 2)
        start = self.first_sliding
        stop = self.first_sliding + len(windows)
        moments = np.empty((count, len(self.kernel), y.shape[1]))
        segments = np.s_[:start], np.s_[start:stop], np.s_[stop:]
        for segment, values in zip(segments, (windows[0], windows, windows[-1])):
            np.matmul(
                self.kernel[segment, :count],
                values,
                out=moments[:, segment].swapaxes(0, 1),
            )
        return moments

    def weighted(self, weights: np.ndarray) -> Smoother:
        """Return a smoother that uses the given robustness weights."""
        weight_sum, first_moment, second_moment = self._moments(weights, 3)
        zero_weight = weight_sum <= 0
        weight_sum[zero_weight] = 1
        mean_offset = first_moment / weight_sum
        variance = second_moment / weight_sum - mean_offset**2
        # Fall back to a weighted mean where the offset variance is too small to estimate a slope.
        variance[variance <= (0.001 * (self.length - 1)) ** 2] = np.inf
        slope_factor = mean_offset / (variance * weight_sum)
        scale = 1 / weight_sum + mean_offset * slope_factor

        def smooth(y: np.ndarray) -> np.ndarray:
            weighted_sum, moment = self._moments(weights * y, 2)
            fitted = weighted_sum * scale - moment * slope_factor
            in_sample = np.s_[self.margin : self.margin + self.length]
            np.copyto(fitted[in_sample], y, where=zero_weight[in_sample])
            if self.margin:
                np.copyto(fitted[0], fitted[1], where=zero_weight[0])
                np.copyto(fitted[-1], fitted[-2], where=zero_weight[-1])
            return fitted

        return smooth


class _WeekdayLoess:
    """Smooths each weekday's cycle-subseries separately, extrapolating one week on each side."""

    def __init__(self, length: int):
        weeks, extra = divmod(length, PERIOD)
        self.groups = [
            (
                np.arange(count + 2)[:, None] * PERIOD + phases,
                _Loess(count, SEASONAL_WINDOW, 1),
            )
            for count, phases in (
                (weeks + 1, np.arange(extra)),
                (weeks, np.arange(extra, PERIOD)),
            )
            if len(phases)
        ]

    def weighted(self, weights: np.ndarray) -> Smoother:
        """Return a smoother that uses the given robustness weights."""

        def to_subseries(y: np.ndarray, days: np.ndarray) -> np.ndarray:
            return y[days[:-2]].reshape(len(days) - 2, -1)

        smoothers = [
            (days, loess.weighted(to_subseries(weights, days)))
            for days, loess in self.groups
        ]

        def smooth(y: np.ndarray) -> np.ndarray:
            cycle = np.empty((len(y) + 2 * PERIOD, y.shape[1]))
            for days, smoother in smoothers:
                cycle[days] = smoother(to_subseries(y, days)).reshape(*days.shape, -1)
            return cycle

        return smooth
