"""Small numerical fitting routines that run on executors, over lists that Spark has aggregated per series."""

import itertools

import numpy as np
import pyarrow as pa

from gridtally.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Parameter bounds for adoption curves: saturation share, annual growth rate and midpoint year.
CEILINGS = (0.01, 1.0)
RATES = (0.05, 1.0)
MIDPOINTS = (2000.0, 2050.0)

_RATE_STEP, _MIDPOINT_STEP = 0.1, 2.0
_REFINEMENT_STEPS = 40


def fit_ipf(years: pa.ListArray, num_iterations: int) -> pa.ListArray:
    """Run iterative proportional fitting on each year's months, given as a ``target`` and ``reported`` category values.

    Each iteration scales the categories to their reported shares of the summed targets, then scales the months to
    their targets. Null cells are ignored and returned as 0. The fit is vectorised over all years in the batch.
    """
    months = years.flatten()
    lengths = years.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    targets = months.field("target").to_numpy()[:, None]
    cells = (
        months.field("reported")
        .flatten()
        .fill_null(0.0)
        .to_numpy()
        .reshape(len(months), -1)
    )

    def sum_by_year(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    category_targets = (
        sum_by_year(cells)
        / sum_by_year(cells).sum(axis=1, keepdims=True)
        * sum_by_year(targets)
    )
    for _ in range(num_iterations):
        sums = sum_by_year(cells)
        cells = cells * np.repeat(
            category_targets / np.where(sums > 0, sums, 1), lengths, axis=0
        )
        cells = cells * (targets / cells.sum(axis=1, keepdims=True))
    balanced = pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
        pa.list_(pa.float64())
    )
    return pa.ListArray.from_arrays(offsets, balanced)


def fit_seasonal_factors(
    series: pa.ListArray, tolerance: float, max_iterations: int
) -> pa.StructArray:
    """Fit each series as annual level times monthly factor, given twelve nullable monthly ``values`` per year.

    Levels and factors are alternately updated to match the observed sums, until the factors have ``converged``.
    """
    values = (
        series.flatten()
        .field("values")
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, 12)
    )
    end_offsets = np.cumsum(series.value_lengths().to_numpy())
    fits = [
        _fit_factors(matrix, tolerance, max_iterations)
        for matrix in np.split(values, end_offsets)[:-1]
    ]
    return pa.array(
        fits,
        pa.struct([("factors", pa.list_(pa.float64())), ("converged", pa.bool_())]),
    )


def _fit_factors(
    matrix: np.ndarray, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, bool]:
    observed = np.isfinite(matrix).astype(float)
    year_sums = np.nansum(matrix, axis=1)
    month_sums = np.nansum(matrix, axis=0)
    factors = np.ones(12)
    for _ in range(max_iterations):
        levels = year_sums / (observed @ factors)
        previous = factors
        factors = month_sums / (levels @ observed)
        if np.abs(factors / previous - 1).max() < tolerance:
            return factors, True
    return factors, False


def fit_logistic(series: pa.ListArray) -> pa.StructArray:
    """Fit ``ceiling / (1 + exp(-rate * (year - midpoint)))`` to each ``(year, share)`` series by least squares.

    For a given rate and midpoint the optimal ceiling has a closed form. Rate and midpoint are found by grid search,
    which avoids local minima, then refined by pattern search. The fit is vectorised over all series in the batch.
    """
    num_series = len(series)
    series_idx = np.repeat(np.arange(num_series), series.value_lengths().to_numpy())
    years, shares = (
        series.flatten().field(name).to_numpy() for name in ("year", "share")
    )
    best = {
        name: np.full(num_series, np.inf)
        for name in ("ceiling", "rate", "midpoint", "sse")
    }

    def update_best_fit(rate: np.ndarray, midpoint: np.ndarray) -> np.ndarray:
        rate = np.clip(rate, *RATES)
        midpoint = np.clip(midpoint, *MIDPOINTS)
        sigmoid = 1 / (1 + np.exp(-rate[series_idx] * (years - midpoint[series_idx])))
        ceiling = np.clip(
            np.bincount(series_idx, sigmoid * shares)
            / np.bincount(series_idx, sigmoid * sigmoid),
            *CEILINGS
        )
        sse = np.bincount(series_idx, (ceiling[series_idx] * sigmoid - shares) ** 2)
        is_better = sse < best["sse"]
        for name, values in zip(best, (ceiling, rate, midpoint, sse)):
            best[name][is_better] = values[is_better]
        return is_better

    rates = np.arange(1, round(RATES[1] / _RATE_STEP) + 1) * _RATE_STEP
    for rate, midpoint in itertools.product(
        rates, np.arange(MIDPOINTS[0], MIDPOINTS[1] + 1, _MIDPOINT_STEP)
    ):
        update_best_fit(np.full(num_series, rate), np.full(num_series, midpoint))

    step = np.full(num_series, 0.5)
    directions = [
        direction
        for direction in itertools.product((-1, 0, 1), repeat=2)
        if any(direction)
    ]
    for _ in range(_REFINEMENT_STEPS):
        improved = np.zeros(num_series, bool)
        for rate_sign, midpoint_sign in directions:
            improved |= update_best_fit(
                best["rate"] + rate_sign * step * _RATE_STEP,
                best["midpoint"] + midpoint_sign * step * _MIDPOINT_STEP,
            )
        step = np.where(improved, step, step / 2)
    return pa.StructArray.from_arrays(list(best.values()), list(best))
