"""Least absolute deviations regression of close on open, high and low, robust to outliers such as mistyped prices.

``|r|`` is approximated by ``sqrt(r**2 + width**2)`` and minimized with damped Newton steps as the smoothing
width shrinks towards zero. Each pass over the data evaluates several damping factors and continues from the
best, so a fit takes five to ten passes where plain iteratively reweighted least squares takes dozens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop

from quotemill.ml.inputs import LABEL, PRICE_FEATURES
from quotemill.ml.passes import DAMPING_FACTORS, ConvergenceError, sum_over_batches
from quotemill.ml.relations import spread
from quotemill.workspace import cached, small_table

_SHRINK_FACTOR = 8.0
_EXACT_FIT_TOLERANCE = 1e-7
_COLLINEARITY_TOLERANCE = 1e-14

_COLUMNS = (*PRICE_FEATURES, LABEL)
_RESULT_SCHEMA = (
    "intercept DOUBLE, open_weight DOUBLE, high_weight DOUBLE, low_weight DOUBLE, "
    "training_rows BIGINT, mae DOUBLE"
)


def fit_least_absolute(
    rows: DataFrame, tolerance: float = 1e-4, max_passes: int = 200
) -> DataFrame:
    """Return the fitted weights and their ``mae``, minimized to a relative error of about ``tolerance``.

    Every pass uses all rows. Empty input produces an empty DataFrame.
    """
    with cached(rows.select(*_COLUMNS)) as prices:
        row_count, means, std_devs, covariance = _compute_moments(prices)
        if not row_count:
            return small_table(rows.sparkSession, [], _RESULT_SCHEMA)
        basis = _orthonormal_basis(std_devs[:-1], covariance[:-1, :-1])
        ols_weights = basis.T @ covariance[:-1, -1]
        rmse = np.sqrt(max(std_devs[-1] ** 2 - ols_weights @ ols_weights, 0.0))
        iterate = _best_of(
            [np.append(0.0, ols_weights)],
            max(rmse / _SHRINK_FACTOR, _EXACT_FIT_TOLERANCE),
            prices,
            means,
            basis,
        )
        for _ in range(max_passes):
            steps = [iterate.step(damping) for damping in DAMPING_FACTORS]
            estimated_decrease = steps[0] @ iterate.descent
            if (
                iterate.mae < _EXACT_FIT_TOLERANCE
                or estimated_decrease + iterate.smoothing_cost < tolerance * iterate.mae
            ):
                break
            width = (
                iterate.width / _SHRINK_FACTOR
                if estimated_decrease < 2 * iterate.smoothing_cost
                else iterate.width
            )
            iterate = _best_of(
                [iterate.point + step for step in steps], width, prices, means, basis
            )
        else:
            raise ConvergenceError(
                f"The least-absolute-error fit needs more than {max_passes} passes"
            )
    weights = basis @ iterate.point[1:]
    intercept = means[-1] + iterate.point[0] - weights @ means[:-1]
    return small_table(
        rows.sparkSession,
        [(intercept, *weights, row_count, iterate.mae)],
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _Iterate:
    """Mean loss and derivatives at ``point``, which holds an intercept and weights in the orthonormal basis."""

    point: np.ndarray
    width: float
    loss: float
    mae: float
    smoothing_cost: float
    descent: np.ndarray
    curvature: np.ndarray
    safe_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        damped_hessian = (1 - damping) * self.curvature + damping * self.safe_curvature
        return np.linalg.lstsq(damped_hessian, self.descent, rcond=None)[0]


def _compute_moments(
    prices: DataFrame,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    row_count, *moments = prices.agg(
        count("*"),
        array(*map(avg, _COLUMNS)),
        array(*map(spread, _COLUMNS)),
        array(
            *[array(*[covar_pop(*sorted((a, b))) for b in _COLUMNS]) for a in _COLUMNS]
        ),
    ).first()
    return row_count, *map(np.array, moments)


def _orthonormal_basis(std_devs: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Return a whitening matrix for centred prices, dropping constant and collinear directions."""
    scale = np.divide(1.0, std_devs, out=np.zeros(len(std_devs)), where=std_devs > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    has_variance = eigenvalues > _COLLINEARITY_TOLERANCE
    return (
        scale[:, None]
        * eigenvectors[:, has_variance]
        / np.sqrt(eigenvalues[has_variance])
    )


def _best_of(
    points: list[np.ndarray],
    width: float,
    prices: DataFrame,
    means: np.ndarray,
    basis: np.ndarray,
) -> _Iterate:
    """Evaluate all ``points`` in one pass and return the iterate with the lowest smoothed loss."""
    num_params = len(points[0])

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        centred = (
            np.stack([column.to_numpy() for column in batch.columns]) - means[:, None]
        )
        design = np.vstack([np.ones(batch.num_rows), basis.T @ centred[:-1]])
        sums = []
        for point in points:
            residual = centred[-1] - point @ design
            loss = np.sqrt(residual * residual + width * width)
            influence = residual / loss
            abs_error = np.abs(residual).sum()
            # At the smoothed optimum, ``influence`` is a dual solution: ``influence @ residual`` lower-bounds the error.
            totals = [
                batch.num_rows,
                loss.sum(),
                abs_error,
                abs_error - influence @ residual,
            ]
            hessians = [
                (design * weight) @ design.T
                for weight in ((width / loss) ** 2 / loss, 1 / loss)
            ]
            sums.append(
                np.concatenate([totals, design @ influence, np.ravel(hessians)])
            )
        return np.array(sums)

    sums = sum_over_batches(
        prices,
        summarize_batch,
        (len(points), 4 + num_params + 2 * num_params * num_params),
    )
    best_index = sums[:, 1].argmin()
    metrics, descent, hessians = np.split(
        sums[best_index, 1:] / sums[best_index, 0], [3, 3 + num_params]
    )
    return _Iterate(
        points[best_index],
        width,
        *metrics,
        descent,
        *hessians.reshape(2, num_params, num_params),
    )
