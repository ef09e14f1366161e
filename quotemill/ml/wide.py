"""Elastic net on the full feature vector, with ticker and date weights kept in distributed tables.

Each row has exactly one ticker, so for fixed *shared* weights (the intercept, the price weights and one block of
date weights), each ticker's optimal weight is obtained by soft thresholding its own aggregates. This leaves a small,
piecewise quadratic problem in the shared weights, solved by damped Newton steps. Rows are pre-aggregated by ticker,
and each step is one pass over those aggregates. If a step reduces the objective much less than predicted, a second
pass evaluates a range of damping factors at once.

Each row also has exactly one date, so all date weights are then optimized with the other weights fixed, and the
dates with the largest gains form the next block. The two updates alternate until the date weights converge.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from quotemill.ml.elastic_net import DEFAULT_NET, ElasticNet
from quotemill.ml.features import FeatureSpace
from quotemill.ml.inputs import LABEL, PRICE_FEATURES
from quotemill.ml.passes import DAMPING_FACTORS, ConvergenceError, sum_over_batches
from quotemill.operators.joins import balanced_join
from quotemill.workspace import materialize, small_table

INTERCEPT_DIMENSION = -1
BLOCK_DATES = 128

_NUMERIC_COLUMNS = ("one", *PRICE_FEATURES, LABEL)
_ROUNDING_TOLERANCE = 1e-13
_WEIGHTS_SCHEMA = "dimension BIGINT, weight DOUBLE"
# Candidate intercept shifts for a date weight update, in standard deviations of the label.
_SHIFTS = [0.0, *(sign * 2 ** (-step / 2) for step in range(64) for sign in (1, -1))]


def fit_all_features(
    rows: DataFrame,
    net: ElasticNet = DEFAULT_NET,
    tolerance: float = 1e-8,
    max_steps: int = 200,
) -> DataFrame:
    """Return the fitted, unscaled ``weight`` of each ``dimension`` and the intercept, with the final ``objective``.

    Raises ``ConvergenceError`` if the relative improvement still exceeds ``tolerance`` after ``max_steps``.
    """
    space = FeatureSpace.fit(rows)
    if not space.label_spread:
        return _intercept_only_weights(space).withColumn("objective", lit(0.0))
    features_df = materialize(_build_shared_columns(rows, space))
    dates = _DateWeights.unweighted(space, net)
    for _ in range(max_steps):
        block = dates.most_promising()
        problem = _SharedProblem.of(
            dates.fixed_outside(block, features_df), len(block), space, net
        )
        shared_weights, objective = problem.solve(tolerance, max_steps)
        tickers_df = problem.ticker_weights(shared_weights)
        fitted = dates.with_weights(block, shared_weights[: len(block)])
        objective += dates.penalty_outside(block)
        dates, gain = fitted.stepped(
            _compute_residuals(features_df, tickers_df, shared_weights[len(block) :])
        )
        if gain <= 2 * (
            tolerance * objective + _ROUNDING_TOLERANCE * space.label_spread**2
        ):
            weights_df = (
                problem.price_weights(shared_weights)
                .union(tickers_df.drop("ticker"))
                .union(fitted.weights())
            )
            return weights_df.withColumn("objective", lit(float(objective)))
    raise ConvergenceError(f"The date weights need more than {max_steps} steps")


@dataclass(frozen=True)
class _DateWeights:
    """Date indicator weights, one row per date: its ``day`` index, ``weight`` and ``gain`` from the last update.

    ``share`` is the fraction of rows with that date. ``l1`` and ``l2`` are the weight's penalty coefficients.
    """

    space: FeatureSpace
    table: DataFrame

    @classmethod
    def unweighted(cls, space: FeatureSpace, net: ElasticNet) -> _DateWeights:
        dates_df = space.vocabulary.dimensions().filter(col("input_column") == "date")
        penalties = {
            "l1": net.l1 * col("spread"),
            "l2": net.l2 / space.label_spread * col("spread") ** 2,
        }
        dates_df = dates_df.withColumns(
            {**penalties, "weight": lit(0.0), "gain": lit(0.0)}
        )
        return cls(
            space,
            dates_df.selectExpr(
                "category_index AS day", "mean AS share", *penalties, "weight", "gain"
            ),
        )

    def most_promising(self) -> list[int]:
        return [
            row.day
            for row in self.table.orderBy(desc("gain"), desc("share"), "day").take(
                BLOCK_DATES
            )
        ]

    def fixed_outside(self, block: list[int], features_df: DataFrame) -> DataFrame:
        """Reindex ``day`` to its position in the block, and subtract the weights of other dates from the label."""
        joined_df = balanced_join(
            features_df, self._outside(block).select("day", "weight"), "day", how="left"
        )
        block_index = coalesce(
            _lookup_by_day(block, range(len(block))), lit(len(block))
        ).cast("long")
        return joined_df.withColumns(
            {LABEL: col(LABEL) - zeroifnull("weight"), "day": block_index}
        )

    def penalty_outside(self, block: list[int]) -> float:
        return (
            self._outside(block)
            .agg(zeroifnull(F.sum(_penalty(col("weight")))))
            .first()[0]
        )

    def with_weights(self, block: list[int], weights: np.ndarray) -> _DateWeights:
        weight = coalesce(_lookup_by_day(block, weights.tolist()), "weight")
        return _DateWeights(self.space, self.table.withColumn("weight", weight))

    def weights(self) -> DataFrame:
        return self.table.select(
            (col("day") + self.space.vocabulary.offset("date")).alias("dimension"),
            "weight",
        )

    def stepped(self, residuals_df: DataFrame) -> tuple[_DateWeights, float]:
        """Return the optimal date weights and their gain, given a ``residual`` that excludes date weights.

        The intercept is optimized jointly: it is nearly collinear with the sum of the date indicators, so separate
        updates would converge slowly.
        """
        n = self.space.training_rows
        sums = residuals_df.groupBy("day").agg(
            (F.sum("residual") / n).alias("sum"), (count("*") / n).alias("share")
        )
        dates_df = materialize(sums.join(self.table.drop("share"), "day", "left"))

        def cost(shift: Column, weight: Column) -> Column:
            offset = shift + zeroifnull(weight)
            return offset * (col("share") * offset / 2 - col("sum")) + zeroifnull(
                _penalty(weight)
            )

        def compute_update(shift: Column) -> dict[str, Column]:
            weight = _soft_threshold(col("sum") - col("share") * shift, col("l1")) / (
                col("share") + col("l2")
            )
            return {
                "weight": weight,
                "gain": cost(lit(0.0), col("weight")) - cost(shift, weight),
            }

        trials = dates_df.withColumn(
            "shift",
            explode(lit([self.space.label_spread * shift for shift in _SHIFTS])),
        )
        gains_df = (
            trials.withColumns(compute_update(col("shift")))
            .groupBy("shift")
            .agg(F.sum("gain").alias("gain"))
        )
        shift, gain = gains_df.orderBy(desc("gain")).first()
        updated_df = dates_df.filter(col("weight").isNotNull()).withColumns(
            compute_update(lit(shift))
        )
        return _DateWeights(self.space, updated_df.select(*self.table.columns)), gain

    def _outside(self, block: list[int]) -> DataFrame:
        return self.table.filter(~col("day").isin(block))


class _Iterate(NamedTuple):
    """Shared weights and the local quadratic ``form`` obtained by minimizing over the ticker weights.

    Adding the curvature term ``caution`` makes the form a global upper bound.
    """

    shared: np.ndarray
    form: np.ndarray
    caution: np.ndarray


@dataclass(frozen=True)
class _SharedProblem:
    """The optimization subproblem in the shared weights.

    The *shared columns* are the block's date indicators followed by ``_NUMERIC_COLUMNS`` (see
    ``_build_shared_columns``). ``gram`` holds the means of their pairwise products. ``l1`` and ``l2`` are the penalty
    coefficients of each shared weight.
    """

    space: FeatureSpace
    tickers: DataFrame
    gram: np.ndarray
    l1: np.ndarray
    l2: np.ndarray

    @classmethod
    def of(
        cls, features_df: DataFrame, num_days: int, space: FeatureSpace, net: ElasticNet
    ) -> _SharedProblem:
        gram = _gram_matrix(features_df, num_days, space)
        day_shares = np.diag(gram)[: -len(_NUMERIC_COLUMNS)]
        stddevs = np.concatenate(
            [
                np.sqrt(day_shares * (1 - day_shares)),
                [0.0],
                np.ones(len(PRICE_FEATURES)),
            ]
        )
        ticker_sums_df = materialize(
            _compute_ticker_sums(features_df, num_days, space, net)
        )
        return cls(
            space,
            ticker_sums_df,
            gram,
            net.l1 * stddevs,
            net.l2 / space.label_spread * stddevs**2,
        )

    def solve(self, tolerance: float, max_steps: int) -> tuple[np.ndarray, float]:
        """Return the optimal shared weights and their objective, starting from a fit without ticker weights."""
        initial = _Iterate(np.zeros(len(self.l1)), self.gram, np.zeros_like(self.gram))
        iterate = self._best_of([self._step(initial, 0.0)])
        for _ in range(max_steps):
            objective = self._objective(iterate)
            newton_point = self._step(iterate, 0.0)
            predicted_gain = objective - self._objective(
                iterate._replace(shared=newton_point)
            )
            if (
                predicted_gain
                <= tolerance * objective + _ROUNDING_TOLERANCE * self.gram[-1, -1]
            ):
                return iterate.shared, max(objective, 0.0)
            undamped = self._best_of([newton_point])
            if objective - self._objective(undamped) >= predicted_gain / 2:
                iterate = undamped
            else:
                iterate = self._best_of(
                    [self._step(iterate, damping) for damping in DAMPING_FACTORS]
                )
        raise ConvergenceError(f"The elastic net needs more than {max_steps} steps")

    def price_weights(self, shared_weights: np.ndarray) -> DataFrame:
        """Return the intercept and price weights by dimension, on the original price scale."""
        offset, *standardized = shared_weights[-1 - len(PRICE_FEATURES) :]
        prices = self.space.prices
        slopes = [
            b / price.spread if price.spread else 0.0
            for b, price in zip(standardized, prices, strict=True)
        ]
        intercept = (
            self.space.label_mean
            + offset
            - np.dot(slopes, [price.mean for price in prices])
        )
        weights = enumerate(slopes, self.space.vocabulary.offset(PRICE_FEATURES[0]))
        return small_table(
            self.tickers.sparkSession,
            [(INTERCEPT_DIMENSION, intercept), *weights],
            _WEIGHTS_SCHEMA,
        )

    def ticker_weights(self, shared_weights: np.ndarray) -> DataFrame:
        day_coefs, numeric_coefs = np.split(
            _residual_coefficients(shared_weights), [-len(_NUMERIC_COLUMNS)]
        )
        day_weights = lit(day_coefs.tolist()).cast("array<double>")

        def add_day_term(acc: Column, entry: Column) -> Column:
            return acc + entry["share"] * day_weights[entry["day"]]

        numeric_term = sum(
            col("sums")[i] * weight for i, weight in enumerate(numeric_coefs.tolist())
        )
        residual_sums_df = self.tickers.withColumn(
            "pull", aggregate("days", numeric_term, add_day_term)
        )
        weight = _soft_threshold(col("pull"), col("threshold")) / col("stiffness")
        return residual_sums_df.select("ticker", "dimension", weight.alias("weight"))

    def _best_of(self, candidates: list[np.ndarray]) -> _Iterate:
        """Evaluate all ``candidates`` in one pass over the tickers and return the one with the lowest objective."""
        coefs = [_residual_coefficients(candidate) for candidate in candidates]
        size = len(self.gram)

        def summarize(batch: pa.RecordBatch) -> np.ndarray:
            sums = _dense_sums(batch, size)
            threshold = batch["threshold"].to_numpy()
            curvature = batch["stiffness"].to_numpy()
            return np.array(
                [
                    _compute_ticker_corrections(sums, sums @ coef, threshold, curvature)
                    for coef in coefs
                ]
            )

        corrections = sum_over_batches(
            self.tickers, summarize, (len(candidates), 2, size, size)
        )
        return min(
            map(_Iterate, candidates, self.gram - corrections[:, 0], corrections[:, 1]),
            key=self._objective,
        )

    def _objective(self, iterate: _Iterate) -> float:
        coefs = _residual_coefficients(iterate.shared)
        return (
            coefs @ iterate.form @ coefs + self.l2 @ iterate.shared**2
        ) / 2 + self.l1 @ np.abs(iterate.shared)

    def _step(self, iterate: _Iterate, damping: float) -> np.ndarray:
        """Return the shared weights that minimize the local objective, with ``damping * caution`` added as curvature.

        A coordinate descent sweep identifies the active set, which is then solved exactly. Coordinate descent alone
        would converge slowly because the prices are nearly collinear.
        """
        damping_matrix = damping * iterate.caution[
            :-1, :-1
        ] + _ROUNDING_TOLERANCE * np.eye(len(iterate.shared))
        hessian = iterate.form[:-1, :-1] + np.diag(self.l2) + damping_matrix
        rhs = iterate.form[:-1, -1] + damping_matrix @ iterate.shared
        weights, signs_seen = iterate.shared.copy(), set()
        while True:
            for i, row in enumerate(hessian):
                partial_residual = rhs[i] - row @ weights + row[i] * weights[i]
                weights[i] = (
                    np.sign(partial_residual)
                    * max(abs(partial_residual) - self.l1[i], 0.0)
                    / row[i]
                )
            _solve_active_set(weights, hessian, rhs, self.l1)
            if tuple(np.sign(weights)) in signs_seen:
                return weights
            signs_seen.add(tuple(np.sign(weights)))


def _build_shared_columns(rows: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return each row's ticker, date index (``day``), constant term, standardized prices and centred close."""
    numeric_df = rows.select(
        "ticker",
        "date",
        lit(1.0).alias("one"),
        *[price.standardized().alias(price.input_column) for price in space.prices],
        (col(LABEL) - space.label_mean).alias(LABEL),
    )
    return balanced_join(
        numeric_df, space.vocabulary.indexes("date").toDF("date", "day"), "date"
    )


def _compute_residuals(
    features_df: DataFrame, tickers_df: DataFrame, numeric_weights: np.ndarray
) -> DataFrame:
    """Return each row's ``day`` and its ``residual`` after applying all weights except the date weight."""
    terms = zip(
        _NUMERIC_COLUMNS, _residual_coefficients(numeric_weights).tolist(), strict=True
    )
    residual = sum(col(name) * weight for name, weight in terms) - zeroifnull("weight")
    return balanced_join(features_df, tickers_df, "ticker", how="left").select(
        "day", residual.alias("residual")
    )


def _lookup_by_day(days: list[int], values: Iterable[float]) -> Column:
    """Map a row's ``day`` to the corresponding entry of ``values``, or null if it is not in ``days``."""
    position = array_position(lit(days).cast("array<long>"), col("day")).cast("int")
    return get(lit([*values]).cast("array<double>"), position - 1)


def _soft_threshold(value: Column, threshold: Column) -> Column:
    return value - greatest(-threshold, least(threshold, value))


def _penalty(weight: Column) -> Column:
    return col("l1") * F.abs(weight) + col("l2") * weight**2 / 2


def _gram_matrix(
    features_df: DataFrame, num_days: int, space: FeatureSpace
) -> np.ndarray:
    products = array(
        *[
            array(*[F.sum(col(a) * col(b)) for b in _NUMERIC_COLUMNS])
            for a in _NUMERIC_COLUMNS
        ]
    )
    gram = np.zeros((num_days + len(_NUMERIC_COLUMNS),) * 2)
    for day, sums in features_df.groupBy("day").agg(products).collect():
        gram[num_days:, num_days:] += sums
        if day < num_days:
            gram[day, day] = sums[0][0]
            gram[day, num_days:] = gram[num_days:, day] = sums[0]
    return gram / space.training_rows


def _compute_ticker_sums(
    features_df: DataFrame, num_days: int, space: FeatureSpace, net: ElasticNet
) -> DataFrame:
    """Sum the shared columns for each ticker that has a weight, and divide by the total row count.

    ``days`` holds the date indicator sums, so it has at most ``BLOCK_DATES`` entries. A ticker's weight is its
    summed residual, soft-thresholded at ``threshold`` and divided by the curvature ``stiffness``.
    """
    day_share = when(col("day") < num_days, struct("day", col("one").alias("share")))
    return (
        features_df.groupBy("ticker", "day")
        .agg(
            *[
                (F.sum(name) / space.training_rows).alias(name)
                for name in _NUMERIC_COLUMNS
            ]
        )
        .groupBy(col("ticker").alias("category"))
        .agg(
            collect_list(day_share).alias("days"),
            array(*map(F.sum, _NUMERIC_COLUMNS)).alias("sums"),
        )
        .join(
            space.vocabulary.dimensions().filter(col("input_column") == "ticker"),
            "category",
        )
        .select(
            col("category").alias("ticker"),
            "dimension",
            "days",
            "sums",
            (net.l1 * col("spread")).alias("threshold"),
            (col("mean") + net.l2 / space.label_spread * col("spread") ** 2).alias(
                "stiffness"
            ),
        )
    )


def _dense_sums(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Convert a batch of ``_compute_ticker_sums`` output to a dense matrix with one column per shared column."""
    dense = np.zeros((batch.num_rows, size))
    dense[:, -len(_NUMERIC_COLUMNS) :] = (
        batch["sums"].flatten().to_numpy().reshape(-1, len(_NUMERIC_COLUMNS))
    )
    day, share = (field.to_numpy() for field in batch["days"].flatten().flatten())
    dense[batch["days"].value_parent_indices().to_numpy(), day] = share
    return dense


def _compute_ticker_corrections(
    sums: np.ndarray,
    residuals: np.ndarray,
    threshold: np.ndarray,
    curvature: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that tickers with non-zero weights subtract from ``form`` and add to ``caution``."""
    active = (np.abs(residuals) > threshold) | (threshold == 0)
    sums = sums[active]
    residuals = residuals[active]
    threshold = threshold[active]
    curvature = curvature[active]
    sums[:, -1] -= np.sign(residuals) * threshold
    shrinkage_ratio = np.divide(
        threshold, np.abs(residuals), out=np.zeros_like(residuals), where=threshold > 0
    )
    return (sums.T / curvature) @ sums, (sums.T * shrinkage_ratio / curvature) @ sums


def _residual_coefficients(shared_weights: np.ndarray) -> np.ndarray:
    """Return the coefficients of the shared columns that give a row's residual, excluding its ticker weight."""
    return np.append(-shared_weights, 1.0)


def _solve_active_set(
    weights: np.ndarray, hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray
) -> None:
    """Solve exactly for the active ``weights`` in place. A penalized weight that would change sign is set to zero."""
    while True:
        active = np.flatnonzero((weights != 0) | (l1 == 0))
        current = weights[active]
        solution = np.linalg.solve(
            hessian[np.ix_(active, active)], rhs[active] - l1[active] * np.sign(current)
        )
        crossing = np.flatnonzero((current * solution < 0) & (l1[active] > 0))
        if not len(crossing):
            weights[active] = solution
            return
        step_sizes = current[crossing] / (current[crossing] - solution[crossing])
        weights[active] = current + step_sizes.min() * (solution - current)
        weights[active[crossing[step_sizes.argmin()]]] = 0.0


def _intercept_only_weights(space: FeatureSpace) -> DataFrame:
    zero_weights_df = space.dimensions().select("dimension", lit(0.0).alias("weight"))
    intercept = [(INTERCEPT_DIMENSION, space.label_mean)] if space.training_rows else []
    return small_table(zero_weights_df.sparkSession, intercept, _WEIGHTS_SCHEMA).union(
        zero_weights_df
    )
