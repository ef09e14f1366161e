"""Test solvers that have no SQL equivalent against brute-force solutions on the dense design matrix."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from quotemill.ml.elastic_net import ElasticNet
from quotemill.ml.forward_selection import select_forward
from quotemill.ml.inputs import training_rows
from quotemill.ml.model import ClosePriceModel
from quotemill.ml.passes import ConvergenceError
from quotemill.ml.robust import fit_least_absolute
from quotemill.ml.wide import fit_all_features
from quotemill.plans import models
from quotemill.schemas import PRICES, QUOTE_STORE
from quotemill.sources.tables import Tables
from tests import markets


def make_noisy_bars(count: int) -> list[dict]:
    rng = random.Random(count)
    ticker_effects = {"AAAA": 0, "aaaa": 25, "": -10, "ＡＡＡＡ": 0.1, "\U0001f4c8": 40}
    bars = []
    for i in range(count):
        ticker, day, base_price = (
            rng.choice(list(ticker_effects)),
            rng.randrange(1, 5),
            rng.uniform(50, 150),
        )
        prices = {name: base_price + rng.gauss(0, 8) for name in PRICES}
        prices["close"] += ticker_effects[ticker] + 3 * day
        bars.append(
            markets.make_stored_quote(
                str(i), ticker=ticker, date=f"2023-06-0{day}", **prices
            )
        )
    return bars


BARS = make_noisy_bars(24)
INVALID_BARS = [
    BARS[0] | {"ticker": None},
    BARS[0] | {"close": math.nan},
    BARS[0] | {"open": math.inf},
]
MARKETS = {
    "noisy": BARS + BARS[:3],
    "mistyped": [
        bar | {"close": bar["close"] * (10 if bar["_id"] in "37" else 1)}
        for bar in BARS
    ],
    "repeated and constant prices": [
        bar | {"open": bar["high"], "low": 0.1} for bar in BARS
    ],
    "exact line": [bar | {"close": 2 * bar["low"] - 1} for bar in BARS],
    "constant close": [bar | {"close": 0.1} for bar in BARS],
    "one ticker and day": [
        bar | {"ticker": "AAAA", "date": "2023-06-01"} for bar in BARS
    ],
    "one row": BARS[:1],
}


def make_training_df(spark, bars):
    return training_rows(markets.table(spark, bars + INVALID_BARS, QUOTE_STORE))


def to_dense_arrays(bars) -> tuple[np.ndarray, np.ndarray]:
    one_hot_columns = [
        [bar[name] == value for bar in bars]
        for name in ("ticker", "date")
        for value in sorted({bar[name] for bar in bars})[:-1]
    ]
    *features, close = one_hot_columns + [
        [bar[name] for bar in bars] for name in PRICES
    ]
    return np.array(features, float).T, np.array(close)


def objective(design, close, net, intercept, weights) -> float:
    scaled_weights = weights * design.std(axis=0)
    l2_penalty = (
        net.l2 * (scaled_weights @ scaled_weights) / (2 * close.std())
        if scaled_weights.any()
        else 0.0
    )
    return (
        np.mean((close - intercept - design @ weights) ** 2) / 2
        + net.l1 * np.abs(scaled_weights).sum()
        + l2_penalty
    )


def compute_min_objective(design, close, net) -> float:
    """Compute the minimum elastic net objective with ADMM, using far more iterations than convergence requires."""
    design = design[:, np.ptp(design, axis=0) > 0]
    if not np.ptp(close):
        return 0.0
    standardized = (design - design.mean(axis=0)) / design.std(axis=0)
    n_features, rho = standardized.shape[1], 0.01
    inverse = np.linalg.inv(
        standardized.T @ standardized / len(close)
        + (net.l2 / close.std() + rho) * np.eye(n_features)
    )
    rhs = standardized.T @ close / len(close)
    sparse_weights = np.zeros(n_features)
    dual = np.zeros(n_features)
    for _ in range(20_000):
        prox_input = inverse @ (rhs + rho * (sparse_weights - dual)) + dual
        sparse_weights = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - net.l1 / rho, 0
        )
        dual = prox_input - sparse_weights
    weights = sparse_weights / design.std(axis=0)
    return objective(
        design, close, net, close.mean() - design.mean(axis=0) @ weights, weights
    )


def assert_minimal_elastic_net(weights_df, bars, net):
    design, close = to_dense_arrays(bars)
    rows = weights_df.orderBy("dimension").collect()
    assert [row.dimension for row in rows] == list(range(-1, design.shape[1]))
    weights = np.array([row.weight for row in rows[1:]])
    assert not weights[np.ptp(design, axis=0) == 0].any()
    actual_objective = objective(design, close, net, rows[0].weight, weights)
    assert [row.objective for row in rows] == pytest.approx(
        [actual_objective] * len(rows), rel=1e-8, abs=1e-9
    )
    assert actual_objective == pytest.approx(
        compute_min_objective(design, close, net), rel=1e-5, abs=1e-9
    )


@pytest.mark.parametrize("bars", MARKETS.values(), ids=MARKETS)
def test_wide_elastic_net_minimizes_objective(spark, each_case, bars):
    each_case(
        lambda bars: assert_minimal_elastic_net(
            fit_all_features(make_training_df(spark, bars)), bars, ElasticNet()
        )
    )


@pytest.mark.parametrize(
    "net", [ElasticNet(5, 1), ElasticNet(5, 0), ElasticNet(0, 0)], ids=str
)
def test_wide_elastic_net_with_non_default_penalties(spark, each_case, net):
    each_case(
        lambda net: assert_minimal_elastic_net(
            fit_all_features(make_training_df(spark, BARS), net), BARS, net
        )
    )


def test_wide_elastic_net_with_more_features_than_rows_and_weak_regularization(spark):
    bars = [
        bar | {"ticker": bar["_id"]} | {name: 1e5 * bar[name] for name in PRICES}
        for bar in BARS[:12]
    ]
    design, close = to_dense_arrays(bars)
    intercept, *weights = [
        row.weight
        for row in fit_all_features(make_training_df(spark, bars))
        .orderBy("dimension")
        .collect()
    ]
    net = ElasticNet()
    signs = np.sign(weights)
    standardized = (design - design.mean(axis=0)) / design.std(axis=0)

    # KKT conditions: the exact solution on the active set is optimal if it preserves the fitted signs
    # and no zero weight has a gradient whose magnitude exceeds the L1 penalty.
    hessian = standardized.T @ standardized / len(
        close
    ) + net.l2 / close.std() * np.eye(len(signs))
    rhs = standardized.T @ close / len(close)
    exact_weights = np.zeros(len(signs))
    active = signs != 0
    exact_weights[active] = np.linalg.solve(
        hessian[np.ix_(active, active)], (rhs - net.l1 * signs)[active]
    )
    assert (np.sign(exact_weights) == signs).all() and np.abs(
        rhs - hessian @ exact_weights
    ).max() <= net.l1 + 1e-6

    exact_weights /= design.std(axis=0)
    min_objective = objective(
        design,
        close,
        net,
        close.mean() - design.mean(axis=0) @ exact_weights,
        exact_weights,
    )
    assert objective(design, close, net, intercept, np.array(weights)) == pytest.approx(
        min_objective, rel=1e-6
    )


def test_wide_elastic_net_with_two_dates_per_block(spark, monkeypatch):
    monkeypatch.setattr("quotemill.ml.wide.BLOCK_DATES", 2)
    assert_minimal_elastic_net(
        fit_all_features(make_training_df(spark, BARS)), BARS, ElasticNet()
    )


def test_wide_elastic_net_over_450_days(spark):
    days = [date(2023, 1, 1) + timedelta(i % 450) for i in range(1_800)]
    bars = [
        bar
        | {
            "date": day.isoformat(),
            "close": bar["close"] + 40 * math.sin(day.toordinal()),
        }
        for bar, day in zip(make_noisy_bars(len(days)), days, strict=True)
    ]
    training_df = markets.table(spark, bars, QUOTE_STORE).coalesce(2)
    assert_minimal_elastic_net(fit_all_features(training_df), bars, ElasticNet())
    with pytest.raises(ConvergenceError):
        fit_all_features(training_df, max_steps=1)


def test_selected_features_are_fitted_jointly(spark):
    model = ClosePriceModel.fit(make_training_df(spark, BARS), feature_count=4)
    design, close = to_dense_arrays(BARS)
    top_features = np.argsort(-np.abs(np.corrcoef(design.T, close)[-1, :-1]))[:4]
    assert [term.feature.dimension for term in model.terms] == list(top_features)
    slopes = np.array([term.slope for term in model.terms])
    actual_objective = objective(
        design[:, top_features], close, model.net, model.intercept, slopes
    )
    assert actual_objective == pytest.approx(
        compute_min_objective(design[:, top_features], close, model.net), rel=1e-6
    )


def assert_greedy_choice(selection_steps, bars):
    design, close = to_dense_arrays(bars)

    def compute_mse(dimensions):
        regressors = np.column_stack([np.ones(len(close)), design[:, dimensions]])
        return np.mean(
            (close - regressors @ np.linalg.lstsq(regressors, close, rcond=None)[0])
            ** 2
        )

    selected = []
    assert [row[0] for row in selection_steps] == [1, 2, 3]
    for row in selection_steps:
        mse_by_dim = {
            dim: compute_mse([*selected, dim])
            for dim in range(design.shape[1])
            if dim not in selected
        }
        min_mse = min(mse_by_dim.values())
        selected.append(
            min(
                dim
                for dim in mse_by_dim
                if mse_by_dim[dim] - min_mse < 1e-12 * close.var() + 1e-24
            )
        )
        assert (row.dimension, row.rmse) == (
            selected[-1],
            pytest.approx(math.sqrt(min_mse), rel=1e-8, abs=1e-9),
        )


@pytest.mark.parametrize("bars", MARKETS.values(), ids=MARKETS)
def test_forward_selection_matches_brute_force(spark, each_case, bars):
    each_case(
        lambda bars: assert_greedy_choice(
            select_forward(make_training_df(spark, bars)).collect(), bars
        )
    )


def compute_mean_absolute_error(fit, bars) -> float:
    design, close = to_dense_arrays(bars)
    weights = [fit.open_weight, fit.high_weight, fit.low_weight]
    return np.abs(close - fit.intercept - design[:, -3:] @ weights).mean()


def compute_min_absolute_error(bars, candidate_indices) -> float:
    """Return the lowest MAE among the fits through each four-row subset of the candidates.

    At least one optimal least absolute deviations fit passes exactly through four rows.
    """
    design, close = to_dense_arrays(bars)
    regressors = np.column_stack([np.ones(len(close)), design[:, -3:]])
    subsets = np.array(list(combinations(candidate_indices, min(4, len(close)))))
    weights = np.einsum(
        "cwr,cr->cw", np.linalg.pinv(regressors[subsets]), close[subsets]
    )
    return np.abs(close - weights @ regressors.T).mean(axis=1).min()


@pytest.mark.parametrize("bars", MARKETS.values(), ids=MARKETS)
def test_robust_fit_minimizes_absolute_error(spark, each_case, bars):
    def assert_minimal_mae(bars):
        [fit] = fit_least_absolute(make_training_df(spark, bars)).collect()
        assert fit.training_rows == len(bars)
        assert fit.mae == pytest.approx(
            compute_mean_absolute_error(fit, bars), abs=1e-9
        )
        assert fit.mae == pytest.approx(
            compute_min_absolute_error(bars, range(len(bars))), rel=2e-4, abs=1e-6
        )

    each_case(assert_minimal_mae)


def test_robust_fit_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        fit_least_absolute(make_training_df(spark, MARKETS["mistyped"]), max_passes=1)


@pytest.mark.parametrize("fit", [fit_all_features, select_forward, fit_least_absolute])
def test_empty_input_returns_empty_result(spark, fit):
    assert fit(make_training_df(spark, [])).isEmpty()


def test_built_in_model_queries_on_exported_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    bars = training_rows(Tables(spark, data_dir).quote_store).collect()
    assert_minimal_elastic_net(
        models.elastic_net_all_features(spark, data_dir), bars, ElasticNet()
    )
    assert_greedy_choice(
        models.forward_feature_selection(spark, data_dir).collect(), bars
    )

    [fit] = models.robust_close_fit(spark, data_dir).collect()
    residual_order = np.argsort(
        [compute_mean_absolute_error(fit, [bar]) for bar in bars]
    )
    distinct_indices = list(
        {tuple(bars[i][name] for name in PRICES): i for i in residual_order}.values()
    )
    assert fit.mae == pytest.approx(compute_mean_absolute_error(fit, bars))
    assert fit.mae <= compute_min_absolute_error(bars, distinct_indices[:20]) * 1.0002
