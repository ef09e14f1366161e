"""Tests for the closing-price model, covering parity with MLlib and degenerate training data."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from quotemill.ml import jobs
from quotemill.ml.elastic_net import ElasticNet
from quotemill.ml.encoding import as_ml_vector
from quotemill.ml.inputs import training_rows
from quotemill.ml.model import ClosePriceModel
from quotemill.plans import equivalent_sql, features
from quotemill.schemas import QUOTE_STORE
from quotemill.sources.tables import Tables
from tests import markets
from tests.comparison import assert_same_rows


def make_bar(key, ticker, day, open_, high, low, close):
    return markets.make_stored_quote(
        key, close, ticker=ticker, date=day, open=open_, high=high, low=low
    )


SIX_BARS = [
    make_bar("a1", "AAAA", "2023-06-02", 100, 104, 99, 103),
    make_bar("a2", "AAAA", "2023-06-20", 103, 108, 101, 105),
    make_bar("a3", "AAAA", "2023-06-30", 102, 107, 100, 106),
    make_bar("b1", "BBBB", "2023-06-02", 50, 53, 47, 48),
    make_bar("b2", "BBBB", "2023-06-20", 48, 55, 46, 54),
    make_bar("c1", "CCCC", "2023-06-29", 75, 80, 70, 78),
]

# Price features are uninformative here. The last ticker would predict the close best, but one-hot encoding drops it.
TICKER_DEPENDENT_BARS = [
    make_bar(f"{ticker}{day}", ticker, day, 1, 2 + index % 2, 1, base_close + index)
    for ticker, base_close in {
        "AAAA": 500,
        "BBBB": 300,
        "CCCC": 480,
        "ZZZZ": 2_000,
    }.items()
    for index, day in enumerate(
        [
            "2023-06-01",
            "2023-06-02",
            "2023-06-03",
            "2023-06-04",
            "2024-01-05",
            "2024-02-01",
        ]
    )
] + [make_bar("new", "NEWW", "2024-01-08", 1, 2, 1, None)]


def collection(spark, rows):
    return markets.table(spark, rows, QUOTE_STORE)


def test_every_stage_matches_mllib(spark, data_root):
    training_df = training_rows(Tables(spark, str(data_root / "sf0.01")).quote_store)
    model = ClosePriceModel.fit(training_df)
    [term] = model.terms
    stages = [
        # MLlib cannot encode an empty category, so add a constant prefix, which preserves the sort order.
        SQLTransformer(statement="SELECT *, 'x' || ticker AS named FROM __THIS__"),
        StringIndexer(
            inputCols=["named", "date"],
            outputCols=["t", "d"],
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=["t", "d"], outputCols=["t_hot", "d_hot"]),
        VectorAssembler(
            inputCols=["t_hot", "d_hot", "open", "high", "low"], outputCol="assembled"
        ),
        StandardScaler(inputCol="assembled", outputCol="scaled"),
        VectorSlicer(
            inputCol="scaled", outputCol="kept", indices=[term.feature.dimension]
        ),
        LinearRegression(
            featuresCol="kept", labelCol="close", regParam=0.3, elasticNetParam=0.8
        ),
    ]
    feature_vector = as_ml_vector(col("features"), model.space.vocabulary.vector_size)
    scored_df = model.space.scale(training_df).withColumns(
        {"features": feature_vector, "ours": model.prediction()}
    )
    rows = Pipeline(stages=stages).fit(training_df).transform(scored_df).collect()

    mllib_features = np.array([row.scaled.toArray() for row in rows])
    np.testing.assert_allclose(
        [row.features.toArray() for row in rows], mllib_features, rtol=1e-9
    )
    np.testing.assert_allclose(
        [row.ours for row in rows], [row.prediction for row in rows], atol=1e-5
    )
    correlations = np.corrcoef(mllib_features.T, [row.close for row in rows])[-1, :-1]
    assert term.feature.dimension == np.abs(correlations).argmax()


def test_fit_matches_known_coefficients(spark):
    [term] = ClosePriceModel.fit(collection(spark, SIX_BARS)).describe().collect()
    assert (term.dimension, term.feature, term.training_rows) == (6, "high", 6)
    assert (term.coefficient, term.intercept) == pytest.approx(
        (26.0942, -3.2165), abs=1e-4
    )


def test_large_penalty_yields_intercept_only_model(spark):
    model = ClosePriceModel.fit(
        collection(spark, SIX_BARS), net=ElasticNet(penalty=1_000, mix=1)
    )
    assert (model.terms[0].slope, model.intercept) == (0.0, pytest.approx(494 / 6))


@pytest.mark.parametrize(
    "settings", [{"penalty": -1}, {"mix": 1.5}, {"penalty": math.nan}]
)
def test_rejects_invalid_elastic_net_parameters(settings):
    with pytest.raises(ValueError):
        ElasticNet(**settings)


@pytest.mark.parametrize(
    ("rows", "feature", "predictions"),
    [
        (SIX_BARS[:1], "open", [103]),
        ([row | {"close": 0.1} for row in SIX_BARS], "ticker=AAAA", [0.1] * 6),
        (
            [SIX_BARS[0], SIX_BARS[5]],
            "ticker=AAAA",
            [90.5 + sign * 12.26 / 1.0048 for sign in (1, -1)],
        ),
    ],
    ids=["one row", "constant close", "all features tie"],
)
def test_selects_first_feature_on_degenerate_data(spark, rows, feature, predictions):
    quotes_df = collection(spark, rows)
    model = ClosePriceModel.fit(quotes_df)
    assert model.terms[0].feature.relation.name == feature
    assert [
        row[0] for row in quotes_df.select(model.prediction()).collect()
    ] == pytest.approx(predictions)


def test_invalid_training_rows_are_quarantined_and_counted(spark, tmp_path):
    overrides_by_reason = {
        "no_ticker": {"ticker": None},
        "missing_price": {"low": math.nan},
        "missing_close": {"close": None},
    }
    invalid_rows = [
        SIX_BARS[0] | overrides | {"_id": reason}
        for reason, overrides in overrides_by_reason.items()
    ]
    other_month_rows = [
        SIX_BARS[0] | {"_id": "july", "date": "2023-07-03", "close": None}
    ]
    run = jobs.train_and_report(
        collection(spark, SIX_BARS + invalid_rows + other_month_rows), str(tmp_path)
    )
    assert (run.report.count(), run.set_aside_rows) == (6, 3)
    assert_same_rows(
        run.set_aside.select("_id", "reason"),
        [(reason, reason) for reason in overrides_by_reason],
    )


def test_loaded_model_restores_all_stages_and_scores_unseen_categories(spark, tmp_path):
    quotes_df = collection(
        spark,
        [
            *TICKER_DEPENDENT_BARS,
            make_bar("blank", "AAAA", "2024-01-09", None, 2, 1, 5),
        ],
    )
    model = ClosePriceModel.fit(training_rows(quotes_df))
    model.save(f"{tmp_path}/model")

    run = jobs.score_with_saved_model(quotes_df, f"{tmp_path}/model", str(tmp_path))

    assert (
        run.model.terms == model.terms
        and model.terms[0].feature.relation.name == "ticker=BBBB"
    )
    assert_same_rows(run.model.space.dimensions(), model.space.dimensions())
    assert_same_rows(
        run.report.filter("_id = 'new'"), [("new", [0.0], None, model.intercept)]
    )
    assert_same_rows(
        run.set_aside.select("_id", "reason"), [("blank", "missing_price")]
    )
