"""Classify paragraphs by licence family using sparse logistic regression over word unigrams and bigrams.

In addition to the families, the classes include ``none`` (no notice) and ``unknown`` (a notice of any other licence).
A validation set calibrates the softmax temperature and the confidence threshold below which a predicted family is
also reported as ``unknown``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_union,
    avg,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    percentile,
    pmod,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from quotemill.llm.frames import scratch_tables, materialize
from quotemill.llm.licences.notices import NO_LICENCE, UNKNOWN
from quotemill.llm.text import let, sliding_windows, extract_words
from quotemill.workspace import collect_at_most

MAX_CLASSES = 200
TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training and calibrating the classifier.

    At most ``max_examples`` examples are used, and one in ``folds`` is held out for validation. The vocabulary is the
    ``max_features`` most frequent n-grams in notices. An n-gram is excluded if the non-notice examples containing it
    exceed ``max_prose_share`` of all examples.

    ``penalty`` and ``l1_share`` are the elastic net regularisation strength and L1 ratio. ``false_accepts`` is the
    maximum fraction of ``unknown`` validation notices that may be classified as a known family.
    """

    max_examples: int = 20_000
    folds: int = 5
    max_features: int = 5_000
    max_prose_share: float = 0.02
    penalty: float = 0.0002
    l1_share: float = 0.2
    max_steps: int = 60
    false_accepts: float = 0.02


def ngrams(text: Column) -> Column:
    """Return the distinct lower-case word unigrams and bigrams."""
    tokens = extract_words(
        F.replace(lower(text), lit("licenc"), lit("licens")), r"[\p{L}\p{N}]+"
    )
    return let(
        tokens,
        lambda words: array_union(
            words, sliding_windows(words, 2, lambda a, b: concat_ws(" ", a, b))
        ),
    )


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a DataFrame from a small list of rows without requiring Python workers on the executors."""
    parsed = from_json(lit(json.dumps(rows)), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


@dataclass(frozen=True)
class Classifier:
    """A fitted licence family classifier.

    ``weights`` has one row per feature of a bounded vocabulary, with columns ``gram`` and ``weights`` (one per class).
    """

    classes: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: DataFrame
    temperature: float = 1.0
    min_confidence: float = 0.5

    @classmethod
    def fit(
        cls, examples: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> Classifier:
        """Train on ``text`` labelled by ``family``. The labels should include ``none`` and ``unknown``."""
        spark = examples.sparkSession
        example_id = xxhash64("family", "text")
        sample = (
            examples.dropna()
            .select(example_id.alias("example"), "family", "text")
            .orderBy("example")
        )
        with scratch_tables(spark, "licence-examples") as store:
            sample = store(
                sample.limit(config.max_examples).withColumn(
                    "grams", ngrams(col("text"))
                )
            )
            families = collect_at_most(
                sample.select("family").distinct(), MAX_CLASSES, "families"
            )
            classes = sorted(row.family for row in families)
            is_validation = pmod("example", lit(config.folds)) == 0
            vocabulary = _build_vocabulary(sample, config)

            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "grams", "features", binary=True
            )
            label = array_position(lit(classes), col("family")) - 1
            train_set = sample.filter(~is_validation).withColumn("label", label)
            model = LogisticRegression(
                family="multinomial",
                regParam=config.penalty,
                elasticNetParam=config.l1_share,
                standardization=False,
                maxIter=config.max_steps,
            ).fit(vectorizer.transform(train_set))

            coefficients = zip(
                vocabulary,
                model.coefficientMatrix.toArray().T.round(6).tolist(),
                strict=True,
            )
            weights = [
                {"gram": gram, "weights": gram_weights}
                for gram, gram_weights in coefficients
            ]
            weights = materialize(
                literal_table(spark, weights, "gram STRING, weights ARRAY<DOUBLE>"),
                "licence-weights",
            )
            classifier = cls(
                tuple(classes), tuple(model.interceptVector.toArray().tolist()), weights
            )
            return classifier._calibrated(
                sample.filter(is_validation), config.false_accepts
            )

    def classify(self, paragraphs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return ``family``, ``confidence`` and ``known_grams`` for each paragraph, identified by ``key_cols``.

        Paragraphs whose ``text`` contains no vocabulary n-gram are treated as non-notices and omitted.
        """
        scored = self._logits(paragraphs, key_cols).withColumn(
            "p", _softmax(col("logits"), lit(self.temperature))
        )
        confidence = array_max("p")
        top_class = element_at(
            lit(list(self.classes)), array_position("p", confidence).cast("int")
        )
        family = when(
            (top_class == NO_LICENCE) | (confidence >= self.min_confidence), top_class
        ).otherwise(UNKNOWN)
        return scored.select(
            *key_cols,
            family.alias("family"),
            confidence.alias("confidence"),
            "known_grams",
        )

    def _logits(self, paragraphs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Compute class logits for each paragraph. Only matched features are shuffled, never the text."""
        grams = paragraphs.select(*key_cols, explode(ngrams(col("text"))).alias("gram"))
        known_grams = grams.join(
            broadcast(self.weights.select("gram")), "gram", "semi"
        ).distinct()
        logits = [
            F.sum(col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        weighted = known_grams.repartition(*key_cols).join(
            broadcast(self.weights), "gram"
        )
        return weighted.groupBy(*key_cols).agg(
            array(*logits).alias("logits"), collect_list("gram").alias("known_grams")
        )

    def _calibrated(
        self, validation_set: DataFrame, false_accept_rate: float
    ) -> Classifier:
        label_position = array_position(lit(list(self.classes)), col("family")).cast(
            "int"
        )
        is_family = lit([name not in (NO_LICENCE, UNKNOWN) for name in self.classes])
        max_family_prob = array_max(F.filter("p", lambda _, i: is_family[i]))
        scored = self._logits(validation_set, ["example", "family"])
        scored = scored.withColumn("temperature", explode(lit(list(TEMPERATURES))))
        scored = scored.withColumn("p", _softmax(col("logits"), col("temperature")))
        metrics = scored.groupBy("temperature").agg(
            avg(-log(greatest(try_element_at("p", label_position), lit(1e-12)))).alias(
                "loss"
            ),
            percentile(
                when(col("family") == UNKNOWN, max_family_prob), 1 - false_accept_rate
            ).alias("passing"),
        )
        best = metrics.orderBy("loss", "temperature").first()
        if best is None:
            return self
        return replace(
            self,
            temperature=best.temperature,
            min_confidence=max(self.min_confidence, best.passing or 0.0),
        )


def _softmax(logits: Column, temperature: Column) -> Column:
    def normalise(exps: Column) -> Column:
        return aggregate(
            exps,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(exps, lambda x: x / total),
        )

    return let(
        transform(logits, lambda logit: exp((logit - array_max(logits)) / temperature)),
        normalise,
    )


def _build_vocabulary(sample: DataFrame, config: TrainingConfig) -> list[str]:
    is_prose = col("family") == NO_LICENCE
    counts = sample.select("family", explode("grams").alias("gram")).groupBy("gram")
    counts = counts.agg(
        count_if(~is_prose).alias("in_notices"), count_if(is_prose).alias("in_prose")
    )
    candidates = counts.filter(
        col("in_prose") <= config.max_prose_share * sample.count()
    )
    top_grams = (
        candidates.filter(col("in_notices") > 1)
        .orderBy(desc("in_notices"), "gram")
        .limit(config.max_features)
    )
    return [row.gram for row in top_grams.collect()]
