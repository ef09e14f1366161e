"""Licence detection: classify each paragraph by licence family and verify predictions against standard notices."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from quotemill.llm.frames import named, row_key, materialize
from quotemill.llm.licences.classifier import (
    Classifier,
    TrainingConfig,
    literal_table,
    ngrams,
)
from quotemill.llm.licences.notices import NO_LICENCE, UNKNOWN, standard_notices
from quotemill.llm.text import null_to_empty, extract_words

EXAMPLES_PER_FAMILY = 240
WORD_DROP_PERCENT = 8

Notices = Sequence[tuple[str, str]]


def train_on_notices(
    docs: DataFrame,
    notices: Notices | None = None,
    max_negatives: int = 2_000,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
) -> Classifier:
    """Train a classifier on ``notices`` (``family``, ``text``) and on negative examples from ``docs``.

    ``notices`` defaults to the standard notices, and each is augmented with word dropout. The negatives are the
    longest paragraph of each of up to ``max_negatives`` documents, sampled by hash. Any notices among them are rare
    enough to tolerate as label noise.
    """
    notices = notices or standard_notices()
    family_counts = Counter(family for family, _ in notices)
    rows = [
        {"family": f, "text": text, "n": -(-EXAMPLES_PER_FAMILY // family_counts[f])}
        for f, text in notices
    ]
    variants = literal_table(
        docs.sparkSession, rows, "family STRING, text STRING, n INT"
    )
    variants = variants.withColumn("variant", explode(sequence(lit(1), "n")))

    def keep_word(_: Column, index: Column) -> Column:
        return pmod(xxhash64("text", "variant", index), lit(100)) >= WORD_DROP_PERCENT

    # Trailing spaces make identical variants distinct, so no notice ends up entirely in the holdout set.
    augmented = concat(
        array_join(F.filter(extract_words(col("text")), keep_word), " "),
        repeat(lit(" "), col("variant")),
    )
    texts = docs.select(null_to_empty(named(text_col)).alias("text"))
    sampled_hashes = (
        texts.select(xxhash64("text").alias("pick"))
        .distinct()
        .orderBy("pick")
        .limit(max_negatives)
    )
    longest = array_max(
        transform(
            split_paragraphs(col("text")), lambda p: struct(length(p), p.alias("text"))
        )
    )
    negatives = texts.join(
        broadcast(sampled_hashes), xxhash64("text") == col("pick"), "semi"
    )
    negatives = negatives.select(lit(NO_LICENCE), longest["text"]).distinct()
    return Classifier.fit(
        variants.select("family", augmented.alias("text")).union(negatives), config
    )


def scan_licences(
    docs: DataFrame,
    classifier: Classifier | None = None,
    notices: Notices | None = None,
    min_similarity: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, sorted confirmed ``families`` and all ``findings``.

    A finding contains the zero-based ``paragraph`` index, its ``family`` or ``unknown``, the classifier's
    ``confidence``, and ``similarity``: the fraction of a notice's features found in the paragraph, for the family's
    best-matching notice. It is ``confirmed`` if ``similarity`` is at least ``min_similarity``. If no ``classifier``
    is given, one is trained first.

    Null and empty texts have no findings. Rows with null or duplicate ids are scanned as usual.
    """
    notices = notices or standard_notices()
    classifier = classifier or train_on_notices(docs, notices, text_col=text_col)
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        null_to_empty(named(text_col)).alias("whole"),
    )
    paragraphs = texts.select(
        "key", posexplode(split_paragraphs(col("whole"))).alias("paragraph", "text")
    )
    predicted = classifier.classify(paragraphs, ["key", "paragraph"]).filter(
        col("family") != NO_LICENCE
    )

    def compute_containment(template: Column) -> Column:
        return size(array_intersect(template, "known_grams")) / size(template)

    scored = predicted.join(
        broadcast(_build_notice_features(notices, classifier)), "family", "left"
    )
    scored = scored.withColumn(
        "similarity", zeroifnull(array_max(transform("templates", compute_containment)))
    )
    scored = scored.withColumn("confirmed", col("similarity") >= min_similarity)
    finding = struct(
        "paragraph",
        "family",
        F.round("confidence", 4).alias("confidence"),
        "similarity",
        "confirmed",
    )
    doc_findings = materialize(
        scored.groupBy("key").agg(sort_array(collect_list(finding)).alias("findings")),
        "licences",
    )

    findings = coalesce("findings", array())
    families = sort_array(
        array_distinct(F.filter(findings, lambda x: x["confirmed"])["family"])
    )
    rows = texts.select("key").join(doc_findings, "key", "left")
    return rows.select(
        col("key.id").alias("doc_id"),
        families.alias("families"),
        findings.alias("findings"),
    )


def split_paragraphs(text: Column) -> Column:
    """Split text at blank lines and sentence-ending line breaks, so hard-wrapped notices stay together."""
    return split(text, r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?][\r\x20\"')]\n))")


def _build_notice_features(notices: Notices, classifier: Classifier) -> DataFrame:
    """Return the n-gram features of each notice, grouped by ``family``."""
    rows = [
        {"family": family, "text": text}
        for family, text in notices
        if family not in (NO_LICENCE, UNKNOWN)
    ]
    table = literal_table(
        classifier.weights.sparkSession, rows, "family STRING, text STRING"
    )
    grams = table.withColumn("gram", explode(ngrams(col("text")))).join(
        broadcast(classifier.weights), "gram"
    )
    templates = grams.groupBy("family", "text").agg(
        collect_set("gram").alias("template")
    )
    return templates.groupBy("family").agg(collect_list("template").alias("templates"))
