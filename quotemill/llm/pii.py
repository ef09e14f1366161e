"""Detect and redact PII, along with correlated terms that could re-identify it after masking.

Rules detect the protected entities. A term's disclosure risk for an entity is PMI(entity; term) / IC(entity), which
is 1 if the term never occurs without the entity. A term above the threshold is replaced throughout the corpus: by
its generalised form if that is below the threshold, otherwise by a redaction marker. See Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016.

Probabilities are estimated from the whole corpus. Duplicates add no evidence, so counts are over distinct MinHash
fingerprints (the ``witness`` column). Documents with the same minimum word-trigram hash, which includes exact
duplicates and most near-duplicates, count once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    forall,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from quotemill.llm.frames import (
    BitmapFilter,
    Materializer,
    field,
    named,
    pack_rows,
    row_key,
    scratch_tables,
    materialize,
    unpack_rows,
    left_join_sparse,
)
from quotemill.llm.spans import Rule, add_spans, find_spans, make_span, replace_spans
from quotemill.llm.text import let, sliding_windows, extract_words
from quotemill.operators.joins import balanced_join

REDACTION_MARKER = "[REMOVED]"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        checksum = aggregate(
            transform(extract_words(reverse(digits), "[0-9]"), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and deep
# recursion in Java's regex engine on long character runs.
PII_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Rule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        needs="+",
    ),
)


def initials(term: Column) -> Column:
    """Generalise a name or code to its first two characters, e.g. ``ma*`` or ``90*``. Return null for short terms."""
    return when(length(term) > 3, concat(substring(term, 1, 2), lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """Entity detection rules and disclosure thresholds.

    ``rules`` detect the entities. A term co-occurs with an entity if both appear anywhere in the same document. It
    reveals the entity if they co-occur in at least ``min_witnesses`` deduplicated documents and its disclosure risk
    exceeds ``max_disclosure``.

    ``broaden`` maps a lower-case term to its generalised form, or null. That form must not itself be a valid term.
    """

    rules: Sequence[Rule] = PII_RULES
    max_disclosure: float = 0.95
    min_witnesses: int = 3
    broaden: Callable[[Column], Column] = initials


def find_personal_data(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the redacted ``text`` for each row.

    A span's kind is that of the matching rule, or ``generalised`` or ``removed`` for a revealing term. Entities are
    replaced in the text by a placeholder for their kind, e.g. ``[EMAIL]``. Null and empty texts have no spans and are
    unchanged. Rows with null or duplicate ids are processed normally.
    """
    rows = _with_spans(docs, policy, id_col, text_col)
    return rows.select(
        field(id_col).alias("doc_id"),
        "spans",
        _redact_text(field(text_col), policy).alias("text"),
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Redact the text column as in ``find_personal_data``, preserving all rows and other columns."""
    return unpack_rows(
        _with_spans(docs, policy, id_col, text_col),
        {text_col: _redact_text(field(text_col), policy)},
    )


def _with_spans(
    docs: DataFrame, policy: RedactionPolicy, id_col: str, text_col: str
) -> DataFrame:
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("key"), named(text_col).alias("text"))
    with scratch_tables(docs.sparkSession, "disclosure") as store:
        mentions = store(_extract_mentions(texts, policy))
        entities = (
            mentions.filter(size("entities") > 0).select("key", "entities").distinct()
        )
        term_actions = _find_revealing_terms(texts, mentions, policy, store)
        annotations = materialize(
            entities.join(term_actions, "key", "full"), "personal-data"
        )

    def tag_with_action(term: Column) -> Column:
        action = try_element_at("actions", lower(term["value"]))
        return make_span(
            term["start"], term["end"], action, term["value"], term["rank"]
        )

    entity_spans = coalesce("entities", array())
    n_rules = len(policy.rules)
    term_spans = find_spans(
        field(text_col), [Rule("term", TERM_PATTERN)], first_rank=n_rules
    )
    revealing_spans = F.filter(
        transform(term_spans, tag_with_action), lambda term: term["kind"].isNotNull()
    )
    spans = when(col("actions").isNull(), entity_spans).otherwise(
        add_spans(entity_spans, revealing_spans, n_rules)
    )
    return left_join_sparse(pack_rows(docs, key), annotations).select(
        "row", spans.alias("spans")
    )


def _redact_text(text: Column, policy: RedactionPolicy) -> Column:
    def get_replacement(span: Column) -> Column:
        return (
            when(
                span["rank"] < len(policy.rules),
                concat(lit("["), upper(span["kind"]), lit("]")),
            )
            .when(span["kind"] == "generalised", policy.broaden(lower(span["value"])))
            .otherwise(REDACTION_MARKER)
        )

    return replace_spans(text, col("spans"), get_replacement)


def _minhash_fingerprint(text: Column) -> Column:
    return coalesce(
        array_min(sliding_windows(extract_words(text), 3, xxhash64)), xxhash64(text)
    )


def _explode_term_forms(
    rows: DataFrame, terms: Column, policy: RedactionPolicy, *keep_cols: str
) -> DataFrame:
    """Emit a row for each lower-case ``term`` and one for its generalised form, so both are scored the same way."""
    lowercased = rows.select(
        *keep_cols, explode(array_distinct(terms)).alias("term")
    ).withColumn("term", lower("term"))
    forms = lowercased.select(
        *keep_cols, explode(array("term", policy.broaden(col("term")))).alias("term")
    )
    return forms.filter(col("term").isNotNull())


def _hash_entity(span: Column) -> Column:
    return xxhash64(
        span["kind"], regexp_replace(lower(span["value"]), r"[\x20()-]", "")
    )


def _extract_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Extract each text's ``entities`` as spans and, if it has any, its fingerprint (``witness``) and ``terms``."""
    text = col("text")
    has_entities = size("entities") > 0
    return texts.withColumn("entities", find_spans(text, policy.rules)).select(
        "key",
        "entities",
        when(has_entities, _minhash_fingerprint(text)).alias("witness"),
        when(has_entities, array_distinct(extract_words(text, TERM_PATTERN))).alias(
            "terms"
        ),
    )


def _find_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy, store: Materializer
) -> DataFrame:
    """Return ``actions``, a map from term to redaction action, for each ``key`` whose text has revealing terms."""
    information_content = log(lit(mentions.count() + 1) / col("n_entity"))

    def exceeds_threshold(n_both: Column) -> Column:
        return (
            information_content + log(n_both / col("n_term"))
            > policy.max_disclosure * information_content
        )

    def count_with_min_support(
        rows: DataFrame, count_col: str, *group_cols: str
    ) -> DataFrame:
        counts = rows.groupBy(*group_cols).agg(
            count_distinct("witness").alias(count_col)
        )
        return store(counts.filter(col(count_col) >= policy.min_witnesses))

    doc_entities = mentions.select(
        "key", "witness", explode(transform("entities", _hash_entity)).alias("entity")
    ).distinct()
    frequent_entities = store(
        balanced_join(
            doc_entities.drop("witness"),
            count_with_min_support(doc_entities, "n_entity", "entity"),
            "entity",
        )
    )

    # A term is at least as frequent in the corpus as in the documents with entities, and a pair is no more frequent
    # than its entity or term. This gives an upper bound on disclosure risk, so pairs below the threshold are pruned.
    cooccurring_terms = _explode_term_forms(
        mentions, col("terms"), policy, "key", "witness"
    )
    term_lower_bounds = count_with_min_support(cooccurring_terms, "n_term", "term")
    frequent_terms = balanced_join(
        BitmapFilter(frequent_entities.select("key")).possible(
            cooccurring_terms, "key"
        ),
        term_lower_bounds,
        "term",
    )
    cooccurrences = balanced_join(frequent_terms, frequent_entities, "key").filter(
        exceeds_threshold(least("n_entity", "n_term"))
    )
    pair_counts = count_with_min_support(
        cooccurrences, "n_both", "entity", "n_entity", "term", "n_term"
    )
    candidate_pairs = store(
        pair_counts.filter(exceeds_threshold(col("n_both"))).drop("n_term")
    )

    corpus_terms = _explode_term_forms(
        texts, extract_words(col("text"), TERM_PATTERN), policy, "key"
    )
    occurrences = store(
        BitmapFilter(candidate_pairs.select("term"))
        .possible(corpus_terms, "term")
        .distinct()
    )
    fingerprints = (
        BitmapFilter(occurrences.select("key"))
        .possible(texts, "key")
        .select("key", _minhash_fingerprint(col("text")).alias("witness"))
    )
    pair_stats = candidate_pairs.join(
        count_with_min_support(occurrences.join(fingerprints, "key"), "n_term", "term"),
        "term",
    )
    revealing_terms = store(
        pair_stats.filter(exceeds_threshold(col("n_both"))).select("term").distinct()
    )

    unsafe_forms = revealing_terms.select(
        col("term").alias("broader"), lit(True).alias("unsafe")
    )
    generalisations = revealing_terms.withColumn(
        "broader", policy.broaden(col("term"))
    ).join(unsafe_forms, "broader", "left")
    action = when(col("broader").isNull() | col("unsafe"), "removed").otherwise(
        "generalised"
    )
    term_actions = occurrences.join(
        store(generalisations.select("term", action.alias("action"))), "term"
    )
    return term_actions.groupBy("key").agg(
        map_from_entries(collect_set(struct("term", "action"))).alias("actions")
    )
