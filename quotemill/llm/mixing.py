"""Mix sources to target weights by Pareto order sampling.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The remaining 0.4 is
sampled without replacement, with unequal inclusion probabilities: documents are ranked by the odds of a uniform
variate divided by their inclusion odds, and the lowest ranks are selected. The sample size is fixed in advance in the
mix's size unit (words by default); a size of 1 per document gives a fixed document count. See Rosén, "On
sampling with probability proportional to size", 1997.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.llm.frames import (
    field,
    named,
    pack_rows,
    row_key,
    scratch_tables,
    materialize,
    unpack_rows,
)
from quotemill.llm.text import extract_words
from quotemill.operators.joins import balanced_join
from quotemill.operators.numbering import number_rows

_EPSILON = 1e-12
_UNIFORM_BITS = 52


def word_count(text: Column) -> Column:
    return F.size(extract_words(text))


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling settings for a mix.

    The mix is ``total_share`` of the corpus, measured by ``size``, with at most ``max_copies`` copies of any document.
    ``preference`` maps a document's size to its sampling weight; the default slightly downweights short fragments.
    Uniform variates are hashes of ``seed`` and the document, so sampling is deterministic.
    """

    total_share: float = 1.0
    max_copies: int = 3
    size: Callable[[Column], Column] = word_count
    preference: Callable[[Column], Column] = log1p
    seed: int = 0


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weight_cycle`` round-robin to the sorted sources (nulls last)."""
    sources = (
        docs.select(named(source_col).alias("source"))
        .distinct()
        .withColumn("last", col("source").isNull())
    )
    index = (col("number") % len(weight_cycle)).cast("int")
    return number_rows(sources, ["last", "source"], "number").select(
        "source", lit(list(weight_cycle))[index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``inclusion`` and ``copies`` for each row.

    ``weights`` has columns ``source`` and ``weight``; missing sources get weight 0. Any part of a source's target that
    exceeds its ``max_copies`` cap is redistributed to the other sources by weight. Each source's output is within half
    a document of its target.

    Null is treated as a regular source. Null texts have size 0, and documents of size 0 are never selected. Rows with
    the same id, text and source are sampled as one unit. Rank ties are broken by id.
    """
    units = _build_sampling_units(docs, recipe, id_col, text_col, source_col)
    plan = _with_copy_counts(
        units, _compute_source_cutoffs(units, weights, recipe), recipe.seed
    )
    exploded = plan.withColumn("row_no", explode(sequence(lit(1), "n_rows")))
    columns = (
        "source.name AS source",
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
    )
    return exploded.selectExpr("key.id AS doc_id", *columns)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    copy_col: str = "copy_no",
) -> DataFrame:
    """Replicate each row according to its copy count from ``plan_mix``.

    ``copy_col`` numbers the copies from 1 and overwrites any existing column of that name. Ranks are recomputed from
    each row and its source statistics, which avoids shuffling the text to join it to the plan.
    """
    cutoffs = _compute_source_cutoffs(
        _build_sampling_units(docs, recipe, id_col, text_col, source_col),
        weights,
        recipe,
    )
    rows = _with_copy_counts(
        _with_size_and_preference(docs, recipe, id_col, text_col, source_col),
        cutoffs,
        recipe.seed,
    )
    replicated = rows.select(
        "row", posexplode(array_repeat(lit(1), "copies")).alias("before", "one")
    )
    return unpack_rows(replicated, {copy_col: col("before") + 1})


def _with_size_and_preference(
    docs: DataFrame, recipe: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    columns = {
        "source": struct(field(source_col).alias("name")),
        "size": recipe.size(field(text_col)).cast("long"),
    }
    rows = pack_rows(docs, row_key(id_col, text_col, source_col)).withColumns(columns)
    return rows.withColumn("preference", recipe.preference(col("size")).cast("double"))


def _build_sampling_units(
    docs: DataFrame, recipe: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Return one sampling unit per distinct row, with its row count (``n_rows``) and total size (``mass``)."""
    rows = _with_size_and_preference(docs, recipe, id_col, text_col, source_col)
    units = rows.groupBy("key", "source", "size", "preference").agg(
        count("*").alias("n_rows")
    )
    return materialize(units.withColumn("mass", col("size") * col("n_rows")), "sizes")


def _compute_source_cutoffs(
    units: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Return each source's statistics, ``target`` and cutoff (``last``: the rank and key of its last sampled unit)."""
    weights = weights.withColumn("source", struct(col("source").alias("name")))
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    source_stats = units.groupBy("source").agg(
        F.sum("mass").alias("source_size"),
        try_divide(F.sum(col("mass") * col("preference")), F.sum("mass")).alias(
            "mean_preference"
        ),
        F.max("preference").alias("max_preference"),
        ceil(sqrt(count("*"))).alias("n_bands"),
    )
    with scratch_tables(units.sparkSession, "ranks") as store:
        source_stats = store(
            source_stats.join(weights, "source", "left").withColumn(
                "weight", greatest("weight", lit(0.0))
            )
        )
        source_stats = _with_targets(source_stats, recipe)
        ranked = store(
            _with_pareto_rank(balanced_join(units, source_stats, "source"), recipe.seed)
        )
        return materialize(
            source_stats.join(_find_cutoff_units(ranked), "source", "left"), "mix"
        )


def _with_copy_counts(rows: DataFrame, cutoffs: DataFrame, seed: int) -> DataFrame:
    is_sampled = coalesce(struct("rank", "key") <= col("last"), lit(False))
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("int")).otherwise(0)
    return _with_pareto_rank(balanced_join(rows, cutoffs, "source"), seed).withColumn(
        "copies", copies.cast("int")
    )


def _with_targets(source_stats: DataFrame, recipe: MixConfig) -> DataFrame:
    """Allocate the total size by weight, redistributing the excess from capped sources until none exceeds its cap."""
    weight = col("weight")
    cap = col("source_size") * float(recipe.max_copies)
    is_capped, prev_n_capped = lit(False), None
    while True:
        totals = source_stats.agg(
            count_if(is_capped).alias("n_capped"),
            (
                F.sum("source_size") * recipe.total_share
                - zeroifnull(F.sum(when(is_capped, cap)))
            ).alias("left"),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if not totals.weight:
            return source_stats.withColumn(
                "target", when(is_capped, cap).otherwise(0.0)
            )
        allocation = weight * totals.left / totals.weight
        if prev_n_capped is not None and totals.n_capped <= prev_n_capped:
            return source_stats.withColumn("target", least(allocation, cap))
        is_capped = allocation > cap
        prev_n_capped = totals.n_capped


def _odds(probability: Column) -> Column:
    clamped = least(greatest(probability, lit(_EPSILON)), lit(1 - _EPSILON))
    return clamped / (1 - clamped)


def _with_pareto_rank(units: DataFrame, seed: int) -> DataFrame:
    """Add the Pareto ``rank``, its ``band`` and the ``inclusion`` probability.

    Also add the guaranteed copy count (``whole``) and the size left to fill by sampling (``sample_size``).
    """
    rate = zeroifnull(try_divide("target", "source_size"))
    fraction = rate - floor(rate)
    mean = col("mean_preference")
    # Probabilities are proportional to preference, with the slope reduced just enough that none exceeds 1.
    slope = least(
        try_divide(fraction, mean),
        try_divide(1 - fraction, F.abs(col("max_preference") - mean)),
    )
    inclusion_prob = fraction + zeroifnull(slope) * (col("preference") - mean)
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "key"), 64 - _UNIFORM_BITS) + 0.5
    ) / (1 << _UNIFORM_BITS)

    ranked = units.withColumns({"whole": floor(rate), "inclusion": inclusion_prob})
    ranked = ranked.withColumn("rank", _odds(uniform) / _odds(col("inclusion")))
    quantile = 1 - 1 / (1 + col("rank") * _odds(fraction))
    sample_size = col("target") - col("whole") * col("source_size")
    return ranked.withColumns(
        {"band": floor(quantile * col("n_bands")), "sample_size": sample_size}
    )


def _find_cutoff_units(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff unit (``last``), where the cumulative size by rank is closest to ``sample_size``.

    The cumulative sum is computed within rank bands and then across them, so no window partition holds more than
    about the square root of a source's document count.
    """

    def preceding_mass(*partition_cols: str, order_cols: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("mass").over(window))

    band_totals = ranked.groupBy("source", "band").agg(F.sum("mass").alias("mass"))
    band_offsets = band_totals.select(
        "source", "band", preceding_mass("source", order_cols=["band"]).alias("offset")
    )
    unit_offset = col("offset") + preceding_mass(
        "source", "band", order_cols=["rank", "key"]
    )
    midpoints = ranked.join(band_offsets, ["source", "band"]).withColumn(
        "middle", unit_offset + col("mass") / 2
    )
    return (
        midpoints.filter("middle <= sample_size")
        .groupBy("source")
        .agg(F.max(struct("rank", "key")).alias("last"))
    )
