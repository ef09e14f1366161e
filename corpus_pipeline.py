"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII masking, mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the previous
stage's full output. Results are written as Parquet under ``spark.checkpoint.dir`` and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quotemill.llm.decontamination import decontaminate
from quotemill.llm.frames import materialize
from quotemill.llm.jaccard import drop_near_duplicates
from quotemill.llm.mixing import assign_round_robin_weights, mix
from quotemill.llm.pii import sanitise
from quotemill.llm.quality import apply_quality_rules
from quotemill.llm.queries import SOURCE_WEIGHTS, read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive and boilerplate-heavy documents."""
    return _recompute_char_count(apply_quality_rules(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and null text remains null."""
    return _recompute_char_count(sanitise(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to match the source weights, adding ``copy_no``. Documents with no words are dropped."""
    return mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
