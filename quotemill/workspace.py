"""Helpers for storing intermediate data and moving small datasets between the driver and the cluster.

Intermediate data is written under the shared folder set by ``spark.checkpoint.dir``, so that it survives
executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the greater of the session's shuffle partitions and default parallelism.

    In local mode, Spark's default of 200 shuffle partitions is ignored unless set explicitly.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS, "1")
        if _is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return max(
        int(initial_partitions or partitions), spark.sparkContext.defaultParallelism
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more"
        )
    return collected


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with a size known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).where(lit(False))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
