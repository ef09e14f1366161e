"""A content-addressed archive that deduplicates payloads by SHA-256 and stores raw record headers separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from quotemill.llm.frames import BitmapFilter, scratch_tables
from quotemill.operators.joins import salted_join
from quotemill.storage import SharedPath
from quotemill.workspace import empty_table

HEADS_SCHEMA = StructType().add("digest", BinaryType()).add("head", BinaryType())
PAYLOADS_SCHEMA = StructType().add("digest", BinaryType()).add("payload", BinaryType())


class DigestCollisionError(ValueError):
    """Raised when two different payloads have the same digest."""


def address_of(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


@dataclass(frozen=True)
class Archive:
    """An append-only, single-writer archive backed by the Parquet tables ``heads`` and ``payloads`` in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def heads(self) -> DataFrame:
        return self._table("heads", HEADS_SCHEMA)

    @property
    def payloads(self) -> DataFrame:
        return self._table("payloads", PAYLOADS_SCHEMA)

    def add_records(self, records_df: DataFrame) -> None:
        """Append records with ``head`` and ``payload`` columns, as returned by ``warc.read_warc``."""
        self.add(
            records_df.select(address_of(col("payload")).alias("digest"), "head"),
            records_df.select("payload"),
        )

    def add(self, headers_df: DataFrame, payloads_df: DataFrame) -> None:
        """Append the headers (``digest``, ``head``) and any new payloads. Null payloads are treated as empty.

        Payloads are written first, so a failure leaves no orphaned headers. Only payloads with duplicate digests
        are shuffled, to be compared byte for byte; if they differ, nothing is written.
        """
        payload = coalesce("payload", lit(b""))
        incoming_df = payloads_df.select(
            address_of(payload).alias("digest"), payload.alias("payload")
        )
        combined_df = incoming_df.withColumn("is_new", lit(True)).union(
            self.payloads.withColumn("is_new", lit(False))
        )
        with scratch_tables(self.spark, "payloads") as materialize:
            duplicate_filter = BitmapFilter(
                materialize(_find_duplicate_digests(combined_df))
            )
            candidates = duplicate_filter.possible(combined_df, "digest").groupBy(
                "digest", "payload"
            )
            candidates = materialize(candidates.agg(bool_and("is_new").alias("is_new")))
            if collision := _find_duplicate_digests(candidates).first():
                raise DigestCollisionError(
                    f"Different payloads have the digest {collision.digest.hex()}"
                )
            deduplicated_df = candidates.filter("is_new").drop("is_new")
            self._append(
                "payloads",
                duplicate_filter.impossible(incoming_df, "digest").union(
                    deduplicated_df
                ),
            )
        self._append("heads", headers_df.select(*HEADS_SCHEMA.names))

    def records(self) -> DataFrame:
        """Return each record's original ``head`` and ``payload``. A missing or corrupt payload fails the read."""
        joined_df = salted_join(self.heads, self.payloads, "digest", how="left")
        integrity_error = raise_error(
            concat(
                lit("The archive's payload is missing or damaged: "), F.hex("digest")
            )
        )
        verified = when(
            address_of(col("payload")) == col("digest"), col("payload")
        ).otherwise(integrity_error)
        return joined_df.select("head", verified.alias("payload"))

    def _table(self, name: str, schema: StructType) -> DataFrame:
        path = SharedPath(self.spark, self.folder) / name
        return (
            self.spark.read.schema(schema).parquet(str(path))
            if path.exists()
            else empty_table(self.spark, schema)
        )

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/{name}", mode="append", compression="zstd")


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().filter(col("count") > 1).select("digest")
