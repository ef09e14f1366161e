"""Readers for a folder of topic and collection exports, each stored as ``<name>.parquet``."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.sources.logs import FileLog
from quotemill.sources.registry import (
    WriterSchema,
    registry_from_parquet,
    registry_from_table,
)
from quotemill.sources.topics import AvroTopic, TypedTopic


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    @property
    def quote_topic(self) -> AvroTopic:
        return self._raw_topic("quote_topic", schemas.QUOTE_FIELDS)

    @property
    def company_topic(self) -> AvroTopic:
        return self._raw_topic("company_topic", schemas.COMPANY_FIELDS)

    @property
    def quote_feed(self) -> TypedTopic:
        return TypedTopic(self._files("quote_feed", schemas.QUOTE_FEED))

    @property
    def company_feed(self) -> TypedTopic:
        return TypedTopic(self._files("company_feed", schemas.COMPANY_FEED))

    @property
    def quote_store(self) -> DataFrame:
        return self._table("quote_store", schemas.QUOTE_STORE)

    @property
    def legacy_docs(self) -> DataFrame:
        return self._table("legacy_docs", schemas.LEGACY_DOCS)

    @property
    def group_offsets(self) -> DataFrame:
        return self._table("group_offsets", schemas.GROUP_OFFSETS)

    @cached_property
    def registry(self) -> tuple[WriterSchema, ...]:
        return registry_from_table(
            self._table("writer_schemas", schemas.WRITER_SCHEMAS)
        )

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _files(self, name: str, schema: StructType) -> FileLog:
        return FileLog(self.spark, self._path(name), schema)

    def _raw_topic(self, name: str, fields: StructType) -> AvroTopic:
        refresh_registry = partial(registry_from_parquet, self._path("writer_schemas"))
        return AvroTopic(
            self._files(name, schemas.RAW_TOPIC),
            fields,
            self.registry,
            refresh_registry,
        )

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
