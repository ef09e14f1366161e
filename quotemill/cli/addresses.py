"""Resolve user-supplied URIs and paths to sources and sinks.

A topic is ``kafka://broker:9092,broker:9093/name?option=value`` or a Parquet path. A collection is
``mongodb://host:27017/database.collection``, a keyed table directory, or a Parquet path. A schema registry is a
URL or a Parquet path.
"""

from functools import partial
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from quotemill import schemas
from quotemill.sinks.keyed import KeyedSink, KeyedTable, MongoSink, quote_table
from quotemill.sources.collections import MongoCollection, parse_legacy
from quotemill.sources.logs import FileLog, KafkaLog
from quotemill.sources.registry import (
    registry_from_parquet,
    registry_from_table,
    registry_from_url,
)
from quotemill.sources.topics import AvroTopic, Topic, TypedTopic


def open_topic(
    spark: SparkSession, uri: str, fields: StructType, registry_uri: str | None
) -> Topic:
    """Open a topic of framed Avro values, or files of already typed rows if ``registry_uri`` is None."""
    parts = urlsplit(uri)
    if registry_uri is None:
        if parts.scheme == "kafka":
            raise ValueError("A Kafka topic cannot be decoded without a registry")
        metadata_schema = schemas.build_schema(
            schemas.POSITION_FIELDS, event_time=TimestampNTZType()
        )
        return TypedTopic(
            FileLog(spark, uri, schemas.build_schema(metadata_schema, fields))
        )

    topic_name = parts.path.strip("/") if parts.scheme == "kafka" else None
    log = (
        KafkaLog(spark, parts.netloc, topic_name, options=dict(parse_qsl(parts.query)))
        if topic_name
        else FileLog(spark, uri)
    )
    if urlsplit(registry_uri).scheme in ("http", "https"):
        fetch_schemas = partial(
            registry_from_url,
            registry_uri,
            [f"{topic_name}-value"] if topic_name else [],
        )
        return AvroTopic(log, fields, fetch_schemas(), fetch_schemas)
    writer_schemas = registry_from_table(
        spark.read.schema(schemas.WRITER_SCHEMAS).parquet(registry_uri)
    )
    return AvroTopic(
        log, fields, writer_schemas, partial(registry_from_parquet, registry_uri)
    )


def read_keyed_collection(spark: SparkSession, uri: str) -> DataFrame:
    if _is_mongo(uri):
        return _open_mongo_collection(spark, uri, schemas.QUOTE_STORE).read()
    if KeyedTable.is_at(spark, uri):
        return KeyedTable.open(spark, uri).read().select(*schemas.QUOTE_STORE.names)
    return spark.read.schema(schemas.QUOTE_STORE).parquet(uri)


def read_legacy_collection(spark: SparkSession, uri: str) -> DataFrame:
    if _is_mongo(uri):
        return _open_mongo_collection(spark, uri, schemas.LEGACY_FIELDS).read()
    return parse_legacy(spark.read.schema(schemas.LEGACY_DOCS).parquet(uri)).select(
        *schemas.LEGACY_FIELDS.names
    )


def open_quote_table(
    spark: SparkSession, path: str, initial_uri: str | None = None
) -> KeyedTable:
    """Open the keyed table at ``path``. A new table is seeded from the collection at ``initial_uri``, if given."""
    table = (
        KeyedTable.open(spark, path)
        if KeyedTable.is_at(spark, path)
        else quote_table(spark, path)
    )
    return (
        table.start_from(read_keyed_collection(spark, initial_uri))
        if initial_uri
        else table
    )


def open_quote_sink(
    spark: SparkSession, uri: str, initial_uri: str | None = None
) -> KeyedSink:
    if not _is_mongo(uri):
        return open_quote_table(spark, uri, initial_uri)
    if initial_uri is not None:
        raise ValueError("Only a keyed table can start as a copy of another collection")
    return MongoSink(_open_mongo_collection(spark, uri, schemas.QUOTE_STORE))


def _is_mongo(uri: str) -> bool:
    return urlsplit(uri).scheme in ("mongodb", "mongodb+srv")


def _open_mongo_collection(
    spark: SparkSession, uri: str, schema: StructType
) -> MongoCollection:
    parts = urlsplit(uri)
    database, _, collection = parts.path.strip("/").partition(".")
    if not collection:
        raise ValueError("A MongoDB address must end in /database.collection")
    return MongoCollection(
        spark, parts._replace(path="/").geturl(), database, collection, schema
    )
