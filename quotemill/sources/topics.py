"""Topics, which pair a log with a decoder that turns its records into typed rows.

``decode`` keeps every record and adds ``event_time``, the declared fields and two status columns: ``tombstone``,
true for a record with a null value, and ``reason``, which says why decoding failed. A job can
therefore filter, quarantine and delete in one pass, regardless of the topic's format.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, when
from pyspark.sql.types import StructType

from quotemill.functions import framing
from quotemill.functions.avro import READABLE, WHOLE, decode_avro
from quotemill.functions.dates import utc_millis
from quotemill.sources.logs import Log
from quotemill.sources.registry import WriterSchema, layouts_by_id


def is_data_record() -> Column:
    """Return whether a record was decoded successfully and is not a tombstone."""
    return col("reason").isNull() & ~col("tombstone")


@dataclass(frozen=True)
class Topic(ABC):
    log: Log

    @abstractmethod
    def decode(
        self, records: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Decode log records. Fields not listed in ``columns`` may be pruned."""

    def typed(
        self, records: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Decode records into typed rows, dropping tombstones and undecodable records."""
        decoded = self.decode(records, columns).filter(is_data_record())
        return decoded.drop("msg_time", "msg_key", "msg_value", "reason", "tombstone")

    def undecodable(self, records: DataFrame, source: str) -> DataFrame:
        """Return the raw records that fail to decode, with the ``reason`` and a ``source`` label."""
        failed_records = self.decode(records, columns=()).filter(
            col("reason").isNotNull()
        )
        return failed_records.select(
            lit(source).alias("source"), *records.columns, "reason"
        )

    def read(self) -> DataFrame:
        """Read the whole topic as a batch DataFrame of typed rows."""
        return self.typed(self.log.read())

    def stream(self) -> DataFrame:
        """Read the whole topic as a streaming DataFrame of typed rows."""
        return self.typed(self.log.stream())


@dataclass(frozen=True)
class TypedTopic(Topic):
    """A topic whose records are already typed rows."""

    def decode(
        self, records: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        return records.withColumns(
            {"tombstone": lit(False), "reason": lit(None).cast("string")}
        )


@dataclass(frozen=True)
class LandedTopic(Topic):
    """A topic backed by a decoding job's output folder, which contains both typed and quarantined records."""

    def decode(
        self, records: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        return records.withColumns(
            {"tombstone": lit(False), "reason": col("fault.reason")}
        ).drop("fault", "status")


@dataclass(frozen=True)
class AvroTopic(Topic):
    """A topic of framed Avro values whose writer schemas use uppercase names for the declared ``fields``.

    ``registry`` holds the schemas known at startup. A task calls ``refresh`` to reload them when it sees an unknown
    schema id, so a running job handles schema evolution. If the registry is unavailable, the records are marked
    ``unknown_schema`` and can be recovered from quarantine.
    """

    fields: StructType
    registry: Sequence[WriterSchema]
    refresh: Callable[[], Sequence[WriterSchema]] = tuple

    def decode(
        self, records: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        columns = self.fields.names if columns is None else columns
        declared_types = {
            field.name.upper(): field.dataType.typeName() for field in self.fields
        }
        layouts = layouts_by_id(self.registry, declared_types)
        refresh = self.refresh
        selected_types = {
            name.upper(): declared_types[name.upper()] for name in columns
        }
        value = col("msg_value")
        schema_id = col("_schema_id")
        record = col("_record")

        def reload_layouts() -> dict:
            try:
                return layouts_by_id(refresh(), declared_types)
            except (OSError, ValueError) as error:
                logging.getLogger(__name__).warning(
                    "The registry cannot be read: %s", error
                )
                return {}

        def extract_field(name: str) -> Column:
            is_string = declared_types[name] == "string"
            return (
                make_valid_utf8(record[name].cast("string"))
                if is_string
                else record[name]
            )

        reason = (
            when(value.isNull(), None)
            .when(schema_id.isNull(), "bad_header")
            .when(record[READABLE].isNull(), "unknown_schema")
            .when(~record[READABLE], "unreadable_schema")
            .when(~record[WHOLE], "bad_body")
        )
        return (
            records.withColumn("_schema_id", framing.schema_id(value))
            .withColumn(
                "_record",
                decode_avro(
                    schema_id,
                    framing.body(value),
                    layouts,
                    selected_types,
                    reload_layouts,
                ),
            )
            .select(
                *records.columns,
                utc_millis(col("msg_time")).alias("event_time"),
                *[extract_field(name.upper()).alias(name) for name in columns],
                value.isNull().alias("tombstone"),
                reason.alias("reason"),
            )
        )
