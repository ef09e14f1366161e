"""Tests for how the Kafka and MongoDB adapters use their connectors. Spark's load and save calls are stubbed."""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from quotemill import schemas
from quotemill.cli import addresses
from quotemill.sources.logs import KafkaLog, get_committed_offsets
from tests import markets
from tests.comparison import assert_same_rows

# Placeholder addresses.
BROKERS = "one.example:9092,two.example:9092"
MONGO_URI = "mongodb://db.example:27017/market.daily.quotes?replicaSet=main"


@pytest.fixture
def connector(monkeypatch):
    """Capture the format and options passed to a reader or writer, and stub its terminal method."""

    def intercept(builder_cls, terminal_method, stub):
        captured = {}
        monkeypatch.setattr(
            builder_cls,
            "format",
            lambda self, name: captured.update(format=name) or self,
        )
        monkeypatch.setattr(
            builder_cls,
            "options",
            lambda self, **options: captured.update(options) or self,
        )
        monkeypatch.setattr(builder_cls, terminal_method, stub)
        return captured

    return intercept


def test_kafka_offsets_come_from_last_committed_batch(spark, tmp_path):
    # A synthetic checkpoint in which batch 11 is planned but not yet committed.
    files = {
        f"checkpoint/offsets/{batch_id}": f'v1\n{{}}\n{{"quotes":{{"3":{100 * batch_id}}}}}'
        for batch_id in (9, 10, 11)
    }
    files |= {
        "checkpoint/commits/9": "",
        "checkpoint/commits/10": "",
        "group.json": '"ingest"',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    assert_same_rows(
        get_committed_offsets(KafkaLog(spark, BROKERS, "quotes"), str(tmp_path)),
        [("ingest", 3, 1000)],
    )


def test_parses_database_and_collection_from_mongo_uri(spark, connector):
    options = connector(DataFrameReader, "load", lambda _: None)
    addresses.read_legacy_collection(spark, MONGO_URI)
    assert options == {
        "format": "mongodb",
        "connection.uri": "mongodb://db.example:27017/?replicaSet=main",
        "database": "market",
        "collection": "daily.quotes",
    }


def test_mongo_upsert_replaces_one_full_document_per_id(spark, connector):
    revisions = [
        markets.make_stored_quote("a", 1.0, msg_offset=1),
        markets.make_stored_quote("a", None, msg_offset=2),
    ]
    revisions_df = markets.table(
        spark,
        revisions,
        schemas.build_schema(schemas.QUOTE_STORE, schemas.POSITION_FIELDS),
    )
    written_rows = []
    options = connector(
        DataFrameWriter,
        "save",
        lambda writer, mode: written_rows.extend(writer._df.collect()),
    )
    addresses.open_quote_sink(spark, MONGO_URI).upsert(revisions_df)
    assert (
        options["operationType"],
        options["idFieldList"],
        options["upsertDocument"],
    ) == ("replace", "_id", "true")
    assert_same_rows(
        written_rows, [("a", "AAAA", "2024-01-11", 10.0, 12.0, 9.0, None, 100)]
    )


def test_rejects_incomplete_addresses(spark):
    with pytest.raises(ValueError, match="registry"):
        addresses.open_topic(
            spark, f"kafka://{BROKERS}/quotes", schemas.QUOTE_FIELDS, None
        )
    with pytest.raises(ValueError, match="database.collection"):
        addresses.read_keyed_collection(spark, "mongodb://db.example/market")
