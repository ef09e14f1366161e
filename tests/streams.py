"""Streaming test helpers for writing to file-backed topics and simulating crashes."""

from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.sources.logs import FileLog
from quotemill.sources.topics import Topic, TypedTopic
from tests import markets


def make_typed_topic(
    spark: SparkSession, topic_dir: Path, schema: StructType = schemas.QUOTE_FEED
) -> TypedTopic:
    topic_dir.mkdir()
    return TypedTopic(FileLog(spark, str(topic_dir), schema))


def send_records(topic: Topic, *records: dict) -> None:
    markets.write_file_atomically(Path(topic.log.path), list(records), topic.log.schema)


def wait_until_processed(query: StreamingQuery) -> None:
    """Block until all records are processed. Waits twice, as the first wait may end on a trigger that predates them."""
    query.processAllAvailable()
    query.processAllAvailable()


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
