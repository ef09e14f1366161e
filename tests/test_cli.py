import inspect

import pytest
from quotemill.cli.commands import STREAM_JOBS
from quotemill.plans import sql_parts as sql

RAW_QUOTE_ARGS = (
    "--quotes DATA/quote_topic.parquet --registry DATA/writer_schemas.parquet"
)


def accepted(spark, path):
    return (
        spark.read.parquet(str(path))
        .filter("status = 'accepted'")
        .drop("status", "fault")
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_job_inputs_match_signature(job):
    start_job, *required_inputs = STREAM_JOBS[job]
    assert (
        inspect.signature(start_job)
        .bind(*required_inputs, "the folder", every=None)
        .arguments["folder"]
        == "the folder"
    )
