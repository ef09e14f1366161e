"""Temporary views for querying topics and collections with SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotemill.sources.topics import Topic


def register_views(
    sources: Mapping[str, Topic | DataFrame], streaming: bool = False
) -> None:
    """Register each source as a temporary view. Topics expose their typed rows, as a stream if ``streaming`` is set."""
    for name, source in sources.items():
        if isinstance(source, Topic):
            source = source.stream() if streaming else source.read()
        source.createOrReplaceTempView(name)
