"""Predefined queries over a directory of exported tables.

Each query takes ``(spark, data_dir)``, runs one job with its default settings and returns the result. Jobs that
write data use a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import companies, features, market, models, profiles, store, topics

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: member
        for module in (topics, store, companies, features, models, market, profiles)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement, or None if the query cannot be expressed in SQL."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
