"""Avro writer schemas, which define the record layout for each schema version of a topic."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from urllib.request import urlopen

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from quotemill.workspace import collect_at_most

MAX_SCHEMAS = 10_000

# Raised when a schema definition is invalid JSON, is not a record, or is nested.
_SCHEMA_PARSE_ERRORS = (ValueError, KeyError, TypeError)


def _type_name(branch: str | dict) -> str:
    return branch["type"] if isinstance(branch, dict) else branch
