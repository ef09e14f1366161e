"""Strict parsing of JSON documents against a declared schema."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    floor,
    from_json,
    get,
    get_json_object,
    greatest,
    lit,
    regexp_extract_all,
    regexp_substr,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quotemill.schemas import build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_JSON_TOKEN_PATTERN = r""""(?:[^"\\]++|\\.)*+"|[^"\[\]{},:]++|."""
_RESERIALIZED_VALUE_PATTERN = r"[-0-9\[{]"


def parse_document(body: Column, schema: StructType) -> Column:
    """Parse the declared top-level fields of a JSON object, or return null if ``body`` is not exactly one object.

    Type mismatches become null, except in string fields, which keep the raw JSON of any value.

    On its own, ``from_json`` ignores trailing content and returns the same result for malformed input as
    for ``{}``. The body is therefore wrapped in an array, followed by a sentinel derived from its hash.
    It is valid only if the sentinel is parsed as the second element.
    """
    sentinel = xxhash64(body)
    wrapped = concat(
        lit("["),
        body,
        lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    parsed = from_json(
        wrapped,
        ArrayType(build_schema(schema, **{_END_SENTINEL: LongType()})),
        _STRICT_JSON_OPTIONS,
    )
    # Only tokenize the body if a string field may have a non-string value or an escaped name.
    names_pattern = "|".join(
        re.escape(field.name) for field in schema if field.dataType == StringType()
    )
    members = when(
        body.rlike(
            rf'"(?:{names_pattern})"\s*:\s*{_RESERIALIZED_VALUE_PATTERN}|\\u00[2-7]'
        ),
        _extract_members(body),
    )

    def build_document(pair: Column, raw_members: Column) -> Column:
        record, trailer = get(pair, 0), get(pair, 1)
        document = struct(
            *[
                _restore_raw_json(record[field.name], field, raw_members).alias(
                    field.name
                )
                for field in schema
            ]
        )
        return when(record.isNotNull() & (trailer[_END_SENTINEL] == sentinel), document)

    # Binding both as lambda arguments makes Spark evaluate them once, however many fields are read.
    return zip_with(array(parsed), array(members), build_document)[0]


def field_types(body: Column) -> Column:
    """Return the ``field`` and ``json_type`` of each top-level member of a valid JSON object."""

    def infer_type(member: Column) -> Column:
        first_char = substring(member["text"], 1, 1)
        type_cases = [
            when(first_char == char, json_type)
            for char, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
        ]
        return struct(
            member["name"].alias("field"),
            coalesce(*type_cases, lit("number")).alias("json_type"),
        )

    return transform(_extract_members(body), infer_type)


def _restore_raw_json(value: Column, field: StructField, members: Column) -> Column:
    """Restore the raw JSON of a number, array or object in a string field, since Spark reserializes these."""
    if field.dataType != StringType():
        return value
    last_raw_value = try_element_at(
        F.filter(members, lambda member: member["name"] == field.name)["text"], lit(-1)
    )
    return coalesce(
        regexp_substr(last_raw_value, lit(rf"(?s)\A{_RESERIALIZED_VALUE_PATTERN}.*")),
        value,
    )


def _extract_members(body: Column) -> Column:
    """Extract the ``name`` and raw ``text`` of each top-level member of a valid JSON object, in order."""

    def scan_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        is_boundary = (greatest(depth, acc["depth"]) == 1) & token.isin(
            "{", ":", ",", "}"
        )
        boundaries = when(is_boundary, array_append(acc["cuts"], acc["at"])).otherwise(
            acc["cuts"]
        )
        return struct(
            depth.alias("depth"), (acc["at"] + 1).alias("at"), boundaries.alias("cuts")
        )

    def split_members(tokens: Column, boundaries: Column) -> Column:
        def slice_text(index: Column) -> Column:
            text = array_join(
                F.slice(
                    tokens,
                    boundaries[index] + 1,
                    boundaries[index + 1] - boundaries[index] - 1,
                ),
                "",
            )
            return btrim(text, lit(" \t\r\n"))

        def build_member(_: Column, index: Column) -> Column:
            name = get_json_object(
                concat(lit("["), slice_text(2 * index), lit("]")), "$[0]"
            )
            return struct(name.alias("name"), slice_text(2 * index + 1).alias("text"))

        return transform(
            F.slice(boundaries, 1, floor((size(boundaries) - 1) / 2).cast("int")),
            build_member,
        )

    def parse_tokens(tokens: Column) -> Column:
        initial = struct(
            lit(0).alias("depth"),
            lit(1).alias("at"),
            array().cast("array<int>").alias("cuts"),
        )
        return transform(
            array(aggregate(tokens, initial, scan_token)),
            lambda acc: split_members(tokens, acc["cuts"]),
        )[0]

    return transform(
        array(regexp_extract_all(body, lit(_JSON_TOKEN_PATTERN), 0)), parse_tokens
    )[0]
