"""Build WARC 1.1 records from pages, store them in a content-addressed archive, and read and write WARC files.

A record is its ``head`` (the WARC header and any HTTP header, byte for byte) followed by its ``payload``.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from quotemill.llm.archive import Archive, address_of
from quotemill.llm.frames import named, scratch_tables, materialize
from quotemill.llm.text import let, null_to_empty
from quotemill.operators.joins import balanced_join

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)
RECORDS_PER_FILE = 10_000

_WARC_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def archive_pages(
    pages: DataFrame,
    archive: Archive,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Add one record per page to the archive, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last)
    is a ``response`` and the others are ``revisit`` records that refer to it. Null HTML is treated as empty, a null
    URL becomes ``about:blank``, and line breaks and spaces in URLs are percent-encoded. Exact duplicate rows produce
    one record.
    """
    payload = null_to_empty(named(html_col)).cast("binary")
    page_id = named(id_col)
    url = coalesce(named(url_col), lit("about:blank"))
    for char in "\r\n ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    page_metadata = pages.select(
        struct(
            page_id.isNull().alias("last"), page_id.alias("id"), url.alias("url")
        ).alias("page"),
        address_of(payload).alias("digest"),
        sha1_base32(payload).alias("sha1"),
        length(payload).alias("n_bytes"),
    )
    with scratch_tables(pages.sparkSession, "captures") as store:
        captures = store(page_metadata.distinct())
        by_digest = captures.filter(col("n_bytes") >= min_revisit_bytes).groupBy(
            "digest"
        )
        originals = (
            by_digest.agg(F.min("page").alias("first"), count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        captures = balanced_join(captures, store(originals), "digest", how="left")
        is_revisit = coalesce(col("first") != col("page"), lit(False))
        headers = captures.select(
            when(is_revisit, address_of(lit(b"")))
            .otherwise(col("digest"))
            .alias("digest"),
            _record_header(
                is_revisit, f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            )
            .cast("binary")
            .alias("head"),
        )
        empty_payload = captures.filter(is_revisit).select(lit(b"")).distinct()
        archive.add(
            headers, pages.select(payload.alias("payload")).union(empty_payload)
        )


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write gzipped WARC files to a new directory.

    Spark's text writer passes the bytes through unchanged, and commits each task's files once even if it is retried.
    """
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer = records.select(concat("head", "payload").cast("string")).write.options(
        **options
    )
    writer.text(output_dir, compression="gzip", lineSep=2 * CRLF)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as one ``head`` and ``payload`` per record. A malformed file fails the read.

    A ``*.gz`` file is streamed through one task and can be any size. Other files are loaded whole, up to 2 GB.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["piece"], strict=True)
        )
        for file_path, file_rows in groupby(rows, lambda row: row[0]):
            stream = io.BufferedReader(
                _ReassembledFile(chunk.as_py() for _, chunk in file_rows)
            )
            yield from _to_record_batches(_split_records(stream, file_path))

    return _pieces(spark, path).mapInArrow(parse_batches, "head BINARY, payload BINARY")


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per record.

    Length and SHA-1 are computed from the payload bytes. A revisit uses the payload of the response it refers to.
    """
    head, payload = col("head"), col("payload")
    page_stats = struct(
        header_field(head, "WARC-Page-ID").try_cast("long").alias("page_id"),
        length(payload).cast("long").alias("payload_bytes"),
        sha1_base32(payload).alias("payload_digest"),
    )
    fields = {
        "record_type": "Type",
        "url": "Target-URI",
        "record_id": "Record-ID",
        "target": "Refers-To",
    }
    columns = [
        header_field(head, f"WARC-{name}").alias(column)
        for column, name in fields.items()
    ]
    metadata = materialize(
        records.select(page_stats.alias("own"), *columns), "warc-listing"
    )

    responses = metadata.selectExpr("record_id AS target", "own AS original")
    originals = responses.join(
        metadata.select("target").distinct(), "target", "semi"
    ).dropDuplicates(["target"])
    revisits = balanced_join(
        metadata.filter(col("target").isNotNull()), originals, "target", how="left"
    )
    resolved = revisits.unionByName(
        metadata.filter(col("target").isNull()), allowMissingColumns=True
    )
    resolved_stats = when(col("target").isNull(), col("own")).otherwise(col("original"))
    return resolved.select(
        "own.page_id",
        *(
            resolved_stats[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "url",
    )


def header_field(head: Column, name: str) -> Column:
    """Return a field of a record's WARC header, or null if it is missing or empty."""
    warc_header = substring_index(head.cast("string"), 2 * CRLF, 1)
    return nullif(
        regexp_extract(warc_header, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1), lit("")
    )


def sha1_base32(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest. Every ten hex digits become eight base-32 digits in the RFC 4648 alphabet."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def _record_id(page: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so that reruns write identical bytes."""
    hex_digest = md5(concat_ws(" ", page["id"], page["url"], "sha1", lit(date)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record_header(is_revisit: Column, date: str) -> Column:
    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF))

    page, original = col("page"), col("first")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("n_bytes"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original, date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("n_bytes")),
    }
    return concat(format_header("WARC/1.1", warc_fields), http_header)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as consecutive byte chunks, in rows of ``path`` and ``piece``.

    The text reader decompresses a gzipped file and splits it at every possible record start. It would split a plain
    file across tasks, which could not distinguish a record from a payload that embeds one, so plain files are read as
    a single chunk.
    """
    file_path = col("_metadata.file_path").alias("path")
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    gzip_chunks = spark.read.text(path, lineSep=_WARC_MAGIC.decode()).filter(is_gzipped)
    whole_files = spark.read.format("binaryFile").load(path).filter(~is_gzipped)
    return gzip_chunks.select(
        file_path, col("value").cast("binary").alias("piece")
    ).union(whole_files.select(file_path, "content"))


class _ReassembledFile(io.RawIOBase):
    """A readable stream over a file's chunks that restores the ``WARC/`` delimiters it was split on."""

    def __init__(self, chunks: Iterator[bytes]):
        self._parts = filter(
            None,
            (_WARC_MAGIC + chunk if i else chunk for i, chunk in enumerate(chunks)),
        )
        self._part = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if n_bytes := self._part.readinto(buffer):
            return n_bytes
        self._part = io.BytesIO(next(self._parts, b""))
        return self._part.readinto(buffer)


def _split_records(
    stream: io.BufferedReader, file_path: str
) -> Iterator[tuple[bytes, bytes]]:
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while header := stream.readline():
        if not header.startswith(_WARC_MAGIC):
            raise ValueError(
                f"{file_path} has something other than a WARC record: {header[:40]!r}"
            )
        while not header.endswith(_HEADER_TERMINATOR) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not length_match
            or stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
        ):
            raise ValueError(
                f"{file_path} has a record that is cut short or of the wrong length"
            )
        http_end = (
            block.find(_HEADER_TERMINATOR)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else -1
        )
        payload_start = http_end + len(_HEADER_TERMINATOR) if http_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]


def _to_record_batches(
    records: Iterator[tuple[bytes, bytes]],
) -> Iterator[pa.RecordBatch]:
    while True:
        headers, payloads, n_bytes = [], [], 0
        while n_bytes < _BATCH_BYTES and (record := next(records, None)):
            headers.append(record[0])
            payloads.append(record[1])
            n_bytes += sum(map(len, record))
        if not headers:
            return
        yield pa.record_batch({"head": headers, "payload": payloads})
