import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql.functions import substring

from quotemill.llm import warc
from quotemill.llm.archive import Archive, DigestCollisionError
from quotemill.workspace import small_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import table

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# A synthetic page whose content mimics a WARC record boundary.
EDGE_CASE_PAYLOAD = "é\U0001f600\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"


def make_warc_record(content_type: bytes, block: bytes) -> bytes:
    """Build a synthetic WARC record with the header casing and spacing of a third-party writer."""
    return (
        b"WARC/1.0\r\ncontent-type:  %s\r\nX-Note: \xe9\r\nCONTENT-LENGTH:%d\r\n\r\n%s\r\n\r\n"
        % (content_type, len(block), block)
    )


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(("min_bytes", "empty_refers_to"), [(0, 4), (1, None)])
def test_pages_round_trip_through_warc_files(
    spark, archive, tmp_path, min_bytes, empty_refers_to
):
    pages = {
        3: EDGE_CASE_PAYLOAD,
        2: EDGE_CASE_PAYLOAD,
        None: EDGE_CASE_PAYLOAD,
        4: None,
        5: "",
        6: "x" * 3_000_000,
    }
    rows = [
        (page_id, "http://a.example/\r\nWARC-Page-ID: 9" if page_id else None, html)
        for page_id, html in pages.items()
    ]
    warc.archive_pages(table(spark, [*rows, rows[0]], PAGE_SCHEMA), archive, min_bytes)
    warc.write_warc(archive.records(), str(tmp_path / "files"), records_per_file=2)

    expected = []
    for page_id, html in pages.items():
        payload = (html or "").encode()
        refers_to = {3: 2, None: 2, 5: empty_refers_to}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if refers_to else "response",
                refers_to,
            )
        )
    assert_same_rows(
        warc.describe_pages(warc.read_warc(spark, str(tmp_path / "files"))).drop("url"),
        expected,
    )
    assert archive.payloads.count() == 3


def test_third_party_records_are_rebuilt_exactly_from_deduplicated_payloads(
    spark, archive, tmp_path
):
    image = bytes(range(256))
    first_records = [
        make_warc_record(b"application/warc-fields", b"a: b\r\n\r\nc"),
        make_warc_record(b"application/http", b"HTTP/1.0 200\r\n\r\n" + image),
    ]
    second_records = [
        make_warc_record(b"image/png", image),
        make_warc_record(b"text/plain", b""),
    ]
    (tmp_path / "first.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_records))
    )
    (tmp_path / "second.warc").write_bytes(b"".join(second_records))
    for name in ("first.warc.gz", "second.warc"):
        archive.add_records(warc.read_warc(spark, str(tmp_path / name)))

    warc.write_warc(archive.records(), str(tmp_path / "again"), records_per_file=1)
    rebuilt_records = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "again").glob("part-*")
    ]
    assert sorted(filter(None, rebuilt_records)) == sorted(
        first_records + second_records
    )
    assert archive.payloads.count() == 3


def test_gzip_files_are_streamed_instead_of_fully_loaded(spark, setting, tmp_path):
    rng = random.Random(0)
    edge_cases = [
        b"WARC/",
        b"WWARC/WARC/WARC",
        EDGE_CASE_PAYLOAD.encode(),
        make_warc_record(b"text/plain", b"inner"),
        b"",
    ]
    payloads = [
        rng.randbytes(rng.randrange(20_000)) + rng.choice(edge_cases)
        for _ in range(200)
    ] + edge_cases
    records = [make_warc_record(b"image/png", payload) for payload in payloads]
    (tmp_path / "by-record.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "at-once.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))

    setting("spark.sql.sources.binaryFile.maxLength", "1000")
    setting("spark.sql.files.maxPartitionBytes", "100000")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    actual = warc.read_warc(spark, str(tmp_path)).collect()
    assert sorted(
        row["head"] + row["payload"] + b"\r\n\r\n" for row in actual
    ) == sorted(2 * records)


def test_files_without_gz_extension_are_not_split_across_tasks(
    spark, setting, tmp_path
):
    payload = 50 * make_warc_record(b"text/plain", b"inner")
    (tmp_path / "plain.warc").write_bytes(
        3 * make_warc_record(b"application/warc", payload)
    )
    (tmp_path / "packed.warc").write_bytes(
        gzip.compress(make_warc_record(b"application/warc", payload))
    )
    setting("spark.sql.files.maxPartitionBytes", "1000")
    assert [
        row["payload"] for row in warc.read_warc(spark, str(tmp_path)).collect()
    ] == 4 * [payload]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda record: gzip.compress(record[:-2]), "cut short"),
        (lambda record: gzip.compress(b"notes " + record), "other than a WARC record"),
        (lambda record: gzip.compress(record)[:-20], "broken.warc.gz"),
    ],
    ids=["cut record", "stray text", "cut download"],
)
def test_read_fails_on_corrupt_gzip_file(spark, tmp_path, damage, complaint):
    # The file is deliberately corrupted for this test.
    (tmp_path / "broken.warc.gz").write_bytes(
        damage(make_warc_record(b"text/plain", b"whole"))
    )
    with pytest.raises(Exception, match=complaint):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_rejects_digest_collision(spark, archive, monkeypatch):
    monkeypatch.setattr(
        "quotemill.llm.archive.address_of", lambda payload: substring(payload, 1, 1)
    )
    with pytest.raises(DigestCollisionError):
        archive.add_records(
            small_table(
                spark, [(b"", b"ab"), (b"", b"ac")], "head BINARY, payload BINARY"
            )
        )
    assert archive.heads.isEmpty()


def test_read_fails_on_missing_payload_or_truncated_file(spark, archive, tmp_path):
    archive.add(
        small_table(spark, [(b"lost", b"head")], "digest BINARY, head BINARY"),
        archive.payloads,
    )
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()
    (tmp_path / "cut.warc").write_bytes(make_warc_record(b"text/plain", b"whole")[:-6])
    with pytest.raises(Exception, match="cut short"):
        warc.read_warc(spark, str(tmp_path / "cut.warc")).collect()
