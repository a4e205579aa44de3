"""Test lossless WARC round trips, the on-disk format, and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from erario.llm import queries
from erario.llm.tables import SCHEMAS
from erario.llm.warc import list_archives, read_warc, resolve_revisits, write_warc
from erario.llm.warc_format import read_records, serialize_record
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    read_corpus_rows,
    write_corpus,
)

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAYLOADS = [*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD, prose(1, 100_000), "one", "one"]
PAGES = [(i, f"http://example.org/{i}", html) for i, html in enumerate(PAYLOADS)]


def make_gzip_member(block=b"content", **headers):
    warc_headers = {name.replace("_", "-"): value for name, value in headers.items()}
    return serialize_record({"WARC-Type": "resource", **warc_headers}, block, 6)


def make_modified_member(old, new):
    return gzip.compress(gzip.decompress(make_gzip_member()).replace(old, new))


def test_records_match_brute_force(spark, tmp_path, sample_dir):
    pages = [
        (page_id + 100, *rest)
        for page_id, *rest in read_corpus_rows(sample_dir, "pages")
    ]
    pages += [
        *PAGES,
        PAGES[-1],
        (None, None, "one"),
        (None, "a\r\nWARC-Type: x", "nameless"),
    ]

    def reference_record(page_id, payload):
        matching_ids = [
            other_id for other_id, _, html in pages if (html or "").encode() == payload
        ]
        original_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return page_id, len(payload), digest, *type_and_ref

    actual = queries.archived_pages(
        spark, write_corpus(tmp_path, pages=pages)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        reference_record(page_id, (html or "").encode()) for page_id, _, html in pages
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_round_trip_preserves_payloads(spark, tmp_path, broadcast_bytes):
    pages_df = spark.createDataFrame(PAGES, SCHEMAS["pages"]).coalesce(1)
    output_dir = str(tmp_path / "crawl é 1")
    archives_df = write_warc(
        pages_df,
        output_dir,
        revisit_from_bytes=1,
        archive_bytes=1000,
        broadcast_bytes=broadcast_bytes,
    )
    assert archives_df.count() > 3
    records = resolve_revisits(read_warc(archives_df)).orderBy("page_id").collect()
    assert [(row.page_id, row.url, row.payload.decode()) for row in records] == [
        (page_id, url, html or "") for page_id, url, html in PAGES
    ]
    assert [row.page_id for row in records if row.record_type == "revisit"] == [3, 11]


def test_writes_standard_warc_and_lists_only_committed_files(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(7, "http://example.org/a b", "<p>é</p>")], SCHEMAS["pages"]
    )
    write_warc(pages_df, str(tmp_path), captured_at=datetime(2024, 4, 1, tzinfo=UTC))
    [archive] = tmp_path.glob("*.warc.gz")
    header, _, body = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 2024-04-01T00:00:00Z\r\n" in header
    assert b"WARC-Target-URI: http://example.org/a%20b\r\n" in header
    assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    assert body.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())

    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(archive.read_bytes()[:50])
    assert read_warc(list_archives(spark, str(tmp_path))).count() == 1
    with pytest.raises(Exception, match="already exists"):
        write_warc(pages_df, str(tmp_path))


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (make_modified_member(b"content\r", b"CONTENT\r"), "wrong block digest"),
        (make_modified_member(b"Length: 7", b"Length: 6"), "wrong content length"),
        (make_modified_member(b"Length: 7", b"Length: 70"), "wrong content length"),
        (
            make_modified_member(b"Length: 7", b"Length: " + b"7" * 5000),
            "wrong content length",
        ),
        (make_modified_member(b"WARC/", b"HTTP/"), "not a WARC record"),
        (
            make_gzip_member(WARC_Payload_Digest="sha1:" + "A" * 32),
            "wrong payload digest",
        ),
        (make_gzip_member()[:-6] + b"broken", "unreadable gzip member"),
        (make_gzip_member()[:40], "unreadable gzip member"),
        (b"noise" * 10_000, "unreadable gzip member"),
        (make_gzip_member(bytes(300_000)), "unreadable gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, fault):
    large_member = make_gzip_member(random.Random(1).randbytes(50_000))
    records = list(
        read_records(
            io.BytesIO(large_member + damaged + large_member), max_record_bytes=200_000
        )
    )
    assert [record.fault and record.fault.partition(":")[0] for record in records] == [
        None,
        fault,
        None,
    ]
    assert [record.offset for record in records] == [
        0,
        len(large_member),
        len(large_member + damaged),
    ]


def test_reads_third_party_archives(spark, tmp_path):
    valid_member = make_gzip_member(
        WARC_Payload_Digest="SHA-256:" + hashlib.sha256(b"content").hexdigest()
    )
    (tmp_path / "other crawl.warc.gz").write_bytes(valid_member + valid_member[:-1])
    archives_df = list_archives(spark, str(tmp_path))
    actual = (
        read_warc(archives_df, strict=False)
        .select("record_type", "payload", "fault")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("resource", b"content", None),
        (None, None, "unreadable gzip member: cut short"),
    ]
    with pytest.raises(Exception, match=f"byte {len(valid_member)}: unreadable"):
        read_warc(archives_df).collect()
