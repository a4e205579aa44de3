"""WARC sink and source. Tasks stream their files one record at a time.

Executors open files through Arrow, so they can be on a shared mount, HDFS or an object store.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnull,
    length,
    lit,
    nullif,
    sha1,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from erario.llm.expressions import text_or_empty
from erario.llm.warc_format import (
    Record,
    read_records,
    serialize_record,
    format_sha1_digest,
)
from erario.operators.groups import join_group_aggregates
from erario.operators.lookups import BROADCAST_BYTES, prepare_lookup_table
from erario.sources.files import Location
from erario.sources.workers import resolve_filesystem, ship_package

RESPONSE, REVISIT = "response", "revisit"
_MANIFEST = "manifest"
_ARCHIVE_SCHEMA = "path string, records long, bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 6,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Write one WARC record per page to ``folder``. Return each file's path, record count and size.

    The payload is the page's UTF-8 HTML. Payloads of at least ``revisit_from_bytes`` are
    deduplicated: the page with the largest id is stored as a response, and its duplicates as
    revisit records. Only digests are shuffled to find duplicates. Files roll over once they reach
    ``archive_bytes``.

    Each task attempt writes its own files, and Spark commits a manifest of those from successful
    attempts, so ``list_archives`` never returns files orphaned by a lost executor. The write fails
    if the folder already contains a manifest.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Rows tied for the largest id are all responses, and null
    ids sort lowest. An empty input writes no archive. Other columns are dropped.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = text_or_empty(html_column).cast("binary")
    rows = pages.select(
        col(id_column).cast("long").alias("page_id"),
        col(url_column).alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    duplicates = (
        rows.where(length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    rows = rows.join(
        prepare_lookup_table(duplicates, length("digest"), broadcast_bytes),
        "digest",
        "left",
    )
    rows = rows.withColumn("refers_to", nullif("original", "page_id")).drop("original")

    target = Location(spark, folder)
    write_partition = partial(
        _write_archives,
        folder=target.uri(),
        date=f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
        level=compression_level,
    )
    rows.mapInArrow(write_partition, _ARCHIVE_SCHEMA).write.parquet(
        (target / _MANIFEST).path
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives in ``folder``'s manifest, or all its ``*.warc.gz`` files if it has none."""
    manifest = Location(spark, folder) / _MANIFEST
    if manifest.exists():
        return spark.read.schema(_ARCHIVE_SCHEMA).parquet(manifest.path)
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = spark.read.load(folder, "binaryFile", **options)
    return files.select(
        "path", lit(None).cast("long").alias("records"), files.length.alias("bytes")
    )


def read_warc(
    archives: DataFrame, *, strict: bool = True, payloads: bool = True
) -> DataFrame:
    """Read and validate the archives listed in the ``path`` column, returning one row per record.

    A corrupt gzip member, length mismatch or digest mismatch fails the job. With ``strict=False``,
    the error is reported in the row's ``fault`` column and reading continues.

    A revisit has a null ``payload``, but the size and digest of the payload it refers to. With
    ``payloads=False``, that column is omitted, though every payload is still validated.
    """
    spark = archives.sparkSession
    ship_package(spark)
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    num_partitions = max(
        1, min(archives.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    read_partition = partial(_read_archives, schema=schema, strict=strict)
    return (
        archives.select("path")
        .repartition(num_partitions)
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a valid response with the same digest, if one exists."""
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    payloads_by_digest = (
        records.where((col("record_type") == RESPONSE) & isnull("fault"))
        .dropna(subset="payload_digest")
        .groupBy("payload_digest")
        .agg(first("payload").alias("payload"))
    )
    revisits = records.where(is_revisit).drop("payload")
    resolved = join_group_aggregates(
        revisits, payloads_by_digest, ["payload_digest"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved)


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder_path = resolve_filesystem(folder)
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    members = (
        _serialize_page(page, date, level)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for first_member in members:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        size = 0
        fs.create_dir(folder_path)
        with fs.open_output_stream(
            f"{folder_path}/{name}", None, _BUFFER_BYTES
        ) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                record_count, size = record_count + 1, size + len(member)
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [f"{folder}/{name}"], "records": [record_count], "bytes": [size]}
        )


def _serialize_page(page: dict[str, Any], date: str, level: int) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['digest'].hex() + str(page_id)).urn}>"

    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        return serialize_record(headers, block + page["payload"], level)
    headers |= {
        "WARC-Type": REVISIT,
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["refers_to"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return serialize_record(headers, block, level)


def _read_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, file_path = resolve_filesystem(path)
        with fs.open_input_file(file_path) as archive:
            for record in read_records(io.BufferedReader(archive, _BUFFER_BYTES)):
                if record.fault and strict:
                    raise ValueError(f"{path}, byte {record.offset}: {record.fault}")
                rows.append(_record_to_row(path, record))
                if (
                    buffered_bytes := buffered_bytes + len(record.payload or b"") + 1024
                ) >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(path: str, record: Record) -> dict[str, Any]:
    headers, payload = record.headers, record.payload
    content_length = _parse_int(record.http_headers.get("content-length"))
    return {
        "path": path,
        "offset": record.offset,
        "fault": record.fault,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_int64 else None
