"""Serialize and parse WARC 1.1 (ISO 28500) records, stored as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 16 << 10
_BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 30


@dataclass(frozen=True)
class Record:
    """A WARC record whose gzip member starts at byte ``offset``. Header names are lowercased.

    ``fault`` holds the parsing or validation error, if any.
    """

    offset: int
    fault: str | None
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def serialize_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting null headers."""
    computed_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **computed_headers}.items()
        if value is not None
    ]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(
    archive: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield an archive's records in order, keeping only one in memory at a time.

    A gzip member that fails to decompress yields a record with ``fault`` set, and reading resumes
    at the next member.
    """
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        try:
            content, buffer = _inflate_member(archive, buffer, max_record_bytes)
        except zlib.error as error:
            yield Record(offset, f"unreadable gzip member: {error}")
            _seek_member(archive, offset + 1)
            buffer = b""
        else:
            yield _parse_record(offset, content)
        offset = archive.tell() - len(buffer)


def _inflate_member(
    archive: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress the gzip member starting in ``buffer``. Return its content and leftover bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    size = 0
    while buffer:
        chunks.append(decompressor.decompress(buffer))
        if (size := size + len(chunks[-1])) > max_bytes:
            raise zlib.error(f"over {max_bytes} bytes")
        if decompressor.eof:
            return b"".join(chunks), decompressor.unused_data
        buffer = archive.read(_READ_BYTES)
    raise zlib.error("cut short")


def _seek_member(archive: BinaryIO, offset: int) -> None:
    """Seek to the first gzip header at or after ``offset``, or to EOF if there is none."""
    while True:
        archive.seek(offset)
        chunk = archive.read(_READ_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            archive.seek(offset + magic_index)
        if magic_index >= 0 or len(chunk) < _READ_BYTES:
            return
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_record(offset: int, content: bytes) -> Record:
    raw_headers, _, body = content.partition(_BLANK_LINE)
    if not raw_headers.startswith(b"WARC/"):
        return Record(offset, "not a WARC record")
    headers = _fields(raw_headers)
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,20}", length) or body[int(length) :] != _BLANK_LINE:
        return Record(offset, "wrong content length", headers)

    block = payload = body[: int(length)]
    raw_http_headers = b""
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        payload = None  # A revisit's payload digest belongs to the record it refers to.

    fault = None
    if not _matches_digest(block, headers.get("warc-block-digest")):
        fault = "wrong block digest"
    elif payload is not None and not _matches_digest(
        payload, headers.get("warc-payload-digest")
    ):
        fault = "wrong payload digest"
    return Record(offset, fault, headers, _fields(raw_http_headers), payload)


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _matches_digest(content: bytes, digest_header: str | None) -> bool:
    """Check ``content`` against a base32 or hex digest. Digests are optional, so None passes."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return expected.upper().rstrip("=") in encoded_digests
