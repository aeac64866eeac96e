"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from tiffin.llm.arc import ArchiveError, read_exactly

HTTP_RESPONSE = "application/http; msgtype=response"
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_END_OF_RECORD = b"\r\n\r\n"


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def pack_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, adding block digest and length headers."""
    block_headers = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    all_headers = {**headers, **block_headers}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in all_headers.items()),
        "",
        "",
    ]
    record = "\r\n".join(lines).encode() + block + _END_OF_RECORD
    return gzip.compress(record, compresslevel=3, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in an uncompressed stream.

    Header names are lowercased. Raises ``ArchiveError`` if a record is truncated or its block
    fails SHA-1 validation.
    """
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/1."):
            raise ArchiveError(f"no WARC record starts with {first_line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        if not headers.get("content-length", "").isdecimal():
            raise ArchiveError(f"{headers.get('warc-record-id')} declares no length")
        block = read_exactly(stream, int(headers["content-length"]))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ArchiveError(
                f"{headers.get('warc-record-id')} does not end where it says"
            )
        digest = headers.get("warc-block-digest", "")
        if digest.startswith("sha1:") and digest != labelled_digest(block):
            raise ArchiveError(
                f"{headers.get('warc-record-id')} does not match its digest"
            )
        yield headers, block
