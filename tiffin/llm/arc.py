"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Record header fields for each format version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}

_FILE_SCHEME = b"filedesc://"
_MAX_LINE_BYTES = 1 << 24
_BYTES_PER_READ = 1 << 24
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class ArchiveError(ValueError):
    """Raised when an archive is malformed. Records after the error cannot be trusted."""


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record with its ``offset`` in the uncompressed file, ``HEADER_FIELDS`` and content."""

    offset: int
    fields: dict[str, str]
    captured: datetime
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.fields["url"].startswith(_FILE_SCHEME.decode())

    @property
    def is_http(self) -> bool:
        return self.content.startswith(b"HTTP/")


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an uncompressed ARC stream.

    Records are delimited only by their declared length, so content may look like a header. Each
    ``filedesc`` record sets the version for subsequent records, so concatenated files are supported.
    """
    version, position = None, 0
    while line := stream.readline(_MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        if not line.strip():
            continue
        try:
            content = read_exactly(stream, int(line.split()[-1]))
            if line.startswith(_FILE_SCHEME):
                version = int(content.split(maxsplit=1)[0])
            fields = _parse_header_fields(line, version)
            capture_time = _parse_capture_time(fields["date"])
        except (ValueError, IndexError) as exc:
            raise ArchiveError(f"bad ARC record at offset {offset}: {exc}") from exc
        position += len(content)
        yield ArcRecord(offset, fields, capture_time, content)


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate beyond the file size."""
    chunks, remaining = [], length
    while remaining > 0 and (chunk := stream.read(min(remaining, _BYTES_PER_READ))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveError(
            f"{length} bytes are declared, but {length - remaining} follow"
        )
    return b"".join(chunks)


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers (including the trailing blank line) and payload."""
    match = _END_OF_HTTP_HEADERS.search(message)
    return (message[: match.end()], message[match.end() :]) if match else (message, b"")


def _parse_header_fields(line: bytes, version: int | None) -> dict[str, str]:
    """Parse a header line, splitting from the right because crawled URLs may contain spaces."""
    if version not in HEADER_FIELDS:
        raise ValueError("no file description of version 1 or 2 comes before it")
    names = HEADER_FIELDS[version]
    values = line.rstrip(b"\r\n").rsplit(b" ", len(names) - 1)
    return dict(zip(names, map(_escape, values), strict=True))


def _escape(value: bytes) -> str:
    """Percent-encode bytes outside visible ASCII, since old archives do not declare a charset."""
    return re.sub(rb"[^!-~]", lambda match: b"%%%02X" % ord(match[0]), value).decode()


def _parse_capture_time(date: str) -> datetime:
    """Parse UTC ``YYYYMMDDhhmmss``. Some crawlers truncate the time or add fractional seconds."""
    if not re.fullmatch("[0-9]{8,}", date):
        raise ValueError(f"{date!r} is no date")
    digits = date.ljust(14, "0")
    return datetime(int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2)))
