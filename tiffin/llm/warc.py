"""Convert folders of legacy ARC files to WARC, and read WARC files into a DataFrame.

Each archive is streamed by a single task, one record at a time. Payloads are never shuffled. The
first pass computes their digests, which Spark uses to select a canonical capture for each payload.
The second pass writes the duplicates as revisit records that refer to that capture.
"""

from __future__ import annotations

import gzip
import io
import ipaddress
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from hashlib import sha256
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, struct

from tiffin.llm.arc import ArchiveError, ArcRecord, read_arc, split_http
from tiffin.llm.files import create_file, open_file
from tiffin.llm.tasks import map_groups, map_partitions
from tiffin.llm.warc_records import (
    HTTP_RESPONSE,
    SAME_PAYLOAD_PROFILE,
    labelled_digest,
    pack_record,
    read_records,
)
from tiffin.operators.joins import join_dimension
from tiffin.session import Workspace, write_and_read
from tiffin.storage.files import Folder

_GZIP_MAGIC = b"\x1f\x8b"

_CAPTURE_COLUMNS = """archive string, offset long, record_id string, url string, date string,
    http_headers string, payload_bytes long, payload_key binary"""

# Maps ``read_warc`` output columns to their source WARC headers.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

# Extension headers for fields specific to ARC v2 that have no WARC equivalent.
_EXTRA_HEADERS = {
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file to ``<name>.warc.gz`` in a new ``warc_folder``.

    A file description becomes a ``warcinfo`` record, an HTTP or DNS capture a ``response``, and
    anything else a ``resource``. Record ids are derived from the filename and the record's offset
    and header, so reruns produce byte-identical output. A malformed file raises ``ArchiveError``.

    HTTP payloads of at least ``min_revisit_bytes`` bytes are deduplicated, including empty ones by
    default. The capture with the highest ``precedence`` remains a response and the others become
    ``revisit`` records. ``precedence`` is an expression over ``url``, ``date`` and
    ``http_headers`` that by default prefers the earliest capture. Nulls rank last, and the record
    id breaks ties, such as between duplicates of one capture. Payloads are never truncated.

    Returns the ``summary`` table, written last to the output folder: ``file``, ``n_records`` and
    ``n_revisits``. An input folder with no archives produces no WARC files and an empty summary.
    """
    target = Folder(spark, warc_folder)
    target.require_empty()
    if precedence is None:
        precedence = -regexp_replace("date", "[^0-9]", "").cast("long")
    archives, n_tasks = _list_archive_paths(spark, arc_folder, "*.{arc,arc.gz}")

    with Workspace(spark) as workspace:
        captures = _read_archives(archives, n_tasks, _read_captures, _CAPTURE_COLUMNS)
        captures = workspace.store(
            captures.where(col("payload_bytes") >= min_revisit_bytes).select(
                "archive",
                "offset",
                "payload_key",
                struct(
                    precedence.alias("precedence"), "record_id", "url", "date"
                ).alias("own"),
            )
        )
        originals = captures.groupBy("payload_key").agg(
            F.max("own").alias("original"), count("*").alias("copies")
        )
        revisits = (
            join_dimension(
                captures, originals.where("copies > 1"), ["payload_key"], "inner"
            )
            .where("own.record_id <> original.record_id")
            .select(
                "archive",
                "offset",
                "original.record_id",
                "original.url",
                "original.date",
            )
        )
        summary = map_groups(
            revisits.unionByName(archives, allowMissingColumns=True),
            ["archive"],
            partial(_convert_archive, target.root),
            "file string, n_records long, n_revisits long",
            order=["offset"],
            partitions=n_tasks,
        )
        return write_and_read(summary, target.path("summary"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder``, validating block digests.

    Returns one row per record: ``archive``, ``record_id``, ``record_type``, ``url``, ``date``,
    ``ip_address``, ``content_type``, ``payload_digest``, ``refers_to``, ``http_headers`` and
    ``payload``. Missing fields are null, and revisit records have an empty payload.
    """
    header_schema = ", ".join(f"{name} string" for name in _HEADER_COLUMNS)
    return _read_archives(
        *_list_archive_paths(spark, folder, "*.{warc,warc.gz}"),
        _read_warc_rows,
        f"archive string, {header_schema}, http_headers string, payload binary",
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to."""
    originals = records.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    revisits = join_dimension(
        records.where("refers_to IS NOT NULL"), originals, ["refers_to"]
    )
    return revisits.unionByName(
        records.where("refers_to IS NULL"), allowMissingColumns=True
    )


def _list_archive_paths(
    spark: SparkSession, folder: str, pattern: str
) -> tuple[DataFrame, int]:
    """Return matching paths in an ``archive`` column and a task count (one per file, minimum 1)."""
    listing = spark.read.format("binaryFile").load(folder, pathGlobFilter=pattern)
    archives = listing.select(col("path").alias("archive"))
    return archives, max(archives.count(), 1)


def _read_archives(
    archives: DataFrame,
    n_tasks: int,
    read_rows: Callable[[str], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (archive,) in paths:
            yield from read_rows(archive)

    return map_partitions(
        archives.repartitionByRange(n_tasks, "archive"), read_partition, schema
    )


@contextmanager
def _open_archive(archive: str) -> Iterator[BinaryIO]:
    """Open an archive as a decompressed stream, adding its path to any parsing or gzip error."""
    with open_file(archive) as file:
        stream = io.BufferedReader(file, 1 << 20)
        try:
            yield (
                gzip.GzipFile(fileobj=stream)
                if stream.peek().startswith(_GZIP_MAGIC)
                else stream
            )
        except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(f"{archive}: {error}") from error


def _read_captures(archive: str) -> Iterator[tuple]:
    """Yield metadata for each HTTP capture in an archive.

    Payloads are keyed by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    with _open_archive(archive) as stream:
        for record in read_arc(stream):
            if record.is_http:
                headers, payload = split_http(record.content)
                identifiers = (
                    _record_id(archive, record),
                    record.fields["url"],
                    _warc_date(record),
                )
                metadata = (
                    headers.decode("latin-1"),
                    len(payload),
                    sha256(payload).digest(),
                )
                yield archive, record.offset, *identifiers, *metadata


def _convert_archive(folder: str, key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Convert one archive, merging in its revisit ``rows``, which must be sorted by offset."""
    (archive,) = key
    revisits = ((offset, original) for offset, *original in rows if offset is not None)
    next_offset, original = next(revisits, (None, None))
    filename = f"{posixpath.basename(archive)}.warc.gz"
    n_records = 0
    n_revisits = 0
    with _open_archive(archive) as stream, create_file(
        f"{folder}/{filename}"
    ) as output:
        for n_records, record in enumerate(read_arc(stream), start=1):
            headers, block = _arc_to_warc_headers(archive, record), record.content
            if record.offset == next_offset:
                headers, block = (
                    headers | _revisit_headers(*original),
                    split_http(block)[0],
                )
                next_offset, original = next(revisits, (None, None))
                n_revisits += 1
            output.write(pack_record(headers, block))
    yield filename, n_records, n_revisits


def _arc_to_warc_headers(archive: str, record: ArcRecord) -> dict[str, str]:
    """Map an ARC record's header fields to the equivalent WARC headers."""
    fields = record.fields
    headers = {
        "WARC-Type": (
            "response" if record.is_http or fields["url"][:4] == "dns:" else "resource"
        ),
        "WARC-Record-ID": _record_id(archive, record),
        "WARC-Date": _warc_date(record),
        "Content-Type": HTTP_RESPONSE if record.is_http else fields["content_type"],
    }
    if record.describes_file:
        return headers | {"WARC-Type": "warcinfo"}
    payload = split_http(record.content)[1] if record.is_http else record.content
    headers |= {
        "WARC-Target-URI": fields["url"],
        "WARC-Payload-Digest": labelled_digest(payload),
    }
    # Crawlers used "-" or "0.0.0.0" as placeholders for unknown IP addresses.
    with suppress(ValueError):
        if not ipaddress.ip_address(fields["ip_address"]).is_unspecified:
            headers["WARC-IP-Address"] = fields["ip_address"]
    extras = {header: fields.get(name, "-") for name, header in _EXTRA_HEADERS.items()}
    return headers | {header: value for header, value in extras.items() if value != "-"}


def _revisit_headers(record_id: str, url: str, date: str) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
    }


def _record_id(archive: str, record: ArcRecord) -> str:
    name = " ".join(
        [posixpath.basename(archive), str(record.offset), *record.fields.values()]
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _warc_date(record: ArcRecord) -> str:
    return f"{record.captured.isoformat()}Z"


def _read_warc_rows(archive: str) -> Iterator[tuple]:
    with _open_archive(archive) as stream:
        for headers, block in read_records(stream):
            http_headers, payload = None, block
            if headers.get("content-type", "").startswith("application/http"):
                header_bytes, payload = split_http(block)
                http_headers = header_bytes.decode("latin-1")
            yield archive, *map(
                headers.get, _HEADER_COLUMNS.values()
            ), http_headers, payload
