"""Test ARC-to-WARC conversion on synthetic ARC files built from raw bytes."""

import gzip
import io

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, when

from tests.rows import collect_tuples
from tiffin.llm.arc import ArchiveError, read_arc
from tiffin.llm.warc import convert_arc_to_warc, read_warc, with_originals
from tiffin.llm.warc_records import pack_record, read_records

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Mimics a record boundary in both the ARC and WARC formats.
HEADER_LIKE_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 0.0.0.0 19990101000000 text/html 0\n"
LARGE_PAYLOAD = b"<p>long</p>" * 300_000


def make_arc_record(header: str, content: bytes) -> bytes:
    return f"{header} {len(content)}\n".encode("latin-1") + content + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Test\nURL ...\n"
    ),
    make_arc_record(
        "http://a.example/ 192.0.2.1 19961104142103 text/html",
        HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "http://b.example/caf\xe9 menu - 199611041421 text/html", HTTP_HEADERS
    ),
    make_arc_record("dns:a.example 192.0.2.9 19961104142100 text/dns", b"IN A"),
    make_arc_record(
        "ftp://c.example/x 0.0.0.0 19961105000000 no-type", HEADER_LIKE_PAYLOAD
    ),
]
DUPLICATE_RECORD = make_arc_record(
    "http://d.example/ 192.0.2.2 19990102030405 text/html 200 - - 7 two",
    HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
)
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19990101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\n",
    ),
    DUPLICATE_RECORD,
    DUPLICATE_RECORD,
    make_arc_record(
        "http://e.example/ 192.0.2.3 19990102030406 text/html 302 ab12 /new 9 two.arc",
        HTTP_HEADERS,
    ),
    make_arc_record(
        "http://f.example/ 192.0.2.3 19990102030407 text/html 200 - - 11 two.arc",
        HTTP_HEADERS + LARGE_PAYLOAD,
    ),
]


@pytest.fixture
def arc_folder(tmp_path):
    folder = tmp_path / "old archives"
    folder.mkdir()
    (folder / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (folder / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    (folder / "notes.txt").write_text("no archive")
    return folder


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, arc_folder, tmp_path):
    for run_name in ("first", "again"):
        summary_df = convert_arc_to_warc(
            spark, str(arc_folder), str(tmp_path / run_name)
        )
    assert collect_tuples(summary_df) == [
        ("one.arc.warc.gz", 5, 0),
        ("two.arc.gz.warc.gz", 5, 3),
    ]

    records_df = with_originals(read_warc(spark, str(tmp_path / "first")), ["url"])
    encoded_url = "http://b.example/caf%E9%20menu"
    assert collect_tuples(
        records_df, "date", "record_type", "url", "payload", "original.url"
    ) == [
        ("1996-09-23T14:21:03Z", "warcinfo", None, b"1 0 Test\nURL ...\n", None),
        ("1996-11-04T14:21:00Z", "response", "dns:a.example", b"IN A", None),
        ("1996-11-04T14:21:00Z", "response", encoded_url, b"", None),
        (
            "1996-11-04T14:21:03Z",
            "response",
            "http://a.example/",
            HEADER_LIKE_PAYLOAD,
            None,
        ),
        (
            "1996-11-05T00:00:00Z",
            "resource",
            "ftp://c.example/x",
            HEADER_LIKE_PAYLOAD,
            None,
        ),
        ("1999-01-01T00:00:00Z", "warcinfo", None, b"2 0 Test\n", None),
        (
            "1999-01-02T03:04:05Z",
            "revisit",
            "http://d.example/",
            b"",
            "http://a.example/",
        ),
        (
            "1999-01-02T03:04:05Z",
            "revisit",
            "http://d.example/",
            b"",
            "http://a.example/",
        ),
        ("1999-01-02T03:04:06Z", "revisit", "http://e.example/", b"", encoded_url),
        ("1999-01-02T03:04:07Z", "response", "http://f.example/", LARGE_PAYLOAD, None),
    ]
    assert len(set(collect_tuples(records_df, "record_id"))) == 10
    empty_payload_df = records_df.where(
        "payload_digest = 'sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ'"
    )
    assert collect_tuples(empty_payload_df, "ip_address") == [(None,), ("192.0.2.3",)]

    first_output, rerun_output = (
        (tmp_path / n / "two.arc.gz.warc.gz").read_bytes() for n in ("first", "again")
    )
    assert first_output == rerun_output
    arc_v2_headers = (
        b"ARC-Result-Code: 302\r\nARC-Checksum: ab12\r\nARC-Location: /new\r\n"
    )
    assert arc_v2_headers in gzip.decompress(first_output)


def test_revisits_respect_precedence_and_min_payload_size(spark, arc_folder, tmp_path):
    output_dir = str(tmp_path / "warc")
    precedence = when(col("date") > "1999", 1)
    convert_arc_to_warc(
        spark, str(arc_folder), output_dir, precedence, min_revisit_bytes=1
    )
    revisits_df = with_originals(read_warc(spark, output_dir), ["url"]).where(
        "record_type = 'revisit'"
    )
    assert collect_tuples(revisits_df, "url", "original.url") == [
        ("http://a.example/", "http://d.example/"),
        ("http://d.example/", "http://d.example/"),
    ]


def test_reads_concatenated_arc_files_with_mixed_versions():
    records = list(read_arc(io.BytesIO(b"".join([*ARC_V2_RECORDS, *ARC_V1_RECORDS]))))
    assert [len(record.fields) for record in records] == [10] * 5 + [5] * 5


# Each archive is intentionally corrupted.
MALFORMED_ARCHIVES = {
    "cut_off": b"".join(ARC_V1_RECORDS)[:-9],
    "no_description": ARC_V1_RECORDS[1],
    "unknown_version": ARC_V1_RECORDS[0].replace(b"1 0 Test", b"3 0 Test"),
    "wrong_version": ARC_V2_RECORDS[0] + ARC_V1_RECORDS[1],
    "bad_date": ARC_V1_RECORDS[0]
    + ARC_V1_RECORDS[1].replace(b"19961104", b"19961304", 1),
    "negative_length": ARC_V1_RECORDS[0]
    + b"http://a.example/ - 19961104 text/html -1\n",
}


@pytest.mark.parametrize("content", MALFORMED_ARCHIVES.values(), ids=MALFORMED_ARCHIVES)
def test_rejects_malformed_arc_file(content):
    with pytest.raises(ArchiveError, match="at offset"):
        list(read_arc(io.BytesIO(content)))


def test_rejects_corrupt_warc_record():
    valid_record = gzip.decompress(pack_record({"WARC-Type": "resource"}, b"content"))
    for corrupt_record in (
        valid_record[1:],
        valid_record[:-1],
        valid_record[:20],
        valid_record.replace(b"content", b"contend"),
    ):
        with pytest.raises(ArchiveError):
            list(read_records(io.BytesIO(corrupt_record)))


def test_conversion_error_includes_file_name(spark, arc_folder, tmp_path):
    (arc_folder / "bad.arc").write_bytes(MALFORMED_ARCHIVES["cut_off"])
    with pytest.raises(PythonException, match="bad.arc"):
        convert_arc_to_warc(spark, str(arc_folder), str(tmp_path / "warc"))


def test_handles_empty_input_folder(spark, tmp_path):
    assert convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "warc")).isEmpty()
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
