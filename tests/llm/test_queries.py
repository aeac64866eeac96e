"""Test per-document reports on the sample corpus against SQL and Python references."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import test_pii, test_secret_scan
from tests.rows import collect_tuples
from tiffin.llm import queries
from tiffin.llm.token_files import tokenizer_path
from tiffin.specifications import load_specification

QUERIES_WITH_SPECS = (
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.exact_duplicates,
    queries.near_duplicates,
)


@pytest.fixture
def texts(sample_folder):
    rows = pq.read_table(Path(sample_folder, "documents.parquet")).to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)


@pytest.mark.parametrize("job", QUERIES_WITH_SPECS, ids=lambda job: job.__name__)
def test_job_matches_sql_specification(spark, sample_folder, job):
    result_df = job(spark, sample_folder)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            path = Path(sample_folder, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        expected = connection.sql(load_specification(job.__name__))
        assert result_df.columns == list(expected.columns)
        assert collect_tuples(result_df) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "job, plain",
    [(queries.personal_data, test_pii), (queries.secrets, test_secret_scan)],
    ids=["personal_data", "secrets"],
)
def test_span_reports_match_regex_reference(spark, sample_folder, texts, job, plain):
    for (doc_id, text), row in zip(
        texts, collect_tuples(job(spark, sample_folder)), strict=True
    ):
        spans = plain.base_spans(text)
        span_labels = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        counts = [sum(span[2] == kind for span in spans) for kind in plain.BASE_RULES]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(span_labels).encode()).hexdigest(),
        )
        assert set(span_labels) <= set(row[-1].split(","))
        assert not row[-1] or any(char.isdigit() or char == "@" for char in text)


def test_token_report_matches_reference_tokenizer(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_tuples(queries.token_round_trip(spark, sample_folder)) == expected
