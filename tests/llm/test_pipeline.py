"""End-to-end tests on a synthetic corpus with low-quality, duplicate and contaminated documents."""

import random
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    collect_results,
)
from tests.rows import create_df, collect_tuples

CLEAN_IDS = set(range(100))
LOW_QUALITY_IDS = set(range(100, 120))
DUPLICATE_IDS = {200, 201}
CONTAMINATED_ID = 300


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(15)
    texts = {
        n: " ".join(generate_words(rng, 30_000 if n == 51 else 150 + n))
        for n in CLEAN_IDS
    }
    texts |= {n: "!!! ".join(generate_words(rng, 100)).upper() for n in LOW_QUALITY_IDS}
    benchmark_text = " ".join(generate_words(rng, 20))
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        CONTAMINATED_ID: " ".join([*generate_words(rng, 200), benchmark_text]),
    }
    rows = [
        *texts.items(),
        (3, texts[3]),
        (None, " ".join(generate_words(rng, 200))),
        *EDGE_CASE_ROWS[:3],
    ]
    tables = {
        "documents": create_documents_df(
            spark, rows, "score", "kept", "contaminated", "copies"
        ).selectExpr("*", "nullif(string(doc_id % 3), '2') AS source"),
        "labels": spark.range(120).selectExpr(
            "id AS doc_id", "int(id < 100) AS quality"
        ),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return tmp_path


def test_stages_return_expected_rows_and_preserve_schema(spark, folder):
    docs, id_counts = spark.read.parquet(str(folder / "documents.parquet")), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert {
            row[1:] for row in collect_results(docs, "score", "kept", "copies")
        } == {("extra",) * 3}
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        )

    assert id_counts["quality"] == Counter(
        [*CLEAN_IDS, None, CONTAMINATED_ID, *DUPLICATE_IDS, 3]
    )
    assert id_counts["near_dedup"] == Counter([*CLEAN_IDS, None, CONTAMINATED_ID])
    assert id_counts["decontamination"] == Counter([*CLEAN_IDS, None])
    assert id_counts["mixing"].keys() < id_counts["decontamination"].keys()
    assert 1 < max(id_counts["mixing"].values()) <= 3
    assert id_counts["token_output"] == id_counts["mixing"]
    offsets, token_counts = zip(*collect_tuples(docs, "start", "n_tokens"))
    assert list(offsets) == [0, *accumulate(token_counts)][:-1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    schemas = {
        "documents": "doc_id bigint, text string, source string",
        "labels": "doc_id bigint, quality int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in schemas.items():
        create_df(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
