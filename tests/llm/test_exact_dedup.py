"""Tests for exact deduplication, with brute-force grouping by normalized text as the reference."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_by_id,
    create_documents_df,
    rank,
    collect_results,
    split_words,
)
from tiffin.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def build_corpus():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab \n\U0001f35c", k=rng.randrange(7))) for _ in range(300)
    ]
    return [*enumerate([*texts, "long " * 300_000, "long" * 300_000]), *EDGE_CASE_ROWS]


def brute_force_exact_duplicates(rows):
    normalized = {text: "".join(split_words(text)) for _, text in rows}
    expected = []
    for doc_id, text in rows:
        group = [row for row in rows if normalized[row[1]] == normalized[text]]
        canonical_row = min(group, key=lambda row: (-len(row[1] or ""), rank(row[0])))
        digest = hashlib.sha256(normalized[text].encode()).hexdigest()
        expected.append(
            (
                doc_id,
                canonical_row[0],
                len(group),
                (doc_id, text) == canonical_row,
                digest,
            )
        )
    return sort_by_id(expected)


@pytest.mark.parametrize("fan_in", [2, 16], ids=["three_levels", "one_level"])
def test_tree_aggregation_matches_brute_force_groups(spark, as_on_a_cluster, fan_in):
    docs = create_documents_df(spark, build_corpus(), "kept", "KEEP_ID").repartition(7)
    result_df = find_exact_duplicates(docs, fan_in=fan_in)
    assert collect_results(
        result_df, "keep_id", "group_size", "kept", "text_digest"
    ) == brute_force_exact_duplicates(build_corpus())


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        create_documents_df(spark, build_corpus()), digest=lambda _: lit(bytes(32))
    )
    assert collect_results(result_df, "keep_id", "group_size") == [
        row[:3] for row in brute_force_exact_duplicates(build_corpus())
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    deduplicated_df = drop_exact_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS, "kept")
    )
    assert collect_results(deduplicated_df, "kept") == [
        (n, "extra") for n in (9003, 9004, 9005, 9005, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_results(find_exact_duplicates(create_documents_df(spark, []))) == []
