"""Tests for source mixing: target sizes, sampling rates, and rounding rates to copy counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_by_id,
    create_documents_df,
    collect_results,
    split_words,
)
from tests.rows import create_df
from tiffin.llm.mixing import compute_capped_targets, mix_sources, plan_mix
from tiffin.llm.queries import cycling_weights
from tiffin.operators import narrowing

SOURCE_EXPR = """CASE WHEN doc_id % 100 = 7 THEN 'tiny' WHEN doc_id % 10 < 6 THEN 'Hot'
    WHEN doc_id % 10 < 8 THEN 'é' WHEN doc_id % 10 = 8 THEN 'a' END AS source"""


@pytest.fixture
def docs(spark):
    rng = random.Random(7)
    rows = [
        (n, "word " * (100_000 if n == 0 else rng.randint(1, 900))) for n in range(1000)
    ]
    return create_documents_df(spark, [*rows, *EDGE_CASE_ROWS], "copies").selectExpr(
        "*", SOURCE_EXPR
    )


def compute_targets(spark, sizes, weights):
    rows = [(source, size, weights.get(source)) for source, size in sizes.items()]
    sources_df = create_df(spark, "source string, source_size bigint, weight int", rows)
    return dict(
        compute_capped_targets(sources_df, 3).select("source", "target").collect()
    )


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0, "unwanted": 0}
    weights = {"a": 1, "b": 1, "c": 2, "empty": 5}
    targets = compute_targets(spark, sizes, weights)
    assert targets == {"a": 30, "b": 300, "c": 670, "empty": 0, "unwanted": 0}
    with pytest.raises(ValueError):
        compute_targets(spark, sizes, {"a": -1})


def test_exponentially_tilted_rates_meet_targets_and_determine_copies(
    spark, docs, as_on_a_cluster
):
    plan = plan_mix(docs, cycling_weights).collect()
    sizes = Counter()
    for entry in plan:
        assert entry.size == len(split_words(entry.row.text))
        assert math.floor(entry.rate) <= entry.copies <= math.ceil(entry.rate) <= 3
        assert entry.size or not entry.copies
        sizes[entry.row.source] += entry.size
    assert len(plan) == docs.count()

    targets = compute_targets(
        spark, sizes, {"Hot": 1, "a": 2, "tiny": 3, "é": 1, None: 2}
    )
    for source, target in targets.items():
        source_plan = [entry for entry in plan if entry.row.source == source]
        assert {(entry.source_size, entry.target) for entry in source_plan} == {
            (sizes[source], target)
        }
        assert sum(entry.rate * entry.size for entry in source_plan) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(entry.copies * entry.size for entry in source_plan) == pytest.approx(
            target, abs=450
        )
        tilts = [
            math.log(entry.rate) / entry.size
            for entry in source_plan
            if 0 < entry.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))

    mixed_rows = collect_results(mix_sources(docs.repartition(5), cycling_weights))
    assert mixed_rows == sort_by_id(
        (entry.row.doc_id,) for entry in plan for _ in range(entry.copies)
    )


def test_excludes_sources_without_a_weight(docs):
    copies = Counter(collect_results(mix_sources(docs, {"tiny": 1})))
    assert copies == {(n,): 3 for n in range(7, 1000, 100)}


def test_meets_targets_when_sources_exceed_broadcast_threshold(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", 0)
    docs = spark.range(2 * 120_000).selectExpr(
        "id AS doc_id",
        "format_string('%06d', id div 2) AS source",
        "'three plain words' AS text",
    )
    plan_df = plan_mix(docs, cycling_weights)
    sampled_sizes_df = plan_df.groupBy("row.source", "target").agg(
        expr("sum(size * copies) AS taken")
    )
    source_counts = (
        sampled_sizes_df.groupBy(expr("int(source) % 3"), "target", "taken")
        .count()
        .collect()
    )
    assert sorted(source_counts) == [
        (0, 3, 3, 40_000),
        (1, 6, 6, 40_000),
        (2, 9, 9, 40_000),
    ]


def test_empty_input_returns_no_rows(docs):
    assert collect_results(mix_sources(docs.where("false"), cycling_weights)) == []
