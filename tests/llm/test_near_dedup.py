"""Tests for near-duplicate detection, with an all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    sort_by_id,
    create_documents_df,
    generate_words,
    rank,
    collect_results,
    split_words,
)
from tests.rows import collect_tuples
from tiffin.llm.minhash import MinHash
from tiffin.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    build_leader_blocks,
)


def build_corpus(shingle_size):
    """Build a corpus that exercises the Jaccard similarity threshold.

    Includes a chain of transitive matches, many variants near the threshold, and pairs exactly at
    and just below it.
    """
    rng = random.Random(2)
    long_text = generate_words(rng, 40_000)
    base = generate_words(rng, 50 * shingle_size)
    texts = [long_text[10 * n : 10 * n + 120] for n in range(12)]
    for _ in range(90):
        mutated_positions = set(rng.sample(range(len(base)), rng.randint(2, 5)))
        texts.append(
            [
                f"x{rng.random()}" if n in mutated_positions else w
                for n, w in enumerate(base)
            ]
        )
    for prefix, num_shingles in (("a", 8), ("a", 10), ("b", 79), ("b", 100)):
        texts.append([f"{prefix}{n}" for n in range(num_shingles + shingle_size - 1)])
    texts += [long_text, long_text[500:], ["One"], ["oNE"], ["É"], ["é"]]
    texts += [["many", "copies"]] * 40
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
    roots = [doc_id for doc_id, _ in rows]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_root, max_root = sorted([roots[i], roots[j]], key=rank)
            roots = [min_root if root == max_root else root for root in roots]
    return sort_by_id(
        (doc_id, len(shingles), root, doc_id == root)
        for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots)
    )


@pytest.mark.parametrize(
    "width, block_bytes", [(2, 20_000), (5, 10**9)], ids=["tiled", "whole"]
)
def test_connected_components_match_brute_force(spark, width, block_bytes):
    rows = build_corpus(width)
    result_df = find_near_duplicates(
        create_documents_df(spark, rows, "kept"), MinHash(width), block_bytes
    )
    assert collect_results(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(rows, width)


def test_splits_skewed_group_into_balanced_blocks_with_one_leader_each(spark):
    followers_df = spark.range(2, 3004).selectExpr(
        "bigint(id < 4) AS leader", "id AS node", "1000 AS weight"
    )
    blocks_df = build_leader_blocks(followers_df, block_bytes=100_000)
    leaders_df = blocks_df.where("node = leader")
    assigned_df = blocks_df.where("node <> leader")
    assert collect_tuples(leaders_df, "leader", "block") == [
        *[(0, n) for n in range(30)],
        (1, 0),
    ]
    assert collect_tuples(assigned_df, "leader", "node") == collect_tuples(
        followers_df, "leader", "node"
    )
    assert max(
        collect_tuples(assigned_df.groupBy("leader", "block").count(), "count")
    ) < (140,)


def test_minhash_estimates_jaccard_similarity():
    minhash, estimates = MinHash(1), []
    for pair_id in range(200):
        words = [f"{pair_id}-{n}".encode() for n in range(100)]
        left, right = map(
            minhash.signature, map(minhash.shingle_hashes, (words[:90], words[10:]))
        )
        estimates.append(np.mean(left == right))
        assert (minhash.buckets(left) == minhash.buckets(right)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx((0.8 * 0.2 / 252) ** 0.5, rel=0.2)


def test_keeps_one_row_per_connected_component(spark):
    rows = [*EDGE_CASE_ROWS, (1, "A  text without an ID"), (2, "a text without an id")]
    deduplicated_rows = collect_results(
        drop_near_duplicates(create_documents_df(spark, rows))
    )
    assert deduplicated_rows == list(zip([1, 9001, 9002, 9003, 9004, 9005, 9005]))


def test_empty_input_returns_no_rows(spark):
    assert collect_results(find_near_duplicates(create_documents_df(spark, []))) == []
