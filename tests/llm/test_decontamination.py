"""Tests for the positional index and decontamination, with a brute-force scan as the reference."""

import random
import re
from collections import defaultdict

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    sort_by_id,
    create_documents_df,
    generate_words,
    collect_results,
)
from tests.rows import create_df, collect_tuples
from tiffin.llm.decontamination import drop_contaminated, find_contamination
from tiffin.llm.positional_index import PositionalIndex
from tiffin.operators import narrowing

ITEM_COLUMNS = "item_id bigint, text string"


def build_corpus_and_benchmark():
    rng = random.Random(5)
    passages = [
        generate_words(rng, count)
        for count in (40, 25, 11, 10, 9, 4, 30, 30, 30, 30, 30)
    ]
    passages += [["ha"] * 12, ["Émile"], passages[0][5:20], ["the", "of"] * 5]
    texts = [
        generate_words(rng, 50_000) + passages[1],
        ["émile"],
        ["ÉMILE"],
        ["ha"] * 9,
        ["ha"] * 30,
    ]
    for _ in range(80):
        passage = rng.choice(passages)
        start = rng.choice([0, 0, 3])
        excerpt = passage[start : start + rng.choice([9, 10, 11, 40])]
        texts.append(
            [
                *generate_words(rng, rng.randrange(5)),
                *map(str.title, excerpt),
                "\U0001f35c",
            ]
        )
    rows = [
        (n, rng.choice([" ", ",\n", "_"]).join(words)) for n, words in enumerate(texts)
    ]
    items = list(enumerate(map(" ".join, passages)))
    items += [
        items[0],
        (50, None),
        (51, "?!"),
        (None, "two texts"),
        (52, "comes twice"),
    ]
    return [*rows, *EDGE_CASE_ROWS], items


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    expected = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for start in range(len(words)):
            for ngram in {
                tuple(words[start : start + size]) for size in ngram_sizes
            } & item_ids_by_ngram.keys():
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram] - {None}
        expected.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids)),
                bool(hit_positions),
            )
        )
    return sort_by_id(expected)


def test_contamination_matches_brute_force_scan(spark):
    rows, items = build_corpus_and_benchmark()
    docs = create_documents_df(spark, rows, "n_words", "contaminated")
    result_df = find_contamination(docs, create_df(spark, ITEM_COLUMNS, items))
    columns = "n_words", "hit_positions", "item_ids", "contaminated"
    assert collect_results(result_df, *columns) == brute_force_contamination(
        rows, items
    )


def test_keeps_clean_rows_with_broadcast_disabled(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", 0)
    rows, items = build_corpus_and_benchmark()
    clean_df = drop_contaminated(
        create_documents_df(spark, rows), create_df(spark, ITEM_COLUMNS, items)
    )
    assert collect_results(clean_df) == [
        row[:1] for row in brute_force_contamination(rows, items) if not row[-1]
    ]


def test_saved_index_finds_exact_and_proximity_matches(spark, tmp_path):
    texts = [
        "A red fox ran",
        "red old fox ran",
        "red very old fox ran",
        "ran red ran red",
        "go on",
    ]
    PositionalIndex.build(
        create_documents_df(spark, enumerate(texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    terms = [["red", "fox", "ran"], ["go", "go"], ["red", "absent"], [], None]
    phrases_df = create_df(spark, "phrase int, terms array<string>", enumerate(terms))
    matches_df = index.search(phrases_df, slop=1)
    assert collect_tuples(matches_df, "doc", "phrase", "positions", "exact") == [
        (0, 0, [1, 2, 3], True),
        (1, 0, [0, 2, 3], False),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark_df, benchmark_df = (
        create_df(spark, ITEM_COLUMNS, items) for items in ([], [(1, "word")])
    )
    assert (
        collect_results(
            find_contamination(create_documents_df(spark, []), benchmark_df)
        )
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "word")]), empty_benchmark_df
    )
    assert collect_results(result_df, "n_words", "contaminated") == [(1, 1, False)]
