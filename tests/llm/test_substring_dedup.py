"""Test suffix automata and substring deduplication against a brute-force n-gram search."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_by_id,
    create_documents_df,
    generate_words,
    rank,
    collect_results,
    split_words,
)
from tiffin.llm.substring_dedup import remove_repeated_spans
from tiffin.llm.suffix_automaton import SuffixAutomaton


def build_corpus(width):
    rng = random.Random(3)
    source_words = generate_words(rng, 30_000)

    def sample_excerpt():
        start = rng.randrange(8 * width)
        return source_words[
            start : start + rng.choice([width - 1, width, width + 1, 3 * width])
        ]

    texts = [
        [*sample_excerpt(), *generate_words(rng, rng.randrange(3)), *sample_excerpt()]
        for _ in range(60)
    ]
    texts += [
        source_words,
        source_words[100:],
        ["echo"] * 3 * width,
        ["echo"] * 2 * width,
    ]
    texts.append([f"own{n}" for n in range(width)] * 2)
    rng.shuffle(texts)
    rows = [
        (n - 5, rng.choice([" ", "\n\t"]).join(words)) for n, words in enumerate(texts)
    ]
    return [
        *rows,
        *rows[:9],
        (None, rows[0][1]),
        (-5, f"same id {rows[0][1]}"),
        *EDGE_CASE_ROWS,
    ]


def brute_force_substring_duplicates(rows, width):
    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_rank_by_ngram = {}
    for doc_id, text in sort_by_id(rows):
        for ngram in get_ngrams(split_words(text)):
            first_rank_by_ngram.setdefault(ngram, rank(doc_id))
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            n
            for n, ngram in enumerate(get_ngrams(words))
            if first_rank_by_ngram[ngram] < rank(doc_id)
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + width)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append((doc_id, remaining_words, sorted(removed_positions)))
    return sort_by_id(expected)


def test_matching_statistics_match_brute_force():
    rng = random.Random(4)

    def generate_text():
        return bytes(rng.choices(b"aabc", k=rng.randint(1, 25)))

    def to_words(text):
        return [bytes([letter]) for letter in text]

    for _ in range(300):
        passages, query = [
            (rng.randrange(4), generate_text()) for _ in range(4)
        ], generate_text() + b"za"
        original = SuffixAutomaton.of(
            (doc_id, to_words(text)) for doc_id, text in passages
        )
        deserialized, cutoff_id = SuffixAutomaton.from_bytes(
            original.to_bytes()
        ), rng.randrange(5)
        earlier_text = b"|".join(
            text for doc_id, text in passages if doc_id < cutoff_id
        )
        assert deserialized.matching_statistics(to_words(query), cutoff_id) == [
            max(
                length
                for length in range(end + 1)
                if query[end - length : end] in earlier_text
            )
            for end in range(1, len(query) + 1)
        ]


@pytest.mark.parametrize(
    "width, broadcast_bytes", [(50, 10**8), (4, 0)], ids=["broadcast", "fetched"]
)
def test_removes_only_ngrams_seen_in_earlier_documents(spark, width, broadcast_bytes):
    rows = build_corpus(width)
    docs_df = create_documents_df(spark, rows, "removed_spans")
    deduplicated_df = remove_repeated_spans(docs_df, width, 10 * width, broadcast_bytes)
    assert brute_force_substring_duplicates(rows, width) == sort_by_id(
        (doc_id, split_words(text), [pos for span in spans for pos in range(*span)])
        for doc_id, text, spans in collect_results(
            deduplicated_df, "text", "removed_spans"
        )
    )


def test_merges_adjacent_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c"), (2, "d e f"), (3, " x\n\na  b c d e f\ty\n"), (4, None)]
    deduplicated_df = remove_repeated_spans(
        create_documents_df(spark, rows), min_words=3
    )
    *_, deduplicated_row, null_text_row = collect_results(
        deduplicated_df, "text", "removed_spans"
    )
    assert deduplicated_row == (3, " x\n\ny\n", [(1, 7)]) and null_text_row == (
        4,
        "",
        [],
    )


def test_handles_empty_input(spark):
    assert collect_results(remove_repeated_spans(create_documents_df(spark, []))) == []
