"""Tests for the quality classifier and its held-out accuracy. Low-quality texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    collect_results,
)
from tests.rows import create_df, collect_tuples
from tiffin.llm import quality as ranking
from tiffin.llm.corpus import read_table
from tiffin.llm.quality import (
    fit_ranker,
    sample_preference_pairs,
    train_quality_classifier,
)
from tiffin.llm.queries import quality_scores, training_labels
from tiffin.llm.text_features import text_features
from tiffin.operators import narrowing

LABEL_COLUMNS = "doc_id bigint, quality int"

NOISE_TRANSFORMS = (
    lambda words: [f"{word.upper()}!!!" for word in words],
    lambda words: [f"<td>{word}</td>" for word in words],
    lambda words: words[:1] * len(words),
)


def build_labelled_corpus():
    """Build (id, text, quality) rows in which every fourth document is low quality."""
    rng, rows = random.Random(6), []
    for n in range(240):
        words = generate_words(rng, 60_000 if n == 239 else rng.randint(20, 400))
        is_high_quality = n % 4 > 0
        rows.append(
            (
                n,
                " ".join(words if is_high_quality else NOISE_TRANSFORMS[n % 3](words)),
                int(is_high_quality),
            )
        )
    return rows


def test_classifies_unlabelled_documents_despite_edge_case_rows(spark):
    rows = build_labelled_corpus()
    docs = create_documents_df(
        spark, [*[row[:2] for row in rows], *EDGE_CASE_ROWS], "score", "strength"
    )
    labels = [(n, quality) for n, _, quality in rows[:120]]
    labels += [
        labels[1],
        (2, 0),
        (None, 0),
        (130, None),
        *[(-n, 0) for n in range(1, 50)],
    ]
    classifier = train_quality_classifier(docs, create_df(spark, LABEL_COLUMNS, labels))

    scored = collect_results(classifier.score(docs), "predicted", "score")
    assert [row[:2] for row in scored[120:240]] == [
        (n, quality) for n, _, quality in rows[120:]
    ]
    assert scored[240:243] == [(9001, 0, 0.0), (9002, 0, 0.0), (9003, 0, 0.0)]
    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, predicted, score in scored
    )
    expected = [(doc_id, "extra") for doc_id, predicted, _ in scored if predicted]
    assert collect_results(classifier.filter(docs), "score") == expected


def test_rejects_configured_fraction_of_all_documents(spark):
    rows = build_labelled_corpus()
    docs = create_documents_df(spark, [row[:2] for row in rows])
    labels_df = create_df(
        spark, LABEL_COLUMNS, [(n, quality) for n, _, quality in rows[:40]]
    )
    classifier = train_quality_classifier(docs, labels_df, reject_share=0.6)
    assert classifier.filter(docs).count() == 96


def test_broadcast_labels_skip_unlabelled_texts_without_changing_threshold(
    spark, monkeypatch
):
    rows = build_labelled_corpus()[:40]
    docs = create_documents_df(spark, [*[row[:2] for row in rows], (999, "unlabelled")])
    labels_df = create_df(
        spark, LABEL_COLUMNS, [(n, quality) for n, _, quality in rows]
    )
    with monkeypatch.context() as no_broadcast_patch:
        no_broadcast_patch.setattr(narrowing, "BROADCAST_BYTES", 0)
        expected = train_quality_classifier(docs, labels_df)

    def featurize_labelled_only(text):
        if text == b"unlabelled":
            raise ValueError("an unlabelled text was ranked")
        return text_features(text)

    monkeypatch.setattr(ranking, "text_features", featurize_labelled_only)
    assert train_quality_classifier(docs, labels_df) == expected


def test_ranker_learns_order_from_pairwise_preferences(spark):
    docs = create_documents_df(
        spark, [(n, "plain words " * 20 + "#" * 4 * n) for n in range(6)]
    )
    ranker = fit_ranker(docs, [(0, 2), (2, 5), (0, 404)])
    ranked_rows = collect_tuples(ranker.rank(docs), "strength", "doc_id")
    assert [doc_id for _, doc_id in ranked_rows] == [5, 4, 3, 2, 1, 0]


def test_training_sample_respects_max_documents(spark):
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    pairs = sample_preference_pairs(labels_df, max_documents=20)
    assert len({doc_id for pair in pairs for doc_id in pair}) == 20
    assert all(winner % 2 > loser % 2 for winner, loser in pairs)


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words"), (2, "####")]], ids=["empty", "all_good"]
)
def test_accepts_all_documents_with_equal_scores_without_preference_pairs(spark, rows):
    docs = create_documents_df(spark, rows)
    classifier = train_quality_classifier(
        docs, create_df(spark, LABEL_COLUMNS, [(1, 1)])
    )
    assert collect_results(classifier.score(docs), "score", "predicted") == [
        (n, 0.5, 1) for n, _ in rows
    ]


def test_held_out_recall_on_sample_corpus(spark, sample_folder):
    held_out_df = quality_scores(spark, sample_folder).where("held_out")
    assert held_out_df.join(training_labels(spark, sample_folder), "doc_id").isEmpty()
    evaluation_df = held_out_df.join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    recall_df = evaluation_df.groupBy("quality").agg(
        expr("avg(int(predicted = quality)) AS recall")
    )
    assert [recall > 0.97 for _, recall in collect_tuples(recall_df)] == [True, True]
