"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_by_id,
    create_documents_df,
    generate_words,
    collect_results,
)
from tiffin.llm.pii import (
    estimate_labeler_accuracies,
    detect_pii,
    extract_candidate_spans,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(11)
    parts = [
        *"  ..--++@@()\n07aé\U0001f35c",
        "a.b@c.de",
        "x@y",
        "10.0.0.1",
        "256",
        "000255",
    ]
    parts += ["4111 1111 1111 1111", "000000000000", "+1 (555) 010-0199", "+4930123456"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(16)))) for n in range(1500)]
    rows += [*rows[:20], (None, "a@b.cd"), (3, "10.0.0.2"), *EDGE_CASE_ROWS]
    results = collect_results(
        detect_pii(create_documents_df(spark, rows, "spans")), "spans"
    )
    assert sort_by_id(
        (doc_id, [span[:3] for span in spans if span.is_base])
        for doc_id, spans in results
    ) == sort_by_id((doc_id, base_spans(text)) for doc_id, text in rows)


def test_classifier_detects_pii_from_labeler_agreement_without_false_positives(spark):
    pii_cases = [
        ("Kind regards, ", "Maria Garcia", "name"),
        ("Please call ", "(415) 555-0134", "phone"),
        ("SSN: ", "123-45-6789", "national_id"),
        ("Pay into account ", "DE89 3704 0044 0532 0130 00", "iban"),
        ("Write to ", "jane [at] example [dot] org", "email"),
        ("Deliver to ", "12 Linden Street", "address"),
        ("Login from ", "2001:db8::8a2e:370:7334", "ip"),
        ("My card is ", "4111 1111 1111 1112", "card"),
    ]
    clean_texts = [
        "Released under the General Public License.",
        "Invoice 123-45-6789 left at 12:30:45, and version 300.1.2.3 is out.",
        " ".join(generate_words(random.Random(12), 3000)).title(),
        "a" * 200_000
        + " @ "
        + "7" * 200_000
        + " dot "
        + "1 " * 100_000
        + "+1"
        + "(" * 100_000,
    ]
    texts = [f"{prefix}{value}." for prefix, value, _ in pii_cases] + clean_texts
    results = collect_results(
        detect_pii(create_documents_df(spark, enumerate(texts))), "text", "spans"
    )
    assert [
        [(text[s.start : s.end], s.kind) for s in spans] for _, text, spans in results
    ] == [
        *([case[1:]] for case in pii_cases),
        *([] for _ in clean_texts),
    ]


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(13)
    true_accuracies = np.array([0.92, 0.8, 0.7, 0.6, 0.85])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < true_accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracies, _ = estimate_labeler_accuracies(
        patterns, np.ones((len(patterns), 1)), counts
    )
    assert estimated_accuracies == pytest.approx(true_accuracies, abs=0.02)


def test_candidate_extraction_uses_no_python_udfs(spark):
    plan = (
        extract_candidate_spans(create_documents_df(spark, EDGE_CASE_ROWS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_empty_input_returns_no_rows(spark):
    assert collect_results(detect_pii(create_documents_df(spark, []))) == []
