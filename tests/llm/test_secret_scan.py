"""Test secret scanning. All keys and passwords are fake and come from a seeded random generator."""

import random
import re
import string

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_by_id,
    create_documents_df,
    collect_results,
)
from tiffin.llm.secret_scan import SecretScanner, find_secrets, find_frequent_words

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def base_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[0])


def generate_fake_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def novel(scanner, text):
    return [
        text[span.start : span.end] for span in scanner.scan(text) if not span.is_base
    ]


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(14)
    fragments = [
        *"  ==:\"'\nxé\U0001f35c",
        "Token",
        "toKen",
        "API_KEY",
        "passwd=",
        "secret: ",
    ]
    fragments += ["AKIA", "AKIAMADEUP00", "MADEUP00", "0123456789ab", "abcdef" * 3]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(16)))) for n in range(1500)
    ]
    rows += [(-1, "key " * 100_000 + "0f" * 12), *rows[:20], *EDGE_CASE_ROWS]
    actual = collect_results(
        find_secrets(create_documents_df(spark, rows, "spans")), "spans"
    )
    assert sort_by_id(
        (doc_id, [span[:3] for span in spans if span.is_base])
        for doc_id, spans in actual
    ) == sort_by_id((doc_id, base_spans(text)) for doc_id, text in rows)


@pytest.mark.parametrize(
    "template, prefix",
    [
        ("Authorization: Bearer {}", ""),
        ("connect('postgres://app:{}@db.example/main')", ""),
        ("signing_key({0}); verify_key({0})", ""),
        ("see {} for access", "ghp_"),
        ("-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----", ""),
    ],
)
def test_detects_random_strings_in_sensitive_contexts(template, prefix):
    scanner = SecretScanner()
    for seed in range(20):
        key = prefix + generate_fake_key(seed, 20 + seed)
        assert set(novel(scanner, template.format(key))) == {key}


@pytest.mark.parametrize(
    "text",
    [
        "auth = DefaultCredentialProviderFactory()",
        "Bearer YOUR_ACCESS_TOKEN_PLACEHOLDER",
        "def quixotic_zebra_flummox(): pass\nkey = quixotic_zebra_flummox_v2",
        f"the picture's id is {generate_fake_key(1)}",
        f"this line names a key\n{generate_fake_key(2)}",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(text):
    assert novel(SecretScanner(), text) == []


def test_priming_compressor_with_corpus_words_suppresses_false_positives(spark):
    docs_df = create_documents_df(
        spark, enumerate(["wobblyFrobnicator", "wobbly_quagmire", "Wobbly quagmire"])
    )
    words = find_frequent_words(docs_df)
    assert words == ["wobbly", "quagmire", "frobnicator"]
    text = "key = FrobnicatorQuagmire"
    assert novel(SecretScanner(), text) and not novel(SecretScanner(words), text)


def test_handles_empty_input(spark):
    assert collect_results(find_secrets(create_documents_df(spark, []))) == []
