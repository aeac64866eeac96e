"""Helpers for small test corpora. All texts, names, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.rows import create_df

# Null, empty and blank texts, a null id, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a text without an id"),
    (9004, "a row that comes twice"),
    (9004, "a row that comes twice"),
    (9005, "one of two texts"),
    (9005, "\U0001f35c the other, with É"),
]

# Names that collide with the operators' internal or output columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "text_key",
    "row",
    "node",
    "start",
    "size",
    "place",
    "count",
    "odd.name",
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (``doc_id``, ``text``) DataFrame with extra columns set to the literal ``extra``."""
    extra_exprs = [
        f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
    ]
    return (
        create_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def collect_results(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted tuples of ``doc_id`` and ``columns``, asserting extra columns are intact."""
    rows = result_df.collect()
    assert all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return sort_by_id((row.doc_id, *[row[name] for name in columns]) for row in rows)


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (rank(row[0]), repr(row)))


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random synthetic words mixed with a few high-frequency stop words."""
    syllables = "ba de fi go hu ka le mi no pu ra sé ti vo".split()
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]
