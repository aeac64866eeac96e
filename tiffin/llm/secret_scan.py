"""Compression-based secret detection.

Identifiers reuse words from nearby or other code and so compress well, while keys do not. Each
candidate string in a sensitive context is appended to its surrounding text and compressed with
zstandard, using a dictionary of identifiers. It is reported if it compresses about as poorly as
random data.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    explode,
    expr,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tiffin.llm.corpus import text_or_empty
from tiffin.llm.tasks import ship_library

# Minimum ratio of a string's compressed size to that of its random permutations to report it.
MIN_NOVELTY = 0.95
# Number of the corpus's most frequent words to include in the compression dictionary.
DICTIONARY_WORDS = 8192

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

# Words common in credential-related identifiers and placeholders.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application authentication authorization backend
    base bearer bucket buffer cache callback certificate change client cluster config configuration
    connection content context controller cookie create credential current customer database decode
    default delete description development directory domain dummy enabled encode encryption endpoint
    environment error example expiration expires factory field file format from function generate
    get handler header here host identifier identity index information insert instance interval
    invalid key length load local location manager maximum message method minimum module name
    number object option parameter password path placeholder policy prefix primary private process
    production profile project property provider public read redacted refresh region replace
    repository request required reset resource response sample secret security server service
    session settings signature source storage store string system temporary test timeout token
    type update user username validate validation value variable verify version with your""".split()

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

# Marks the rest of a line as sensitive: a keyword, the username in a URL, or a known key prefix.
_SECRET_KEYWORD = re.compile(
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credential|key|auth|bearer|signature|session)"
    r"|://[^\s/:@]{1,64}:"
    r"|\b(?=gh[opsu]_|github_pat_|glpat-|[sr]k[-_]|xox[abp]-|AIza|eyJ|npm_|hf_)",
    re.ASCII,
)
_MAX_KEYWORD_DISTANCE = 48
_MIN_CANDIDATE_LENGTH = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9][A-Za-z0-9+/_.~-]{14,}[A-Za-z0-9+/]=*")
_KEY_BLOCK = re.compile(
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/\s]*[A-Za-z0-9+/]=*)"
)

_CONTEXT_SIZE = 256
_SHUFFLES = 3
_SPANS = "array<struct<start: long, end: long, kind: string, is_base: boolean, novelty: double>>"


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    is_base: bool
    novelty: float


class SecretScanner:
    """Scans individual texts using a compression dictionary of ``words``, most frequent first."""

    def __init__(
        self, words: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
    ) -> None:
        # Matches near the end of the dictionary are the cheapest to encode.
        entries = [*reversed(words), *IDENTIFIER_WORDS]
        content = "".join(
            f"{word.upper()}_{word.title()}_{word}_" for word in entries
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=19)
        self._compressor = zstandard.ZstdCompressor(
            19, dictionary, write_content_size=False
        )
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Span]:
        """Return all secret spans in ``text``, sorted by start and then by kind."""
        spans = [
            Span(*match_span, kind, True, self.novelty(text, *value_span))
            for kind, match_span, value_span in _base(text)
        ]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
        for start, end in _find_candidates(text):
            if not all(covered[start:end]):
                novelty = self.novelty(text, start, end)
                if novelty >= self._min_novelty:
                    spans.append(Span(start, end, "novel", False, novelty))
                    covered[start:end] = b"\x01" * (end - start)
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return a substring's compressed size in context, relative to its random permutations.

        Other occurrences are removed from the context, so a key used twice still scores as novel.
        """
        value = text[start:end]
        context = (
            text[end : end + _CONTEXT_SIZE]
            + text[max(start - _CONTEXT_SIZE, 0) : start]
        )
        context = context.replace(value, "")
        rng = random.Random(0)
        permutations = [
            "".join(rng.sample(value, len(value))) for _ in range(_SHUFFLES)
        ]
        base_size, actual_size, *permuted_sizes = (
            len(self._compressor.compress((context + suffix).encode()))
            for suffix in ("", value, *permutations)
        )
        return max(actual_size - base_size, 0) / max(
            sum(permuted_sizes) / _SHUFFLES - base_size, 1
        )


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Add a ``spans`` column of detected secrets to ``docs`` without shuffling the text.

    Each span has ``start`` and ``end`` (exclusive) offsets in code points, ``kind``, ``is_base``
    and ``novelty``. Spans are sorted by start, then by kind in ``KINDS`` order. Base spans are
    assignments to a password, secret, token or API key, cloud access keys, and long hex strings.
    They are always reported and may overlap. A ``novel`` span is any other string of 16 or more
    characters in a sensitive context that scores at least ``min_novelty``. ``words`` populates
    the compression dictionary and defaults to ``find_frequent_words(docs)``.

    Null or empty text has no spans, and long text is scanned in full. Rows are scanned
    independently, regardless of duplicates or ids. An existing ``spans`` column is replaced and
    all other columns are preserved. Empty input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    words = find_frequent_words(docs) if words is None else list(words)
    spans_type = to_arrow_type(DataType.fromDDL(_SPANS))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(words, min_novelty)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], spans_type)

    scan_udf = arrow_udf(scan_batches, _SPANS)
    return docs.withColumn("spans", scan_udf(make_valid_utf8(text_or_empty())))


def find_frequent_words(docs: DataFrame, top_n: int = DICTIONARY_WORDS) -> list[str]:
    """Return the ``top_n`` most frequent words in ``docs``, splitting identifiers into words.

    Only letter sequences are counted, so a frequently copied key does not enter the dictionary.
    """
    words = regexp_extract_all(text_or_empty(), lit("[A-Za-z][a-z]{3,23}"), 0)
    grouped = docs.select(explode(words).alias("word")).groupBy(
        lower("word").alias("word")
    )
    top_words = grouped.count().orderBy(desc("count"), "word").limit(top_n)
    # Collecting ``top_words`` directly would pull every partition's top words to the driver.
    return top_words.agg(
        expr("sort_array(collect_list(struct(-count, word))).word")
    ).first()[0]


def _base(text: str) -> Iterator[tuple[str, tuple[int, int], tuple[int, int]]]:
    """Yield the kind, full match span and secret value span of each base pattern match."""
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT.finditer(text):
            if len(match[1]) >= 6:
                yield "assign", match.span(), match.span(1)
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield kind, match.span(), match.span()


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of private key bodies and long strings shortly after a keyword on its line."""
    yield from (block.span(1) for block in _KEY_BLOCK.finditer(text))
    last_end = 0
    for keyword in _SECRET_KEYWORD.finditer(text):
        search_end = keyword.end() + _MAX_KEYWORD_DISTANCE + _MIN_CANDIDATE_LENGTH
        if (line_end := text.find("\n", keyword.end(), search_end)) >= 0:
            search_end = line_end
        while match := _CANDIDATE.search(
            text, max(keyword.end(), last_end), search_end
        ):
            start, last_end = _CANDIDATE.match(text, match.start()).span()
            yield start, last_end
