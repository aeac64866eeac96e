"""Language-independent document features for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import string
from operator import eq

import numpy as np
import zstandard

# Classes may overlap: a byte counts towards the frequency of every class that contains it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "beyond_ascii": bytes(range(0x80, 0x100)),
    "full_stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "quote": b"'\"`",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+=@\\^_|~",
    "no_prose": bytes(set(string.punctuation.encode()) - set(b".,;:'\"()-")),
}
_MEMBERSHIP = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "distinct_words",
    "doubled_words",
    "distinct_lines",
    "compressed_share",
)


def text_features(text: bytes) -> np.ndarray:
    """Return the features of a UTF-8 text in ``FEATURE_NAMES`` order, or zeros if it has no words.

    Byte class frequencies are square-root transformed to give rare classes more weight.
    """
    words, lines = text.split(), text.split(b"\n")
    if not words:
        return np.zeros(len(FEATURE_NAMES))
    byte_frequencies = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(
        text
    )
    structural_features = (
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        min(len(zstandard.compress(text, level=1)) / len(text), 1),
    )
    return np.concatenate(
        [np.sqrt(_MEMBERSHIP @ byte_frequencies), structural_features]
    )
