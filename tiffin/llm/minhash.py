"""MinHash signatures and exact Jaccard similarity for word shingles."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np

from tiffin.llm.word_hashes import hash_windows, hash_words

_SHINGLE_BATCH_SIZE = 256
# Probability that the signature check rejects a pair whose similarity is exactly the threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is
    ``shingle_words`` consecutive words; shorter texts form a single shingle.

    A signature holds the minima of ``bands * band_rows`` universal hash functions. A pair with
    similarity s has no matching band with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults, this is 3e-6 at s = 0.8 and 2e-9 at s = 0.85.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 42
    band_rows: int = 6
    seed: int = 0

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def similar(self, left: set, right: set) -> bool:
        """Check the Jaccard threshold exactly using integer arithmetic. Empty sets never match."""
        intersection = len(left & right)
        union = len(left) + len(right) - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
            > 0
        )

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes. ``words`` must not be empty."""
        hashes = np.sort(
            hash_windows(hash_words(words), min(self.shingle_words, len(words)))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Return the minimum of each multiply-add-shift hash ``(a * x + b) % 2**64 >> 32``."""
        multipliers, offsets, _ = self._coefficients
        keys = shingle_hashes >> np.uint64(32)
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes >> np.uint64(32)

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """Return a 63-bit LSH bucket key per band. Bands use disjoint, ascending key ranges."""
        weighted = (signature * self._coefficients[2]).reshape(
            self.bands, self.band_rows
        )
        keys_per_band = np.iinfo(np.int64).max // self.bands
        keys = weighted.sum(axis=1).view(np.int64) % keys_per_band
        return np.arange(self.bands) * keys_per_band + keys

    @staticmethod
    def sketch(signature: np.ndarray) -> bytes:
        """Return the low byte of each signature value, which is enough to count matches."""
        return signature.astype(np.uint8).tobytes()

    def may_be_similar(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the rows in ``candidates`` that match ``sketch`` in enough positions."""
        return np.count_nonzero(candidates == sketch, axis=-1) >= self._least_agreements

    @cached_property
    def _coefficients(self) -> np.ndarray:
        raw = np.random.PCG64(self.seed).random_raw(3 * self.bands * self.band_rows)
        return raw.reshape(3, -1) | np.uint64(1)

    @cached_property
    def _least_agreements(self) -> int:
        num_hashes = self.bands * self.band_rows
        match_prob = float(self.threshold)
        binomial_pmf = (
            math.comb(num_hashes, k)
            * match_prob**k
            * (1 - match_prob) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return sum(
            cdf <= _SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )
