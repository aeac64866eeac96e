"""64-bit hashes of words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers with good bit mixing, taken from the SplitMix64 generator.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` values."""
    return reduce_sliding_windows(hashes, window_size, _combine)


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by merging windows of doubling size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def _combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _FIRST_MULTIPLIER + right
    return (mixed ^ (mixed >> np.uint64(29))) * _SECOND_MULTIPLIER
