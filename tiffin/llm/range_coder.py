"""An adaptive context-mixing range coder for token ids.

The probability of an id is a weighted sum of three predictions: its frequency so far (order 0),
the id that usually followed the previous id (order 1), and the id that usually followed the
previous two (order 2). Mixing weights are learned for each combination of prediction
confidences. The model is reset on every call, so each block can be decoded independently.

The input is split into lanes of consecutive ids. Each lane has its own 64-bit range coder, and all
lanes advance in lockstep and share the model, which lets NumPy vectorize over thousands of ids.
All arithmetic is exact, so decoding is deterministic across platforms.
"""

from __future__ import annotations

import numpy as np

MAX_VOCABULARY = 1 << 19

# Prime, so that on periodic input the lanes do not all see the same new id in the same step.
_IDS_PER_LANE = 509
_COUNT_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = np.uint64(_COUNT_BITS + _WEIGHT_BITS)
_ORDER_2_CONTEXTS = 1 << 18
# A prediction is packed as ``id * _CONFIDENCE_LEVELS + confidence``.
_CONFIDENCE_BITS = 3
_CONFIDENCE_LEVELS = 1 << _CONFIDENCE_BITS
_MIXING_CONTEXTS = 2 * _CONFIDENCE_LEVELS**2
_STEPS_PER_UPDATE = 16
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)
_FULL_RANGE = np.iinfo(np.uint64).max


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ``ids`` as each lane's 16-bit word count, then the 32-bit words, all little-endian."""
    if len(ids) == 0:
        return b""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.pad(ids, (0, n_lanes * n_steps - len(ids)))
    ids_by_step = padded.reshape(n_lanes, n_steps).T.astype(np.int32, order="C")
    model = _ProbabilityModel(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    # Each word is stored with its carry into the previous word; carries are propagated at the end.
    words = np.zeros((n_steps + 2, n_lanes), np.uint64)
    carry = np.zeros(n_lanes, bool)
    flat_words = words.reshape(-1)
    cursors = np.arange(n_lanes)
    for symbols in ids_by_step:
        model.predict()
        start, size = model.learn(symbols)
        scale = width >> _TOTAL_BITS
        offset = scale * start
        low += offset
        carry |= low < offset
        width = scale * size
        (renorm_idx,) = (width < _WORD).nonzero()
        renorm_low = _at(low, renorm_idx)
        positions = _at(cursors, renorm_idx)
        flat_words[positions] = (renorm_low >> _WORD_BITS) + _at(
            carry, renorm_idx
        ) * _WORD
        low[renorm_idx], carry[renorm_idx], cursors[renorm_idx] = (
            renorm_low << _WORD_BITS,
            False,
            positions + n_lanes,
        )
        width[renorm_idx] = _at(width, renorm_idx) << _WORD_BITS
    flat_words[cursors], flat_words[cursors + n_lanes] = (
        low >> _WORD_BITS
    ) + carry * _WORD, low % _WORD

    lengths = cursors // n_lanes + 2
    stream = words[: lengths.max()].T[np.arange(lengths.max()) < lengths[:, None]]
    while len(overflow_idx := np.flatnonzero(stream >= _WORD)):
        stream[overflow_idx] -= _WORD
        stream[overflow_idx - 1] += np.uint64(1)
    return lengths.astype("<u2").tobytes() + stream.astype("<u4").tobytes()


def decode(encoded: bytes, n_tokens: int, vocab_size: int) -> np.ndarray:
    """Decode the original ``n_tokens`` token ids from the output of ``encode``."""
    if n_tokens == 0:
        return np.empty(0, np.uint32)
    n_lanes, n_steps = _lane_shape(n_tokens)
    lengths = np.frombuffer(encoded, "<u2", n_lanes).astype(np.int64)
    stream = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.uint64)
    cursors = lengths.cumsum() - lengths + 2
    code = stream[cursors - 2] << _WORD_BITS | stream[cursors - 1]
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    model = _ProbabilityModel(vocab_size, n_lanes)
    ids_by_step = np.empty((n_steps, n_lanes), np.uint32)
    for step in range(n_steps):
        model.predict()
        scale = width >> _TOTAL_BITS
        ids_by_step[step] = symbols = model.find((code // scale).view(np.int64))
        start, size = model.learn(symbols)
        code -= scale * start
        width = scale * size
        (renorm_idx,) = (width < _WORD).nonzero()
        positions = _at(cursors, renorm_idx)
        code[renorm_idx] = _at(code, renorm_idx) << _WORD_BITS | _at(stream, positions)
        width[renorm_idx], cursors[renorm_idx] = (
            _at(width, renorm_idx) << _WORD_BITS,
            positions + 1,
        )
    return ids_by_step.T.reshape(-1)[:n_tokens]


def _at(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]``, twice as fast as fancy indexing. Indices must be in bounds."""
    return table.take(indices, mode="clip")


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // _IDS_PER_LANE)
    return n_lanes, -(-n_tokens // n_lanes)


class _NextTokenPredictor:
    """Predicts the most frequent next id for each context using a streaming majority vote."""

    def __init__(self, n_contexts: int) -> None:
        self._table = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, _at(self._table, contexts)
        self.confidence = self._entries & (_CONFIDENCE_LEVELS - 1)
        self.ids = self._entries >> _CONFIDENCE_BITS

    def learn(self, symbols: np.ndarray, hit: np.ndarray) -> None:
        increment_mask = hit & (self.confidence < _CONFIDENCE_LEVELS - 1)
        replace_mask = ~hit & (self.confidence == 0)
        entries = self._entries + increment_mask - ~hit
        entries += replace_mask * ((symbols << _CONFIDENCE_BITS) - entries)
        self._table[self._contexts] = entries


class _ProbabilityModel:
    """Assigns each id an interval in ``[0, 2 ** _TOTAL_BITS)``, separately for each lane.

    The interval size is the id's weighted order-0 frequency plus the full weighted probability
    mass of each higher order that predicts it. Intervals are ordered by id.
    """

    def __init__(self, vocab_size: int, n_lanes: int) -> None:
        self._order_1 = _NextTokenPredictor(vocab_size)
        self._order_2 = _NextTokenPredictor(_ORDER_2_CONTEXTS)
        self._previous = self._before_previous = np.zeros(n_lanes, np.int64)
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        self._credits = np.ones((3, _MIXING_CONTEXTS), np.int64)
        self._steps = 0
        self._share_counts()
        self._share_credits()

    def predict(self) -> None:
        """Look up each lane's predictions and the mixing weights for their confidences."""
        order1, order2 = self._order_1, self._order_2
        order1.predict(self._previous)
        order2.predict(
            (self._before_previous * 162_013 + self._previous) & (_ORDER_2_CONTEXTS - 1)
        )
        confidences = (order1.confidence << _CONFIDENCE_BITS) + order2.confidence
        self._situations = (2 * confidences + (order1.ids == order2.ids)).astype(
            np.int64
        )
        self._weight, self._first_mass, self._second_mass = (
            _at(row, self._situations) for row in self._mixtures
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``.

        Subtracting the higher-order mass below a target gives its position in the order-0 CDF.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        targets = targets.astype(np.int32)
        pred1 = self._order_1.ids
        pred2 = self._order_2.ids
        pred1_start = _at(self._starts, pred1) * self._weight + self._second_mass * (
            pred2 < pred1
        )
        pred2_start = _at(self._starts, pred2) * self._weight + self._first_mass * (
            pred1 <= pred2
        )
        mass_below = np.minimum(np.maximum(targets - pred1_start, 0), self._first_mass)
        mass_below += np.minimum(
            np.maximum(targets - pred2_start, 0), self._second_mass
        )
        # For values this small, float64 division truncates exactly and is faster than ``//``.
        return _at(
            self._id_at, ((targets - mass_below) / self._weight).astype(np.int64)
        )

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``ids`` and return their pre-update interval starts and sizes."""
        order1 = self._order_1
        order2 = self._order_2
        symbols = ids.astype(np.int64)
        order1_hit = order1.ids == ids
        order2_hit = order2.ids == ids
        start = _at(self._starts, symbols) * self._weight
        start += self._first_mass * (order1.ids < ids) + self._second_mass * (
            order2.ids < ids
        )
        masses = (
            _at(self._sizes, symbols) * self._weight,
            self._first_mass * order1_hit,
            self._second_mass * order2_hit,
        )
        size = masses[0] + masses[1] + masses[2]

        order1.learn(ids, order1_hit)
        order2.learn(ids, order2_hit)
        self._before_previous, self._previous = self._previous, symbols
        self._uncounted.append(symbols)
        self._steps += 1
        is_power_of_two = self._steps.bit_count() == 1
        if is_power_of_two:
            pending_symbols, self._uncounted = np.concatenate(self._uncounted), []
            self._counts += np.bincount(pending_symbols, minlength=len(self._counts))
            self._share_counts()
        if is_power_of_two or self._steps % _STEPS_PER_UPDATE == 0:
            self._credit(masses, size)
        return start.astype(np.uint64), size.astype(np.uint64)

    def _credit(self, masses: tuple[np.ndarray, ...], size: np.ndarray) -> None:
        """Decay each order's score, then add its share of the observed ids' probability."""
        self._credits -= self._credits >> 3
        for scores, mass in zip(self._credits, masses):
            np.add.at(
                scores,
                self._situations,
                (mass.astype(np.int64) << _WEIGHT_BITS) // size,
            )
        self._share_credits()

    def _share_credits(self) -> None:
        """Normalize scores to mixing weights. Order 0 gets at least 1, so any id can be encoded."""
        higher_weights = (
            self._credits[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credits.sum(axis=0)
        )
        order0_weights = (1 << _WEIGHT_BITS) - higher_weights.sum(axis=0)
        self._mixtures = np.vstack(
            [order0_weights, higher_weights << _COUNT_BITS]
        ).astype(np.int32)

    def _share_counts(self) -> None:
        remaining_mass = (1 << _COUNT_BITS) - len(self._counts)
        smoothed = 64 * self._counts + 1
        self._sizes = (1 + smoothed * remaining_mass // smoothed.sum()).astype(np.int32)
        self._starts = self._sizes.cumsum(dtype=np.int32) - self._sizes
        self._id_at = None
