"""A word-level generalized suffix automaton for computing matching statistics over passages.

Uses the online construction from Blumer et al., "The Smallest Automaton Recognizing the Subwords
of a Text" (1985). The automaton has fewer than two states and three transitions per word.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

_NO_STATE = -1
_NO_OWNER = 2**63 - 1


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every word n-gram in its passages and tracks the first document containing it."""

    vocabulary: dict[bytes, int]
    # Maps ``word_id * n_states + state`` to the next state.
    transitions: dict[int, int]
    # Indexed by state: the length of its longest n-gram, its suffix link, and the smallest id
    # of a document that contains its n-grams.
    lengths: list[int]
    links: list[int]
    owners: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> SuffixAutomaton:
        """Build an automaton from ``(doc_id, words)`` pairs."""
        vocabulary: dict[bytes, int] = {}
        builder = _Builder()
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            state = 0
            for word in words:
                state = builder.extend(
                    state, vocabulary.setdefault(word, len(vocabulary)), doc_id
                )
        n_states = len(builder.lengths)
        transitions = {
            word_id * n_states + state: target
            for state, state_transitions in enumerate(builder.moves)
            for word_id, target in state_transitions.items()
        }
        return cls(
            vocabulary, transitions, builder.lengths, builder.links, builder.owners
        )

    def matching_statistics(self, words: Iterable[bytes], before: int) -> list[int]:
        """Return the longest match length ending at each word, over doc ids below ``before``."""
        transitions = self.transitions
        first_doc_ids = self.owners
        lengths, links = self.lengths, self.links
        n_states = len(lengths)
        unknown_word_id = len(self.vocabulary)
        match_lengths, state, match_length = [], 0, 0
        for word in words:
            word_offset = self.vocabulary.get(word, unknown_word_id) * n_states
            while True:
                target = transitions.get(word_offset + state)
                if target is not None and first_doc_ids[target] < before:
                    state, match_length = target, match_length + 1
                    break
                if state == 0:
                    break
                state = links[state]
                match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths

    def to_bytes(self) -> bytes:
        word_ids, states = np.divmod(
            np.fromiter(self.transitions, np.int64), len(self.lengths)
        )
        columns = (
            word_ids,
            states,
            list(self.transitions.values()),
            self.lengths,
            self.links,
        )
        stream = io.BytesIO()
        np.save(stream, np.frombuffer(b" ".join(self.vocabulary), np.uint8))
        np.save(stream, np.array(self.owners, np.int64))
        for column in columns:
            np.save(stream, np.diff(column, prepend=0).astype(np.int32))
        return zstandard.compress(stream.getvalue())

    @classmethod
    def from_bytes(cls, serialized: bytes) -> SuffixAutomaton:
        stream = io.BytesIO(zstandard.decompress(serialized))
        vocabulary = {
            word: idx for idx, word in enumerate(np.load(stream).tobytes().split())
        }
        first_doc_ids = np.load(stream)
        word_ids, states, targets, lengths, links = (
            np.load(stream).cumsum(dtype=np.int64) for _ in range(5)
        )
        transitions = dict(
            zip((word_ids * len(lengths) + states).tolist(), targets.tolist())
        )
        return cls(
            vocabulary,
            transitions,
            lengths.tolist(),
            links.tolist(),
            first_doc_ids.tolist(),
        )


class _Builder:
    """Online builder. Add passages by ascending doc id so each state records its first document."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.lengths = [0]
        self.links = [_NO_STATE]
        self.owners = [_NO_OWNER]

    def extend(self, state: int, word_id: int, doc_id: int) -> int:
        """Append one word to the current passage and return the resulting state."""
        transitions, links = self.moves, self.links
        if word_id in transitions[state]:
            return self._exact_target(state, word_id)
        new_state = self._add({}, self.lengths[state] + 1, 0, doc_id)
        while state != _NO_STATE and word_id not in transitions[state]:
            transitions[state][word_id] = new_state
            state = links[state]
        if state != _NO_STATE:
            links[new_state] = self._exact_target(state, word_id)
        return new_state

    def _exact_target(self, state: int, word_id: int) -> int:
        """Transition on ``word_id``, cloning the target if it also represents longer n-grams."""
        transitions, links = self.moves, self.links
        target = transitions[state][word_id]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(
            dict(transitions[target]), length, links[target], self.owners[target]
        )
        links[target] = clone
        while state != _NO_STATE and transitions[state].get(word_id) == target:
            transitions[state][word_id] = clone
            state = links[state]
        return clone

    def _add(
        self, transitions: dict[int, int], length: int, link: int, doc_id: int
    ) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(link)
        self.owners.append(doc_id)
        return len(self.moves) - 1
