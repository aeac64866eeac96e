"""Batch tokenization using the ``tokenizers`` library."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 32 * 1024 * 1024
_ID_LISTS = pa.large_list(pa.uint32())

# ASCII and Latin-1 letters. The byte-level regex never splits a word made of them.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Byte-level tokenizers encode each word independently. For these, texts are split at guaranteed
    word boundaries, and each distinct piece is tokenized once and cached.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_piece = _encodes_word_by_word(self._tokenizer)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spelling = {
            ord(char): pre_tokenize(char)[0][0] for char in " " + _LETTERS
        }
        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = pa.array([], _ID_LISTS)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if not self._by_piece:
            return [
                np.array(self._ids(text.decode(errors="replace")), ID_TYPE)
                for text in texts
            ]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _word_ends(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        id_lists = self._recall(
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        )
        token_offsets = id_lists.offsets.to_numpy()[offsets.searchsorted(text_offsets)]
        ids = id_lists.values.to_numpy()
        return [
            ids[start:end] for start, end in zip(token_offsets[:-1], token_offsets[1:])
        ]

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up each piece's token ids in the cache, tokenizing any misses.

        A full cache evicts its newer half, since older entries tend to be more frequent.
        """
        while self._pieces.nbytes + self._piece_ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._piece_ids = self._pieces[:half], self._piece_ids[:half]
        dict_encoded = pc.dictionary_encode(pieces)
        # Probe the batch with the cached pieces, since the batch's hash table fits in CPU cache.
        batch_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )

        (cache_misses,) = (cache_indices < 0).nonzero()
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = dict_encoded.dictionary.take(cache_misses)
        new_ids = map(self._ids_of_piece, new_pieces.to_numpy(zero_copy_only=False))
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, pa.array(new_ids, _ID_LISTS)]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return self._piece_ids.take(cache_indices).take(dict_encoded.indices)

    def _ids_of_piece(self, piece: bytes) -> list[int]:
        """Tokenize one piece, skipping pre-tokenization for plain words, which need no split."""
        text = piece.decode(errors="replace")
        if _PLAIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._ids(text)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON, cached across tasks in the same process."""
    return TextEncoder(definition)


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and all(
            map(_is_inside_one_piece, tokenizer.get_added_tokens_decoder().values())
        )
    )


def _is_inside_one_piece(added: AddedToken) -> bool:
    """Check that an added token is never split, is not a plain word and is context-independent."""
    return not (
        added.lstrip
        or added.rstrip
        or added.single_word
        or added.content.isalpha()
        or re.search(r"[\s.,]", added.content)
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data`` where the byte-level regex always splits.

    It splits between a visible character and whitespace, between a letter and a period or comma,
    and after a single newline between visible characters.
    """
    is_newline = data == ord("\n")
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    ends_visible = is_visible.copy()
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_period_or_comma = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_period_or_comma[1:]
    is_boundary[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_boundary
