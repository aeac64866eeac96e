"""Test that the range coder, tokenizer fast path and token files reproduce exact token IDs."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_by_id,
    create_documents_df,
    generate_words,
    rank,
)
from tests.rows import collect_tuples
from tiffin.llm import range_coder, tokenizing
from tiffin.llm.queries import TOKENIZER
from tiffin.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_token_files,
    tokenizer_path,
    unpack_block,
    write_token_files,
)


@pytest.mark.parametrize("count", [0, 1, 2, 508, 509, 510, 200_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_257, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    for ids in (
        rng.integers(vocabulary, size=count),
        -rng.zipf(1.3, count) % vocabulary,
    ):
        encoded = range_coder.encode(ids, vocabulary)
        assert np.array_equal(range_coder.decode(encoded, count, vocabulary), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(8)
    transitions = rng.integers(64, size=(64, 64))
    second_order_ids = [0, 1]
    for n in range(300_000):
        second_order_ids.append(
            transitions[second_order_ids[-2], second_order_ids[-1]]
            if n % 20
            else rng.integers(64)
        )

    def bits_per_token(ids):
        return 8 * len(range_coder.encode(np.array(ids), 50_257)) / len(ids)

    assert 6 < bits_per_token(rng.integers(64, size=300_000)) < 6.5
    assert bits_per_token(np.tile(rng.permutation(1000), 300)) < 1
    assert bits_per_token(second_order_ids) < 2.5


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([5]), 5)


def test_detects_block_corruption_at_every_offset():
    block = pack_block([(7, np.arange(20, dtype="<u4")), (None, np.array([2], "<u4"))])
    assert [(doc_id, ids.tolist()) for doc_id, ids in unpack_block(block)] == [
        (7, [*range(20)]),
        (None, [2]),
    ]
    for offset in range(len(block)):
        # Corrupt the block by flipping one bit or truncating it at this offset.
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupt_block in (flipped, block[:offset]):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupt_block)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    rng, path = random.Random(9), tokenizer_path(name)
    fragments = [*"   \n\n\t\r.,.'!<sQ7é×ªµßñ\x00\x1f\x7f\x85\xa0 　́語\U0001f35c"]
    fragments += ["the", " The", "'ll", "...", "<|endoftext|>"]
    encoder = tokenizing.TextEncoder(Path(path).read_text())
    tokenizer = Tokenizer.from_file(path)
    for batch_size in (1, 2000, 2000):
        texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(batch_size)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode([t.encode() for t in texts])
        ] == expected


def test_token_files_store_all_rows_sorted_by_doc_id(spark, as_on_a_cluster, tmp_path):
    rng = random.Random(10)
    output_dir = str(tmp_path / "my files")
    path = tokenizer_path(TOKENIZER)
    rows = [
        (50 - n, " ".join(generate_words(rng, 80_000 if n == 9 else n)))
        for n in range(100)
    ]
    rows += EDGE_CASE_ROWS
    index_df = write_token_files(
        create_documents_df(spark, rows), output_dir, path, end_id=2, block_ids=600
    )
    assert index_df.count() > index_df.select("file").distinct().count() > 1

    stored_rows = collect_tuples(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, token_counts, packed_ids = zip(*stored_rows)
    assert list(starts) == [0, *accumulate(token_counts)][:-1]
    assert list(doc_ids) == sorted(doc_ids, key=rank)
    tokenizer = Tokenizer.from_file(path)
    assert sort_by_id(
        zip(doc_ids, [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids])
    ) == sort_by_id(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, rows), output_dir, path, end_id=2)


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path),
        tokenizer_path(TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
