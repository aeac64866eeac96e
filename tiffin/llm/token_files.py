"""Read and write a tokenized corpus as compressed binary files.

A ``.tok`` file is a sequence of independently decodable blocks, each containing whole documents:

====================  ===========================================================================
header                ``TOK1``, then 32-bit integers: document count, token count, vocabulary
                      size, body size in bytes, CRC-32 of the body, CRC-32 of the decoded ids
body: document table  per document: id (64 bits), non-null id flag (8), token count (32)
body: encoded ids     token ids encoded by ``range_coder``
====================  ===========================================================================

Integers are little-endian. The Parquet table ``index`` in the same folder lists the blocks in
order. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tiffin.llm import range_coder
from tiffin.llm.corpus import ROW_KEY, row_key, utf8_text
from tiffin.llm.files import create_file, open_file
from tiffin.llm.tasks import chunk_by_weight, map_partitions
from tiffin.llm.tokenizing import ID_TYPE, text_encoder
from tiffin.operators.ordered import OrderedGroups
from tiffin.session import write_and_read
from tiffin.storage.files import Folder

# Target tokens per block. A block ends with the document that reaches this threshold.
BLOCK_IDS = 1 << 22
BLOCKS_PER_FILE = 128

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4s6I")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
_TEXT_BYTES_PER_STEP = 8 * 1024 * 1024
_BLOCKS_PER_READER = 4


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


def tokenizer_path(name: str) -> str:
    """Resolve the file ``name`` against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and write the token ids to a new ``folder``.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by a hash of the
    text. Duplicate rows are preserved. A null or empty text produces only ``end_id``, and long
    texts are never truncated. Other columns are ignored, and empty input produces only an empty
    index. ``tokenizer_file`` only needs to be accessible from the driver.

    Returns the index, with one row per block: ``file``, ``offset``, ``n_bytes``, ``n_documents``,
    ``n_ids`` and ``start`` (the block's global token offset).
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    target.require_empty()
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    # Salt the range key with the source partition id so heavily duplicated rows can span ranges.
    sorted_docs = (
        docs.select(
            *row_key(),
            spark_partition_id().alias("origin"),
            col("doc_id").cast("long"),
            utf8_text().alias("text"),
        )
        .repartitionByRange(*ROW_KEY, "origin")
        .sortWithinPartitions(*ROW_KEY)
    )
    blocks = map_partitions(
        sorted_docs.select("doc_id", "text"),
        partial(_write_partition, target.root, definition, end_id, block_ids),
        "file string, offset long, n_bytes long, n_documents long, n_ids long",
    )
    index = OrderedGroups.of(blocks, [], ["file", "offset"]).with_earlier(
        {"start": col("n_ids")}
    )
    return write_and_read(index.rows.fillna(0, "start"), target.path("index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and validate all blocks, raising ``CorruptBlockError`` if any is corrupt.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``,
    packed as little-endian unsigned 32-bit integers.
    """
    source = Folder(spark, folder)
    index = spark.read.parquet(source.path("index")).select(
        "file", "offset", "n_bytes", "start"
    )
    n_blocks = index.count()
    n_tasks = max(
        n_blocks // _BLOCKS_PER_READER,
        min(n_blocks, spark.sparkContext.defaultParallelism),
    )
    return map_partitions(
        index.repartition(max(n_tasks, 1)),
        partial(_read_blocks, source.root),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def pack_block(documents: Sequence[tuple[int | None, np.ndarray]]) -> bytes:
    """Serialize ``(doc_id, token_ids)`` pairs into a single block."""
    table = [(doc_id or 0, doc_id is not None, len(ids)) for doc_id, ids in documents]
    ids = np.concatenate([ids for _, ids in documents], dtype=ID_TYPE)
    vocab_size = int(ids.max(initial=0)) + 1
    body = np.array(table, _DOCUMENT).tobytes() + range_coder.encode(ids, vocab_size)
    sizes = len(table), len(ids), vocab_size, len(body)
    return (
        _HEADER.pack(_MAGIC, *sizes, _body_checksum(sizes, body), zlib.crc32(ids))
        + body
    )


def unpack_block(block: bytes) -> list[tuple[int | None, np.ndarray]]:
    """Validate a block from ``pack_block`` and deserialize its ``(doc_id, token_ids)`` pairs."""
    if len(block) < _HEADER.size or not block.startswith(_MAGIC):
        raise CorruptBlockError("not a token block")
    _, *sizes, body_checksum, ids_checksum = _HEADER.unpack_from(block)
    n_documents, n_ids, vocab_size, _ = sizes
    body = block[_HEADER.size :]
    if _body_checksum(sizes, body) != body_checksum:
        raise CorruptBlockError("the stored bytes do not match their checksum")
    table = np.frombuffer(body, _DOCUMENT, n_documents)
    ids = range_coder.decode(body[table.nbytes :], n_ids, vocab_size).astype(
        ID_TYPE, copy=False
    )
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    doc_ids = [doc_id if has_id else None for doc_id, has_id, _ in table.tolist()]
    return list(zip(doc_ids, np.split(ids, table["n_ids"].cumsum(dtype=np.int64)[:-1])))


def _body_checksum(sizes: Sequence[int], body: bytes) -> int:
    """Compute the body's CRC-32, including the header sizes because the decoder relies on them."""
    return zlib.crc32(body, zlib.crc32(np.array(sizes, "<u4")))


def _write_partition(
    folder: str,
    definition: Broadcast,
    end_id: int,
    block_ids: int,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    encoder = text_encoder(definition.value)
    end_token = np.array([end_id], ID_TYPE)

    def tokenize_rows() -> Iterator[tuple]:
        for batch in chunk_by_weight(
            rows, lambda row: len(row[1]) + 64, _TEXT_BYTES_PER_STEP
        ):
            doc_ids, texts = zip(*batch)
            for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                yield doc_id, np.concatenate([ids, end_token])

    blocks = enumerate(
        chunk_by_weight(tokenize_rows(), lambda doc: max(len(doc[1]), 16), block_ids)
    )
    for file_index, file_blocks in groupby(
        blocks, lambda block: block[0] // BLOCKS_PER_FILE
    ):
        filename = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}.tok"
        offset = 0
        with create_file(f"{folder}/{filename}") as stream:
            for _, block in file_blocks:
                packed = pack_block(block)
                stream.write(packed)
                yield filename, offset, len(packed), len(block), sum(
                    len(ids) for _, ids in block
                )
                offset += len(packed)


def _read_blocks(folder: str, blocks: Iterator[tuple]) -> Iterator[tuple]:
    for filename, byte_offset, n_bytes, token_offset in blocks:
        with open_file(f"{folder}/{filename}") as stream:
            block = stream.read_at(n_bytes, byte_offset)
        for doc_id, ids in unpack_block(block):
            yield doc_id, token_offset, len(ids), ids.tobytes()
            token_offset += len(ids)
