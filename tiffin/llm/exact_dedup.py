"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its document digests into a run. Each tree level merges ``fan_in`` adjacent
runs and reduces duplicate texts to their highest-ranked row. A plain merge tree would send all
digests to one final task, so each level also partitions its runs into ``fan_in`` digest ranges
that are merged in parallel. Each task therefore holds about one partition's worth of entries,
and even a text with millions of duplicates takes at most one entry per run.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from tiffin.llm.corpus import (
    ROW_KEY,
    join_results,
    select_one_row_per_key,
    original_id,
    row_key,
    text_or_empty,
)
from tiffin.llm.tasks import map_groups, map_partitions
from tiffin.operators.joins import join_dimension
from tiffin.session import Workspace, materialize_as_table

FAN_IN = 4


class _Entry(NamedTuple):
    """A text's dedup key and current survivor. Entries sort by key, then preferred row first."""

    digest: bytes
    length: int
    witness: int
    minus_chars: int
    doc: int
    text_key: int
    copies: int


_DEDUP_KEY = ("digest", "length", "witness")
_PACKED_ENTRY = struct.Struct("<32s6q")
_RUN_SEGMENT_SCHEMA = "run long, digest_range long, entries binary"
_SURVIVOR_SCHEMA = "digest binary, length long, witness long, keep_doc long, keep_key long, group_size long"


def without_white_space(text: Column) -> Column:
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    fan_in: int = FAN_IN,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_digest`` (hex) to ``docs``.

    Texts are duplicates if they match after ``normalize``; null and blank texts form one group.
    Each group's survivor is the row with the most code points, with ties broken by smallest
    ``doc_id`` (nulls last), then by text hash. Identical rows all count toward ``group_size``, and
    every copy of the survivor is marked ``kept``. Long text is compared in full. Output columns
    replace input columns of the same name; all others are preserved. Empty input returns no rows.

    To guard against collisions of the 32-byte ``digest``, each merge also compares the length and
    an independent hash of the normalized text. Texts that differ in either stay in separate groups.
    """
    return join_results(docs, _find_duplicate_groups(docs, normalize, fan_in, digest))


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unchanged row per ``find_exact_duplicates`` group."""
    return select_one_row_per_key(
        docs, _find_duplicate_groups(docs, normalize, FAN_IN, sha256).where("kept")
    )


def _find_duplicate_groups(
    docs: DataFrame,
    normalize: Callable[[Column], Column],
    fan_in: int,
    digest: Callable[[Column], Column],
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalized = docs.select(
        *row_key(),
        (-F.length(text_or_empty())).alias("minus_chars"),
        normalize(text_or_empty()).alias("normal"),
    )
    with Workspace(docs.sparkSession) as workspace:
        entries = workspace.store(
            normalized.withColumns(
                {
                    "digest": digest(col("normal")),
                    "length": octet_length("normal").cast("long"),
                    "witness": xxhash64("normal"),
                    "copies": lit(1),
                }
            ).select(*_Entry._fields)
        )
        groups = join_dimension(
            entries, _merge_tree(entries, fan_in), _DEDUP_KEY
        ).select(
            *ROW_KEY,
            original_id(col("keep_doc")).alias("keep_id"),
            "group_size",
            expr("doc = keep_doc AND text_key = keep_key").alias("kept"),
            lower(F.hex("digest")).alias("text_digest"),
        )
        return materialize_as_table(groups.distinct())


def _merge_tree(entries: DataFrame, fan_in: int) -> DataFrame:
    """Reduce materialized ``entries`` to ``_SURVIVOR_SCHEMA`` rows, with one leaf per partition."""
    max_partition_id = (
        entries.select(spark_partition_id().alias("leaf")).agg(F.max("leaf")).first()[0]
    )
    leaves, levels = (max_partition_id or 0) + 1, 1
    while fan_in**levels < leaves:
        levels += 1

    def count_ranges(level: int) -> int:
        return min(fan_in**level, leaves)

    sorted_entries = entries.sortWithinPartitions(*_Entry._fields)
    segments = map_partitions(
        sorted_entries,
        partial(_merge_leaf_node, leaves, fan_in, count_ranges(1)),
        _RUN_SEGMENT_SCHEMA,
    )
    group_keys = ["run", "digest_range"]
    for level in range(2, levels + 1):
        segments = map_groups(
            segments,
            group_keys,
            partial(_merge_inner_node, fan_in, count_ranges(level)),
            _RUN_SEGMENT_SCHEMA,
        )
    return map_groups(segments, group_keys, _merge_root_node, _SURVIVOR_SCHEMA)


def _merge_leaf_node(
    leaves: int, fan_in: int, ranges: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    run_id = TaskContext.get().partitionId() % leaves
    return _partition_run(_deduplicate_sorted_entries(rows), run_id // fan_in, ranges)


def _merge_inner_node(
    fan_in: int, ranges: int, key: tuple, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    run_id, _ = key
    return _partition_run(_merge_segments(pieces), run_id // fan_in, ranges)


def _merge_root_node(_: tuple, pieces: Iterator[tuple]) -> Iterator[tuple]:
    for survivor in _merge_segments(pieces):
        yield survivor.digest, survivor.length, survivor.witness, survivor.doc, survivor.text_key, survivor.copies


def _merge_segments(pieces: Iterator[tuple]) -> Iterator[_Entry]:
    return _deduplicate_sorted_entries(
        heapq.merge(*(_PACKED_ENTRY.iter_unpack(packed) for (packed,) in pieces))
    )


def _deduplicate_sorted_entries(sorted_entries: Iterable[tuple]) -> Iterator[_Entry]:
    for _, group in groupby(sorted_entries, lambda entry: entry[: len(_DEDUP_KEY)]):
        *survivor, copies = next(group)
        yield _Entry(*survivor, copies + sum(entry[-1] for entry in group))


def _partition_run(
    entries: Iterator[_Entry], run_id: int, ranges: int
) -> Iterator[tuple]:
    """Partition a sorted run into one packed segment per digest range."""

    def get_digest_range(entry: _Entry) -> int:
        return int.from_bytes(entry.digest[:8], "big") * ranges >> 64

    for range_id, segment in groupby(entries, get_digest_range):
        packed = bytearray()
        for entry in segment:
            packed += _PACKED_ENTRY.pack(*entry)
        yield run_id, range_id, packed
