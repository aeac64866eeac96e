"""Substring deduplication: remove long passages seen in earlier documents, using suffix automata.

Reference passages are split into shards of bounded size, and a suffix automaton is built for each
shard. Documents are streamed through the automata, and the matching statistics give the maximal
spans to remove.

Matching every document against every shard would be quadratic, so hashes select the reference
passages and the shards each document is matched against:

1. A window's *anchor* is its minimizer: the minimum hash of the shorter word n-grams in it. Equal
   windows have equal anchors, and the anchor changes about once every 18 positions. Windows whose
   anchor occurs in only one document are unique; the rest form the candidate *passages*.
2. Consecutive windows with the same anchor form a *bundle*. A bundle that occurs in full in an
   earlier document is routed to the first passage that contains it.
3. Only when distinct bundles share an anchor are their first occurrences compared window by window.

Hashes are used only for routing. The automata compare the actual words to decide what is removed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
)

from tiffin.llm.corpus import ROW_KEY, join_results, row_key, utf8_text
from tiffin.llm.files import create_file, open_file
from tiffin.llm.suffix_automaton import SuffixAutomaton
from tiffin.llm.tasks import chunk_by_weight, map_partitions
from tiffin.llm.word_hashes import hash_windows, hash_words, reduce_sliding_windows
from tiffin.operators.joins import join_dimension
from tiffin.operators.narrowing import BROADCAST_BYTES, broadcast_if_small
from tiffin.session import Workspace, materialize_as_table
from tiffin.storage.files import Folder

MIN_WORDS = 50
# Target shard size in words. Building an automaton of this size takes about 50 MB.
SHARD_WORDS = 100_000

# Longer passages are split into overlapping chunks, so no document can produce an oversized shard.
_WINDOWS_PER_PASSAGE = 2048
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` or more words seen in an earlier document.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id``,
    so duplicates within a document, or across rows with the same id, are kept. Matches are
    computed on the original text, before any removal. Each word is removed with its trailing
    whitespace; all other characters are preserved, and null text becomes an empty string.

    Adds ``removed_spans``: the sorted, disjoint ``start`` and ``end`` (exclusive) word offsets
    removed from the input. An existing column of that name is replaced and all others are
    preserved. Null ids sort last, long text is matched in full, and empty input returns an empty
    DataFrame.

    The automata are broadcast to the executors if their total size is at most
    ``broadcast_bytes``. Otherwise, each task reads the ones it needs from the shared folder.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        texts = docs.select(*row_key(), utf8_text().alias("text"))
        passages = workspace.store(
            _find_candidate_passages(texts, min_words, workspace)
        )
        routes = workspace.store(
            _find_reference_passages(passages, min_words, workspace)
        )

        references = join_dimension(
            passages,
            routes.selectExpr("reference AS passage").distinct(),
            ["passage"],
            "left_semi",
        )
        shards = workspace.store(
            map_partitions(
                references.select("passage", "doc", "words"),
                partial(
                    _build_shards, Folder(spark, workspace.new_path()).root, shard_words
                ),
                "reference long, shard string, shard_bytes long",
            )
        )
        passage_shards = (
            join_dimension(routes, shards, ["reference"])
            .select("passage", "shard")
            .distinct()
        )
        passages_by_shard = (
            join_dimension(passage_shards, passages, ["passage"])
            .select("shard", *ROW_KEY, "start", "words")
            .repartitionByRange("shard", *ROW_KEY, "start")
            .sortWithinPartitions("shard")
        )
        matched_spans = map_partitions(
            passages_by_shard,
            partial(
                _find_matching_spans,
                _make_shard_loader(shards, broadcast_bytes),
                min_words,
            ),
            "doc long, text_key long, start long, end long",
        )
        spans = materialize_as_table(_merge_spans(matched_spans))
    remove_udf = arrow_udf(_remove_spans, "binary")
    with_spans = join_results(
        docs, broadcast_if_small(spans), {"removed_spans": array()}
    )
    return with_spans.withColumn(
        "text", remove_udf(utf8_text(), "removed_spans").cast("string")
    )


def _find_candidate_passages(
    texts: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Return the passages in which every window's anchor also occurs in another document."""
    anchors = workspace.store(
        map_partitions(
            texts,
            partial(_list_anchors, min_words),
            "doc long, text_key long, anchors array<long>",
        )
    ).select(*ROW_KEY, explode("anchors").alias("anchor"))
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("doc") < F.max("doc")).alias("is_shared")
    )
    candidates = (
        join_dimension(
            anchors, anchor_flags.where("is_shared"), ["anchor"], "left_semi"
        )
        .groupBy(*ROW_KEY)
        .agg(collect_set("anchor").alias("anchors"))
    )
    return map_partitions(
        join_dimension(texts, workspace.store(candidates), ROW_KEY, "inner"),
        partial(_extract_passages, min_words),
        """doc long, text_key long, start long, words binary,
        bundles array<long>, anchors array<long>""",
    ).withColumn("passage", monotonically_increasing_id())


def _compute_anchors(word_hashes: np.ndarray, min_words: int) -> np.ndarray:
    """Return the anchor (minimum n-gram hash) of each window."""
    ngram_size = (min_words + 2) // 3
    return reduce_sliding_windows(
        hash_windows(word_hashes, ngram_size), min_words - ngram_size + 1, np.minimum
    ).view(np.int64)


def _bundle_starts(anchors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))


def _list_anchors(min_words: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc, text_key, text in rows:
        words = text.split()
        if len(words) >= min_words:
            anchors = _compute_anchors(hash_words(words), min_words)
            yield doc, text_key, anchors[_bundle_starts(anchors)]


def _extract_passages(min_words: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield candidate passages, compressing their words because they are shuffled several times."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for doc, text_key, text, shared_anchors in rows:
        words = text.split()
        word_hashes = hash_words(words)
        windows = hash_windows(word_hashes, min_words).view(np.int64)
        anchors = _compute_anchors(word_hashes, min_words)
        for run_start, run_end in _find_true_runs(np.isin(anchors, shared_anchors)):
            for start in range(run_start, run_end, _WINDOWS_PER_PASSAGE):
                stop = min(start + _WINDOWS_PER_PASSAGE, run_end)
                compressed_words = compress(
                    b" ".join(words[start : stop + min_words - 1])
                )
                starts = start + _bundle_starts(anchors[start:stop])
                bundles = np.add.reduceat(windows[:stop], starts)
                yield doc, text_key, start, compressed_words, bundles, anchors[starts]


def _decompress_words(compressed_words: bytes) -> list[bytes]:
    return zstandard.decompress(compressed_words).split()


def _find_reference_passages(
    passages: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Map each ``passage`` to earlier ``reference`` passages covering all its duplicate windows."""
    bundles = passages.select(
        "passage", "doc", inline(arrays_zip("bundles", "anchors"))
    )
    bundles = bundles.toDF("passage", "doc", "bundle", "anchor")
    bundle_stats = workspace.store(
        bundles.groupBy("bundle", "anchor").agg(*_doc_range_aggregates())
    )
    duplicates = bundle_stats.where("first_doc < last_doc").select(
        "bundle", "first_doc", "reference"
    )
    overlaps = _find_overlaps(bundle_stats, passages, min_words, workspace)
    references = duplicates.withColumn("is_whole", lit(True)).unionByName(
        overlaps.withColumn("is_whole", lit(False))
    )
    join_condition = expr("if(is_whole, doc > first_doc, doc = first_doc)")
    routes = join_dimension(bundles, references, ["bundle"], "inner", join_condition)
    return routes.select("passage", "reference").distinct()


def _find_overlaps(
    bundle_stats: DataFrame, passages: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Find each earlier ``reference`` that shares a window with a bundle's first occurrence."""
    multi_bundle_anchors = bundle_stats.groupBy("anchor").count().where("count > 1")
    target_bundles = (
        join_dimension(bundle_stats, multi_bundle_anchors, ["anchor"], "left_semi")
        .groupBy(col("reference").alias("passage"))
        .agg(collect_list("bundle").alias("wanted"))
    )
    expanded_bundles = map_partitions(
        passages.select("passage", "doc", "words").join(target_bundles, "passage"),
        partial(_expand_bundles, min_words),
        "passage long, doc long, bundle long, windows array<long>",
    )
    windows = workspace.store(expanded_bundles).withColumn("window", explode("windows"))
    duplicates = (
        windows.groupBy("window")
        .agg(*_doc_range_aggregates())
        .where("first_doc < last_doc")
    )
    overlaps = join_dimension(
        windows, duplicates, ["window"], "inner", expr("first_doc < doc")
    )
    return overlaps.selectExpr("bundle", "doc AS first_doc", "reference").distinct()


def _doc_range_aggregates() -> list[Column]:
    return [
        F.min("doc").alias("first_doc"),
        F.max("doc").alias("last_doc"),
        min_by("passage", "doc").alias("reference"),
    ]


def _expand_bundles(min_words: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for passage, doc, compressed_words, bundles in rows:
        word_hashes = hash_words(_decompress_words(compressed_words))
        windows = hash_windows(word_hashes, min_words).view(np.int64)
        starts = _bundle_starts(_compute_anchors(word_hashes, min_words)).tolist()
        bounds = dict(
            zip(np.add.reduceat(windows, starts).tolist(), pairwise([*starts, None]))
        )
        yield from (
            (passage, doc, bundle, windows[slice(*bounds[bundle])])
            for bundle in bundles
        )


def _build_shards(
    folder: str, shard_words: int, references: Iterator[tuple]
) -> Iterator[tuple]:
    """Write each shard's automaton to a content-addressed file, so that task retries are safe."""
    tokenized = (
        (passage, doc, _decompress_words(words)) for passage, doc, words in references
    )
    for shard in chunk_by_weight(
        tokenized, lambda reference: len(reference[2]), shard_words
    ):
        serialized = SuffixAutomaton.of(reference[1:] for reference in shard).to_bytes()
        path = f"{folder}/{hashlib.sha256(serialized).hexdigest()}"
        with create_file(path) as stream:
            stream.write(serialized)
        yield from ((passage, path, len(serialized)) for passage, _, _ in shard)


def _make_shard_loader(
    shards: DataFrame, broadcast_bytes: int
) -> Callable[[str], bytes]:
    """Return a function that tasks call to load a shard's serialized automaton."""
    files = shards.select("shard", "shard_bytes").distinct()
    if (files.agg(F.sum("shard_bytes")).first()[0] or 0) > broadcast_bytes:
        return _read_shard
    contents = map_partitions(
        files,
        lambda rows: ((path, _read_shard(path)) for path, _ in rows),
        "a string, b binary",
    )
    broadcast = shards.sparkSession.sparkContext.broadcast(dict(contents.collect()))
    return lambda path: broadcast.value[path]


def _read_shard(path: str) -> bytes:
    with open_file(path) as stream:
        return stream.read()


def _find_matching_spans(
    fetch: Callable[[str], bytes], min_words: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the maximal word spans covered by matches of at least ``min_words`` words."""
    for shard, passages in groupby(rows, itemgetter(0)):
        automaton = SuffixAutomaton.from_bytes(fetch(shard))
        for _, doc, text_key, start, words in passages:
            match_lengths = np.array(
                automaton.matching_statistics(_decompress_words(words), before=doc)
            )
            for run_start, run_end in _find_true_runs(match_lengths >= min_words):
                yield doc, text_key, start + run_start + 1 - min_words, start + run_end


def _find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and end (exclusive) of each run of consecutive true values in ``mask``."""
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans, starting a new one where a start exceeds all previous ends."""
    bounds = spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    return bounds.selectExpr(
        *ROW_KEY,
        """zip_with(
            filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]),
            filter(ends, (end, i) -> i = size(ends) - 1 OR end < starts[i + 1]),
            (start, end) -> named_struct('start', start, 'end', end)
        ) AS removed_spans""",
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, doc_spans: list[dict]) -> bytes:
        if not doc_spans:
            return text
        offsets = [word.start() for word in _WORD_AND_SPACE.finditer(text)] + [
            len(text)
        ]
        bounds = [
            0,
            *(offsets[span[key]] for span in doc_spans for key in ("start", "end")),
            None,
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        (remove_from_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)),
        texts.type,
    )
