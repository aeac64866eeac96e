"""Near-duplicate detection with MinHash, LSH banding, verification and connected components.

No step materializes all pairs in a bucket or drops a large bucket:

1. Texts with identical word sequences collapse into one node. Only nodes that share a bucket
   become candidates.
2. Each bucket member is compared with the bucket's leader, its most central member. This connects
   most of a large near-duplicate cluster with one edge per member. Each leader's followers are
   hashed into blocks of bounded size, so large clusters do not cause task skew.
3. Only buckets that still span multiple components can contain a missing edge. These are split
   into tiles of bounded size, and each task checks the pairs that would merge two components.
   Pairs within the bucket's largest component are skipped.

Every edge must pass the signature check and then an exact comparison of the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    struct,
    xxhash64,
)

from tiffin.llm.corpus import (
    ROW_KEY,
    join_results,
    select_one_row_per_key,
    original_id,
    row_key,
    utf8_text,
)
from tiffin.llm.minhash import MinHash
from tiffin.llm.tasks import map_groups, map_partitions
from tiffin.operators.components import find_component_roots
from tiffin.operators.joins import join_dimension
from tiffin.session import Workspace, materialize_as_table

# Target bytes of text per block. A tile consists of one or two blocks from the same bucket.
BLOCK_BYTES = 2 * 1024 * 1024

# Minimum size in bytes assigned to a text, which bounds the number of members per block.
_MIN_NODE_WEIGHT = 4096
_NODE_TYPE = "struct<doc: long, text_key: long>"


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to ``docs``.

    A component contains documents that are transitively connected by similar pairs. Its id is its
    smallest ``doc_id``, and that document is kept. If different texts share that id, a text hash
    breaks the tie. Duplicates of the kept row are all marked kept. A document with null text or
    no words has no shingles and forms its own component. Null ids sort last, and long texts are
    not truncated. Existing result columns are overwritten and all other columns are preserved.
    Empty input returns an empty result.
    """
    return join_results(docs, _find_duplicate_components(docs, minhash, block_bytes))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return exactly one unmodified row per component found by ``find_near_duplicates``."""
    return select_one_row_per_key(
        docs, _find_duplicate_components(docs, minhash, BLOCK_BYTES).where("kept")
    )


def _find_duplicate_components(
    docs: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select(struct(*row_key()).alias("row"), utf8_text().alias("text"))
        signatures = workspace.store(
            map_partitions(
                texts,
                partial(_compute_signatures, minhash),
                f"row {_NODE_TYPE}, wording binary, n_shingles long, sketch binary, buckets array<long>",
            )
        )
        nodes = signatures.groupBy("wording").agg(
            F.min("row").alias("node"),
            any_value("sketch").alias("sketch"),
            any_value("buckets").alias("buckets"),
        )
        nodes = workspace.store(nodes.where("wording IS NOT NULL"))
        candidates = workspace.store(_find_candidates(nodes, texts))

        blocks = build_leader_blocks(
            workspace.store(_pair_with_bucket_leaders(candidates)), block_bytes
        )
        leader_edges = workspace.store(
            _find_edges_to_leaders(blocks, candidates, minhash)
        )
        roots = workspace.store(find_component_roots(leader_edges))
        tiles = _build_tiles(candidates, roots, block_bytes, workspace)
        tile_edges = workspace.store(_find_edges_in_tiles(tiles, candidates, minhash))

        assignments = join_dimension(
            signatures, nodes.select("wording", "node"), ["wording"]
        )
        assignments = _replace_nodes_with_roots(
            assignments.select("row", "n_shingles", "node"), roots
        )
        if not tile_edges.isEmpty():
            assignments = _replace_nodes_with_roots(
                assignments, find_component_roots(tile_edges)
            )
        root = coalesce("node", "row")
        components = assignments.select(
            *[col("row")[name].alias(name) for name in ROW_KEY],
            "n_shingles",
            original_id(root["doc"]).alias("component_id"),
            (root == col("row")).alias("kept"),
        )
        return materialize_as_table(components.distinct())


def _compute_signatures(minhash: MinHash, rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, text in rows:
        words = text.lower().split()
        if not words:
            yield key, None, 0, None, None
            continue
        shingles = minhash.shingle_hashes(words)
        signature = minhash.signature(shingles)
        content_hash = hashlib.sha256(b" ".join(words)).digest()
        yield key, content_hash, len(shingles), minhash.sketch(
            signature
        ), minhash.buckets(signature)


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their text, ``shared`` buckets and ``centrality``."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    candidates = (
        join_dimension(members, bucket_sizes, ["bucket"], "inner")
        .groupBy("node")
        .agg(collect_list("bucket").alias("shared"), F.sum("count").alias("centrality"))
    )
    candidate_texts = join_dimension(
        texts.toDF("node", "text"), candidates.select("node"), ["node"], "left_semi"
    )
    return (
        candidates.join(nodes.drop("wording"), "node")
        .join(candidate_texts.dropDuplicates(["node"]), "node")
        .withColumn("weight", greatest(length("text"), lit(_MIN_NODE_WEIGHT)))
    )


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Return distinct (``leader``, ``node``, ``weight``) rows, excluding self-pairs."""
    members = candidates.select(
        "node", "weight", "centrality", explode("shared").alias("bucket")
    )
    most_central = F.max(struct("centrality", "node"))["node"].alias("leader")
    return (
        join_dimension(members, members.groupBy("bucket").agg(most_central), ["bucket"])
        .where("node <> leader")
        .select("leader", "node", "weight")
        .distinct()
    )


def build_leader_blocks(followers: DataFrame, block_bytes: int) -> DataFrame:
    """Hash each leader's ``followers`` into blocks and replicate the leader to every block.

    Spark's built-in skew handling would split hot keys by the size of these rows rather than by
    ``weight``, the size of the texts they refer to.
    """
    block_counts = followers.groupBy("leader").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    leader_rows = block_counts.selectExpr(
        "leader", "explode(sequence(0L, blocks - 1)) AS block", "leader AS node"
    )
    follower_rows = join_dimension(followers, block_counts, ["leader"]).selectExpr(
        "leader", "pmod(xxhash64(node), blocks) AS block", "node"
    )
    return leader_rows.unionByName(follower_rows)


def _find_edges_to_leaders(
    blocks: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    blocks_with_text = join_dimension(
        blocks, candidates.select("node", "sketch", "text"), ["node"]
    )
    return map_groups(
        blocks_with_text.withColumn("follows", expr("node <> leader")),
        ["leader", "block"],
        partial(_compare_block, minhash),
        f"node {_NODE_TYPE}, leader {_NODE_TYPE}",
        order=["follows"],
    )


def _compare_block(
    minhash: MinHash, _: tuple, members: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield an edge for each follower similar to the leader, which must be the first member."""
    leader, leader_sketch, leader_text, _ = next(members)
    leader_sketch = np.frombuffer(leader_sketch, np.uint8)
    get_leader_shingles = cache(lambda: minhash.shingles(leader_text))
    for node, sketch, text, _ in members:
        is_candidate = minhash.may_be_similar(
            leader_sketch, np.frombuffer(sketch, np.uint8)
        )
        if is_candidate and minhash.similar(
            minhash.shingles(text), get_leader_shingles()
        ):
            yield node, leader


def _build_tiles(
    candidates: DataFrame, roots: DataFrame, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Assign the members of multi-component buckets to tiles (``bucket``, ``low``, ``high``).

    A bucket's first ``stray_blocks`` blocks hold the nodes outside its largest component
    (``core``), and the remaining blocks hold the core. Each non-core block forms a tile with
    itself and with every later block. Buckets with identical members are deduplicated.
    """
    members = join_dimension(candidates, roots, ["node"]).selectExpr(
        "node", "weight", "coalesce(root, node) AS root", "explode(shared) AS bucket"
    )
    unresolved_buckets = workspace.store(
        members.groupBy("bucket", "root")
        .agg(
            F.sum("weight").alias("weight"), bit_xor(xxhash64("node")).alias("members")
        )
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "root")).alias("core"),
            bit_xor("members").alias("members"),
        )
        .where("total > core.weight")
        .groupBy("members", "total", "core")
        .agg(F.min("bucket").alias("bucket"))
        .selectExpr(
            "bucket",
            "core.root AS core",
            f"ceil((total - core.weight) / {block_bytes}) AS stray_blocks",
            f"ceil(core.weight / {block_bytes}) AS core_blocks",
        )
    )
    block_expr = """IF(root = core, stray_blocks + pmod(xxhash64(node), core_blocks),
                  pmod(xxhash64(node), stray_blocks))"""
    paired_blocks_expr = (
        "sequence(0L, stray_blocks + IF(root = core, 0, core_blocks) - 1)"
    )
    return (
        join_dimension(members, unresolved_buckets, ["bucket"], "inner")
        .selectExpr(
            "bucket",
            "node",
            "root",
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS other",
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _find_edges_in_tiles(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    tile_key = ["bucket", "low", "high"]
    tiles_with_text = join_dimension(
        tiles, candidates.select("node", "sketch", "buckets", "text"), ["node"]
    )
    return map_groups(
        tiles_with_text.select(
            *tile_key, "block", "root.doc", "root.text_key", "sketch", "buckets", "text"
        ),
        tile_key,
        partial(_compare_tile, minhash),
        f"root {_NODE_TYPE}, other {_NODE_TYPE}",
        order=["block"],
    )


def _compare_tile(
    minhash: MinHash, tile: tuple, members: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield edges that merge components within a tile, at most n - 1 for n components."""
    bucket, low, high = tile
    blocks, docs, text_keys, sketches, buckets, texts = zip(*members)
    roots = list(zip(docs, text_keys))
    root_to_index = {root: index for index, root in enumerate(roots)}
    components = np.array([root_to_index[root] for root in roots])
    sketches = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(roots), -1)
    # A pair that shares several buckets is compared only in the first one.
    earlier_buckets = np.array(buckets)[:, : buckets[0].index(bucket)]
    get_shingles = cache(lambda index: minhash.shingles(texts[index]))

    low_block_size = blocks.count(low)
    for i in range(low_block_size):
        candidates = np.arange(i + 1 if low == high else low_block_size, len(roots))
        candidates = candidates[components[candidates] != components[i]]
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[i]).all(axis=1)
        ]
        for j in candidates[
            minhash.may_be_similar(sketches[i], sketches[candidates])
        ].tolist():
            in_different_components = components[j] != components[i]
            if in_different_components and minhash.similar(
                get_shingles(i), get_shingles(j)
            ):
                components[components == components[j]] = components[i]
                yield roots[i], roots[j]


def _replace_nodes_with_roots(assignments: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = join_dimension(assignments, roots, ["node"])
    return with_roots.withColumn("node", coalesce("root", "node")).drop("root")
