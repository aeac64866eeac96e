"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter. Each
step is one ``min`` per node and one join back, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tiffin.operators.joins import join_dimension
from tiffin.session import materialize, materialize_as_table


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same type. Direction and duplicates are ignored.
    """
    current_edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = materialize_as_table(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger (``high``) to smaller (``low``); drop self-loops and duplicates."""
    endpoints = edges.columns
    directed = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return directed.where("high <> low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_dimension(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_dimension(edges, _min_neighbours(edges), ["high"])
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("links")
    )
    return degrees.where("points AND links > 1").isEmpty()
