"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in the path length, and the edge count never grows. A node's neighbours are only ever
reduced to their minimum, so the edges of a high-degree node are never collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from fieldgrade.cluster import checkpoint
from fieldgrade.operators.joins import Lookup, join_lookup
from fieldgrade.operators.reshape import unpivot_to_rows


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its component.

    ``edges`` connects ``node`` to ``other`` within each group of ``keys``.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "root"
    )
    edges = edges.where(col("node") != col("other")).select(*keys, *endpoints)
    while True:
        edges = checkpoint(edges.distinct())
        node_stats = _neighbourhood_stats(edges, keys)
        # In a converged component, only the smallest node has more than one edge.
        if node_stats.figures.where(
            (col("least") < col("root")) & (col("links") > 1)
        ).isEmpty():
            return edges
        edges = _small_star(checkpoint(_large_star(edges, node_stats, keys)), keys)


def _neighbourhood_stats(edges: DataFrame, keys: Sequence[str]) -> Lookup:
    """Compute each node's degree and the minimum of it and its neighbours, keyed by ``root``."""
    endpoints = [
        {"root": col("node"), "least": col("root")},
        {"root": col("root"), "least": col("root")},
    ]
    summary = (
        unpivot_to_rows(edges, keys, endpoints)
        .groupBy(*keys, "root")
        .agg(F.min("least").alias("least"), count("*").alias("links"))
    )
    return Lookup(summary, [*keys, "root"])


def _large_star(edges: DataFrame, node_stats: Lookup, keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return node_stats.onto(edges, "inner").select(
        *keys, "node", col("least").alias("root")
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy(*keys, "node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return join_lookup(edges, min_neighbours, [*keys, "node"], "inner").select(
        *keys, source_node.alias("node"), col("least").alias("root")
    )
