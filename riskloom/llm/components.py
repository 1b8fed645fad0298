"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from riskloom.llm.tables import join_lookup, materialize


def add_connected_components(
    df: DataFrame, node_column: str, raw_edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the minimum id reachable from ``node_column`` via ``raw_edges`` (a, b).

    Each iteration points every node at its minimum neighbour, if that has a smaller id, and
    contracts the resulting trees to their roots. Every two iterations at least halve the number of
    nodes that still have edges. High-degree nodes are only aggregated or looked up; their
    neighbours are never collected.
    """
    edges = _canonicalize_edges(raw_edges)
    labels = edges.limit(0)
    while not edges.isEmpty():
        roots = _find_roots(
            materialize(edges.groupBy("a").agg(F.min("b").alias("b")), "parents")
        )
        labels = materialize(
            _follow_pointers(labels, "b", roots).unionByName(roots), "labels"
        )
        edges = _canonicalize_edges(
            _follow_pointers(_follow_pointers(edges, "a", roots), "b", roots)
        )
    return _follow_pointers(
        df.withColumn("component_id", col(node_column)), "component_id", labels
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return materialize(edges.where("a != b").select(*endpoints).distinct(), "edges")


def _find_roots(parents: DataFrame) -> DataFrame:
    """Map each node of a forest to its root by pointer jumping. Each iteration halves the depth."""
    while not _join_pointers(parents, "b", parents).where("next IS NOT NULL").isEmpty():
        parents = materialize(_follow_pointers(parents, "b", parents), "parents")
    return parents


def _join_pointers(df: DataFrame, join_key: str, pointers: DataFrame) -> DataFrame:
    lookup = pointers.select(col("a").alias(join_key), col("b").alias("next"))
    return join_lookup(df, lookup, join_key)


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    remapped = _join_pointers(df, column, pointers).withColumn(
        column, coalesce("next", column)
    )
    return remapped.select(*df.columns)
