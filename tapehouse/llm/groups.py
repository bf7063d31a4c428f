"""Cluster verified duplicate pairs into groups using connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.graphs import connected_components
from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized

EDGE_SCHEMA = "a long, b long"


class UnionFind:
    """Task-local union-find, so that a task emits one edge per node rather than one per pair."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Union the nodes at indices `a` with those at indices `b`, element-wise."""
        roots = self._roots
        while (is_disjoint := roots[a] != roots[b]).any():
            a = roots[a[is_disjoint]]
            b = roots[b[is_disjoint]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]

    def links(self) -> pa.Table:
        """Return a spanning forest, with one edge from each non-root node to its root."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.table(
            {"a": self._nodes[non_roots], "b": self._nodes[self._roots[non_roots]]}
        )


def find_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that have duplicates, with their group's `group_size` and `first_doc`.

    Each `node` represents `copies` identical items, the earliest of which is in `first_doc`. A
    `group` is a connected component of `edges` (`a`, `b`). Groups of a single item are dropped.
    """
    # Materialize first, or each task would hold two Python workers: one to generate the edges and
    # one to merge them into components.
    edges, _ = materialized(edges)
    members, _ = materialized(
        nodes.join(connected_components(edges), "node", "left").select(
            "node",
            "copies",
            "first_doc",
            F.coalesce("component", "node").alias("group"),
        )
    )
    group_stats = members.groupBy("group").agg(
        F.min("first_doc").alias("first_doc"),
        F.sum("copies").alias("group_size"),
        F.count("*").alias("members"),
    )
    groups, _ = materialized(group_stats.filter(F.col("group_size") > 1))
    labelled_df = spread_join(
        members.drop("first_doc"), groups, ["group"], counted="members"
    )
    return materialized(labelled_df.drop("members"))[0]
