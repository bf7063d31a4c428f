"""Cycle detection across any number of directed graphs of any size."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized

# Pickle this module by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A graph with up to this many distinct edges is processed in a single task.
MAX_TASK_EDGES = 50_000


def find_cycle_nodes(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Return each `node` on a cycle of (`source`, `target`) edges, with its `graph_key` columns.

    Self-loops count as cycles. Graphs too large for one task are processed with iterative joins.
    """
    graph_key = list(graph_key)
    distinct_edges, _ = materialized(
        edges.select(*graph_key, "source", "target").dropna().distinct()
    )
    edge_counts, metrics = materialized(
        distinct_edges.groupBy(graph_key).count(), largest=F.max("count")
    )
    if (metrics["largest"] or 0) <= MAX_TASK_EDGES:
        return _find_cycles_in_tasks(distinct_edges, graph_key)
    edges_with_counts = spread_join(
        distinct_edges, edge_counts, graph_key, counted="count"
    )
    is_small = F.col("count") <= MAX_TASK_EDGES
    small_graph_cycles = _find_cycles_in_tasks(
        edges_with_counts.filter(is_small), graph_key
    )
    return small_graph_cycles.unionByName(
        _find_cycles_with_joins(edges_with_counts.filter(~is_small), graph_key)
    )


def _find_cycles_in_tasks(edges: DataFrame, graph_key: list[str]) -> DataFrame:
    node_type = edges.schema["source"].dataType.simpleString()

    @F.arrow_udf(f"array<{node_type}>")
    def find_cycles_udf(graphs: pa.Array) -> pa.Array:
        cycle_nodes = [
            _find_cycle_nodes_kosaraju([tuple(e.values()) for e in graph])
            for graph in graphs.to_pylist()
        ]
        return pa.array(cycle_nodes, pa.list_(graphs.type.value_type[0].type))

    edge_lists = edges.groupBy(graph_key).agg(
        F.collect_list(F.struct("source", "target")).alias("edges")
    )
    return edge_lists.select(
        *graph_key, F.explode(find_cycles_udf("edges")).alias("node")
    )


def _find_cycle_nodes_kosaraju(edges: list[tuple]) -> list:
    """Return nodes with an edge within their strongly connected component (Kosaraju's algorithm)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        predecessors[target].append(source)
    roots = _dfs_postorder(
        reversed(_dfs_postorder(list(successors), successors)), predecessors
    )
    return list({source for source, target in edges if roots[source] == roots[target]})


def _dfs_postorder(starts: Iterable, adjacency: dict) -> dict:
    """Map each reachable node, in DFS postorder, to the start node it was reached from."""
    visited, postorder = set(), {}
    for start in (node for node in starts if node not in visited):
        visited.add(start)
        stack = [(start, iter(adjacency[start]))]
        while stack:
            next_node = next(
                (node for node in stack[-1][1] if node not in visited), None
            )
            if next_node is None:
                postorder[stack.pop()[0]] = start
            else:
                visited.add(next_node)
                stack.append((next_node, iter(adjacency[next_node])))
    return postorder


def _find_cycles_with_joins(edges: DataFrame, graph_key: list[str]) -> DataFrame:
    """Find cycles by labelling each node with its minimum ancestor and descendant in hash order.

    Nodes on the same cycle share both labels, so edges between differently labelled nodes are
    dropped. If the ancestor and descendant are the same node, the edge lies on a cycle through it.
    The remaining edges are processed in the next iteration.
    """

    def node_struct(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(endpoint).alias("order"),
            *graph_key,
            F.col(endpoint).alias("node"),
        ).alias(endpoint)

    edges = materialized(edges.select(node_struct("source"), node_struct("target")))[0]
    cycle_node_dfs = []
    while not edges.isEmpty():
        min_ancestors = _find_min_ancestors(edges).toDF("node", "above")
        min_descendants = _find_min_ancestors(edges.toDF("target", "source")).toDF(
            "node", "below"
        )
        labels = min_ancestors.join(min_descendants, "node").select(
            "node", F.struct("above", "below")
        )
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            edges = spread_join(
                edges,
                labels.toDF(endpoint, f"{endpoint}_label"),
                [endpoint],
                spread_by=other_endpoint,
            )
        is_on_cycle = F.col("source_label.above") == F.col("source_label.below")
        same_label_edges, _ = materialized(
            edges.filter(F.col("source_label") == F.col("target_label"))
        )
        cycle_node_dfs.append(
            same_label_edges.filter(is_on_cycle).select("source.*").drop("order")
        )
        edges = same_label_edges.filter(~is_on_cycle).select("source", "target")
    return reduce(DataFrame.union, cycle_node_dfs).distinct()


def _find_min_ancestors(edges: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node that reaches it (`least`), including itself.

    Labels propagate from a node's predecessors and from its current minimum ancestor. This pointer
    jumping lets a long chain converge in far fewer iterations than it has edges.
    """
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    labels, _ = materialized(nodes.withColumn("least", F.col("node")))
    while True:
        shortcuts = labels.select(
            F.col("least").alias("source"), F.col("node").alias("target")
        )
        augmented_edges = edges.unionByName(shortcuts)
        candidates = spread_join(
            augmented_edges,
            labels.toDF("source", "offer"),
            ["source"],
            spread_by="target",
        )
        min_candidates = candidates.groupBy(F.col("target").alias("node")).agg(
            F.min("offer").alias("offer")
        )
        updated_labels, metrics = materialized(
            labels.join(min_candidates, "node"),
            changed=F.count_if(F.col("offer") < F.col("least")),
        )
        if not metrics["changed"]:
            return labels
        labels = updated_labels.select("node", F.col("offer").alias("least"))
