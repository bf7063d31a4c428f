"""Iterative graph algorithms built from joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates lineage and survives executor
loss. Only counts are collected to the driver, to check convergence. Every join that a high-degree
node could skew is spread across tasks, regardless of the session configuration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import MAX_HOT_KEYS, spread_join
from tapehouse.sources.tables import materialized

_STEPS_PER_PASS = 4
# A high-degree node is split by its share of all edges, with this as the minimum slice size.
_MIN_SLICE_EDGES = 100
# Spark estimates table size from compressed files and rebroadcasts in every iteration. The total
# cost is only acceptable for graphs with up to this many edges.
MAX_BROADCAST_EDGES = 20_000


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Add the root (`top`) and `depth` to each (`node`, `parent`) row; both are null in a cycle.

    A chain ends at a null parent or one that is not itself a node. Pointer jumping advances each
    unresolved node to its target's current target, so a chain of n edges takes about log2(n)
    iterations. If an iteration resolves nothing, all remaining nodes lead into cycles.
    """
    unresolved_metric = {"open": F.count_if(~F.col("settled"))}
    initial_chains = parents.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("top"),
        F.isnotnull("parent").cast("bigint").alias("depth"),
        F.isnull("parent").alias("settled"),
    )
    chains, metrics = materialized(initial_chains, **unresolved_metric)
    prev_unresolved_count = None
    while metrics["open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = metrics["open"]
        ancestors = chains.select(
            F.col("node").alias("top"), F.struct("*").alias("ahead")
        )
        unresolved = chains.filter(~F.col("settled"))
        advanced = spread_join(
            unresolved,
            ancestors,
            ["top"],
            "left",
            "node",
            at_most=prev_unresolved_count,
        ).select(
            "node",
            "parent",
            F.coalesce("ahead.top", "top").alias("top"),
            (F.col("depth") + F.zeroifnull("ahead.depth")).alias("depth"),
            F.coalesce("ahead.settled", F.lit(True)).alias("settled"),
        )
        chains, metrics = materialized(
            chains.filter("settled").unionByName(advanced), **unresolved_metric
        )
    resolved_columns = {
        name: F.when(F.col("settled"), F.col(name)) for name in ("top", "depth")
    }
    return chains.withColumns(resolved_columns).drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`'s minimum node.

    The minimum node itself is omitted from the output.

    Each batch of edges is first contracted locally, which resolves components whose edges are
    co-located. The rest are merged by alternating the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and a high-degree node's neighbours are only aggregated to a minimum, never collected.
    """
    star_edges, metrics = materialized(_contract_edge_batches(edges.select("a", "b")))
    while not _is_star_forest(star_edges):
        large_star_edges, _ = materialized(_large_star(star_edges, metrics["rows"]))
        star_edges, metrics = materialized(
            _small_star(large_star_edges, metrics["rows"])
        )
    return star_edges.toDF("node", "component")


def _contract_edge_batches(edges: DataFrame) -> DataFrame:
    """Within each Arrow batch, link every node (`high`) to its minimum reachable node (`low`)."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns)
            nodes = endpoints.unique().sort()
            a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            labels = np.arange(len(nodes))
            while (labels[a] != labels[b]).any():
                np.minimum.at(
                    labels,
                    np.maximum(labels[a], labels[b]),
                    np.minimum(labels[a], labels[b]),
                )
                while (labels != labels[labels]).any():
                    labels = labels[labels]
            yield pa.record_batch([nodes, nodes.take(labels)], batch.schema)

    contracted = edges.mapInArrow(contract_batches, edges.schema).toDF("high", "low")
    return contracted.filter(F.col("high") != F.col("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("hub")).agg(
        F.min("low").alias("least")
    )
    hub_edges = edges.withColumnRenamed("low", "hub")
    slice_rows = max(edge_count // MAX_HOT_KEYS, _MIN_SLICE_EDGES)
    return spread_join(
        hub_edges,
        min_neighbours,
        ["hub"],
        "left",
        "high",
        slice_rows,
        at_most=edge_count,
    ).select("high", F.coalesce("least", "hub").alias("low"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    needs_relink = F.col("low") != F.col("least")
    return (
        spread_join(
            edges, min_neighbours, ["high"], spread_by="low", at_most=edge_count
        )
        .select(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
        )
        .distinct()
    )


def sum_walk_weights_from_roots(edges: DataFrame, max_steps: int) -> DataFrame:
    """Sum the weights of all walks of up to `max_steps` edges from each root to each node.

    Edges are (`source`, `target`, `weight`). A root has no incoming edges, and a walk's weight is
    the product of its edge weights. Returns `root`, `node`, `weight` and the minimum `steps`. Walks
    are aggregated by root and node after every step, so cycles cost no more than chains. Unless the
    graph is small, neither edges nor walks are broadcast through the driver.
    """
    edges, edge_metrics = materialized(edges)
    edges = edges.dropna()
    is_large = edge_metrics["rows"] > MAX_BROADCAST_EDGES
    join_edges = partial(
        spread_join, spread_by="target", at_most=edge_metrics["rows"], shuffled=is_large
    )
    non_root_nodes = edges.select(F.col("target").alias("source")).distinct()
    frontier = (
        join_edges(edges, non_root_nodes, ["source"], "left_anti")
        .withColumnsRenamed({"source": "root", "target": "node"})
        .withColumn("steps", F.lit(1))
    )
    outgoing_edges = edges.select(
        F.col("source").alias("node"), "target", F.col("weight").alias("factor")
    )
    walk_dfs = [frontier]
    for first_step in range(2, max_steps + 1, _STEPS_PER_PASS):
        last_step = min(first_step + _STEPS_PER_PASS - 1, max_steps)
        frontiers = []
        for step in range(first_step, last_step + 1):
            frontier = (
                join_edges(outgoing_edges, frontier, ["node"])
                .groupBy("root", F.col("target").alias("node"))
                .agg(F.sum(F.col("weight") * F.col("factor")).alias("weight"))
                .withColumn("steps", F.lit(step))
            )
            frontiers.append(frontier)
        is_last_step = F.col("steps") == last_step
        walks, walk_metrics = materialized(
            _union_all(frontiers), going=F.count_if(is_last_step)
        )
        walk_dfs.append(walks)
        if not walk_metrics["going"]:
            break
        frontier = walks.filter(is_last_step)
    return (
        _union_all(walk_dfs)
        .groupBy("root", "node")
        .agg(F.sum("weight").alias("weight"), F.min("steps").alias("steps"))
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
