"""Tests for graph algorithms on worst-case inputs: long chains, high-degree hubs and cycles."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tapehouse.operators import graphs, joins
from tapehouse.operators.graphs import (
    connected_components,
    resolve_roots,
    sum_walk_weights_from_roots,
)
from tests.support import physical_plan, settings, collect_sorted_tuples


def test_resolve_roots_handles_long_chain_and_cycle(spark):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    cycle = [(-1, -2), (-2, -3), (-3, -4), (-4, -1), (-5, -1)]
    roots_df = resolve_roots(
        spark.createDataFrame(chain + cycle, "node int, parent int")
    )
    assert collect_sorted_tuples(roots_df, "node", "top", "depth") == [
        (node, 0, node) if node >= 0 else (node, None, None) for node in range(-5, 300)
    ]


@pytest.mark.parametrize("batch_edges", ["1", "25", "10000"])
def test_connected_components_of_shuffled_chain_and_hub(spark, batch_edges):
    chain = random.Random(1).sample(range(120), 120)
    hub_edges = [(999, node) for node in range(500, 800)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (7_000, 7_000), (500, 999)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_edges}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a int, b int")
        )
    assert components_df.count() == 419
    assert dict(collect_sorted_tuples(components_df)) == {
        **dict.fromkeys(range(1, 120), 0),
        **dict.fromkeys([*range(501, 800), 999], 500),
    }


@pytest.mark.parametrize("steps", [1, 2, 7])
def test_walks_traverse_cycle_up_to_step_limit(spark, steps):
    edges = [("root", "a", 1.0), ("a", "b", 0.5), ("b", "a", 0.5)]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight double"
    )
    weights = collect_sorted_tuples(
        sum_walk_weights_from_roots(edges_df, steps), "weight"
    )
    assert sum(weight for (weight,) in weights) == sum(
        0.5**step for step in range(steps)
    )


@pytest.mark.parametrize(
    "chains", [10_000, 40_000], ids=["one slice", "several slices"]
)
def test_large_graph_traversal_does_not_broadcast_edges_or_walks(spark, chains):
    nodes_df = spark.range(4 * chains)
    edges_df = nodes_df.filter("id % 4 < 3").selectExpr(
        "id AS source", "id + 1 AS target", "0.5D weight"
    )
    with mock.patch.object(
        graphs, "materialized", wraps=graphs.materialized
    ) as materialized_spy:
        walks_df = sum_walk_weights_from_roots(edges_df, 3)
    intermediate_dfs = [call.args[0] for call in materialized_spy.call_args_list]
    plans = "".join(map(physical_plan, [*intermediate_dfs, walks_df]))
    # Only the bounded list of hot keys may be broadcast.
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plans)) <= {"_key"}
    grouped_walks = walks_df.groupBy(
        F.col("root") % 4, F.col("node") - F.col("root"), "steps", "weight"
    )
    assert collect_sorted_tuples(grouped_walks.count()) == [
        (0, step, step, 0.5**step, chains) for step in (1, 2, 3)
    ]


def test_skewed_key_is_split_across_tasks_without_aqe_or_auto_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    skewed_df = spark.range(6_000).selectExpr(
        "id AS node", "if(id = 0, NULL, 0L) AS parent"
    )
    unoptimized_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, unoptimized_conf):
        task_counts_df = resolve_roots(skewed_df).groupBy(F.input_file_name()).count()
        assert max(collect_sorted_tuples(task_counts_df, "count")) < (6_000 / 3,)
