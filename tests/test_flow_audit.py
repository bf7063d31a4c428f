"""Tests for the flow diagram audit, with cycle detection checked against a transitive closure."""

import random

import pytest

from tapehouse.operators import cycles
from tapehouse.plans import reports
from tests.odd_tables import make_flow, make_statement
from tests.support import make_dataframe, collect_sorted_tuples

EDGE_SCHEMA = "graph int, source int, target int"


def find_nodes_in_cycles(edges):
    closure = set(edges)
    while (
        new_paths := {
            (g, a, d) for g, a, b in closure for h, c, d in edges if (g, b) == (h, c)
        }
        - closure
    ):
        closure |= new_paths
    return sorted((graph, a) for graph, a, b in closure if a == b)


@pytest.mark.parametrize("task_edges", [8, 1_000], ids=["by joins", "in tasks"])
def test_finds_cycles_in_random_graphs(spark, monkeypatch, task_edges):
    monkeypatch.setattr(cycles, "MAX_TASK_EDGES", task_edges)
    rng = random.Random(3)
    edges = [
        (g, rng.randrange(8), rng.randrange(8)) for g in range(14) for _ in range(g)
    ]
    # Node 3 connects two cycles but belongs to neither.
    edges += [(-1, a, b) for a, b in [(1, 2), (2, 1), (2, 3), (3, 4), (4, 5), (5, 4)]]
    edges += [(-1, 5, leaf) for leaf in range(6, 10)]
    cycle_nodes_df = cycles.find_cycle_nodes(
        spark.createDataFrame(edges, EDGE_SCHEMA), ["graph"]
    )
    assert collect_sorted_tuples(cycle_nodes_df) == find_nodes_in_cycles(edges)


def test_finds_cycle_longer_than_recursion_limit(spark):
    cycle_edges = [(0, node, (node + 1) % 20_000) for node in range(20_000)]
    cycle_nodes_df = cycles.find_cycle_nodes(
        spark.createDataFrame([*cycle_edges, (0, 5, -1)], EDGE_SCHEMA), ["graph"]
    )
    assert collect_sorted_tuples(cycle_nodes_df, "node") == [
        (node,) for node in range(20_000)
    ]


def test_audit_warns_only_for_invalid_diagrams(spark, caplog):
    def make_diagram(year, cost, *extra_links, **flow_kwargs):
        links = [
            ("Sales", "Total", 100),
            ("Total", "Cost", cost),
            ("Total", "Net income", 40),
        ]
        return [
            make_flow(*link, f"r{year}", year, **flow_kwargs)
            for link in (*links, *extra_links)
        ]

    flows = make_diagram(2021, 60, units="billions") + make_diagram(
        2022, 10, currency="USD"
    )
    flows += make_diagram(2023, 60, ("Б", "A", 0), ("A", "Б", 0))
    statements = [
        make_statement(
            f"r{year}", "AB", year, revenue=1e5, net_income=-4e4, currency="KZT"
        )
        for year in (2021, 2022, 2023)
    ]
    result = reports.audit_flows(
        make_dataframe(spark, "fin_flows", flows),
        make_dataframe(spark, "fin_statements", statements),
    )
    assert sorted(collect_sorted_tuples(result.rows.drop("ticker"))) == [
        (2021, [], 1.0, "r2021", 1.0, 1.0),
        (2022, [], 0.5, "r2022", None, None),
        (2023, ["A", "Б"], 1.0, "r2023", 0.001, 0.001),
    ]
    assert result.metrics == {
        "rows": 3,
        "cycles": 1,
        "unbalanced_subtotals": 1,
        "other_revenue": 1,
        "other_net_income": 1,
    }
    assert "Diagrams with cycles: 1, for instance AB 2023" in caplog.text
    assert "2021" not in caplog.text
