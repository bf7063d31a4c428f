"""Data quality checks for flow diagrams, which are LLM-extracted and may contain errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.units import units_per_billion
from tapehouse.operators import flows, statements
from tapehouse.operators.cycles import find_cycle_nodes
from tapehouse.operators.flows import DIAGRAM_KEY
from tapehouse.sources.tables import materialized

RATIO_TOLERANCE = 0.01


def audit_flow_diagrams(stored_flows: DataFrame, extractions: DataFrame) -> DataFrame:
    """Return one row per current diagram. A valid diagram has no `cycle_labels` and ratios of 1.

    `balance_ratio` is the ratio of the subtotal whose inflow and outflow differ most.
    `revenue_ratio` and `net_income_ratio` divide the diagram's figures by those of the year's annual
    statement (`report_id`); they are null if there is no such statement or the currencies differ.
    """
    links, _ = materialized(flows.get_current_links(stored_flows))
    annual_statements = statements.annual_statements(
        statements.get_latest_extractions(extractions)
    )
    statement_values = F.struct("currency", "units", "revenue", "net_income").alias(
        "stated"
    )
    return (
        flows.compute_diagram_totals(links)
        .join(_find_cycle_labels(links), DIAGRAM_KEY, "left")
        .join(_compute_balance_ratios(links), DIAGRAM_KEY, "left")
        .join(
            annual_statements.select(*DIAGRAM_KEY, "report_id", statement_values),
            DIAGRAM_KEY,
            "left",
        )
        .select(
            *DIAGRAM_KEY,
            F.coalesce("cycle_labels", F.array()).alias("cycle_labels"),
            "balance_ratio",
            "report_id",
            _flow_to_statement_ratio("total_revenue", F.col("stated.revenue")).alias(
                "revenue_ratio"
            ),
            _flow_to_statement_ratio("net_income", F.abs("stated.net_income")).alias(
                "net_income_ratio"
            ),
        )
    )


def get_audit_failure_conditions() -> dict[str, Column]:
    """Return the failure conditions for `audit_flow_diagrams` rows, keyed by check name."""
    ratio_columns = {
        "unbalanced_subtotals": "balance_ratio",
        "other_revenue": "revenue_ratio",
        "other_net_income": "net_income_ratio",
    }
    out_of_tolerance = {
        name: ~F.col(ratio_column).between(1 - RATIO_TOLERANCE, 1 + RATIO_TOLERANCE)
        for name, ratio_column in ratio_columns.items()
    }
    return {"cycles": F.size("cycle_labels") > 0, **out_of_tolerance}


def _find_cycle_labels(links: DataFrame) -> DataFrame:
    edges = links.withColumnsRenamed(
        {"source_label": "source", "target_label": "target"}
    )
    labels = F.sort_array(F.collect_list("node")).alias("cycle_labels")
    return find_cycle_nodes(edges, DIAGRAM_KEY).groupBy(DIAGRAM_KEY).agg(labels)


def _compute_balance_ratios(links: DataFrame) -> DataFrame:
    endpoints = links.select(
        "*", F.posexplode(F.array("source_label", "target_label")).alias("end", "label")
    )
    outflow, inflow = (
        F.sum(F.when(F.col("end") == endpoint, F.abs("value"))) for endpoint in (0, 1)
    )
    subtotals = (
        endpoints.groupBy(*DIAGRAM_KEY, "label")
        .agg(outflow.alias("outflow"), inflow.alias("inflow"))
        .dropna(subset=["outflow", "inflow"])
    )
    ratio = F.try_divide(F.least("inflow", "outflow"), F.greatest("inflow", "outflow"))
    return subtotals.groupBy(DIAGRAM_KEY).agg(
        F.min(F.coalesce(ratio, F.lit(1.0))).alias("balance_ratio")
    )


def _flow_to_statement_ratio(flow_column: str, statement_value: Column) -> Column:
    is_comparable = F.coalesce(
        F.col("currency") == F.col("stated.currency"), F.lit(True)
    )
    flow_in_billions = F.col(flow_column) / units_per_billion("units")
    return F.when(
        is_comparable,
        F.try_divide(
            flow_in_billions, statement_value / units_per_billion("stated.units")
        ),
    )
