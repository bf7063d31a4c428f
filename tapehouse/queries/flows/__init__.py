"""Income statements as flow diagrams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import flows
from tapehouse.plans import reports
from tapehouse.queries.views import Views


def flow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current links for each ticker and year, largest first."""
    return flows.get_current_links(Views(spark, data_dir).flows())


def flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagram's nodes and their kinds, in order of first appearance."""
    return flows.nodes(flow_links(spark, data_dir))


def flow_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagram with every node's small terminal links collapsed into one link."""
    return flows.collapse_small_links(flow_links(spark, data_dir))


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, costs, net income and margins for each diagram."""
    return flows.compute_diagram_totals(flow_links(spark, data_dir))


def audit_income_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each diagram for cycles, subtotal mismatches and discrepancies with its statement."""
    views = Views(spark, data_dir)
    return reports.audit_flows(views.flows(), views.readings()).rows
