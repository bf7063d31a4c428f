"""Income statement flow diagrams: one directed graph per ticker and year, processed in bulk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.numbers import percent
from tapehouse.functions.text import classify_by_keywords, contains_any
from tapehouse.operators.joins import spread_join
from tapehouse.operators.ranking import add_row_number_per_key
from tapehouse.sources.files import checkpoint_to_storage

DIAGRAM_KEY = ["ticker", "fiscal_year"]

# Russian and English word stems used to classify nodes. The first matching kind takes precedence.
KIND_STEMS = {
    "other": ("прочие расходы", "other cost", "other exp"),
    "cost": (
        "расход",
        "затрат",
        "себестоим",
        "убыток",
        "страхован",
        "амортизац",
        "износ",
        "аренд",
        "персонал",
        "топливо",
        "ремонт",
        "аэропорт",
        "инженерно",
        "обслужив",
        "реализаци",
        "информацион",
        "консультац",
        "имуществ",
        "обесценени",
        "курсов",
        "cost",
        "expense",
        "deprec",
        "amort",
    ),
    "profit": ("прибыль", "profit", "ebitda", "маржа"),
    "income": ("выручка", "доход", "поступлен", "revenue", "income", "proceeds"),
}
# Phrases that identify the net income line of an income statement.
NET_INCOME_PHRASES = (
    "прибыль за год",
    "чистая прибыл",
    "profit for the year",
    "net income",
    "net profit",
)
# Leaf links below this share of their source's outflow are collapsed into "other costs".
SMALL_LINK_SHARE_THRESHOLD = 0.06
COLLAPSED_LINK_LABEL = "Прочие расходы"


def get_current_links(flows: DataFrame) -> DataFrame:
    """Return the links of each report's latest extraction, ranked per diagram by descending value."""
    latest_extractions = flows.groupBy("report_id").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    link_columns = ["source_label", "target_label", "value", "currency", "units"]
    links = spread_join(
        flows, latest_extractions, ["report_id", "extracted_at"]
    ).select(*DIAGRAM_KEY, *link_columns)
    sort_order = [
        F.desc("value"),
        *[F.asc_nulls_last(name) for name in link_columns if name != "value"],
    ]
    return add_row_number_per_key(links, DIAGRAM_KEY, sort_order, "position").select(
        *DIAGRAM_KEY, "position", *link_columns
    )


def classify_label(label: Column | str) -> Column:
    """Classify a label as 'other', 'cost', 'profit' or 'income', defaulting to 'subtotal'."""
    return classify_by_keywords(F.lower(label), KIND_STEMS, "subtotal")


def nodes(links: DataFrame) -> DataFrame:
    """Return each diagram's node labels and kinds, numbered in order of first appearance."""
    numbered = add_row_number_per_key(
        _compute_node_stats(links), DIAGRAM_KEY, ["appearance"], "node_position"
    )
    return numbered.select(
        *DIAGRAM_KEY, "label", "node_position", classify_label("label").alias("kind")
    )


def collapse_small_links(links: DataFrame) -> DataFrame:
    """Collapse each node's small leaf links into a single link if it has more than one."""
    links = checkpoint_to_storage(links)
    return _merge_small_leaf_links(
        links, checkpoint_to_storage(_compute_node_stats(links))
    )


def compute_diagram_totals(links: DataFrame) -> DataFrame:
    """Compute each diagram's revenue, plus its costs and net income after collapsing small links."""
    links = checkpoint_to_storage(links)
    node_stats = checkpoint_to_storage(_compute_node_stats(links))
    inflows = (
        _merge_small_leaf_links(links, node_stats)
        .groupBy(*DIAGRAM_KEY, F.col("target_label").alias("label"))
        .agg(F.sum("value").alias("inflow"))
    )
    is_leaf_cost = F.isnull("outflow") & classify_label("label").isin("cost", "other")
    is_net_income = contains_any(F.lower("label"), NET_INCOME_PHRASES)
    net_income = F.min_by(
        F.zeroifnull("inflow"), F.when(is_net_income, F.col("appearance"))
    )
    # Use a full outer join because collapsing can add a label that is not in the original diagram.
    totals = (
        node_stats.join(inflows, [*DIAGRAM_KEY, "label"], "full")
        .groupBy(DIAGRAM_KEY)
        .agg(
            _sum_where(~F.col("is_target"), "outflow").alias("total_revenue"),
            _sum_where(is_leaf_cost, "inflow").alias("total_costs"),
            net_income.alias("net_income"),
        )
    )
    diagram_units = links.filter(F.col("position") == 1).select(
        *DIAGRAM_KEY, "currency", "units"
    )
    return diagram_units.join(totals, DIAGRAM_KEY).withColumns(
        {
            "net_margin_pct": percent("net_income", "total_revenue"),
            "cost_pct": percent("total_costs", "total_revenue"),
        }
    )


def _compute_node_stats(links: DataFrame) -> DataFrame:
    """Compute each label's first `appearance`, `outflow` (null for a sink) and `is_target` flag."""
    endpoints = links.select(
        "*", F.posexplode(F.array("source_label", "target_label")).alias("end", "label")
    )
    return endpoints.groupBy(*DIAGRAM_KEY, "label").agg(
        F.min(F.col("position").cast("bigint") * 2 + F.col("end")).alias("appearance"),
        F.sum(F.when(F.col("end") == 0, F.col("value"))).alias("outflow"),
        F.bool_or(F.col("end") == 1).alias("is_target"),
    )


def _merge_small_leaf_links(links: DataFrame, node_stats: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        outflows = node_stats.select(
            *DIAGRAM_KEY,
            F.col("label").alias(f"{endpoint}_label"),
            F.col("outflow").alias(f"{endpoint}_outflow"),
        )
        links = spread_join(
            links, outflows, [*DIAGRAM_KEY, f"{endpoint}_label"], spread_by="position"
        )
    is_small_leaf = F.isnull("target_outflow") & (
        F.col("value") < SMALL_LINK_SHARE_THRESHOLD * F.col("source_outflow")
    )
    # A source's small leaf links share a null group key; every other link gets a unique key.
    group_key = F.when(~is_small_leaf, F.col("position")).alias("own_group")
    link_count = F.count("*")
    return (
        links.groupBy(*DIAGRAM_KEY, "source_label", group_key)
        .agg(
            F.min("position").alias("position"),
            F.when(link_count > 1, COLLAPSED_LINK_LABEL)
            .otherwise(F.min("target_label"))
            .alias("target_label"),
            F.sum("value").alias("value"),
            link_count.cast("int").alias("merged_links"),
        )
        .select(
            *DIAGRAM_KEY,
            "position",
            "source_label",
            "target_label",
            "value",
            "merged_links",
        )
    )


def _sum_where(condition: Column, amount_column: str) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(amount_column))))
