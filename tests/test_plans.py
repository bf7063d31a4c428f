"""Physical plan checks with auto-broadcast disabled to simulate large tables."""

import re

import pytest

from tapehouse.queries.listing import QUERIES
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, odd_dir):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, no_broadcast_conf):
        yield lambda name: physical_plan(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "briefing_enrich",
        "causality_bundle",
        "company_profiles",
        "leverage_bands",
        "metric_pivot",
        "news_month_coverage",
        "price_moves_with_news",
        "price_ranges",
        "sector_daily_returns",
    ],
)
def test_range_and_grid_queries_avoid_nested_loop_joins(plan_of, name):
    plan = plan_of(name)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


@pytest.mark.parametrize(
    ("name", "shapes"),
    [("flights_conform", 1), ("vessels_conform", 2), ("rail_lines", 1)],
)
def test_payload_filter_is_pushed_down_and_json_is_parsed_once_per_schema(
    plan_of, name, shapes
):
    plan = plan_of(name)
    assert "EqualTo(kind," in plan
    # The second coalesce operand distinguishes invalid from oversized payloads. It is only
    # evaluated when parsing fails.
    fallback_pattern = (
        r", transform\(array\(CASE WHEN \(+octet_length\(body#\d+\) > .*?VARIANT type"
    )
    main_plan, fallback_count = re.subn(fallback_pattern, "", plan)
    assert (
        fallback_count
        == main_plan.count("coalesce(transform(array(from_json(")
        == shapes
    )
    assert (main_plan.count("from_json("), plan.count("Exchange")) == (shapes, 0)


@pytest.mark.parametrize(
    ("name", "unused"),
    [("rolling_year_range", "volume"), ("ticker_daily_sentiment", "description")],
)
def test_unused_columns_are_pruned(plan_of, name, unused):
    assert unused not in plan_of(name)


def test_macro_lists_are_joined_after_the_last_shuffle(plan_of):
    plan = plan_of("causality_bundle")
    assert plan.index("BroadcastHashJoin [year") < plan.index("Exchange")


def test_only_multi_ticker_series_are_ranked_and_limit_is_applied_before_shuffle(
    plan_of,
):
    plan = plan_of("price_ranges")
    assert plan.count("Window [") == 1
    before_shuffle = plan[plan.index("row_number(), 2000, Partial") :].partition(
        "Scan"
    )[0]
    assert re.search(r"\(asked_ticker#\d+ = \)", before_shuffle)
