"""Tests for code paths that only large inputs trigger: salting, group splitting and long texts."""

import json

import pytest

from tapehouse.operators import causality, joins, paging, ranking, requests
from tests import odd_tables
from tests.expectations import check_query
from tests.support import settings, write_inputs


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    for module, limit_name in [
        (causality, "MAX_BROADCAST_POINTS"),
        (joins, "ROWS_PER_SLICE"),
        (joins, "MAX_BROADCAST_KEYS"),
        (paging, "PAGE_ROWS"),
        (paging, "REQUESTS_PER_SLICE"),
        (ranking, "MAX_GROUP_ROWS"),
        (requests, "REQUESTS_PER_SLICE"),
    ]:
        monkeypatch.setattr(module, limit_name, 2)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize(
    "name",
    [
        "causality_bundle",
        "flow_nodes",
        "price_ranges",
    ],
)
def test_results_are_unchanged_when_size_limits_are_exceeded(spark, odd_dir, name):
    assert check_query(spark, name, odd_dir)


ITEM_COUNT = 10_000


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write payloads of 10,000 items each, and a long headline whose only keyword is at the end."""

    def render_items(template):
        return "".join(template.format(index) for index in range(ITEM_COUNT))

    link = '<a href="/news/show/{}">Title</a>'
    bodies = {
        "card_list": render_items(f"<article>{link}</article>"),
        "link_list": f"<ul><li>{render_items(link)} 09.01.26 15:03</li></ul>",
        "section_list": "<h2>May 1, 2025</h2>"
        + render_items(f"<article><h3>{link}</h3></article>"),
        "rss": f"<rss><channel>{render_items('<item><link>{}</link></item>')}</channel></rss>",
        "chart": {"s": "ok", **dict.fromkeys("tohlcv", list(range(ITEM_COUNT)))},
        "price_file": json.dumps(
            [{"ticker": "A", "close": 1, "open": float("nan")}] * ITEM_COUNT
        ),
    }
    return write_inputs(
        tmp_path_factory.mktemp("long"),
        raw_payloads=[
            odd_tables.make_payload(kind, body, "a.json")
            for kind, body in bodies.items()
        ],
        bronze_news=[
            odd_tables.make_article("long", "слово " * 10 * ITEM_COUNT + "Alpha", None)
        ],
        ticker_book=odd_tables.TICKER_BOOK,
    )


@pytest.mark.parametrize(
    "name",
    [
        "land_card_news",
        "land_exchange_news",
        "land_section_news",
        "land_rss_news",
        "land_local_prices",
        "read_price_files",
        "tag_articles",
    ],
)
def test_long_texts_are_parsed_without_truncation(spark, long_dir, name):
    assert check_query(spark, name, long_dir)
