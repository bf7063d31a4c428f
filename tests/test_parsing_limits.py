"""Tests for parsing deeply nested, large or unusual but valid payloads. All payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.operators import assets, replies
from tapehouse.operators.landing import articles, market_data, price_files
from tapehouse.plans import landing
from tapehouse.sources import documents
from tapehouse.sources.bronze import NEWS
from tapehouse.streaming.replay import run_until_caught_up
from tests.odd_tables import make_article, make_payload
from tests.support import make_dataframe, is_valid_json, settings, collect_sorted_tuples

LINK = '<a href="/news/show/1">Title</a>'
# Maps each page kind to its parser, an HTML template with a placeholder for nested markup, the
# tag to nest, and the expected values of columns parsed from after the placeholder.
PAGES = {
    "legal_list": (
        articles.legal_acts,
        f'<div class="post_holder">{{}}<h4>{LINK}</h4><p>Приказ от 6 апреля 2025</p></div>',
        "div",
        {"pub_date": "2025-04-06T00:00:00+05:00", "doc_type": "приказ"},
    ),
    "link_list": (
        articles.exchange_articles,
        f"<ul><li>{{}}{LINK} 09.01.26 15:03</li></ul>",
        "li",
        {"pub_date": "2026-01-09T15:03:00+05:00"},
    ),
    "card_list": (
        articles.card_articles,
        f"<article>{LINK}<span>{{}}09.01.2026 · 15:03</span></article>",
        "span",
        {"pub_date": "2026-01-09T15:03:00+05:00"},
    ),
    "section_list": (
        articles.section_articles,
        f'<article class="paged"><div class="date">{{}}May 1, 2025</div><h3>{LINK}</h3></article>',
        "DIV",
        {"pub_date": "2025-05-01T00:00:00+05:00"},
    ),
    "rate_table": (
        market_data.policy_rates,
        "<table>{}<tr><td>01.12.2025</td><td>9,5</td></tr></table>",
        "table",
        {"value": 9.5},
    ),
}
FEED = "<rss><channel><item><link>u</link></item></channel></rss>"


def payloads(spark, kind, *bodies, subject="2025"):
    return make_dataframe(
        spark, "raw_payloads", [make_payload(kind, body, subject) for body in bodies]
    )


@pytest.mark.parametrize("depth", [3, 200])
@pytest.mark.parametrize("kind", PAGES)
def test_parses_html_nested_to_any_depth(spark, kind, depth):
    parse, template, tag, expected = PAGES[kind]
    nested_html = template.format(f"<{tag}><br>" * depth + f"</{tag}>" * depth)
    assert collect_sorted_tuples(
        parse(payloads(spark, kind, nested_html)), *expected
    ) == [tuple(expected.values())]


def make_number_array(count):
    """Build a JSON array column whose variant encoding is three times the size of its text."""
    return F.concat(
        F.lit("["), F.repeat(F.lit("1e0,"), F.col("payload_id") * count), F.lit("1]")
    )


def test_ingests_all_records_from_array_exceeding_variant_size_limit(spark):
    record = F.concat(
        F.lit('{"ticker": "A", "close": 1, "ticks": '),
        make_number_array(4_000),
        F.lit("},"),
    )
    body = F.concat(F.lit("["), F.repeat(record, 4_000), F.lit("null]"))
    payload_df = payloads(spark, "price_file", "", subject="a.json").repartition(1)
    records_df = price_files.records(
        price_files.files(payload_df.withColumn("body", body))
    )
    assert collect_sorted_tuples(records_df.groupBy("is_corrupt").count()) == [
        (False, 4_000),
        (True, 1),
    ]


def test_oversized_record_raises_instead_of_being_treated_as_malformed(spark):
    oversized_df = (
        payloads(spark, "macro_page", "")
        .repartition(1)
        .withColumn("body", make_number_array(16_000_000))
    )
    with pytest.raises(Exception, match="too large"):
        oversized_df.select(F.isnull(variants.record(F.col("body")))).collect()


def test_array_with_oversized_record_raises_unless_malformed(spark):
    oversized_df = (
        payloads(spark, "channel", "")
        .repartition(1)
        .withColumn("body", make_number_array(16_000_000))
    )
    truncated_body = F.concat(F.lit("[{},"), "body")
    assert collect_sorted_tuples(
        oversized_df.select(F.isnull(variants.records(truncated_body)))
    ) == [(True,)]
    with pytest.raises(Exception, match="too large"):
        oversized_df.select(
            F.isnull(variants.records(F.concat(truncated_body, F.lit("]"))))
        ).collect()


def make_channel_payload(extra_json):
    """Build a payload of two messages from the fetch date, with `extra_json` in a field of the first."""
    template = '{"id": %d, "date": "2026-01-09T10:00:00+05:00", "message": "Text", "extra": %s}'
    return f"[{template % (1, extra_json)}, {template % (2, 0)}]"


@pytest.mark.parametrize(
    "extra",
    [
        lambda: json.dumps("x" * 21_000_000),
        lambda: "1" * 1_500,
        lambda: "[" * 1_100 + "]" * 1_100,
        lambda: '{"é]":' * 100_000 + "0" + "}" * 100_000,
        lambda: json.dumps({"n" * 50_001: 1, '😀"é' * 300_000: 2}),
        lambda: "[" * 1_100 + '{"%s" : 1}' % ("😀" * 25_001) + "]" * 1_100,
    ],
    ids=[
        "long string",
        "long number",
        "deep arrays",
        "deep objects",
        "long names",
        "deep name",
    ],
)
def test_parses_valid_payload_regardless_of_unused_fields(spark, extra):
    articles_df = articles.channel_articles(
        payloads(spark, "channel", make_channel_payload(extra()))
    )
    assert collect_sorted_tuples(
        articles_df, F.substring_index("url", "/", -1), "title"
    ) == [("1", "Text"), ("2", "Text")]
    reply_df = payloads(
        spark, "statement_reply", f'{{"notes": {extra()}, "revenue": 5}}'
    )
    usable_df = replies.get_usable_replies(reply_df, "statement_reply")
    assert collect_sorted_tuples(usable_df, variants.number("doc", "$.revenue")) == [
        (5.0,)
    ]


def test_values_beyond_max_depth_are_kept_as_strings(spark, monkeypatch):
    monkeypatch.setattr(variants, "MAX_DEPTH", 2)
    payload_df = payloads(spark, "channel", ' [["é[", {"a\\"": [[]]}, 1, [ ]], 2] ')
    parsed_df = variants.with_parsed_json(
        payload_df, "doc", variants.record(F.col("body"))
    )
    ((serialized,),) = collect_sorted_tuples(parsed_df, F.to_json("doc"))
    assert json.loads(serialized) == [["é[", '{"a\\"": [[]]}', 1, "[ ]"], 2]


def test_truncates_long_field_names_without_altering_values_or_masking_errors(spark):
    long_string = "n" * 60_000
    valid_json = json.dumps(
        {
            long_string: long_string,
            "quoted": f'"{long_string}": 1',
            "list": [long_string],
        }
    )
    malformed_bodies = [
        '{"%s%s": 1}' % (long_string, suffix) for suffix in ("\n", "\\x", "\\u12")
    ]
    unterminated_json = '["' + '\\"' * 500_000
    payloads_df = payloads(
        spark,
        "channel",
        valid_json,
        *malformed_bodies,
        valid_json[:-1],
        unterminated_json,
    )
    parsed_df = variants.with_parsed_json(
        payloads_df, "doc", variants.record(F.col("body"))
    )
    valid_row, *invalid_rows = collect_sorted_tuples(
        parsed_df, "payload_id", variants.is_valid("body"), F.to_json("doc")
    )
    truncated_name = long_string[: variants.MAX_FIELD_NAME_LENGTH]
    assert valid_row[1] and json.loads(valid_row[2]) == json.loads(
        valid_json.replace(long_string, truncated_name, 1)
    )
    assert [row[1:] for row in invalid_rows] == [(False, None)] * 5


def test_malformed_deeply_nested_json_returns_no_rows(spark):
    nested_json = make_channel_payload("[" * 5_000 + "]" * 5_000)
    malformed_bodies = [
        nested_json[:-1],
        nested_json[1:],
        f'{nested_json},"x":1',
        f"{nested_json},1",
        nested_json.replace("[]", "[x]"),
    ]
    assert (
        collect_sorted_tuples(
            articles.channel_articles(payloads(spark, "channel", *malformed_bodies))
        )
        == []
    )


JSON_SUFFIXES = [
    ',"x":1',
    ',"x":null',
    ",1",
    ',"closed":true}',
    "}",
    "}}",
    "]",
    " {}",
    '},"all":{"x":null',
]


def test_rejects_trailing_content_after_json_value(spark):
    hub_json = '{"features":[{"geometry":{"type":"Point","coordinates":[1,2]}}]}'
    layers_df = payloads(
        spark,
        "geo_layer",
        f" {hub_json}\n",
        *[hub_json + suffix for suffix in JSON_SUFFIXES],
        subject="rail",
    )
    hubs_df = assets.rail_hubs(assets.parse_features(layers_df))
    assert collect_sorted_tuples(hubs_df, "payload_id", "lon", "lat") == [(1, 1.0, 2.0)]

    reply_bodies = [
        '{"revenue":1}' + suffix for suffix in ("", ',"units":"m"', *JSON_SUFFIXES)
    ]
    usable_df = replies.get_usable_replies(
        payloads(spark, "statement_reply", *reply_bodies), "statement_reply"
    )
    assert collect_sorted_tuples(usable_df, "payload_id") == [(1,)]


def test_json_validation_matches_strict_parser(spark):
    rng = random.Random(0)
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"',
        '"a"',
        '"b":',
        "1",
        " ",
        "null",
        "{}",
        "[1]",
        "\\",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(30_000)}
    texts |= {"'a'", "01", "1.", "+1", "NaN", '"\t"', "[1,]", "/**/1", "tru", "\ufeff1"}
    payloads_df = payloads(spark, "channel", *sorted(texts))
    parsed_df = variants.with_parsed_json(
        payloads_df, "doc", variants.record(F.col("body"))
    )
    for text, is_valid, is_parsed in collect_sorted_tuples(
        parsed_df, "body", variants.is_valid("body"), F.isnotnull("doc")
    ):
        assert is_valid == is_valid_json(text), text
        assert is_parsed == is_valid or text.strip() == "null", text


def test_landing_zone_round_trips_very_long_record(spark, lake):
    record = {**make_article("a", "Title", None), "description": "x" * 21_000_000}
    lake.bronze.write(NEWS, make_dataframe(spark, "bronze_news", [record]))
    assert collect_sorted_tuples(lake.bronze.lines(NEWS), F.length("description")) == [
        (21_000_000,)
    ]
    lengths_df = lake.bronze.stream(NEWS).select(F.length("description"))
    run_until_caught_up(lengths_df.writeStream.format("memory").queryName("long_lines"))
    assert collect_sorted_tuples(spark.table("long_lines")) == [(21_000_000,)]


def test_duplicate_json_key_uses_last_value_in_any_session(spark):
    session = spark.newSession()
    reply_df = payloads(
        session, "statement_reply", '{"revenue":1,"units":"k","units":"m"}'
    )
    usable_df = replies.get_usable_replies(reply_df, "statement_reply")
    assert collect_sorted_tuples(usable_df, variants.text("doc", "$.units")) == [("m",)]
    chart_json = (
        '{"s":"no","t":[0],"o":[1],"h":[1],"l":[1],"c":[1],"v":[1],"c":[2],"s":"ok"}'
    )
    assert collect_sorted_tuples(
        market_data.parse_local_bars(payloads(session, "chart", chart_json)), "close"
    ) == [(2.0,)]


def test_rss_feed_is_parsed_only_if_entirely_well_formed(spark):
    valid_feeds = [
        f"{FEED}<?cache hit?>",
        f'<?xml version="1.0"?><!DOCTYPE rss><!-- a -->{FEED} <!---->',
    ]
    invalid_feeds = [
        FEED + FEED,
        f"{FEED}x{FEED}",
        f"{FEED}</rss>",
        f"<a/>{FEED}",
        f"{FEED}<!-- -- -->",
    ]
    feeds = [
        body.replace(">u<", f">{index}<")
        for index, body in enumerate(valid_feeds + invalid_feeds)
    ]
    assert collect_sorted_tuples(
        articles.rss_articles(payloads(spark, "rss", *feeds)), "link"
    ) == [("0",), ("1",)]


def test_large_json_lines_file_is_split_across_tasks(spark, lake, tmp_path):
    bars = [
        {"ticker": "A", "close": 1, "date": f"{2000 + n % 25}-01-01"}
        for n in range(5_000)
    ]
    backfill_path = tmp_path / "drop/raw/local/backfill/all.json"
    backfill_path.parent.mkdir(parents=True)
    backfill_path.write_text(
        "\n".join([*map(json.dumps, bars), "", "[{}, {}]", '{"close": NaN}'])
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        chunks_df = documents.price_files(spark, str(tmp_path / "drop"))
        assert chunks_df.select(F.spark_partition_id()).distinct().count() > 4
        summary_df = landing.validate_price_files(lake, chunks_df).rows.drop(
            "payload_id"
        )
    assert collect_sorted_tuples(summary_df) == [
        ("local", None, True, 5_002, 1, 5_000, "2000-01-01", "2024-01-01")
    ]
