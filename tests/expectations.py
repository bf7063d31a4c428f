"""Expected results and property checks for each registered query, given a folder of inputs."""

import json
import math
import tomllib
from pathlib import Path

from pyspark.sql.types import StructType

from tapehouse.queries.listing import QUERIES
from tapehouse.queries.plain_sql import has_sql, load_sql
from tests.brute_force import companies, geo, landing, ownership, reports, runs
from tests.brute_force.common import payloads
from tests.support import assert_same_rows, collect_rows, run_sql

_RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)
_REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (companies, geo, landing, ownership, reports, runs)
    for name, function in vars(module).items()
    if name in QUERIES
}


def check_query(spark, name, folder):
    """Validate a query against its SQL or Python reference or property check; return its rows."""
    result_df = QUERIES[name](spark, folder)
    rows = collect_rows(result_df)
    shape = _RESULT_SHAPES[name]
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(shape["columns"]).simpleString()
    )
    assert len({tuple(row[column] for column in shape["key"]) for row in rows}) == len(
        rows
    )
    if "company_key" in result_df.columns:
        keys = {row.pop("company_key") for row in rows}
        assert len(keys) == len(rows) and None not in keys
    if name in _PROPERTY_CHECKS:
        _PROPERTY_CHECKS[name](rows, folder)
    else:
        assert_same_rows(rows, get_expected_rows(name, folder))
    return rows


def get_expected_rows(name, folder):
    if has_sql(name):
        return run_sql(folder, load_sql(name)).to_pylist()
    return _REFERENCE_IMPLEMENTATIONS[name](folder)


def _check_distinct_article_estimates(rows, folder):
    exact_sql = """
        SELECT d.feed, d.run_date, count(n.article_id) AS lines,
               count(DISTINCT n.article_id) AS articles
        FROM (SELECT DISTINCT feed, run_date FROM bronze_news) d JOIN bronze_news n
          ON n.feed = d.feed AND n.run_date BETWEEN d.run_date - 14 AND d.run_date
        GROUP BY d.feed, d.run_date
    """
    expected = {
        (row["feed"], row["run_date"]): row
        for row in run_sql(folder, exact_sql).to_pylist()
    }
    assert sorted((row["feed"], row["run_date"]) for row in rows) == sorted(expected)
    for row in rows:
        expected_row = expected[row["feed"], row["run_date"]]
        assert row["lines"] == expected_row["lines"]
        assert (
            abs(row["distinct_articles"] - expected_row["articles"])
            <= 0.05 * expected_row["articles"]
        )


def _check_quantile_estimates(rows, folder):
    exact_sql = f"""
        SELECT coalesce(sector, 'Unknown') AS sector, year(date) AS year,
               list_sort(list((close - open) / open * 100)) AS changes
        FROM ({load_sql("gold_fact_prices")}) LEFT JOIN ticker_book USING (ticker)
        WHERE open > 0 AND close > 0 GROUP BY ALL
    """
    expected = {
        (r["sector"], r["year"]): r["changes"]
        for r in run_sql(folder, exact_sql).to_pylist()
    }
    assert sorted((row["sector"], row["year"]) for row in rows) == sorted(expected)
    for row in rows:
        changes = expected[row["sector"], row["year"]]
        count = len(changes)
        assert row["bars"] == count
        for column in ("p01", "p05", "p50", "p95", "p99"):
            quantile = int(column[1:]) / 100
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert changes[min_rank - 1] <= row[column] <= changes[max_rank - 1]


def _check_flights_round_trip(rows, folder):
    polls = payloads(folder, "aircraft")
    assert sorted(row["payload_id"] for row in rows) == sorted(
        poll["payload_id"] for poll in polls
    )
    features_by_payload = {poll["payload_id"]: [] for poll in polls}
    for flight in geo.flights_conform(folder):
        properties = list(flight.items())[3:]
        features_by_payload[flight["payload_id"]].append(
            {
                "type": "Feature",
                "geometry": {
                    "type": "Point",
                    "coordinates": [flight["lon"], flight["lat"]],
                },
                "properties": {
                    name: value for name, value in properties if value is not None
                },
            }
        )
    fetched_at = {poll["payload_id"]: poll["fetched_at"] for poll in polls}
    for row in rows:
        features = features_by_payload[row["payload_id"]]
        assert (row["fetched_at"], row["features"]) == (
            fetched_at[row["payload_id"]],
            len(features),
        )
        assert json.loads(row["geojson"]) == {
            "type": "FeatureCollection",
            "features": features,
        }


def _check_holdout_accuracy(rows, folder):
    labels_sql = """
        SELECT article_id, reviewed_impact AS label,
               CASE WHEN coalesce(label, '') NOT IN ('positive', 'negative', 'mixed', 'unknown')
                        THEN 'unlabelled'
                    WHEN article_id[1] IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END AS split
        FROM bronze_news WHERE article_id IS NOT NULL AND title IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY run_date, line_id) = 1
    """
    expected = {
        row["article_id"]: row for row in run_sql(folder, labels_sql).to_pylist()
    }
    splits = sorted((row["article_id"], row["split"]) for row in rows)
    assert splits == sorted(
        (row["article_id"], row["split"]) for row in expected.values()
    )
    assert {row["impact"] for row in rows} <= {
        "positive",
        "negative",
        "mixed",
        "unknown",
    }
    train_count = sum(row["split"] == "train" for row in rows)
    correct = [
        r["impact"] == expected[r["article_id"]]["label"]
        for r in rows
        if r["split"] == "test"
    ]
    if train_count >= 500:
        assert sum(correct) / len(correct) >= (0.85 if train_count >= 5_000 else 0.70)


def _check_prompts_include_context(rows, folder):
    contexts = run_sql(folder, load_sql("briefing_context")).to_pylist()
    prompts = {(row["briefing_date"], row["language"]): row["prompt"] for row in rows}
    assert len(rows) == 2 * len(contexts)
    for context_row in contexts:
        for language_code, language_name in (("en", "English"), ("ru", "Russian")):
            prompt = prompts[context_row["briefing_date"], language_code]
            assert context_row["context"] in prompt and f"in {language_name}," in prompt


_PROPERTY_CHECKS = {
    "approx_distinct_articles": _check_distinct_article_estimates,
    "approx_return_quantiles": _check_quantile_estimates,
    "briefing_prompts": _check_prompts_include_context,
    "flights_geojson_export": _check_flights_round_trip,
    "learned_impact_tagger": _check_holdout_accuracy,
}
