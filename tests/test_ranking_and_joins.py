"""Tests that skew-aware join and ranking operators match their plain equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapehouse.operators.joins import (
    as_of_join,
    prefilter_by_keys,
    spread_join,
    exclude_existing_keys,
)
from tapehouse.operators.paging import WILDCARD, get_latest_rows_in_range
from tapehouse.operators.ranking import (
    keep_first,
    add_global_row_number,
    add_row_number_per_key,
    top_n_per_key,
)
from tests.support import physical_plan, settings, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, half of them with key 0, with many ties in `value`."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 37)
    return spark.range(6_000, numPartitions=6).withColumns(
        {"key": key, "value": F.col("id") % 11}
    )


@pytest.mark.parametrize("spread_by", [None, "id"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how, spread_by):
    large_df = skewed.withColumn("key", F.nullif("key", F.lit(5)))
    small_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key long, tag string"
    )
    joined_df = spread_join(
        large_df, small_df, ["key"], how, spread_by, rows_per_slice=50
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        large_df.join(small_df, "key", how)
    )


@pytest.mark.parametrize(
    ("hot_key", "counted"), [(0, None), (None, None), (0, "count")]
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, hot_key, counted
):
    large_df = skewed.withColumn(
        "key", F.when(F.col("key") == 0, hot_key).otherwise(F.col("key"))
    )
    small_df = (
        large_df.groupBy("key").count() if counted else spark.range(37).toDF("key")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = spread_join(
            large_df,
            small_df,
            ["key"],
            "left",
            "id",
            rows_per_slice=100,
            counted=counted,
        )
        rows_per_partition = Counter(
            collect_sorted_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert max(rows_per_partition.values()) < 6_000 / 3


@pytest.mark.parametrize(
    ("rows_per_slice", "is_sliced"), [(2_999, True), (4_000, False)]
)
def test_precomputed_counts_determine_whether_join_is_salted(
    skewed, rows_per_slice, is_sliced
):
    counts_df = skewed.groupBy("key").count()
    joined_df = spread_join(
        skewed, counts_df, ["key"], rows_per_slice=rows_per_slice, counted="count"
    )
    assert ("_slice" in physical_plan(joined_df)) == is_sliced
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(counts_df, "key")
    )


def test_keep_first_deduplicates_before_shuffle(skewed):
    plan = physical_plan(keep_first(skewed, ["key"], ["id"]))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("n", [3, 1_500, 2_500])
def test_top_n_per_key_matches_plain_window(skewed, n):
    order = [F.desc("value"), "id"]
    ranked_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    top_df = top_n_per_key(skewed, ["key"], order, n, "rank")
    assert collect_sorted_tuples(top_df) == collect_sorted_tuples(
        ranked_df.filter(F.col("rank") <= n)
    )


def test_global_row_number_is_consecutive_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(skewed, [F.desc("id")], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(numbered_df, "id", "number") == [
        (i, 6_000 - i) for i in range(6_000)
    ]


def test_global_row_number_handles_empty_input(skewed):
    assert (
        collect_sorted_tuples(
            add_global_row_number(skewed.filter("id < 0"), ["id"], "number")
        )
        == []
    )


def test_row_number_per_key_splits_large_group_of_duplicate_rows(
    spark, skewed, monkeypatch
):
    duplicates_df = skewed.drop("id")
    expected_df = add_row_number_per_key(
        duplicates_df, ["key"], [F.desc("value")], "number"
    )
    monkeypatch.setattr("tapehouse.operators.ranking.MAX_GROUP_ROWS", 100)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        split_df = add_row_number_per_key(
            duplicates_df, ["key"], [F.desc("value")], "number"
        )
    assert "Window" not in physical_plan(split_df)
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(expected_df)


def test_as_of_join_selects_latest_effective_version(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 9), ("b", 9)], "key string, day int"
    )
    versions_df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 5, None)], "key string, since int, v string"
    )
    joined_df = as_of_join(df, versions_df, "key", "day", "since")
    assert collect_sorted_tuples(joined_df, "key", "day", "version.v") == [
        ("a", 2, "x"),
        ("a", 9, None),
    ]


def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("tapehouse.operators.joins.MAX_BROADCAST_KEYS", 3)
    df, keys_df = spark.range(9), spark.range(2, 5)
    assert collect_sorted_tuples(
        prefilter_by_keys(df, keys_df, ["id"])
    ) == collect_sorted_tuples(keys_df)
    assert prefilter_by_keys(df, spark.range(4), ["id"]) is df


def test_exclude_existing_keys_keeps_only_new_keys(spark):
    assert collect_sorted_tuples(
        exclude_existing_keys(spark.range(3, 7), spark.range(5), ["id"])
    ) == [(5,), (6,)]


def test_paged_results_match_per_request_filter_and_sort(spark):
    rng = random.Random(7)
    rows = [
        (
            row_id,
            rng.choice([5, 5, rng.randint(-3, 12)]),
            rng.sample("abc", rng.randint(0, 2)),
        )
        for row_id in range(1_500)
    ]
    bounds = [None, -9, 0, 4, 5, 6, 20]
    requests = [
        (
            request_id,
            rng.choice([WILDCARD, "a", "b", "z"]),
            *rng.choices(bounds, k=2),
            rng.randint(1, 300),
        )
        for request_id in range(200)
    ]
    result_df = get_latest_rows_in_range(
        spark.createDataFrame(rows, "id int, day int, tags array<string>"),
        spark.createDataFrame(
            requests,
            "request_id int, tag string, from_period int, to_period int, row_limit int",
        ),
        filters={"tag": F.col("tags")},
        period=F.col("day"),
        order=["id"],
        max_rows=300,
    )
    expected = []
    for request_id, tag, from_period, to_period, limit in requests:
        matches = sorted(
            (-day, row_id)
            for row_id, day, tags in rows
            if tag in (WILDCARD, *tags)
            and (from_period is None or day >= from_period)
            and (to_period is None or day <= to_period)
        )
        expected += [
            (request_id, position, row[1])
            for position, row in enumerate(matches[:limit], 1)
        ]
    assert collect_sorted_tuples(result_df, "request_id", "position", "id") == expected
