"""Tests that the Bloom filter has no false negatives, few false positives and a bounded size."""

import pytest
from pyspark.sql import functions as F

from tapehouse.sources import sieve
from tests.support import get_shuffle_row_counts, collect_sorted_tuples


@pytest.mark.parametrize(
    ("words", "most_through"), [(1, 1.0), (1_000, 0.015), (sieve.WORDS, 0.0)]
)
def test_split_has_no_false_negatives_and_is_disjoint_and_complete(
    spark, monkeypatch, words, most_through
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, 20)
    candidates, non_matches = (
        set(collect_sorted_tuples(split_df))
        for split_df in sieve.split_by_bloom_filter(df, keys_df, ["id"])
    )
    assert (
        candidates >= set(collect_sorted_tuples(keys_df))
        and len(candidates) <= 5_000 + most_through * 95_000
    )
    assert not candidates & non_matches and len(candidates | non_matches) == 100_000


def test_only_bloom_filter_words_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 64)
    keys_df = spark.range(100_000, numPartitions=2)
    for split_df in sieve.split_by_bloom_filter(spark.range(200_000), keys_df, ["id"]):
        assert get_shuffle_row_counts(split_df) == [2 * 64]


@pytest.mark.parametrize("size", [0, 2**40])
def test_filter_by_keys_matches_semi_join_with_nulls_duplicates_and_name_collisions(
    spark, size
):
    rows = [
        ("a", 1, 0),
        ("a", 1, 0),
        ("a", 2, 1),
        (None, 1, 2),
        ("b", None, 3),
        ("", 1, 4),
    ]
    df = spark.createDataFrame(rows, "name string, day int, _word int")
    df = df.withColumn("_bits", F.lit("kept"))
    keys_df = df.filter("_word != 1")
    join_keys = ["name", "day"]
    assert collect_sorted_tuples(
        sieve.filter_by_keys(df, keys_df, join_keys, size)
    ) == [("", 1, 4, "kept"), ("a", 1, 0, "kept"), ("a", 1, 0, "kept")]
    assert (
        collect_sorted_tuples(
            sieve.filter_by_keys(df, keys_df.limit(0), join_keys, size)
        )
        == []
    )
    assert (
        collect_sorted_tuples(
            sieve.filter_by_keys(df.limit(0), keys_df, join_keys, size)
        )
        == []
    )
