"""Tests for GNAT search and hard negative mining against brute force. Vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapehouse.llm.hard_negatives.gnat import VectorBatch, Search, Sphere, build_tree
from tapehouse.llm.hard_negatives.index import VectorIndex
from tapehouse.llm.hard_negatives.mining import MiningConfig, mine_hard_negatives
from tests.llm.corpus import with_clashing_columns
from tests.support import read_input, collect_sorted_tuples

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def brute_force_hard_negatives(rows, every, config=MiningConfig()):
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % every == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id
        )
        positives, negatives = (
            [(i, -s) for s, i, is_same in ranked if is_same == same_label]
            for same_label in (True, False)
        )
        for positive_id, positive_score in positives[: config.positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if low <= 100 * score <= high
            ]
            for rank, (negative_id, score) in enumerate(
                hard_negatives[: config.negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize(
    ("width", "spread", "most_scored"),
    [(2, 500, 0.05), (3, 2, 1), (4, 0, 1), (24, 50, 1)],
)
@pytest.mark.parametrize("same_label", [True, False])
def test_tree_search_is_exact_and_prunes_candidates(
    width, spread, most_scored, same_label
):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread + 1, (4_000, width)).astype(float)
    batch = VectorBatch(rng.permutation(4_000), rng.integers(3, size=4_000), vectors)
    queries = batch[np.arange(100)]
    scores = vectors[:100] @ vectors.T
    high = scores[np.arange(100), rng.integers(4_000, size=100)]
    search = Search(queries, high - spread**2 // 10, high, 3, same_label)
    tree = build_tree(batch, Sphere((vectors**2).sum(axis=1).max()), leaf_rows=4)
    tree.search(search, np.arange(100))

    for i, query_scores in enumerate(scores):
        is_eligible = (high[i] - spread**2 // 10 <= query_scores) & (
            query_scores <= high[i]
        )
        is_eligible &= (batch.labels == batch.labels[i]) == same_label
        is_eligible &= batch.ids != batch.ids[i]
        has_match = np.isfinite(search.scores[i])
        top_k = list(zip(-search.scores[i, has_match], search.ids[i, has_match]))
        assert (
            top_k == sorted(zip(-query_scores[is_eligible], batch.ids[is_eligible]))[:3]
        )
    assert search.pairs_scored <= 4 * most_scored * scores.size


def test_score_ranges_of_same_anchor_reuse_inner_products():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 51, (2_000, 24)).astype(float)
    batch = VectorBatch(np.arange(2_000), rng.integers(3, size=2_000), vectors)
    tree = build_tree(batch, Sphere((vectors**2).sum(axis=1).max()), leaf_rows=16)
    anchor_indices = rng.integers(40, size=200)
    high = rng.integers(-9_000, 9_000, 200).astype(float)
    separate_search = Search(
        batch[anchor_indices], high - 50, high, 3, same_label=False
    )
    shared_search = Search(
        batch[np.arange(40)],
        high - 50,
        high,
        3,
        same_label=False,
        owners=anchor_indices,
    )
    for search in (separate_search, shared_search):
        tree.search(search, np.arange(200))

    has_match = np.isfinite(separate_search.scores)
    assert has_match.any() and (shared_search.scores == separate_search.scores).all()
    assert (shared_search.ids[has_match] == separate_search.ids[has_match]).all()
    assert shared_search.pairs_scored <= 40 * 2_000 < separate_search.pairs_scored / 4


def test_mining_has_full_recall_on_sample_data(spark, sample_dir):
    rows = [
        (r["vec_id"], r["embedding"], r["label"])
        for r in read_input(sample_dir, "embeddings")
    ]
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    actual = collect_sorted_tuples(
        mine_hard_negatives(embeddings_df, F.col("vec_id") % 10 == 0)
    )
    assert actual and actual == sorted(brute_force_hard_negatives(rows, every=10))


def test_handles_duplicates_ties_and_invalid_rows_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, [0.5, 1.0, -0.25] if n % 3 == 0 else rng.normal(size=3).tolist(), n % 4)
        for n in range(-100, 500)
    ]
    rows += [
        rows[0],
        rows[7],
        (1_000, [], 1),
        (1_005, [2.0], 1),
        (1_010, [1.0] * 4, 77),
    ]
    rows += [(1_015, [9.0, 9.0, 9.0], 78), (1_020, [-9.0, -9.0, -9.0], 78)]
    invalid_vectors = [None, [None, 9.0], [math.nan, 9.0], [math.inf], [-math.inf]]
    rows += [(2_000 + 5 * n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(None, [9.0, 9.0], 0), (3_000, [9.0, 9.0], None)]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, rows), "id", "vector", "rank", "query", "cell"
    )
    config = MiningConfig(positives=2, negatives=4, scale=4)
    result_df = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 5 == 0, config, task_values=200
    )
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force_hard_negatives(rows, 5, config)
    )


def test_index_shards_skewed_cell_and_prunes_distant_cells(spark):
    angle = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    vector = F.array(1_000 * F.cos(angle), 1_000 * F.sin(angle)).cast("array<int>")
    vectors_df = spark.range(3_000).select(
        "id", F.lit(0).alias("label"), vector.alias("vector")
    )
    index = VectorIndex.build(vectors_df)
    assert max(index.shards) >= 5 and index.rows.count() == 3_000
    narrow_queries_df = vectors_df.filter("id < 100").withColumns(
        {
            "query": F.col("id"),
            "anchor": F.col("id"),
            "low": F.lit(990_000),
            "high": F.lit(10**6),
        }
    )
    assert max(
        collect_sorted_tuples(
            index._routed(narrow_queries_df, at_home=False), F.size("cells")
        )
    ) <= (4,)


def test_no_anchors_returns_no_rows_and_overflow_raises(spark):
    for rows in ([], [(1, [1.0], 0)]):
        result_df = mine_hard_negatives(
            make_embeddings_df(spark, rows), F.col("vec_id") == 0
        )
        assert (
            collect_sorted_tuples(result_df) == []
            and dict(result_df.dtypes)["rank"] == "int"
        )
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(make_embeddings_df(spark, [(0, [1e30], 0)]), F.lit(True))
