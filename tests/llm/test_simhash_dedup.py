"""Tests for SimHash deduplication against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm import queries
from tapehouse.llm.gray_index import GrayIndex, gray_rank
from tapehouse.llm.simhash_dedup import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    find_connected_components,
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples

LONG_TEXT = random_text("long", 100_000)
EDGE_CASE_ROWS = [
    (5, None),
    (4, " \n"),
    (6, "One  TWO"),
    (None, "one two"),
    (None, "É alone"),
    (7, LONG_TEXT),
    (8, replace_words(LONG_TEXT, 50)),
    (9, random_text(1)),
    (9, random_text(1)),
    (9, random_text(2)),
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius=3):
    codes = np.array(fingerprints, np.uint64)
    within_radius = np.triu(np.bitwise_count(codes[:, None] ^ codes) <= radius, 1)
    return set(map(tuple, np.argwhere(within_radius).tolist()))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@given(
    st.sets(st.integers(0, 2**10 - 1), max_size=200),
    st.integers(0, 54),
    st.integers(0, 4),
)
def test_gray_index_neighbours_match_brute_force(codes, shift, radius):
    index = GrayIndex(np.array([code << shift for code in codes], np.uint64))
    actual_pairs = [
        pair
        for a, b in index.neighbours(radius)
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(actual_pairs) == sorted(
        find_pairs_within_radius(index.fingerprints, radius)
    )


def test_splitting_oversized_cells_preserves_components(spark):
    rng, fingerprints = random.Random(0), set()
    for cluster_size in (500, 30, 30, *[3] * 100):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << b for b in rng.sample(range(64), n % 4))
            for n in range(cluster_size)
        }
    nodes = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    expected_edges = [
        (nodes[a], nodes[b]) for a, b in find_pairs_within_radius(sorted(fingerprints))
    ]
    edges = collect_sorted_tuples(find_hamming_edges(nodes_df, 3, max_cell_rows=128))
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, expected_edges
    )
    with pytest.raises(ValueError, match="cannot be split"):
        find_hamming_edges(nodes_df, 7, max_cell_rows=128)


def test_sample_components_match_brute_force(spark, sample_dir, sample_documents):
    ids = [row["doc_id"] for row in sample_documents]
    fingerprints = [reference_fingerprint(row["text"]) for row in sample_documents]
    component_ids = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in find_pairs_within_radius(fingerprints)]
    )
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    )
    assert (
        collect_sorted_tuples(queries.near_duplicate_components(spark, sample_dir))
        == expected
    )


def test_assigns_components_to_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS), "fingerprint", "component_id"
    )
    results = collect_rows(find_near_duplicates(docs_df))
    results_by_input = {(row["doc_id"], row["text"]): row for row in results}
    assert len(results) == len(EDGE_CASE_ROWS)
    assert [results_by_input[row]["component_id"] for row in EDGE_CASE_ROWS] == [
        4,
        4,
        6,
        6,
        None,
        7,
        7,
        9,
        9,
        9,
    ]
    assert [results_by_input[row]["component_size"] for row in EDGE_CASE_ROWS] == [
        2,
        2,
        2,
        2,
        1,
        2,
        2,
        2,
        2,
        1,
    ]
    assert all(
        row["fingerprint"] % 2**64 == reference_fingerprint(row["text"])
        for row in results
    )
    assert_clashing_columns_passed_through(results)


def test_keeps_exactly_one_row_per_component(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (4,),
        (6,),
        (7,),
        (9,),
        (9,),
    ]


def test_empty_corpus_returns_no_components(spark):
    assert collect_sorted_tuples(find_near_duplicates(documents(spark, []))) == []
