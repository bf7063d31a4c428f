"""Tests for substring deduplication against a brute-force search of windows and paragraph pairs."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tapehouse.llm import queries
from tapehouse.llm.substring_dedup import verification
from tapehouse.llm.substring_dedup.crowds import prune_unmatchable_members
from tapehouse.llm.substring_dedup.paragraphs import LshConfig
from tapehouse.llm.substring_dedup.removal import remove_repeats
from tapehouse.llm.substring_dedup.verification import verify_candidate_pairs
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    find_connected_components,
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples


def words_of(text):
    return tuple(re.findall(r"\S+", text, re.ASCII))


def is_similar(a, b):
    return len(a & b) / len(a | b) >= 0.8


def get_remaining_words(texts):
    """Return the words left in each text after deduplication, keyed by document ID."""
    node_by_line = {}
    nodes_by_shingle = defaultdict(set)
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        for line in (
            line for line in map(words_of, text.split("\n")) if len(line) >= 50
        ):
            node = node_by_line.setdefault(line, (doc_id, len(node_by_line)))
            shingle_sets[node] = {line[i : i + 5] for i in range(len(line) - 4)}
            for shingle in shingle_sets[node]:
                nodes_by_shingle[shingle].add(node)
    candidate_pairs = {
        pair
        for nodes in nodes_by_shingle.values()
        for pair in combinations(sorted(nodes), 2)
    }
    canonical_nodes = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in candidate_pairs
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )

    first_doc_by_window, remaining_words = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions, start = words_of(text), set(), 0
        for i in range(len(words) - 49):
            if first_doc_by_window.setdefault(hash(words[i : i + 50]), doc_id) < doc_id:
                removed_positions.update(range(i, i + 50))
        for line in map(words_of, text.split("\n")):
            if line in node_by_line and canonical_nodes[node_by_line[line]][0] < doc_id:
                removed_positions.update(range(start, start + len(line)))
            start += len(line)
        remaining_words[doc_id] = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
    return remaining_words


def test_sample_deduplication_matches_brute_force(spark, sample_dir, sample_documents):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    cleaned_rows = collect_rows(queries.repeated_text(spark, sample_dir))
    assert {
        row["doc_id"]: words_of(row["text"]) for row in cleaned_rows
    } == get_remaining_words(texts)
    assert all(
        (row["text"] != texts[row["doc_id"]]) == row["has_repeats"]
        for row in cleaned_rows
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_removes_injected_duplicates_and_preserves_other_text(
    spark, monkeypatch, broadcast_keys
):
    for module in ("operators.joins", "llm.substring_dedup.removal"):
        monkeypatch.setattr(f"tapehouse.{module}.MAX_BROADCAST_KEYS", broadcast_keys)
    paragraph = random_text("paragraph", 120)
    long_text = random_text("long", 100_000)
    passage = f"{random_text('a', 25)}\n{random_text('b', 25)}"
    too_short = random_text("short", 49)
    expected = {
        (1, f"{paragraph}\nx {passage} y {too_short} z"): ...,
        (2, f"head\n{replace_words(paragraph, 40, 80)}\ntail"): "head\ntail",
        (3, replace_words(paragraph, 20, 40, 60, 80)): "",
        (4, f"before {passage} after"): "before after",
        (5, f"{passage}\n\nend {too_short}"): f"end {too_short}",
        (6, replace_words(paragraph, 10, 30, 50, 70, 90, 110)): ...,
        (7, f"{random_text(7)}\n{random_text(7)}"): ...,
        (7, None): ...,
        (8, ""): ...,
        (9, long_text): ...,
        (10, f"😀\n{long_text}"): "😀",
        (None, f"last {passage}"): "last",
    }
    rows = [*expected, (4, f"before {passage} after")]
    docs_df = with_clashing_columns(
        documents(spark, rows), "removed_spans", "clean_text"
    )
    cleaned_rows = collect_rows(remove_repeats(docs_df))
    assert len(cleaned_rows) == len(rows)
    for row in cleaned_rows:
        expected_text = expected[row["doc_id"], row["text"]]
        assert row["has_repeats"] == (expected_text is not ...), row["doc_id"]
        assert row["clean_text"] == (
            row["text"] if expected_text is ... else expected_text
        ), row["doc_id"]
        if row["doc_id"] == 4:
            assert row["removed_spans"] == [{"start": 7, "end": 7 + len(passage)}]
        if row["has_repeats"]:
            assert row["repeated_from"] == {3: [1, 2], 10: [9]}.get(row["doc_id"], [1])
    assert_clashing_columns_passed_through(cleaned_rows)


def test_tiling_finds_edges_between_non_pivot_nodes(spark):
    rng = random.Random(0)
    shingle_sets = {node: set(rng.sample(range(24), 19)) for node in range(1, 60)} | {
        0: {0, 1, 99}
    }
    edges_df = verify_candidate_pairs(
        spark.createDataFrame(
            [(7, node, 0) for node in shingle_sets], ["bucket", "node", "pivot"]
        ),
        spark.createDataFrame(
            [(n, list(s)) for n, s in shingle_sets.items()], ["node", "shingles"]
        ),
        0.9,
        slice_sets=8,
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if len(shingle_sets[a] & shingle_sets[b]) >= 18
    ]
    assert similar_pairs and find_connected_components(
        shingle_sets, collect_sorted_tuples(edges_df)
    ) == find_connected_components(shingle_sets, similar_pairs)


def test_prunes_sets_that_only_share_a_common_passage(spark):
    passage = set(range(70))
    shingle_sets = {
        node: passage | {100 * node + n for n in range(30)} for node in range(1, 200)
    }
    # Node 200 is exactly at the Jaccard threshold with node 2; node 201 is just below it with node 3.
    shingle_sets |= {
        200: passage | set(range(200, 210)),
        201: passage | set(range(300, 309)),
    }
    shingles_df = spark.createDataFrame(
        [(n, list(s)) for n, s in shingle_sets.items()], ["node", "shingles"]
    )
    members_df = spark.createDataFrame(
        [(7, node, 1, node == 1, 1 / 8) for node in shingle_sets],
        ["bucket", "node", "pivot", "joined", "load"],
    )
    assert collect_sorted_tuples(
        prune_unmatchable_members(members_df, shingles_df, 0.8), "node"
    ) == [(1,), (2,), (200,), (201,)]
    edges_df = verify_candidate_pairs(
        members_df.drop("joined", "load"), shingles_df, 0.8, slice_sets=8
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    assert similar_pairs == [(2, 200)] and find_connected_components(
        shingle_sets, collect_sorted_tuples(edges_df)
    ) == find_connected_components(shingle_sets, similar_pairs)


@pytest.mark.parametrize("fillers", [4, 60])
def test_tile_rows_per_page_are_bounded_for_templated_pages(
    spark, monkeypatch, fillers
):
    rng = random.Random(fillers)
    num_pages = 3_000
    tile_row_counts = []
    shingle_sets = {
        node: set(range(-rng.randrange(66, 76), 0)) for node in range(num_pages)
    }
    for page_shingles in shingle_sets.values():
        filler_ids = (fillers * slot + rng.randrange(fillers) for slot in range(5))
        page_shingles.update(
            5 * filler_id + shingle for filler_id in filler_ids for shingle in range(5)
        )
    original_compare = verification._compared

    def compare_spy(tiles, min_jaccard):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, min_jaccard)

    monkeypatch.setattr(verification, "_compared", compare_spy)
    edges_df = verify_candidate_pairs(
        spark.createDataFrame(
            [(n % 2, n, n % 2) for n in shingle_sets], ["bucket", "node", "pivot"]
        ),
        spark.createDataFrame(
            [(n, list(s)) for n, s in shingle_sets.items()], ["node", "shingles"]
        ),
        0.8,
        slice_sets=64,
    )
    candidate_pairs = (
        (a, b) for a, b in combinations(shingle_sets, 2) if a % 2 == b % 2
    )
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    assert similar_pairs and find_connected_components(
        shingle_sets, collect_sorted_tuples(edges_df)
    ) == find_connected_components(shingle_sets, similar_pairs)
    # Naively tiling the two buckets would produce over 20 rows per page.
    assert sum(tile_row_counts) < 14 * num_pages


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeats(documents(spark, []))) == []


def test_lsh_bands_are_tuned_to_min_recall():
    assert LshConfig().shape() == (14, 4)
    assert LshConfig(min_recall=0.9).shape() == (8, 6)
    with pytest.raises(ValueError, match="cannot reach"):
        LshConfig(max_hashes=2).shape()
