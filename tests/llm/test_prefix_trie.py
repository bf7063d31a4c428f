"""Tests for the prefix trie against a reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapehouse.llm.prefix_trie.shards import build_sharded_paths
from tapehouse.llm.prefix_trie.trie import build_prefix_trie
from tapehouse.operators import ranking
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_shuffle_row_counts,
    collect_sorted_tuples,
)

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, conversations, *extra_rows):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    records = [dict(zip(SCHEMA.names, row)) for row in (*rows, *extra_rows)]
    random.Random(0).shuffle(records)
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def reference_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    turn_bytes = {
        prefix: len(prefix[-1][1].encode()) if prefix else 0 for prefix in ids_by_prefix
    }
    parents = {prefix[:-1] for prefix in ids_by_prefix if prefix}
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(c) for c in ids if len(conversations[c]) == len(prefix)
        )
        yield {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "turn_bytes": turn_bytes[prefix],
            "n_convs": len(ids),
            "n_children": sum(len(node) == len(prefix) + 1 for node in subtree),
            "n_leaves": sum(node not in parents for node in subtree),
            "saved_bytes": sum(
                (len(ids_by_prefix[node]) - 1) * turn_bytes[node] for node in subtree
            ),
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
        }


def generate_branching_conversations(count):
    """Generate conversations that each branch from a prefix of an earlier one.

    About a third are duplicates of the first conversation.
    """
    rng = random.Random(1)
    turn_pool = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "é😀"),
        ("use", "rhi"),
        ("user", ""),
    ]
    conversations = [rng.choices(turn_pool, k=6)]
    for _ in range(count):
        branch = rng.choice(conversations)[: rng.randrange(12)] + rng.choices(
            turn_pool, k=len(conversations) % 4
        )
        conversations.append(conversations[0] if rng.random() < 1 / 3 else branch)
    return dict(
        zip(rng.sample(range(-50_000, 50_000), len(conversations)), conversations)
    )


@pytest.mark.parametrize("path_turns", [1, 3, 1_024])
def test_trie_matches_reference_regardless_of_path_length(spark, path_turns):
    conversations = generate_branching_conversations(400)
    assert [] in conversations.values()
    conv_ids_df = spark.createDataFrame(
        pa.table({"conv_id": [*conversations, *conversations, None]})
    )
    turns_df = make_turns_df(spark, conversations, (10**9, 0, "user", "not listed"))
    trie = build_prefix_trie(turns_df, conv_ids_df, path_turns, shard_turns=50)
    assert_same_rows(
        collect_rows(trie.with_end_digests()), list(reference_trie_nodes(conversations))
    )
    assert collect_sorted_tuples(trie.ends, "member", "depth") == sorted(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )


def test_common_prefixes_duplicates_and_long_conversations_do_not_skew_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_GROUP_ROWS", 1_000)
    greeting = [("user", "hello")]
    conversations = {
        n: greeting + [("assistant", str(n % 2 and n))] for n in range(3_000)
    }
    conversations[-1] = [("user", str(n)) for n in range(3_000)]
    paths_df = build_sharded_paths(
        make_turns_df(spark, conversations), None, path_turns=20, shard_turns=200
    )
    shard_sizes = collect_sorted_tuples(
        paths_df.groupBy("shard").agg(F.sum(F.size("turns")).alias("turns")), "turns"
    )
    assert sum(size for (size,) in shard_sizes) == 9_000 and shard_sizes[-1] < (400,)


def test_end_digests_for_non_trunk_nodes_avoid_shuffle(spark):
    conversations = {
        n: [("user", "hello"), ("assistant", str(n))] for n in range(2_000)
    }
    digests_df = build_prefix_trie(
        make_turns_df(spark, conversations)
    ).with_end_digests()
    assert digests_df.count() == 2_002 and sum(get_shuffle_row_counts(digests_df)) < 50


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [(1, None, "user", "first"), (1, 5, None, None), (1, 5, None, None)]
    rows += [(2, 0, "user", "first"), (2, 1, "", ""), (None, 0, "user", "nobody's")]
    rows += [(3, 0, "user", long_text + "a"), (4, 0, "user", long_text + "b")]
    expected = {
        1: [("user", "first"), ("", ""), ("", "")],
        2: [("user", "first"), ("", "")],
        3: [("user", long_text + "a")],
        4: [("user", long_text + "b")],
    }
    turns_df = with_clashing_columns(
        make_turns_df(spark, {}, *rows), "depth", "digest", "number", "size"
    )
    result_df = build_prefix_trie(turns_df).with_end_digests()
    assert_same_rows(collect_rows(result_df), list(reference_trie_nodes(expected)))


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [(conv_id, 0, "user", text) for conv_id in range(20) for text in "abc"]
    nodes_df = build_prefix_trie(make_turns_df(spark, {}, *rows)).nodes
    assert collect_sorted_tuples(nodes_df, "depth", "n_convs") == [
        (depth, 20) for depth in range(4)
    ]


def test_empty_input_returns_no_nodes(spark):
    trie = build_prefix_trie(make_turns_df(spark, {}))
    assert (
        collect_sorted_tuples(trie.with_end_digests())
        == collect_sorted_tuples(trie.ends)
        == []
    )
