"""Tests for benchmark leak detection, using injected leaks and a brute-force reference search."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapehouse.llm import queries
from tapehouse.llm.benchmark_items import ItemBlocks, SimilaritySketch
from tapehouse.llm.decontamination import (
    LeakSearchConfig,
    flag_contaminated,
    window_fingerprints,
)
from tapehouse.llm.hamming_index import HammingIndex
from tapehouse.llm.words import make_alphanumeric_splitter
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.support import read_input, collect_rows, collect_sorted_tuples


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def get_leaked_pairs(rows):
    return {(row["doc_id"], leak["item_id"]) for row in rows for leak in row["leaks"]}


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(50)] * 2, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 14)) for n in range(3_000)
    ]
    probes = np.resize(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes))) == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize("size", [4, 255, 256])
def test_window_fingerprints_match_bitwise_majority_vote(size):
    features = (
        np.random.default_rng(0).integers(2**64, size=1_500, dtype=np.uint64) | 255
    )
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
    expected = (
        (2 * votes > size).astype(np.uint64) << np.arange(64, dtype=np.uint64)
    ).sum(axis=1)
    assert next(window_fingerprints(features, [size])).tolist() == expected.tolist()


def test_sample_leaks_match_exact_shingle_overlap(spark, sample_dir, sample_documents):
    shingles_by_item = {
        row["item_id"]: shingles(row["text"])
        for row in read_input(sample_dir, "benchmark")
    }
    shingles_by_doc = {
        row["doc_id"]: set(shingles(row["text"])) for row in sample_documents
    }
    expected = {
        (doc_id, item_id)
        for doc_id, doc_shingles in shingles_by_doc.items()
        for item_id, item_shingles in shingles_by_item.items()
        if len(doc_shingles.intersection(item_shingles))
        >= 0.8 * len(set(item_shingles))
    }
    actual = collect_rows(queries.benchmark_leaks(spark, sample_dir))
    assert expected and get_leaked_pairs(actual) == expected
    assert len(actual) == len(shingles_by_doc)
    assert all(row["contaminated"] == bool(row["leaks"]) for row in actual)


def test_near_duplicate_recall_is_high_regardless_of_block_size(spark):
    items = [(n, random_text(n, 30 + n % 40)) for n in range(200)]
    rows = [
        (n, f"{random_text(n + 500)} {replace_words(text, 5 + n % 20)} and so on")
        for n, text in items
    ]
    docs_df = documents(spark, rows)
    expected = {(n, n) for n, _ in items}
    for config in (LeakSearchConfig(), LeakSearchConfig(block_bytes=30_000)):
        actual = get_leaked_pairs(
            collect_rows(
                flag_contaminated(docs_df, make_benchmark_df(spark, items), config)
            )
        )
        assert actual <= expected and len(actual) >= 0.9 * len(expected)


def brute_force_leaks(rows, items):
    """Return the best weighted similarity per (doc_id, item_id) pair, where it is at least 0.8.

    Each item is compared with every document window of the same length.
    """
    shingles_by_item = {item_id: shingles(text) for item_id, text in items}
    item_counts = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )
    similarities = {}
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingles_by_item.items():
            if set(item_shingles) & set(doc_shingles):
                overlaps = (
                    set(doc_shingles[i : i + len(item_shingles)]) & set(item_shingles)
                    for i in range(len(doc_shingles))
                )
                max_weight = max(
                    sum(1 / item_counts[shingle] for shingle in overlap)
                    for overlap in overlaps
                )
                similarities[doc_id, item_id] = round(
                    max_weight
                    / sum(1 / item_counts[shingle] for shingle in set(item_shingles)),
                    9,
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def test_detects_truncated_and_edited_quotes_regardless_of_row_order_and_block_size(
    spark,
):
    rng = random.Random(0)
    items = [
        (n, f"{random_text(n % 7, 8)} {random_text(f'item {n}', 12 + n % 70)}")
        for n in range(140)
    ]
    rows = []
    for n, text in items:
        words = text.split()
        n_trimmed = rng.randrange(1, 14)
        edited_words = replace_words(text, rng.randrange(len(words))).split()
        quotes = [
            words[n_trimmed:],
            words[:-n_trimmed],
            words[n_trimmed // 2 : -n_trimmed // 2],
            edited_words[n_trimmed // 3 :],
        ]
        for variant, quote in enumerate(map(" ".join, quotes)):
            rows.append(
                (
                    10 * n + variant,
                    rng.choice(
                        [quote, f"{random_text('a')} {quote} {random_text('b')}"]
                    ),
                )
            )
    expected = brute_force_leaks(rows, items)

    def find_leaks(input_rows, num_partitions, config=LeakSearchConfig()):
        docs_df = documents(spark, input_rows).repartition(num_partitions)
        flagged_df = flag_contaminated(docs_df, make_benchmark_df(spark, items), config)
        return collect_sorted_tuples(
            flagged_df.select("doc_id", F.inline("leaks")),
            "doc_id",
            "item_id",
            "similarity",
        )

    actual = find_leaks(rows, 1)
    assert actual == find_leaks(rows[::-1], 7, LeakSearchConfig(block_bytes=20_000))
    assert all(
        similarity == pytest.approx(expected[doc_id, item_id])
        for doc_id, item_id, similarity in actual
    )
    missed = expected.keys() - {(doc_id, item_id) for doc_id, item_id, _ in actual}
    edited_quotes = {pair for pair in expected if pair[0] % 10 == 3}
    assert len(expected) > 400 and missed <= edited_quotes
    assert len(missed) <= 0.1 * len(edited_quotes)


@pytest.mark.parametrize("block_bytes", [20, 2**20])
def test_items_shorter_than_shingle_require_full_match(spark, block_bytes):
    items_df = make_benchmark_df(
        spark, [(1, "Who wrote Moby Dick?"), (2, "Xylocarp"), (3, "?!")]
    )
    rows = [
        (1, "So, who wrote MOBY-DICK, eh"),
        (2, "Who wrote Moby"),
        (3, "dick"),
        (4, "xylocarp"),
    ]
    config = LeakSearchConfig(block_bytes=block_bytes)
    flagged_df = flag_contaminated(documents(spark, rows).coalesce(1), items_df, config)
    assert collect_sorted_tuples(flagged_df.select("doc_id", F.inline("leaks"))) == [
        (1, 4, 23, 1, 1.0),
        (4, 0, 8, 2, 1.0),
    ]


def test_multi_block_search_scans_corpus_once_and_prefilters_candidates(spark):
    items_df = make_benchmark_df(spark, [(n, random_text(n, 40)) for n in range(100)])
    texts = [random_text(n, 60) for n in range(90, 300)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, enumerate(texts))
    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    flag_contaminated(instrumented_df, items_df, LeakSearchConfig(block_bytes=9_000))
    assert rows_read.value == len(texts)
    split = make_alphanumeric_splitter()
    sketch = SimilaritySketch(ItemBlocks(items_df, split, 5, 9_000), cells=80_000)
    assert np.flatnonzero(sketch.passes(split(texts), 0.8)).tolist() == list(range(10))


def test_handles_edge_case_documents_and_items(spark):
    item = f"Straße {random_text('item', 20)}"
    common_prefix = random_text("which of the following", 40)
    reformatted_item = item.upper().replace(" ", ",\n", 3)
    items = [
        (1, item),
        (1, item),
        (None, random_text("nameless", 9)),
        (3, None),
        (4, ""),
        (5, "a b"),
    ]
    items += [(10 + n, f"{common_prefix} {random_text(n, 8)}") for n in range(9)]
    rows = [
        (1, f"ß😀 ({reformatted_item}) {random_text(1)}"),
        (2, f"{random_text(2, 100_000)} {item}"),
        (2, f"{random_text(2, 100_000)} {item}"),
        (2, f"a b {random_text('item', 12)}"),
        (None, random_text("nameless", 9)),
        (4, None),
        (5, ""),
        (6, f"{common_prefix} {random_text('own question')}"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "leaks", "contaminated")
    actual = collect_rows(flag_contaminated(docs_df, make_benchmark_df(spark, items)))
    assert get_leaked_pairs(actual) == {(1, 1), (2, 1), (2, 5), (None, None)}
    assert sorted(len(row["leaks"]) for row in actual) == [0, 0, 0, 1, 1, 1, 1, 1]
    (leak,) = next(row["leaks"] for row in actual if row["doc_id"] == 1)
    assert (rows[0][1][leak["start"] : leak["end"]], leak["similarity"]) == (
        reformatted_item,
        1.0,
    )
    assert_clashing_columns_passed_through(actual)


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contaminated(
        documents(spark, [(1, random_text(1))]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(flagged_df, "doc_id", "contaminated") == [(1, False)]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            flag_contaminated(
                documents(spark, []), make_benchmark_df(spark, [(1, random_text(1))])
            )
        )
        == []
    )
