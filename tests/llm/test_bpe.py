"""Compare BPE via the word lookup table with the `tokenizers` library run on full texts."""

import hashlib
import json
import random
import struct
import sys

import pytest
from tokenizers import Tokenizer

from tapehouse.llm import bpe, queries
from tapehouse.llm.inputs import load_default_tokenizer
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.definition)


def test_sample_token_digests_match_library(
    spark, sample_dir, sample_documents, library
):
    def compute_digests(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (packed, decoded)),
        )

    result_df = queries.token_digests(spark, sample_dir)
    assert physical_plan(result_df).partition("Join")[0].count("ArrowEvalPython") == 1
    assert (
        physical_plan(result_df).partition("Exchange hash")[0].count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_tuples(result_df) == sorted(
        map(compute_digests, sample_documents)
    )


@pytest.mark.parametrize("common_words", [0, 50])
def test_edge_case_texts_match_library_and_round_trip(
    spark, tokenizer, library, common_words
):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85\xa0᠎ ​\0.,'1٣é中😀́",
        " ",
        "it",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    code_points = [
        cp for cp in range(0, sys.maxunicode, 37) if not 0xD800 <= cp <= 0xDFFF
    ]
    texts += [
        None,
        random_text(1, 20_000),
        "x" * 20_000,
        "".join(f" {chr(cp)}." for cp in code_points),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "same id"), (0, "same id")]
    df = with_clashing_columns(documents(spark, rows), "token_ids", "decoded")
    actual = collect_rows(
        bpe.decode(bpe.encode(df, tokenizer, common_words), tokenizer)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")
    assert_clashing_columns_passed_through(actual)


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices(range(upper_bound), k=9)
        for upper_bound in (256, 60_000)
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [], None]], "token_ids array<int>"
    )
    for row in collect_rows(bpe.decode(df, tokenizer)):
        assert row["decoded"] == library.decode(
            row["token_ids"] or [], skip_special_tokens=False
        )


def test_rejects_tokenizer_with_normalizer(tokenizer, tmp_path):
    path = tmp_path / "lowercase.json"
    path.write_text(
        json.dumps(json.loads(tokenizer.definition) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="each word by itself"):
        bpe.ByteLevelBpe.from_file(path)


def test_empty_corpus_returns_no_rows(spark, tokenizer):
    assert (
        collect_rows(bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer))
        == []
    )
