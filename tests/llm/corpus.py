"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that could collide with those in the operators' intermediate DataFrames.
CLASHING_COLUMNS = (
    "doc_key",
    "TEXT_KEY",
    "fields",
    "node",
    "group",
    "count",
    "keeper",
    "tie",
    "_rank",
    "a.b",
)


def random_text(seed, num_words=80):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=6)) for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Return the text with the words at the given positions replaced by placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, record)) for record in records], _SCHEMA
    )
    return spark.createDataFrame(table)


def with_clashing_columns(df, *output_columns):
    """Add `CLASHING_COLUMNS` and an operator's `output_columns`, filled with a dummy value."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CLASHING_COLUMNS, *output_columns)}
    )


def assert_clashing_columns_passed_through(rows):
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"extra"}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
