"""A DataFrame-backed Bloom filter that prunes non-matching rows before a join's shuffle.

A key's hash selects one 64-bit word and a few bits in it, following Putze et al., "Cache-, Hash-
and Space-Efficient Bloom Filters" (2007). The filter has at most one row per word, so it is safe
to broadcast regardless of the number of keys. More keys only raise the false positive rate; there
are no false negatives. Spark's built-in runtime filters stop applying at about the size at which
this one is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.names import unique_column_name

# Gives a false positive rate of about 1% with ten million keys.
WORDS = 2**21
# Up to this size, shuffling the rows is cheaper than building a filter.
MAX_UNSIFTED_BYTES = 64 * 2**20

_BITS_PER_KEY = 4
_HASH_BITS_PER_BIT = 6


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose keys may be in `keys_df` and those whose keys definitely are not.

    Neither output is shuffled. The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*join_keys)
    *bit_hashes, word_hash = (
        F.shiftrightunsigned(key_hash, i * _HASH_BITS_PER_BIT)
        for i in range(_BITS_PER_KEY + 1)
    )
    one = F.lit(1).cast("long")
    word_index = word_hash % WORDS
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, h % 64) for h in bit_hashes),
    )
    index_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(bitmask).alias(bits_col)
        )
    )
    might_contain = (word_index == F.col(index_col)) & (
        bitmask.bitwiseAND(F.col(bits_col)) == bitmask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], size: int
) -> DataFrame:
    """Semi-join `rows` to `keys_df`, applying a Bloom filter first if their `size` in bytes is large."""
    if size > MAX_UNSIFTED_BYTES:
        rows, _ = split_by_bloom_filter(rows, keys_df, join_keys)
    return rows.join(keys_df, list(join_keys), "left_semi")
