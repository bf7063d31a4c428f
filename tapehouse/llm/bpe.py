"""Byte-level BPE encoding via a table of distinct words, and decoding via a vocabulary lookup.

Spark splits the texts into words and counts them, and each distinct word is encoded once. Token ids
are joined back by position in two ways. The most frequent words, which are the hot keys, form a
bounded table that is broadcast and joined within each task. All other words use a shuffle join, for
which each text is shuffled as the compressed indices of its common words, at half its size.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapehouse.functions.names import unique_column_name
from tapehouse.llm.frames import (
    DOC_KEY_COLUMNS,
    key_columns,
    limit_arrow_batches,
    sanitize_text,
    join_findings,
)
from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized

# Limits for the broadcast table: number of words and bytes per word.
MAX_COMMON_WORDS = 400_000
_MAX_COMMON_WORD_BYTES = 32

# A word includes its leading whitespace and ends at the next whitespace, or at a period or comma
# after letters. The tokenizer never merges across these boundaries, so words encode independently.
_WORD_PATTERN = (
    r" ?\p{L}++(?=[ .,])|\p{IsWhite_Space}*+\P{IsWhite_Space}++|\p{IsWhite_Space}++"
)
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> ByteLevelBpe:
        """Load a tokenizer with truncation and padding disabled.

        Raises ValueError unless it is a byte-level BPE that encodes each word independently.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        is_supported = (
            spec["model"].get("type") == "BPE"
            and not spec["model"].get("dropout")
            and spec.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(map(_can_span_words, spec.get("added_tokens", ())))
        )
        if not is_supported:
            raise ValueError(
                f"{path} is no byte-level BPE that encodes each word by itself"
            )
        return cls(json.dumps(spec | {"truncation": None, "padding": None}))

    def pieces(self) -> pa.Array:
        """Return the id-to-piece lookup table: the bytes of each token, indexed by token id."""
        spec = json.loads(self.definition)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        pieces_by_id = {
            token_id: piece.translate(byte_decoder).encode("latin-1")
            for piece, token_id in spec["model"]["vocab"].items()
        }
        pieces_by_id |= {
            token["id"]: token["content"].encode()
            for token in spec.get("added_tokens", ())
        }
        return pa.array(
            [pieces_by_id.get(token_id) for token_id in range(max(pieces_by_id) + 1)],
            pa.binary(),
        )


def encode(
    documents: DataFrame, tokenizer: ByteLevelBpe, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Add `token_ids`, equal to tokenizing the whole text without adding special tokens.

    Null and empty texts produce no ids. A special token that appears in a text is encoded as its
    id. See the package docstring for other edge cases. `common_words` affects only the query plan,
    not the result.
    """
    limit_arrow_batches(documents.sparkSession)
    occurrences = documents.select(
        *key_columns(), F.posexplode(_split_words()).alias("position", "word")
    )
    word_table, _ = materialized(
        _encode_words(occurrences.groupBy("word").count(), tokenizer)
    )
    is_common = _build_common_word_filter(word_table, common_words)
    common_df = word_table.filter(is_common)
    rare_df = word_table.filter(~is_common)

    rare_occurrences = occurrences.join(
        F.broadcast(common_df.select("word")), "word", "left_anti"
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    flattened = F.struct(
        F.flatten("ids").alias("ids"), F.transform("ids", F.size).alias("lengths")
    )
    rare_ids, _ = materialized(
        spread_join(rare_occurrences, rare_df, ["word"], counted="count")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(ordered_ids.alias("ids"))
        .select(*DOC_KEY_COLUMNS, flattened.alias("token_ids"))
    )

    common_by_frequency = common_df.toArrow().sort_by([("count", "descending")])
    indices_col = unique_column_name(documents, "outline")
    indexed_df = documents.withColumn(
        indices_col, _make_word_indexer(common_by_frequency["word"])(_split_words())
    )
    token_ids = _make_token_assembler(common_by_frequency["ids"])(
        indices_col, "token_ids.ids", "token_ids.lengths"
    )
    # Use a sort-merge join: a broadcast would run both UDFs in one task, each holding a Python worker.
    joined_df = join_findings(indexed_df, rare_ids.hint("merge"))
    return joined_df.withColumn("token_ids", token_ids).drop(indices_col)


def decode(df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add `decoded`, the text of each row's `token_ids`, including special tokens.

    The id-to-piece table is no larger than the vocabulary, so it is broadcast and looked up within
    each task. Unknown and null ids are skipped, a null list decodes to an empty string, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    limit_arrow_batches(df.sparkSession)
    pieces = tokenizer.pieces()

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces)))
        token_bytes = pieces.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
        texts = pc.binary_join(
            pa.ListArray.from_arrays(_list_offsets(id_lists), token_bytes), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    # Pass the column directly so the UDF shares a Python worker with a directly preceding `encode`.
    return df.withColumn("decoded", decode_ids("token_ids"))


def _can_span_words(token: dict) -> bool:
    is_context_sensitive = any(
        token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return is_context_sensitive or bool(re.search(r"[\s.,]", token["content"]))


def _split_words() -> Column:
    return F.regexp_extract_all(sanitize_text(), F.lit(_WORD_PATTERN), 0)


def _encode_words(words: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add the token `ids` of each `word`."""

    @F.arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Tokenizer.from_str(tokenizer.definition)
        for batch in batches:
            ids = [
                encoder.encode(word, add_special_tokens=False).ids
                for word in batch.to_pylist()
            ]
            yield pa.array(ids, pa.list_(pa.int32()))

    return words.withColumn("ids", encode_words("word"))


def _build_common_word_filter(word_table: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most `limit` of the most frequent short words."""
    is_short = F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    # Scan by descending frequency. Each bin has at least one word, so `limit + 1` bins are enough.
    histogram = word_table.filter(is_short).groupBy("count").agg(F.count("*"))
    total_words = 0
    for frequency, num_words in (
        histogram.orderBy(F.desc("count")).limit(limit + 1).collect()
    ):
        total_words += num_words
        if total_words > limit:
            return is_short & (F.col("count") > frequency)
    return is_short


def _make_word_indexer(common_words: pa.ChunkedArray):
    """Return a UDF mapping words to compressed 1-based indices into `common_words` (0 if rare)."""
    lookup = common_words.combine_chunks()

    @F.arrow_udf("binary")
    def index_words(words: pa.Array) -> pa.Array:
        indices = pc.index_in(words.flatten(), lookup).fill_null(-1).to_numpy() + 1
        return pa.array(
            map(_compress_ints, np.split(indices, _list_offsets(words)[1:-1])),
            pa.binary(),
        )

    return index_words


def _make_token_assembler(common_ids: pa.ChunkedArray):
    """Return a UDF that builds a text's token ids from word indices and rare-word ids and lengths."""
    common_lookup = common_ids.combine_chunks().cast(pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def assemble_tokens(
        packed_indices: pa.Array, rare_ids: pa.Array, rare_lengths: pa.Array
    ) -> pa.Array:
        word_indices = list(map(_decompress_ints, packed_indices.to_pylist()))
        lookup_indices = np.concatenate(word_indices) - 1
        rare_offsets = np.append(0, rare_lengths.flatten().to_numpy()).cumsum()
        rare_lookup = pa.ListArray.from_arrays(rare_offsets, rare_ids.flatten())
        lookup_indices[lookup_indices < 0] = len(common_lookup) + np.arange(
            len(rare_lookup)
        )
        ids_by_word = pa.concat_arrays([common_lookup, rare_lookup]).take(
            lookup_indices
        )
        text_offsets = np.cumsum([0, *map(len, word_indices)])
        return pa.ListArray.from_arrays(
            _list_offsets(ids_by_word)[text_offsets], ids_by_word.flatten()
        )

    return assemble_tokens


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffled so that the high bytes form long runs of zeros."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), level=1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view(np.int32)
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]
