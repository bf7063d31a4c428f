"""Format canonical turns as training text with a loss mask, and compute round-trip digests."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.llm.chat.template import ChatTemplate
from tapehouse.llm.frames import limit_arrow_batches, sanitize_text

_SEGMENT_SCHEMA = """
    block long, segment int, formatted string, loss_spans array<struct<start: int, end: int>>,
    is_whole boolean"""
_DIGEST_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"""
_RUN_KEY = ("conv_id", "block", "is_turn")
_MAX_BLOCK_ID = 2**63 - 1
_ROWS_PER_BATCH = 64


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    block_turns: int = 4_096,
    segment_chars: int = 2**20,
) -> DataFrame:
    """Render canonical turns as `conv_id`, `block`, `segment`, `formatted` and `loss_spans`.

    Loss spans mark the texts of `trained_role` in `formatted`, as 0-based, end-exclusive code point
    offsets. A typical conversation produces one row, flagged `is_whole`. To avoid having to fit a
    long conversation in one task, a new `block` starts every `block_turns` turn numbers and a new
    `segment` after `segment_chars` characters. Turns are never split, and concatenating the rows in
    block and segment order gives the full conversation.

    Turns are ordered by `turn`, nulls last, with ties broken by `part`, role and text. Duplicate
    rows are kept as separate turns. A null role or text is treated as empty, and null ids form a
    single conversation. Other columns are ignored, and empty input produces no rows.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        multi_block_key = None
        for (conv_id, block, is_turn), group in groupby(rows, itemgetter(*_RUN_KEY)):
            if not is_turn:
                multi_block_key = conv_id, block
                continue
            is_only_block = block == 0 and multi_block_key != (conv_id, block)
            rendered_turns = (
                (row["role"], *template.render(row["role"], row["text"]))
                for row in group
            )
            segments = _split_segments(rendered_turns, trained_role, segment_chars)
            for index, (text, spans, is_last) in enumerate(segments):
                yield conv_id, block, index, text, spans, is_only_block and index == 0 and is_last

    block = F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(_MAX_BLOCK_ID))
    sanitized_df = turns.select(
        "conv_id",
        block.alias("block"),
        F.lit(True).alias("is_turn"),
        "turn",
        "part",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    # A marker row, sorted before the turns of block 0, signals that the conversation has other blocks.
    multi_block_ids = (
        sanitized_df.where(F.col("block") != 0).select("conv_id").distinct()
    )
    markers_df = multi_block_ids.withColumns(
        {"block": F.lit(0), "is_turn": F.lit(False)}
    )
    combined_df = sanitized_df.unionByName(markers_df, allowMissingColumns=True)
    sorted_df = combined_df.repartition("conv_id", "block").sortWithinPartitions(
        *sanitized_df.columns
    )
    return _map_partitions(sorted_df, render_partition, _SEGMENT_SCHEMA)


def parse_and_digest(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute digests for comparison with the source data.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`
    turns. `loss_sha256` hashes the unescaped text within the loss spans, which has `loss_chars`
    code points. Hashing is sequential, so a multi-row conversation is streamed through a single
    task, one segment at a time. Conversations flagged `is_whole` are hashed without a shuffle.
    """

    def digest_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for segment in segments:
                text = segment["formatted"]
                formatted_chars += len(text)
                for role, content in template.parse(text):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{content}\n".encode())
                for span in segment["loss_spans"]:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    whole_df = formatted.where("is_whole")
    segmented_df = formatted.where(~F.col("is_whole"))
    sorted_df = segmented_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "segment"
    )
    digests = _map_partitions(whole_df, digest_partition, _DIGEST_SCHEMA)
    return digests.unionByName(
        _map_partitions(sorted_df, digest_partition, _DIGEST_SCHEMA)
    )


def _split_segments(
    rendered_turns: Iterable[tuple[str, str, str, str]],
    trained_role: str,
    segment_chars: int,
) -> Iterator[tuple[str, list[tuple[int, int]], bool]]:
    """Yield `(text, loss_spans, is_last)` for each segment of a block."""
    parts, spans, length = [], [], 0
    for role, prefix, text, suffix in rendered_turns:
        if length >= segment_chars:
            yield "".join(parts), spans, False
            parts, spans, length = [], [], 0
        start = length + len(prefix)
        if role == trained_role:
            spans.append((start, start + len(text)))
        parts += [prefix, text, suffix]
        length = start + len(text) + len(suffix)
    yield "".join(parts), spans, True


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], fields_ddl: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield tuples of `conv_id`, then the `fields_ddl` fields."""
    limit_arrow_batches(df.sparkSession)
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(fields_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_batches, schema)
