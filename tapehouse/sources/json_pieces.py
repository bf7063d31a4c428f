"""Reassemble the blocks of large JSON files into small, independently parseable chunks.

A chunk spans from one block's record boundary (`cut`) to the next, so it is about the size of a
block or of its largest record. Brackets that are open at a boundary are closed in the preceding
chunk and reopened in the following one. A file is valid JSON if and only if all its chunks are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.sources.json_blocks import (
    BLOCK_KEY,
    materialize_in_small_batches,
    with_record_boundaries,
)
from tapehouse.sources.tables import materialized

_CHUNK_KEY = ["file_id", "piece"]
_JSON_WHITESPACE = " \t\r\n"


def split_line_chunks(blocks: DataFrame) -> DataFrame:
    """Split files into chunks of complete lines, returning `file_id` and `body`."""
    newline_position = F.regexp_instr(F.decode("content", "ISO-8859-1"), F.lit("\n"))
    boundary_cols = {
        "cut": F.nullif(newline_position, F.lit(0)) - 1,
        "opening": F.lit(""),
        "closing": F.lit(""),
    }
    return _split_at_boundaries(blocks.withColumns(boundary_cols)).select(
        "file_id", F.col("text").alias("body")
    )


def split_array_chunks(
    blocks: DataFrame,
    field: str | None = None,
    mend: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Split files containing a JSON array, or an object with an array in `field`, into chunks.

    Each `body` has the same structure as its file and holds a slice of the elements, starting at
    index `first_position`. Files with any invalid JSON or a different structure yield no chunks.
    If `field` is duplicated, the last occurrence is used. `mend` preprocesses each body for
    validation.
    """
    boundaries = with_record_boundaries(
        blocks.filter("is_balanced"), record_depth=2 if field else 1
    )
    body = F.concat("opening", "text", "closing")
    chunks = _split_at_boundaries(
        _with_brackets(materialize_in_small_batches(boundaries), field)
    ).withColumn("body", body)
    validated_chunks = materialize_in_small_batches(
        _judged(chunks, field, mend(body) if mend else body)
    )
    offsets, _ = materialized(_with_element_offsets(validated_chunks))
    return validated_chunks.join(offsets, _CHUNK_KEY).select(
        "file_id", "first_position", "body"
    )


def _with_brackets(blocks: DataFrame, field: str | None) -> DataFrame:
    """Add `opening` for the chunk after each boundary and `closing` for the chunk before it.

    Both are null for a comma outside all brackets, which makes the adjacent chunks invalid.
    """
    depth = F.col("cut_depth")
    if field is None:
        return blocks.withColumns(
            {"opening": F.when(depth == 1, "["), "closing": F.when(depth == 1, "]")}
        )
    previous_prefix = F.last("last_head", ignorenulls=True).over(_earlier("place"))
    prefixes, _ = materialized(
        blocks.select(*BLOCK_KEY, F.coalesce("head", previous_prefix).alias("head"))
    )
    field_prefix = F.col("head").cast("string")
    field_suffix = F.when(field_prefix.endswith("["), "]}").otherwise("}}")
    bracket_cols = {
        "opening": F.when(depth == 1, "{").when(
            depth == 2, F.concat(F.lit("{"), field_prefix)
        ),
        "closing": F.when(depth == 1, "}").when(depth == 2, field_suffix),
    }
    return blocks.drop("head").join(prefixes, BLOCK_KEY).withColumns(bracket_cols)


def _split_at_boundaries(blocks: DataFrame) -> DataFrame:
    """Return the `text`, `opening` and `closing` of each chunk, dropping the separator byte."""
    boundary = F.col("cut")
    chunk_id = F.col("piece")
    empty = F.lit("")
    chunk_ids = blocks.select(
        *BLOCK_KEY, F.count(boundary).over(_earlier("place")).alias("piece")
    )

    def build_segment(
        chunk_index: Column, content: Column, opening: Column, closing: Column
    ) -> Column:
        fields = {
            "piece": chunk_index,
            "content": content,
            "opening": opening,
            "closing": closing,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    split_segments = F.array(
        build_segment(
            chunk_id, F.substr("content", F.lit(1), boundary), empty, F.col("closing")
        ),
        build_segment(
            chunk_id + 1, F.substr("content", boundary + 2), F.col("opening"), empty
        ),
    )
    single_segment = F.array(build_segment(chunk_id, F.col("content"), empty, empty))
    ordered_contents = F.sort_array(F.collect_list(F.struct("place", "content")))[
        "content"
    ]
    return (
        blocks.join(materialized(chunk_ids)[0], BLOCK_KEY)
        .select(
            *BLOCK_KEY,
            F.inline(
                F.when(boundary.isNull(), single_segment).otherwise(split_segments)
            ),
        )
        .repartition(*_CHUNK_KEY)
        .groupBy(_CHUNK_KEY)
        .agg(
            F.array_join(ordered_contents.cast("array<string>"), "").alias("text"),
            F.min_by("opening", "place").alias("opening"),
            F.max_by("closing", "place").alias("closing"),
        )
    )


def _judged(chunks: DataFrame, field: str | None, body: Column) -> DataFrame:
    """Validate each chunk, returning its `elements` count and `is_valid` and `starts_list` flags."""
    trimmed_text = F.btrim("text", F.lit(_JSON_WHITESPACE))
    # The added brackets would otherwise mask a leading or trailing comma.
    missing_first_value = (F.col("opening") != "") & F.left(
        trimmed_text, F.lit(1)
    ).isin("", "]", "}")
    missing_last_value = (F.col("closing") != "") & F.right(
        trimmed_text, F.lit(1)
    ).isin("", "[", "{")
    parsed_chunks = variants.with_parsed_json(
        chunks, "elements", F.array_size(variants.records(body, field))
    )
    is_json = F.isnotnull("elements") | variants.is_valid(body)
    if field is None:
        starts_array = F.col("piece") == 0
    else:
        empty_wrapper = F.concat(
            "opening", F.when(F.col("opening").endswith("["), "]}").otherwise("}}")
        )
        starts_array = _count_key_occurrences(body, field) > _count_key_occurrences(
            empty_wrapper, field
        )
    return parsed_chunks.select(
        *_CHUNK_KEY,
        "body",
        "elements",
        F.coalesce(
            is_json & ~missing_first_value & ~missing_last_value, F.lit(False)
        ).alias("is_valid"),
        starts_array.alias("starts_list"),
    )


def _count_key_occurrences(body: Column, field: str) -> Column:
    return F.zeroifnull(
        F.array_size(F.filter(F.json_object_keys(body), lambda key: key == field))
    )


def _with_element_offsets(validated_chunks: DataFrame) -> DataFrame:
    """Return the starting element offset of each chunk in a valid file's last matching array."""
    file_window = Window.partitionBy("file_id")
    chunk_id = F.col("piece")
    last_array_start = F.max(F.when(F.col("starts_list"), chunk_id).otherwise(0)).over(
        file_window
    )
    is_included = (
        F.bool_and("is_valid").over(file_window)
        & (chunk_id >= last_array_start)
        & F.isnotnull("elements")
    )
    element_offset = F.zeroifnull(F.sum("elements").over(_earlier("piece")))
    included_chunks = validated_chunks.withColumn("counts", is_included).filter(
        "counts"
    )
    return included_chunks.select(*_CHUNK_KEY, element_offset.alias("first_position"))


def _earlier(order_col: str) -> WindowSpec:
    return (
        Window.partitionBy("file_id")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
