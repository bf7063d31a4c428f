"""Near-duplicate documents, found by their SimHash fingerprints.

Equal fingerprints are merged first, so a group of copies costs one entry however large it is. The
distinct ones are dealt into cells of bounded size such that any two close fingerprints share a
cell, and each cell is searched with a Gray-order index. The search is exact.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.names import unique_column_name
from tapehouse.llm.frames import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    map_text_batches,
    join_findings,
)
from tapehouse.llm.gray_index import GrayIndex
from tapehouse.llm.groups import EDGE_SCHEMA, UnionFind, find_duplicate_groups
from tapehouse.operators.joins import spread_join
from tapehouse.operators.ranking import keep_first
from tapehouse.sources.tables import materialized

MAX_CELL_ROWS = 8_192
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
# New cells aim at this fraction of the limit, so that chance alone does not overfill them.
_CELL_FILL_RATIO = 0.25


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add each document's `fingerprint`, its `component_id` and the `component_size` in rows.

    Fingerprints link if they differ in at most `max_distance` bits, and `component_id` is the
    least `doc_id` that links reach. Null, empty and blank texts have fingerprint zero and link
    like any other. A null id names a component only if it has no other. Other odd input is treated
    as the package describes.
    """
    findings = _assign_duplicate_groups(documents, shingle_words, max_distance).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        F.when(F.col("first_doc") < F.col("doc_key"), F.col("first_doc")).alias(
            "component_id"
        ),
        F.coalesce("group_size", F.lit(1)).alias("component_size"),
    )
    found = join_findings(documents, findings)
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Exactly one row of each component of `find_near_duplicates`, with its columns unchanged.

    That is the row with the least id; among rows that share it, a hash of the text decides.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    grouped = grouped.withColumn("group", F.coalesce("group", "fingerprint"))
    mark = unique_column_name(documents, "keeper")
    keepers, _ = materialized(
        keep_first(grouped, ["group"], DOC_KEY_COLUMNS).select(
            *DOC_KEY_COLUMNS, F.struct("group", "rows").alias(mark)
        )
    )
    marked = join_findings(documents, keepers)
    repeats = F.col(mark)["rows"]
    repeated = marked.filter(repeats > 1)
    one_of_each = keep_first(repeated, [mark], [F.to_json(F.struct("*"))])
    return marked.filter(repeats == 1).unionByName(one_of_each).drop(mark)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of UTF-8 text: the bits set in over half its shingles' XXH64.

    Only A to Z are lower-cased and only ASCII white space parts words. Repeated shingles count
    each time; a text shorter than a shingle is one shingle, and one without words gives zero.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, skip, None) for skip in range(length)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[first : first + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def find_hamming_edges(
    nodes: DataFrame, radius: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints (`node`) within `radius` bits."""
    if not 0 <= radius < max_cell_rows.bit_length() - 1:
        raise ValueError(
            f"Cells of {max_cell_rows} rows cannot be split for a radius of {radius}"
        )

    def search(cell: pa.Table) -> pa.Table:
        index = GrayIndex(cell["node"].to_numpy().view(np.uint64))
        forest = UnionFind(index.fingerprints.view(np.int64))
        for pairs in index.neighbours(radius):
            forest.join(*pairs)
        return forest.links()

    return (
        _cells(nodes, radius, max_cell_rows)
        .groupBy("cell")
        .applyInArrow(search, EDGE_SCHEMA)
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Per `KEY`: its `rows`, its `fingerprint` and, if it has duplicates, their group."""

    def fingerprint(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return [
            *batch.select(DOC_KEY_COLUMNS).columns,
            [simhash(text, shingle_words) for text in texts],
        ]

    fingerprinted, _ = materialized(
        map_text_batches(
            select_keyed_texts(documents), fingerprint, f"{DOC_KEY_SCHEMA}, node long"
        )
        .groupBy(*DOC_KEY_COLUMNS, "node")
        .agg(F.count("*").alias("rows"))
    )
    nodes, _ = materialized(
        fingerprinted.groupBy("node").agg(
            F.sum("rows").alias("copies"), F.min("doc_key").alias("first_doc")
        )
    )
    groups = find_duplicate_groups(nodes, find_hamming_edges(nodes, max_distance))
    grouped = spread_join(fingerprinted, groups, ["node"], "left", counted="copies")
    return grouped.withColumnRenamed("node", "fingerprint")


def _cells(nodes: DataFrame, radius: int, max_rows: int) -> DataFrame:
    """Deal fingerprints into cells of at most `max_rows`, keeping every close pair together once.

    The bits that vary in a crowded cell are parted into radius + 1 masks. Two close fingerprints
    agree under at least one, so the cell is dealt out again by the bits under each mask in turn.
    """
    # All start in cell 0. A literal would have the join on it planned as a nested loop.
    pending = nodes.select(F.col("node").bitwiseAND(0).alias("cell"), "node")
    settled = []
    while True:
        varying = F.bit_or("node").bitwiseXOR(F.bit_and("node"))
        crowded, found = materialized(
            pending.groupBy("cell")
            .agg(F.count("*").alias("size"), varying.alias("varying"))
            .filter(F.col("size") > max_rows)
            .select(
                "cell",
                "size",
                _split_into_bit_masks(F.col("varying"), radius + 1).alias("masks"),
            )
        )
        if not found["rows"]:
            return reduce(DataFrame.unionByName, settled, pending)
        marked = spread_join(
            pending, crowded, ["cell"], "left", spread_by="node", counted="size"
        )
        settled.append(marked.filter(F.isnull("size")).select("cell", "node"))
        masked_bits = F.col("node").bitwiseAND(F.col("mask"))
        parts = F.ceil(F.col("size") / (max_rows * _CELL_FILL_RATIO))
        new_cell = F.xxhash64(
            "cell", "mask", F.pmod(F.xxhash64("cell", masked_bits), parts)
        )
        pending, _ = materialized(
            marked.withColumn("mask", F.explode("masks")).select(
                new_cell.alias("cell"), "node"
            )
        )


def _split_into_bit_masks(bits: Column, count: int) -> Column:
    """Deal the set bits of a number in turn into `count` masks."""
    single_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), place) for place in range(64))
    )
    present = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def mask(turn: Column) -> Column:
        dealt = F.filter(present, lambda _, place: place % count == turn)
        return F.aggregate(
            dealt, F.lit(0).cast("long"), lambda total, bit: total.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), mask)
