"""Exact Jaccard verification of MinHash buckets of any size.

Each member is first compared with its bucket's pivot, which resolves a bucket of true near-duplicates
in linear time. Members that do not match the pivot may still match others, so they are compared with
the rest of the bucket in tiles of bounded size. Each tile emits a spanning forest instead of all pairs.
For large buckets caused by templates or quoted passages, exact filters prune most of those tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.groups import EDGE_SCHEMA, UnionFind
from tapehouse.llm.substring_dedup import crowds
from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized

# A slice (one side of a tile) holds about this many sets, or fewer if they exceed the shingle limit.
MAX_SETS_PER_SLICE = 256
_MAX_SHINGLES_PER_SLICE = 2**18
_COLUMN_BATCH_SIZE = 4_096
# Up to this many slices of unmatched members, tiling a bucket is cheaper than pruning it.
_LARGE_BUCKET_SLICE_THRESHOLD = 2


def verify_candidate_pairs(
    collisions: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: float,
    slice_sets: int = MAX_SETS_PER_SLICE,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all nodes that share a bucket and reach `min_jaccard`.

    `collisions` has `bucket`, `node` and `pivot`; `shingle_sets` has the distinct `shingles` per `node`.
    """
    pivots = shingle_sets.toDF("pivot", "pivot_shingles")
    pairs = collisions.select("node", "pivot").distinct().join(shingle_sets, "node")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles"))
    jaccard = overlap / (F.size("shingles") + F.size("pivot_shingles") - overlap)
    pivot_comparisons, _ = materialized(
        spread_join(pairs, pivots, ["pivot"], spread_by="node").select(
            "node",
            "pivot",
            (jaccard >= min_jaccard).alias("joined"),
            F.greatest(
                F.size("shingles") / _MAX_SHINGLES_PER_SLICE, F.lit(1 / slice_sets)
            ).alias("load"),
        )
    )
    members, _ = materialized(
        collisions.join(pivot_comparisons, ["node", "pivot"]).drop("pivot")
    )
    members = crowds.prune_unmatchable_members(members, shingle_sets, min_jaccard)
    is_large = F.col("loose_slices") > _LARGE_BUCKET_SLICE_THRESHOLD
    # Buckets of two are already resolved by the pivot comparison.
    unresolved_buckets, counts = materialized(
        crowds.compute_bucket_sizes(members).filter(F.col("size") > 2),
        crowded=F.count_if(is_large),
    )
    sized_members = _join_bucket_sizes(members, unresolved_buckets)
    edges = pivot_comparisons.filter("joined").select("node", "pivot").toDF("a", "b")
    edges = edges.union(
        _compared(
            _replicate_into_tiles(sized_members.filter(~is_large), shingle_sets),
            min_jaccard,
        )
    )
    if not counts["crowded"]:
        return edges
    large_buckets, _ = materialized(
        sized_members.filter(is_large).select(members.columns)
    )
    return _add_large_bucket_edges(edges, large_buckets, shingle_sets, min_jaccard)


def _add_large_bucket_edges(
    edges: DataFrame,
    large_buckets: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: float,
) -> DataFrame:
    """Add the edges within large buckets, rebucketing by rare shingles if that yields fewer tiles.

    Each member is first compared with one tile-sized subset of its bucket. This resolves small buckets,
    and in larger ones it identifies members that are already connected and need not be compared.
    """
    shingle_sets = shingle_sets.join(
        large_buckets.groupBy("node").agg(F.collect_set("bucket").alias("bands")),
        "node",
    )
    members = min(
        large_buckets,
        crowds.rebucket_by_rare_shingles(large_buckets, shingle_sets, min_jaccard),
        key=crowds.comparisons,
    )
    sized_members = _join_bucket_sizes(
        members, materialized(crowds.compute_bucket_sizes(members))[0]
    )
    tile_count = F.ceil((F.col("joined_slices") + F.col("loose_slices")) / 2)
    tile_id = F.xxhash64("bucket", F.pmod(F.xxhash64("bucket", "node"), tile_count))
    first_pass_tiles = sized_members.select(tile_id.alias("tile"), "node").join(
        shingle_sets, "node"
    )
    edges, _ = materialized(edges.union(_compared(first_pass_tiles, min_jaccard)))
    remaining_members, counts = materialized(
        sized_members.filter(tile_count > 1).select(members.columns)
    )
    if not counts["rows"]:
        return edges
    members = crowds.mark_largest_component_joined(remaining_members, edges)
    sized_members = _join_bucket_sizes(
        members, materialized(crowds.compute_bucket_sizes(members))[0]
    )
    return edges.union(
        _compared(_replicate_into_tiles(sized_members, shingle_sets), min_jaccard)
    )


def _join_bucket_sizes(members: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    return spread_join(
        members, bucket_sizes, ["bucket"], spread_by="node", counted="size"
    )


def _compared(tiles: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the edges within each `tile`. Rebucketed sets must still share one of their `bands`."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        is_similar = _pairwise_jaccard(tile["shingles"].combine_chunks()) >= min_jaccard
        if "bands" in tile.column_names:
            is_similar &= _pairwise_jaccard(tile["bands"].combine_chunks()) > 0
        forest = UnionFind(tile["node"].to_numpy())
        forest.join(*np.nonzero(is_similar))
        return forest.links()

    return tiles.groupBy("tile").applyInArrow(find_tile_edges, EDGE_SCHEMA)


def _replicate_into_tiles(
    sized_members: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Replicate members into tiles so each unmatched member is compared with the rest of its bucket.

    Unmatched members are assigned to slices 0, 1, ... and `joined` members to slices -1, -2, ...
    A tile is a pair of slices; pairs of joined slices are skipped.
    """
    is_joined = F.col("joined")
    node_hash = F.xxhash64("node")
    own_slice = F.col("own")
    other_slice = F.col("other")
    joined_slice = F.when(is_joined, -1 - F.pmod(node_hash, "joined_slices"))
    min_other_slice = F.when(is_joined, 0).otherwise(-F.col("joined_slices"))
    return (
        sized_members.join(shingle_sets, "node")
        .withColumn("own", joined_slice.otherwise(F.pmod(node_hash, "loose_slices")))
        .withColumn(
            "other", F.explode(F.sequence(min_other_slice, F.col("loose_slices") - 1))
        )
        # Skip self-pairs: an unmatched slice is already compared with itself in its other tiles.
        .filter(own_slice != other_slice)
        .select(
            F.xxhash64(
                "bucket",
                F.greatest(own_slice, other_slice),
                F.least(own_slice, other_slice),
            ).alias("tile"),
            *shingle_sets.columns,
        )
    )


def _pairwise_jaccard(sets: pa.ListArray) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of different sets via incidence matrix products."""
    sizes = sets.value_lengths().to_numpy()
    shingles = sets.flatten().to_numpy()
    _, shingle_ids, shingle_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(shingle_counts > 1) - 1)[shingle_ids[is_shared]]
    column_count = np.count_nonzero(shingle_counts > 1)
    overlap = np.zeros((len(sets), len(sets)))
    for offset in range(0, column_count, _COLUMN_BATCH_SIZE):
        block = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, column_count - offset)), np.float32
        )
        in_block = (columns >= offset) & (columns < offset + _COLUMN_BATCH_SIZE)
        block[rows[in_block], columns[in_block] - offset] = 1
        overlap += block @ block.T
    return overlap / (sizes[:, None] + sizes - overlap)
