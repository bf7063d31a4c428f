"""Partition turns into bounded-size shards, each containing complete subtrees of the trie.

A long conversation is split into multiple paths, each starting at the node where the previous one
ends. Nodes whose paths would exceed a shard's capacity form the trunk. A path is assigned to the
shard of its first non-trunk node, so only trunk nodes have members in multiple shards. Text is
never shuffled: a turn is identified by its MD5 digest, and a prefix by a 64-bit hash.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.frames import sanitize_text
from tapehouse.operators.joins import spread_join
from tapehouse.operators.ranking import collect_in_order, add_row_number_per_key
from tapehouse.sources.tables import materialized

PATH_KEY = ["conv_id", "first_depth"]

# Use multiple shards per task to balance task sizes.
_SHARDS_PER_TASK = 4


def build_sharded_paths(
    turns: DataFrame, conversations: DataFrame | None, path_turns: int, shard_turns: int
) -> DataFrame:
    """Return one row per path, with its assigned `shard`.

    Each row has the hash of its `start` node, the digests and `sizes` of its `turns`, whether its
    conversation `continues`, and the minimum `conv_id` and `is_leaf` flag of each `trunk` node.
    """
    paths, metrics = materialized(
        _paths(turns, conversations, path_turns), weight=F.sum(F.size("prefixes"))
    )
    total_weight = metrics["weight"] or 1
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        math.ceil(total_weight / shard_turns), _SHARDS_PER_TASK * num_partitions
    )
    first_non_trunk_prefix = F.get("prefixes", F.size("trunk"))
    shard = F.pmod(
        F.coalesce(first_non_trunk_prefix, F.xxhash64(*PATH_KEY)), F.lit(num_shards)
    )
    with_trunks = paths.join(
        _compute_trunks(paths, math.ceil(total_weight / num_shards)), PATH_KEY
    )
    return with_trunks.withColumn("shard", shard).drop("prefixes")


def _paths(
    turns: DataFrame, conversations: DataFrame | None, path_turns: int
) -> DataFrame:
    role = sanitize_text("role")
    text = sanitize_text()
    digests, _ = materialized(
        turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias(
                "digest"
            ),
            F.octet_length(text).alias("size"),
        ).dropna(subset="conv_id")
    )
    position = F.col("number").cast("long") - 1
    numbered = add_row_number_per_key(
        digests, ["conv_id"], ["turn", "digest"], "number"
    ).withColumn("first_depth", position - position % path_turns)
    # A prefix hash is the XOR of its (turn number, digest) hashes, so it can be built per path.
    running_hash = F.bit_xor(F.xxhash64("number", "digest")).over(
        Window.partitionBy(PATH_KEY).orderBy("number")
    )
    steps = collect_in_order(F.struct("digest", "size", "hash"), "number").alias(
        "steps"
    )
    conv_window = Window.partitionBy("conv_id").orderBy("first_depth")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    path_steps = numbered.withColumn("hash", running_hash).groupBy(PATH_KEY).agg(steps)
    paths = path_steps.withColumns(
        {
            "start": F.bit_xor(F.element_at("steps.hash", -1)).over(preceding_window),
            "continues": F.lead("first_depth").over(conv_window).isNotNull(),
        }
    )
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        paths = conv_ids.join(paths, "conv_id", "left")
    filled = paths.fillna({"first_depth": 0, "start": 0, "continues": False})
    hashes = F.array_prepend("steps.hash", F.lit(0).cast("long"))
    return filled.withColumn("steps", F.coalesce("steps", F.array())).select(
        *PATH_KEY,
        "start",
        "continues",
        F.col("steps.digest").alias("turns"),
        F.col("steps.size").alias("sizes"),
        F.transform(hashes, lambda x: x.bitwiseXOR(F.col("start"))).alias("prefixes"),
    )


def _compute_trunks(paths: DataFrame, shard_weight: int) -> DataFrame:
    """Compute each path's `trunk`: its first node and any later nodes exceeding `shard_weight`."""
    nodes = paths.select(
        *PATH_KEY,
        "continues",
        F.size("prefixes").alias("weight"),
        F.posexplode("prefixes").alias("position", "prefix"),
    )
    is_conv_end = (F.col("position") == F.col("weight") - 1) & ~F.col("continues")
    attrs = F.struct(
        F.min("conv_id").alias("conv_id"), F.bool_and(is_conv_end).alias("is_leaf")
    )
    # A boundary node belongs to both adjacent paths, but only incoming paths add to its weight.
    is_path_start = F.col("position") == 0
    incoming_weight = F.when(~is_path_start, F.col("weight"))
    trunk_nodes, _ = materialized(
        nodes.groupBy("prefix")
        .agg(
            attrs.alias("node"),
            F.count("*").alias("members"),
            F.bool_or(is_path_start).alias("is_start"),
            (
                (F.count(incoming_weight) > 1) & (F.sum(incoming_weight) > shard_weight)
            ).alias("is_heavy"),
        )
        .filter("is_start OR is_heavy")
    )
    return (
        spread_join(
            nodes, trunk_nodes, ["prefix"], spread_by="conv_id", counted="members"
        )
        .filter(is_path_start | F.col("is_heavy"))
        .groupBy(PATH_KEY)
        .agg(collect_in_order(F.col("node"), "position").alias("trunk"))
    )
