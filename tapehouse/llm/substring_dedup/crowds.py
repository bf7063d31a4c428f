"""Lossless candidate pruning for the oversized LSH buckets that templated text produces.

These functions operate on bucket members: rows of `bucket`, `node`, `load` (the fraction of a slice
the node occupies) and a `joined` flag. Two joined members of a bucket need not be compared, while
a loose (not joined) member must be compared with every other member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.graphs import connected_components
from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized


def compute_bucket_sizes(members: DataFrame) -> DataFrame:
    """Return the `size` and slice counts of each bucket that still has pairs to compare."""

    def count_slices(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load"))))

    return (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.coalesce(count_slices(F.col("joined")), F.lit(1)).alias("joined_slices"),
            count_slices(~F.col("joined")).alias("loose_slices"),
        )
        .filter((F.col("size") > 1) & (F.col("loose_slices") > 0))
    )


def prune_unmatchable_members(
    members: DataFrame, shingle_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Drop loose members of oversized buckets that cannot match any other member.

    The fraction of a set's shingles that also occur in other sets is an upper bound on its Jaccard
    similarity to any of them, so no edge is lost.
    """
    oversized_df, metrics = materialized(
        compute_bucket_sizes(members).filter(F.col("loose_slices") > 1)
    )
    if not metrics["rows"]:
        return members
    annotated_df = spread_join(
        members, oversized_df, ["bucket"], "left", spread_by="node", counted="size"
    )
    in_oversized_bucket = F.isnotnull("size")
    unmatchable_df = (
        _explode_member_shingles(annotated_df.filter(in_oversized_bucket), shingle_sets)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("node", "total")),
        )
        .filter(F.col("holders") == 1)
        .groupBy("node", "total")
        .agg(F.count("*").alias("unshared"))
        .filter((F.col("total") - F.col("unshared")) / F.col("total") < min_jaccard)
    )
    is_prunable = in_oversized_bucket & ~F.col("joined") & F.isnotnull("unshared")
    remaining_df = annotated_df.join(unmatchable_df, "node", "left").filter(
        ~is_prunable
    )
    return materialized(remaining_df.select(members.columns))[0]


def rebucket_by_rare_shingles(
    members: DataFrame, shingle_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Rebucket nodes by each of their rarest shingles without losing any similar pair.

    This is the prefix filter from Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). With shingles ordered rarest first and threshold t, the suffix starting at
    the first shingle that two similar sets share covers a fraction of at least t of the larger set
    and 2t / (1 + t) of the smaller one.
    """
    shingles_df = _explode_member_shingles(members, shingle_sets)
    shared_shingles_df, _ = materialized(
        shingles_df.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    most_frequent_first = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_fraction = (F.row_number().over(most_frequent_first) + 1e-6) / F.col("total")
    rebucketed_df, _ = materialized(
        spread_join(
            shingles_df,
            shared_shingles_df,
            ["shingle"],
            spread_by="node",
            counted="count",
        )
        .withColumn("to_come", suffix_fraction)
        .filter(F.col("to_come") >= min_jaccard)
        .withColumn("joined", F.col("to_come") < 2 * min_jaccard / (1 + min_jaccard))
        .join(members.select("node", "load").distinct(), "node")
        .select(F.col("shingle").alias("bucket"), "node", "joined", "load")
    )
    # Deduplicate buckets, since shingles overlapping the same word usually have identical members.
    distinct_buckets_df, _ = materialized(
        rebucketed_df.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node", "joined")).alias("all"),
        )
        .dropDuplicates(["all"])
    )
    deduplicated_df = spread_join(
        rebucketed_df,
        distinct_buckets_df,
        ["bucket"],
        "left_semi",
        "node",
        counted="size",
    )
    return materialized(deduplicated_df)[0]


def comparisons(members: DataFrame) -> int:
    """Estimate the comparison cost as the total number of rows across all tiles."""
    return (
        compute_bucket_sizes(members)
        .agg(F.sum(F.col("size") * F.col("loose_slices")))
        .first()[0]
        or 0
    )


def mark_largest_component_joined(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Reassign `joined` to each bucket's largest connected component, if that has more members."""
    labelled_df, _ = materialized(
        members.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    largest_components_df, _ = materialized(
        labelled_df.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), F.count_if("joined").alias("joined"))
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.when(
                F.max("size") > F.sum("joined"), F.max_by("component", "size")
            ).alias("largest"),
        )
    )
    annotated_df = spread_join(
        labelled_df, largest_components_df, ["bucket"], spread_by="node", counted="size"
    )
    is_joined = F.coalesce(F.col("component") == F.col("largest"), "joined")
    return materialized(
        annotated_df.select("bucket", "node", is_joined.alias("joined"), "load")
    )[0]


def _explode_member_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return one row per member `node` and `shingle`, with the node's shingle count as `total`."""
    member_sets_df = shingle_sets.join(members, "node", "left_semi").withColumn(
        "total", F.size("shingles")
    )
    return member_sets_df.select(
        "node", "total", F.explode("shingles").alias("shingle")
    )
