"""Mine positives and hard negatives for a set of anchors with two exact searches of one index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapehouse.llm.hard_negatives.index import VALUES_PER_TASK, VectorIndex
from tapehouse.sources.tables import create_empty_df, keeping_only, materialized

_TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, "
    "negative_id long, positive_score long, negative_score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Each component x is quantised to floor(`scale` * x), and a score is the inner product of two
    quantised vectors. `positives` is the number of top-scoring rows with the same label to mine per
    anchor. `negatives` is the number of top-scoring rows with other labels to mine per positive,
    restricted to between `min_percent` and `max_percent` of that positive's score. Rows below this
    range are too easy, and rows above it may be mislabelled positives.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    task_values: int = VALUES_PER_TASK,
) -> DataFrame:
    """Mine triplets by exact search over `embeddings` (`vec_id`, `embedding`, integer `label`).

    Returns `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id` and both
    scores. Ties are broken by the smaller id. Rows with a null id, label or vector, or with a null
    or non-finite component, are dropped. Shorter and empty vectors are zero-padded. Duplicate rows
    are kept, but an anchor never matches a row with its own id. Other columns are ignored, and
    empty input gives an empty result. Raises `ValueError` if a norm is too large for exact scores.
    """
    spark = embeddings.sparkSession
    quantised_df = _quantise_embeddings(embeddings, is_anchor, config.scale)
    with keeping_only(spark) as keep:
        index = VectorIndex.build(quantised_df.drop("is_anchor"), task_values)
        if index is None:
            return create_empty_df(spark, StructType.fromDDL(_TRIPLET_SCHEMA))
        unbounded_range = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
        vector_cast = {"vector": F.col("vector").cast("array<int>")}
        queries = _assign_query_ids(
            quantised_df.filter("is_anchor").withColumns(unbounded_range | vector_cast)
        )
        anchors = queries.withColumn("anchor", F.col("query"))
        positives = index.search(anchors, config.positives, same_label=True).select(
            "query",
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
        negative_range = {
            "low": -_percent_floor(-F.col("positive_score"), config.min_percent),
            "high": _percent_floor(F.col("positive_score"), config.max_percent),
        }
        bounded_df = anchors.join(positives, "query").withColumns(negative_range)
        pairs = _assign_query_ids(bounded_df.filter("low <= high"))
        negatives = index.search(pairs, config.negatives, same_label=False)
        renamed_df = negatives.withColumnsRenamed(
            {"id": "negative_id", "score": "negative_score"}
        )
        triplets = pairs.withColumnRenamed("id", "anchor_id").join(renamed_df, "query")
        return keep(triplets.select(StructType.fromDDL(_TRIPLET_SCHEMA).names))


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return (
        embeddings.filter(is_finite)
        .select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("label").cast("long").alias("label"),
            F.transform(components, lambda x: F.floor(scale * x)).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .dropna(subset=["id", "label"])
    )


def _assign_query_ids(df: DataFrame) -> DataFrame:
    """Add a unique `query` id and materialize the result so that the ids stay stable."""
    return materialized(df.withColumn("query", F.monotonically_increasing_id()))[0]


def _percent_floor(score: Column, percent: int) -> Column:
    """Compute floor(score * percent / 100) using integer arithmetic."""
    product = score * percent
    return F.call_function("div", product - F.pmod(product, F.lit(100)), F.lit(100))
