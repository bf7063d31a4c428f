"""Read standalone files as payloads, so the jobs for fetched responses can also process them.

Files can be any size. Each is read in parallel and split into small rows that share a
`payload_id`, so task memory scales with the largest record rather than the largest file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.sources.json_blocks import list_files, read_blocks
from tapehouse.sources.json_pieces import split_line_chunks, split_array_chunks

_MAX_EXCERPT_CHARS = 10_000


def price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines and JSON array files from raw/<feed>/ folders at any depth under `folder`.

    An array is validated as a whole. A malformed array yields a single row containing the start
    of its text and an ellipsis, so that it is quarantined as one corrupt record.
    """
    blocks = read_blocks(spark, folder, "*.json")
    is_array = F.col("first_byte") == F.lit(b"[")
    # Prepend a newline so that a line starting with a bracket is not mistaken for an array file.
    line_chunks = split_line_chunks(blocks.filter(~is_array)).withColumn(
        "body", F.concat(F.lit("\n"), "body")
    )
    array_chunks = split_array_chunks(
        blocks.filter(is_array), mend=variants.without_nan
    ).drop("first_position")
    excerpt = F.min_by(
        F.substring(F.col("content").cast("string"), 1, _MAX_EXCERPT_CHARS), "place"
    )
    malformed_arrays = (
        blocks.filter(is_array)
        .groupBy("file_id")
        .agg(F.concat(excerpt, F.lit("…")).alias("body"))
        .join(array_chunks.select("file_id").distinct(), "file_id", "left_anti")
    )
    chunks = line_chunks.unionByName(array_chunks).unionByName(malformed_arrays)
    return _to_payloads(
        chunks, list_files(spark, folder, "*.json"), "price_file", r".*/(raw/.+)"
    )


def map_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the GeoJSON files under `folder`, each named after its layer. Malformed files are skipped."""
    chunks = split_array_chunks(read_blocks(spark, folder, "*.geojson"), "features")
    files = list_files(spark, folder, "*.geojson")
    return _to_payloads(chunks, files, "geo_layer", r".*/(.+)\.geojson")


def _to_payloads(
    chunks: DataFrame, files: DataFrame, kind: str, subject_pattern: str
) -> DataFrame:
    return chunks.join(files, "file_id").select(
        F.col("file_id").alias("payload_id"),
        F.lit(kind).alias("kind"),
        F.regexp_extract("url", subject_pattern, 1).alias("subject"),
        "url",
        F.col("modified").alias("fetched_at"),
        *chunks.drop("file_id").columns,
    )
