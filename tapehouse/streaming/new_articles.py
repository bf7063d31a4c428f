"""Append each article to the gold table exactly once, using streaming state to deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators import news
from tapehouse.operators.tagging import Tagger
from tapehouse.sources.keyed import KeyedTable
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.manifests import Manifest
from tapehouse.sources.tables import materialized


def with_first_seen_markers(stream_df: DataFrame) -> DataFrame:
    """Return the cleaned records plus a marker row (`is_sighting`) for each new article ID.

    Spark's streaming deduplication keeps an arbitrary row among the duplicates in a micro-batch,
    so it is applied only to the IDs. The earliest ingested record is selected downstream.
    """
    new_ids_df = (
        news.filter_valid_lines(stream_df).select("article_id").dropDuplicates()
    )
    markers_df = new_ids_df.withColumn("is_sighting", F.lit(True))
    articles_df = news.clean_lines(stream_df).withColumn("is_sighting", F.lit(False))
    return articles_df.unionByName(markers_df, allowMissingColumns=True)


def append_new_articles(
    lake: Lakehouse, batch_df: DataFrame, tagger: Tagger, stream_id: str, batch_id: int
) -> None:
    """Tag and append the articles marked as new in a micro-batch of `with_first_seen_markers`.

    As long as all stored articles come from this stream's earlier batches, its state covers every
    ID and the table is not read. If the batch is replayed, or other jobs also write to the table,
    the new IDs are looked up in the table's index.
    """
    batch_df, _ = materialized(batch_df)
    markers_df = batch_df.filter("is_sighting")
    articles_df = batch_df.filter(~F.col("is_sighting"))

    def append_articles(table: KeyedTable) -> None:
        new_ids_df = markers_df
        stamp = {"stream": stream_id, "batch": batch_id}
        if not _holds_only_earlier_batches(table.manifest(), stream_id, batch_id):
            new_ids_df = markers_df.join(
                table.find(markers_df), "article_id", "left_anti"
            )
            stamp = None
        new_articles_df = news.keep_earliest_articles(
            articles_df.join(new_ids_df, "article_id", "left_semi")
        )
        table.append(news.mark_as_originals(tagger(new_articles_df)), stamp)

    lake.news_articles.transact(append_articles)


def _holds_only_earlier_batches(
    manifest: Manifest, stream_id: str, batch_id: int
) -> bool:
    """Return whether all of the table's data was written by earlier batches of this stream.

    A batch sets the manifest's stamp only if this was true beforehand; any other write clears it.
    """
    if manifest.stamp is None:
        return not manifest.data
    return manifest.stamp["stream"] == stream_id and manifest.stamp["batch"] < batch_id
