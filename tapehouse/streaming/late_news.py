"""Merge late-arriving and edited articles into a table partitioned by publication month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import month_key, to_utc_date
from tapehouse.operators import news
from tapehouse.sources.bronze import with_stored_line_id
from tapehouse.sources.keyed import KeyedTable
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import materialized

_LINE_KEY = ["run_date", "line_id"]
_CONTENT_COLUMNS = ["source", "title", "url", "pub_date", "line_id"]


def merge_late_news(lake: Lakehouse, batch_df: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into `news_by_day`, writing only the articles that have new records.

    The table's index limits the read to the files that contain those articles.
    Each record is counted once, even if its run date is re-ingested, and each row stores the ID
    of the last batch merged into it, so replaying a batch is a no-op. The table,
    `counted_news_lines` and the stream's checkpoint must therefore always be reset together.
    """
    clean_df = news.clean_lines(batch_df).select(
        "article_id", "run_date", *_CONTENT_COLUMNS
    )
    incoming_df, metrics = materialized(
        with_stored_line_id(clean_df.dropDuplicates(_LINE_KEY)),
        days=F.collect_set("run_date"),
    )
    run_date = F.col("run_date")
    processed_df = lake.counted_news_lines.read(metrics["days"]).filter(
        F.col("batch_id") < batch_id
    )
    new_df = incoming_df.join(processed_df, _LINE_KEY, "left_anti").withColumns(
        {"first_run_date": run_date, "last_run_date": run_date, "copies": F.lit(1)}
    )

    def upsert_articles(table: KeyedTable) -> None:
        existing_df, _ = materialized(table.find(new_df))
        merged_df = _merge_duplicates(
            existing_df.unionByName(new_df, allowMissingColumns=True)
        )
        needs_merge = ~F.col("batch_id").eqNullSafe(batch_id)
        updates_df = merged_df.filter(needs_merge).withColumn(
            "batch_id", F.lit(batch_id)
        )
        table.edit(updates_df, existing_df.filter(needs_merge))

    lake.news_by_day.transact(upsert_articles)
    lake.counted_news_lines.append(new_df.withColumn("batch_id", F.lit(batch_id)))


def _merge_duplicates(articles_df: DataFrame) -> DataFrame:
    """Aggregate new and existing records into one row per article, regardless of arrival order."""
    return (
        articles_df.groupBy("article_id")
        .agg(
            F.max_by(
                F.struct(*_CONTENT_COLUMNS), F.struct("last_run_date", "line_id")
            ).alias("newest"),
            F.min("first_run_date").alias("first_run_date"),
            F.max("last_run_date").alias("last_run_date"),
            F.sum("copies").alias("copies"),
            F.max("batch_id").alias("batch_id"),
        )
        .select("*", "newest.*")
        .drop("newest")
        .withColumn("pub_day", to_utc_date("pub_date"))
        .withColumn("month_key", month_key("pub_day"))
    )
