"""Streaming job definitions. Each returns a writer; the caller sets its trigger and starts it.

Checkpoints are stored in the lakehouse. On restart Spark replays the unfinished micro-batch, so
every sink here is idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapehouse.operators import companies, prices, traffic
from tapehouse.operators.tagging import Tagger
from tapehouse.plans import gold
from tapehouse.sources.files import Location, scratch_scope
from tapehouse.sources.keyed import KeyedTable
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import materialized
from tapehouse.streaming.late_news import merge_late_news
from tapehouse.streaming.new_articles import (
    append_new_articles,
    with_first_seen_markers,
)

Sink = Callable[[DataFrame, int], None]

# An earlier release checkpointed a stateless query as "new_articles"; Spark cannot resume it here.
SEEN_ARTICLES = "seen_articles"
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the keys added by each micro-batch instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def latest_quotes(lines: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Upsert each ticker's latest bar. Corrections overwrite it; late older bars are ignored.

    The streaming state holds one row per ticker.
    """
    bar = F.struct("date", *prices.BAR_VALUE_COLUMNS, "run_date")
    quotes_df = (
        prices.clean_lines_in_calendar(lines)
        .groupBy("ticker")
        .agg(F.max_by(bar, F.struct("date", "run_date", "line_id")).alias("bar"))
        .select("ticker", "bar.*")
        .withColumn("change_pct", prices.intraday_change_pct())
    )
    return _build_stream_writer(
        quotes_df, lake, "latest_quotes", _make_upsert_sink(lake.latest_quotes)
    )


def aircraft_positions(polls: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Upsert each aircraft's latest position and observation count, with one state row per aircraft."""
    positions_df = traffic.get_latest_positions(traffic.parse_flights(polls))
    return _build_stream_writer(
        positions_df,
        lake,
        "aircraft_positions",
        _make_upsert_sink(lake.aircraft_positions),
    )


def company_history(lines: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Merge daily profiles into the company dimension. A run date must not span micro-batches."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        snapshots_df, metrics = materialized(
            companies.build_snapshots(batch_df), days=F.collect_set("run_date")
        )
        gold.merge_company_snapshots(lake, snapshots_df, metrics["days"])

    return _build_stream_writer(lines, lake, "company_history", merge_batch)


def new_articles(lines: DataFrame, lake: Lakehouse, tagger: Tagger) -> DataStreamWriter:
    """Tag the first occurrence of each article and append it to the gold table.

    The streaming state holds every article ID seen so far. A watermark would evict IDs after its
    delay and drop articles that arrive long after publication. The state is therefore unbounded,
    so this call configures the session of `lines` to use the off-heap RocksDB state store.
    """
    for key, value in ROCKSDB_STATE_CONFIG.items():
        lines.sparkSession.conf.set(key, value)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_articles(
            lake, batch_df, tagger, _get_stream_id(lake, SEEN_ARTICLES), batch_id
        )

    return _build_stream_writer(
        with_first_seen_markers(lines), lake, SEEN_ARTICLES, append_batch
    )


def late_news(lines: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Upsert each article's latest version under its publication date, however late it arrives."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_late_news(lake, batch_df, batch_id)

    return _build_stream_writer(lines, lake, "late_news", merge_batch)


def _make_upsert_sink(table: KeyedTable) -> Sink:
    """Return a sink that upserts into `table`. In update mode, a batch holds only updated keys."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(updates_df)

    return upsert_batch


def _get_stream_id(lake: Lakehouse, stream_name: str) -> str:
    """Return Spark's streaming query ID, which is stable for the lifetime of the checkpoint."""
    metadata_file = Location(lake.spark, lake.stream_progress(stream_name)) / "metadata"
    return json.loads(metadata_file.read_text())["id"]


def _build_stream_writer(
    stream_df: DataFrame, lake: Lakehouse, stream_name: str, sink: Sink
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            sink(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", lake.stream_progress(stream_name))
