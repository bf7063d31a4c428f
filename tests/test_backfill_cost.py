"""Tests for the cost of a full backfill: bytes landed, rows shuffled and files written."""

import gzip
import json
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tapehouse.operators.ranking import keep_first, keep_first_partitioned
from tapehouse.operators.tagging import KeywordTagger
from tapehouse.plans import gold, silver
from tapehouse.sources import bronze, sieve
from tapehouse.sources.bronze import NEWS, PRICES
from tapehouse.sources.tables import Table
from tests.odd_tables import FIRST, SECOND, make_article, make_price
from tests.support import (
    make_dataframe,
    get_shuffle_row_counts,
    settings,
    collect_sorted_tuples,
)

ROW_COUNT = 300
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def tagger(spark):
    return KeywordTagger(
        make_dataframe(spark, "ticker_book", []), make_dataframe(spark, "lookups", [])
    )


@pytest.fixture
def with_news(spark, lake):
    """Return a lakehouse with two runs of bronze articles that have ten article IDs in common."""
    articles = [
        {
            **make_article(f"a{index}", f"Title of {run_date}", None),
            "run_date": run_date,
        }
        for run_date, indices in [
            (FIRST, range(ROW_COUNT // 2)),
            (SECOND, range(ROW_COUNT // 2 - 10, ROW_COUNT)),
        ]
        for index in indices
    ]
    lake.bronze.write(NEWS, make_dataframe(spark, "bronze_news", articles))
    return lake


def write_bronze_prices(lake):
    prices = [
        make_price(f"T{index}", "2026-01-01", float(index))
        for index in range(ROW_COUNT)
    ]
    lake.bronze.write(PRICES, make_dataframe(lake.spark, "bronze_prices", prices))


@contextmanager
def shuffled_into(table):
    """Record the row count of each shuffle in writes to the table within the block."""
    shuffle_counts, original = [], Table._save

    def save_spy(target, df, mode):
        original(target, df, mode)
        if target.schema == table.schema:
            shuffle_counts.extend(get_shuffle_row_counts(df))

    with mock.patch.object(Table, "_save", save_spy):
        yield shuffle_counts


def test_bronze_files_are_compressed_and_respect_line_limit(lake, monkeypatch):
    monkeypatch.setattr(bronze, "MAX_FILE_LINES", 100)
    write_bronze_prices(lake)
    compressed = [
        path.read_bytes() for path in Path(lake.bronze.root.path).rglob("part-*")
    ]
    decompressed = list(map(gzip.decompress, compressed))
    assert [len(content.splitlines()) for content in decompressed] == [100] * 3
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 4
    assert collect_sorted_tuples(lake.bronze.lines(PRICES), "close") == [
        (float(n),) for n in range(ROW_COUNT)
    ]


def test_truncated_gzip_file_fails_the_load(lake):
    partition_dir = Path(
        lake.bronze.root.path, "prices/feed=local/load=daily", f"period={FIRST}"
    )
    partition_dir.mkdir(parents=True)
    # Synthetic corruption: every line is complete, but the gzip trailer is missing.
    compressed = gzip.compress(f"{json.dumps({'ticker': 'AB'})}\n".encode())
    (partition_dir / "part-0.json.gz").write_bytes(compressed[:-8])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        silver.load_prices(lake.bronze, lake)


def test_bars_are_shuffled_once_into_silver_and_once_into_gold(lake):
    write_bronze_prices(lake)
    with shuffled_into(lake.silver_prices) as silver_shuffles:
        silver.load_prices(lake.bronze, lake, load=None)
    with shuffled_into(lake.fact_prices) as gold_shuffles:
        gold.rebuild_fact_prices(lake)
    assert silver_shuffles == gold_shuffles == [ROW_COUNT]
    assert lake.fact_prices.read().count() == ROW_COUNT


def test_articles_are_shuffled_once_into_silver_and_only_duplicates_into_gold(
    with_news, tagger
):
    with shuffled_into(with_news.silver_news) as silver_shuffles:
        silver.backfill_news(with_news.bronze, with_news, tagger)
    with shuffled_into(with_news.news_articles) as gold_shuffles:
        assert gold.rebuild_news(with_news).metrics == {"rows": ROW_COUNT}
    assert (silver_shuffles, max(gold_shuffles)) == ([ROW_COUNT + 10], 10)


def test_saturated_bloom_filter_does_not_drop_articles(with_news, tagger, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 1)
    silver.backfill_news(with_news.bronze, with_news, tagger)
    with shuffled_into(with_news.news_articles) as gold_shuffles:
        gold.rebuild_news(with_news)
    assert max(gold_shuffles) > 10
    assert collect_sorted_tuples(
        with_news.news_articles.read(), "article_id", "title"
    ) == sorted(
        (f"a{n}", f"Title of {FIRST if n < ROW_COUNT // 2 else SECOND}")
        for n in range(ROW_COUNT)
    )


@pytest.mark.parametrize("scatters", [False, True])
def test_small_run_writes_one_file_even_if_tagger_repartitions(
    spark, with_news, tagger, scatters
):
    selected_tagger = (
        (lambda articles_df: tagger(articles_df.repartition(5))) if scatters else tagger
    )
    with settings(spark, NO_COALESCE_CONF):
        silver.backfill_news(with_news.bronze, with_news, selected_tagger)
    assert len(with_news.silver_news.read().inputFiles()) == 2


def test_only_large_periods_are_split_across_tasks(spark):
    day_expr = "CASE WHEN id >= 5900 THEN 1 WHEN id >= 100 THEN 2 END AS day"
    df = spark.range(6_000).selectExpr("id", "nullif(id div 2, 7) AS key", day_expr)
    keys, order_by = ["day", "key"], [F.desc("id")]
    with settings(spark, NO_COALESCE_CONF):
        deduped_df = keep_first_partitioned(df, keys, order_by, F.col("day"), 200)
        task_counts = collect_sorted_tuples(
            deduped_df.groupBy("day", F.spark_partition_id()).count(), "day", "count"
        )
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        keep_first(df, keys, order_by)
    )
    assert [entry for entry in task_counts if entry[0] != 2] == [(None, 50), (1, 50)]
    assert max(count for _, count in task_counts) < 600


def test_hot_key_is_deduplicated_before_the_shuffle(spark):
    df = spark.range(0, 6_000, 1, 4).selectExpr(
        "id", "if(id < 50, id, -1) AS key", "1 AS day"
    )
    deduped_df = keep_first_partitioned(df, ["day", "key"], ["id"], F.col("day"), 200)
    assert collect_sorted_tuples(deduped_df, "id") == [(n,) for n in range(51)]
    assert max(get_shuffle_row_counts(deduped_df)) <= 50 + 4
