"""The daily load and full backfill pipelines, which run the silver and gold jobs in order.

Every step is idempotent, so an interrupted run can be restarted without losing or duplicating
rows. Scheduling and retries are left to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.tagging import KeywordTagger, Tagger
from tapehouse.parallel import run_in_parallel
from tapehouse.plans import gold, landing, silver
from tapehouse.plans.outcome import JobResult, finish_job
from tapehouse.sources.bronze import DATASETS, MACRO, NEWS, PRICES, BronzeSource
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.lakehouse import Lakehouse


class Stage(StrEnum):
    SILVER = "silver"
    GOLD = "gold"


@dataclass(frozen=True)
class Step:
    """A job and the lakehouse table that it writes."""

    stage: Stage
    table: str
    job: Callable[[], JobResult]


class StepFailed(RuntimeError):
    """Raised when a run fails at the named step. All earlier steps have completed."""

    def __init__(self, step: str) -> None:
        super().__init__(f"Step {step} failed")
        self.step = step


def land_bronze_lines(
    source: BronzeSource, lake: Lakehouse, run_date: date | None = None
) -> JobResult:
    """Copy bronze lines into the lakehouse's landing zone, partitioned by feed and run date."""
    datasets = {dataset.table: dataset for dataset in DATASETS}

    def copy_dataset(table: str) -> int:
        dataset = datasets[table]
        with _named_step(table):
            return lake.bronze.write(dataset, source.lines(dataset, run_date))["rows"]

    return finish_job("bronze", run_in_parallel(lake.spark, datasets, copy_dataset))


def daily_load(
    lake: Lakehouse,
    inputs: Inputs,
    run_date: date,
    stages: Collection[Stage] = tuple(Stage),
    tagger: Tagger | None = None,
) -> JobResult:
    """Load one run date from the landing zone into silver, then update gold.

    The result's rows contain row counts, read back from storage, for the run date's silver
    partitions and the full gold tables.
    """

    def load_news() -> JobResult:
        return silver.load_news(
            lake.bronze, lake, tagger or _default_tagger(inputs), run_date
        )

    silver_args = (lake.bronze, lake, run_date)
    steps = [
        Step(Stage.SILVER, "silver_prices", partial(silver.load_prices, *silver_args)),
        Step(
            Stage.SILVER,
            "silver_companies",
            partial(silver.load_companies, *silver_args),
        ),
        Step(Stage.SILVER, "silver_macro", partial(silver.load_macro, *silver_args)),
        Step(Stage.SILVER, "silver_news", load_news),
        Step(
            Stage.GOLD, "dim_company", partial(gold.merge_dim_company, lake, run_date)
        ),
        Step(
            Stage.GOLD,
            "dim_country",
            partial(gold.rebuild_dim_country, lake, inputs["lookups"]),
        ),
        Step(
            Stage.GOLD, "fact_prices", partial(gold.upsert_fact_prices, lake, run_date)
        ),
        Step(Stage.GOLD, "fact_macro", partial(gold.rebuild_fact_macro, lake)),
        Step(Stage.GOLD, "news_articles", partial(gold.append_news, lake, run_date)),
    ]

    def count_rows(step: Step) -> DataFrame:
        table = getattr(lake, step.table)
        stored = (
            table.read_partition(run_date)
            if step.stage is Stage.SILVER
            else table.read()
        )
        return stored.agg(
            F.lit(run_date).cast("date").alias("run_date"),
            F.count("*").alias("row_count"),
        )

    return _run_steps(steps, stages, count_rows)


def full_backfill(
    lake: Lakehouse,
    inputs: Inputs,
    bronze: BronzeSource | None = None,
    stages: Collection[Stage] = tuple(Stage),
    tagger: Tagger | None = None,
) -> JobResult:
    """Rebuild silver from all of `bronze` (the landing zone by default), then gold from silver.

    The result's rows contain each table's row count and, for silver tables, the number of distinct
    run dates. Both are read back from storage.
    """
    bronze = bronze or lake.bronze

    def load_companies() -> JobResult:
        return silver.backfill_companies(bronze, lake, inputs["ticker_book"])

    def load_news() -> JobResult:
        return silver.backfill_news(bronze, lake, tagger or _default_tagger(inputs))

    steps = [
        Step(
            Stage.SILVER,
            "silver_prices",
            partial(silver.load_prices, bronze, lake, load=None),
        ),
        Step(
            Stage.SILVER,
            "silver_macro",
            partial(silver.load_macro, bronze, lake, load=None),
        ),
        Step(Stage.SILVER, "silver_companies", load_companies),
        Step(Stage.SILVER, "silver_news", load_news),
        Step(Stage.GOLD, "dim_date", partial(gold.rebuild_dim_date, lake)),
        Step(
            Stage.GOLD,
            "dim_country",
            partial(gold.rebuild_dim_country, lake, inputs["lookups"]),
        ),
        Step(Stage.GOLD, "fact_macro", partial(gold.rebuild_fact_macro, lake)),
        Step(Stage.GOLD, "dim_company", partial(gold.rebuild_dim_company, lake)),
        Step(Stage.GOLD, "fact_prices", partial(gold.rebuild_fact_prices, lake)),
        Step(Stage.GOLD, "news_articles", partial(gold.rebuild_news, lake)),
    ]

    def count_rows(step: Step) -> DataFrame:
        run_date_count = (
            F.count_distinct("run_date") if step.stage is Stage.SILVER else F.lit(None)
        )
        counts = F.count("*").alias("row_count"), run_date_count.cast("bigint").alias(
            "run_dates"
        )
        return getattr(lake, step.table).read().agg(*counts)

    return _run_steps(steps, stages, count_rows)


def payloads_to_gold(
    lake: Lakehouse, inputs: Inputs, payloads: DataFrame, tagger: Tagger | None = None
) -> JobResult:
    """Land all fetched prices, macro data and news, and rebuild their silver and gold tables.

    The result's rows reconcile bronze, silver and gold for each dataset and run date.
    """
    market_metrics = landing.land_market_data(lake, payloads, inputs["lookups"]).metrics
    metrics = {
        "market_data": market_metrics,
        **landing.land_news(lake, payloads).metrics,
    }
    silver_args = (lake.bronze, lake)
    jobs = {
        "silver_prices": partial(silver.load_prices, *silver_args),
        "silver_macro": partial(silver.load_macro, *silver_args),
        "silver_news": lambda: silver.backfill_news(
            *silver_args, tagger or _default_tagger(inputs)
        ),
        "fact_prices": partial(gold.rebuild_fact_prices, lake),
        "fact_macro": partial(gold.rebuild_fact_macro, lake),
        "news_articles": partial(gold.rebuild_news, lake),
    }
    for table, job in jobs.items():
        with _named_step(table):
            metrics[table] = job().metrics
    return JobResult(metrics, _reconcile_layers(lake))


def _reconcile_layers(lake: Lakehouse) -> DataFrame:
    """Return per-layer row counts and a gold control total for each dataset and landed run date."""
    layer_dfs = []
    for dataset, silver_table, gold_table, measure in [
        (PRICES, lake.silver_prices, lake.fact_prices, "close"),
        (MACRO, lake.silver_macro, lake.fact_macro, "value"),
        (NEWS, lake.silver_news, lake.news_articles, "weight"),
    ]:
        for layer, df, amount in [
            ("bronze", lake.bronze.lines(dataset), F.lit(0.0)),
            ("silver", silver_table.read(), F.lit(0.0)),
            ("gold", gold_table.read(), F.abs(F.col(measure).cast("double"))),
        ]:
            layer_dfs.append(
                df.select(F.lit(dataset.name), "run_date", F.lit(layer), amount)
            )
    counts = [
        F.count_if(F.col("layer") == layer).alias(f"{layer}_rows")
        for layer in ("bronze", "silver", "gold")
    ]
    return (
        reduce(DataFrame.union, layer_dfs)
        .toDF("dataset", "run_date", "layer", "amount")
        .groupBy("dataset", "run_date")
        .agg(*counts, F.sum("amount").alias("gold_total"))
        .filter(F.col("bronze_rows") > 0)
    )


def _run_steps(
    steps: Sequence[Step],
    stages: Collection[Stage],
    count_rows: Callable[[Step], DataFrame],
) -> JobResult:
    metrics, row_counts = {}, []
    for step_number, step in enumerate(steps, start=1):
        if step.stage in stages:
            with _named_step(step.table):
                metrics[step.table] = step.job().metrics
            labels = F.lit(step_number).alias("step"), F.lit(step.table).alias(
                "table_name"
            )
            row_counts.append(count_rows(step).select(*labels, "*"))
    return JobResult(metrics, reduce(DataFrame.union, row_counts))


@contextmanager
def _named_step(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StepFailed(name) from error


def _default_tagger(inputs: Inputs) -> Tagger:
    return KeywordTagger(inputs["ticker_book"], inputs["lookups"])
