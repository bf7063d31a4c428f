"""Gold jobs: fully rebuild the star schema from silver, or load one run date incrementally."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators import calendar, companies, macro, news, prices
from tapehouse.plans.outcome import JobResult, finish_job
from tapehouse.sources.bronze import COMPANIES
from tapehouse.sources.files import scratch_scope
from tapehouse.sources.keyed import KeyedTable
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import Metrics, materialized


def rebuild_dim_date(
    lake: Lakehouse, first: date = calendar.FIRST_DAY, last: date = calendar.LAST_DAY
) -> JobResult:
    """Rebuild the date dimension. Only bars within its range are loaded into the price facts."""
    return finish_job(
        "dim_date", lake.dim_date.replace(calendar.dim_date(lake.spark, first, last))
    )


def rebuild_dim_country(lake: Lakehouse, lookups: DataFrame) -> JobResult:
    """Rebuild the country dimension from the countries in silver macro data."""
    countries = macro.build_country_dimension(lake.silver_macro.read(), lookups)
    return finish_job("dim_country", lake.dim_country.replace(countries))


def rebuild_fact_macro(lake: Lakehouse) -> JobResult:
    """Rebuild the macro facts from the latest revision of each data point."""
    return finish_job(
        "fact_macro",
        lake.fact_macro.replace(macro.build_macro_facts(lake.silver_macro.read())),
    )


def rebuild_dim_company(lake: Lakehouse) -> JobResult:
    """Rebuild the company dimension's full history from all daily snapshots."""
    history = companies.build_dimension(lake.silver_companies.read())
    lake.merged_company_days.add(
        map(date.fromisoformat, lake.silver_companies.partitions())
    )
    return finish_job("dim_company", lake.dim_company.replace(history))


def merge_dim_company(lake: Lakehouse, run_date: date) -> JobResult:
    """Merge one run date's profiles into the company dimension. Supports late-arriving dates."""
    incoming = lake.silver_companies.read_partition(run_date).filter(~F.col("is_stub"))
    partition_exists = lake.silver_companies.partition(run_date).exists()
    return merge_company_snapshots(
        lake, incoming, [run_date] if partition_exists else []
    )


def merge_company_snapshots(
    lake: Lakehouse, incoming: DataFrame, days: Collection[date]
) -> JobResult:
    """Merge the complete snapshots for `days`, writing only the versions that change.

    The history does not record unchanged snapshots, so any later dates that were already merged
    are replayed for the incoming tickers. The job fails if those snapshots are no longer available.
    """
    if not days:
        return finish_job("dim_company", {"rows": 0, "opened": 0, "expired": 0})
    merge = partial(_merge_into_history, lake, incoming, days)
    return finish_job("dim_company", lake.dim_company.transact(merge))


def _merge_into_history(
    lake: Lakehouse, incoming: DataFrame, days: Collection[date], history: KeyedTable
) -> Metrics:
    replay_days = {
        day for day in lake.merged_company_days.read() if day > min(days)
    } - set(days)
    if replay_days:
        replayed = _read_company_snapshots(lake, replay_days).join(
            incoming, "ticker", "left_semi"
        )
        incoming = incoming.unionByName(replayed)
    if history.exists():
        changes = companies.compute_changed_versions(
            history.read(), incoming, min(days)
        )
    else:
        changes = companies.build_dimension(incoming)
    # Log the dates before the upsert: after a crash, an extra logged date is simply merged again.
    lake.merged_company_days.add(days)
    return history.upsert(
        changes,
        opened=F.count_if(F.col("valid_from").isin(*days)),
        expired=F.count_if(F.col("valid_to").isin(*days)),
    )


def rebuild_fact_prices(lake: Lakehouse, bars: DataFrame | None = None) -> JobResult:
    """Rebuild the price facts from the latest revision of each bar in `bars` (default: silver)."""
    bars = lake.silver_prices.read() if bars is None else bars
    dim_date = _read_calendar(lake)
    quarantined_count = rebuild_quarantine(lake, bars).metrics["rows"]
    facts = prices.build_price_facts(
        prices.get_latest_revisions_by_month(bars), dim_date
    )
    metrics = lake.fact_prices.replace(facts, gathered=True)
    lake.latest_bars.replace(prices.latest_bars(lake.fact_prices.read()))
    return finish_job("fact_prices", {**metrics, "quarantined": quarantined_count})


def rebuild_quarantine(lake: Lakehouse, bars: DataFrame) -> JobResult:
    """Quarantine the latest revision of each bar whose date is not in the date dimension."""
    out_of_range_bars = prices.latest_revisions(
        prices.find_bars_outside_calendar(bars, _read_calendar(lake))
    )
    return finish_job(
        "quarantined_bars", lake.quarantined_bars.replace(out_of_range_bars)
    )


def upsert_fact_prices(lake: Lakehouse, run_date: date) -> JobResult:
    """Upsert one run's daily bars into the price facts, writing no more rows than the run contains.

    The result rows show whether each bar was inserted, updated or unchanged. Rerunning an old
    run date never overwrites a later revision.
    """
    # Silver bars are already unique per run date and load type.
    bars = lake.silver_prices.read_partition(run_date).filter(~F.col("is_backfill"))
    dim_date = _read_calendar(lake)
    out_of_range_bars = prices.find_bars_outside_calendar(bars, dim_date)
    quarantined_count = out_of_range_bars.count()
    if quarantined_count:
        lake.quarantined_bars.transact(
            partial(_upsert_bar_revisions, out_of_range_bars)
        )

    upsert_facts = partial(
        _upsert_bar_revisions,
        prices.build_price_facts(bars, dim_date),
        months=prices.collect_month_keys(bars),
    )
    changes, metrics = lake.fact_prices.transact(upsert_facts)
    lake.latest_bars.transact(
        lambda table: table.upsert(prices.get_latest_bar_updates(changes, table.read()))
    )
    return finish_job(
        "fact_prices", {**metrics, "quarantined": quarantined_count}, changes
    )


def rebuild_news(lake: Lakehouse) -> JobResult:
    """Rebuild the articles table from each article's earliest copy. No-op if silver is empty."""
    silver_articles = lake.silver_news.read()
    if silver_articles.isEmpty():
        return finish_job("news_articles", {"rows": 0})
    with scratch_scope():
        duplicates, _ = materialized(news.find_cross_run_duplicates(silver_articles))
        articles = news.mark_as_originals(
            news.exclude_duplicates(silver_articles, duplicates)
        )
        return finish_job(
            "news_articles", lake.news_articles.replace(articles, gathered=True)
        )


def append_news(lake: Lakehouse, run_date: date) -> JobResult:
    """Append one run's articles, skipping those already stored with a recent publication date.

    Duplicates of older articles are stored but flagged as repeats, which readers filter out. If a
    late-arriving run has an earlier copy, the stored row is flagged as the repeat instead. Only
    data files containing one of the run's article IDs are read.
    """
    incoming = lake.silver_news.read_partition(run_date)

    def append_articles(table: KeyedTable) -> Metrics:
        existing, _ = materialized(table.find(incoming))
        superseded = news.find_superseded_originals(incoming, existing)
        inserts = news.select_articles_to_append(
            incoming, existing, run_date
        ).unionByName(superseded, allowMissingColumns=True)
        is_new = F.col("run_date") == F.lit(run_date)
        return table.edit(inserts, superseded, appended=F.count_if(is_new))

    with scratch_scope():
        metrics = lake.news_articles.transact(append_articles)
    return finish_job("news_articles", {"rows": metrics["appended"]})


def _read_calendar(lake: Lakehouse) -> DataFrame:
    if not lake.dim_date.exists():
        rebuild_dim_date(lake)
    return lake.dim_date.read()


def _read_company_snapshots(lake: Lakehouse, days: set[date]) -> DataFrame:
    """Read the snapshots for `days` from silver, falling back to the landing zone."""
    unloaded_days = days - set(
        map(date.fromisoformat, lake.silver_companies.partitions())
    )
    if missing_days := unloaded_days - set(lake.bronze.run_dates(COMPANIES)):
        raise ValueError(
            f"The profiles of {min(missing_days)} were merged already and are in neither silver nor the "
            "landing zone, so no earlier day can be merged. Land them again, or run a backfill."
        )
    silver_snapshots = lake.silver_companies.read().filter(
        F.col("run_date").isin(*days)
    )
    if not unloaded_days:
        return silver_snapshots
    bronze_lines = reduce(
        DataFrame.union, (lake.bronze.lines(COMPANIES, day) for day in unloaded_days)
    )
    return silver_snapshots.unionByName(companies.build_snapshots(bronze_lines))


def _upsert_bar_revisions(
    incoming: DataFrame, table: KeyedTable, months: Collection[int] | None = None
) -> tuple[DataFrame, Metrics]:
    """Upsert new bars and newer revisions, returning each bar's change status and the metrics."""
    compared, metrics = materialized(
        prices.compare_with_stored(incoming, table.find(incoming, months))
    )
    upserts = compared.filter("supersedes")
    superseded = upserts.filter(F.isnotnull("stored")).select("stored.*")
    return compared.drop("stored"), {
        **metrics,
        "written": table.edit(upserts, superseded)["rows"],
    }
