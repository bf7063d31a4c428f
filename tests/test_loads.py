"""Tests for silver and gold jobs and end-to-end runs: metrics, idempotency and restarts."""

from pathlib import Path

import pytest

from tapehouse.operators import prices
from tapehouse.operators.landing.articles import NEWS_FEEDS, NewsFeed, channel_articles
from tapehouse.plans import bootstrap, gold, landing, runs, silver
from tapehouse.plans.runs import Stage, StepFailed
from tapehouse.queries.views import Views
from tapehouse.sources.bronze import COMPANIES, MACRO, NEWS, PRICES, LoadType
from tapehouse.sources.keyed import KeyedTable
from tapehouse.sources.lakehouse import Lakehouse
from tests.expectations import get_expected_rows
from tests.odd_tables import (
    FIRST,
    LAST,
    RUN_DATES,
    SECOND,
    make_macro_observation,
    make_price,
    make_company_profile,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    parse_date,
    make_dataframe,
    collect_rows,
    inject_crash,
    collect_sorted_tuples,
)

HOLIDAY = parse_date("2026-01-04")


@pytest.fixture
def odd(spark, odd_dir):
    return Views(spark, odd_dir)


def test_price_load_reports_row_counts_and_date_range(odd, lake):
    assert silver.load_prices(odd.bronze(), lake, SECOND).metrics == {
        "rows": 2,
        "first_date": SECOND,
        "last_date": SECOND,
        "rejected": 1,
    }
    assert list(lake.silver_prices.partitions()) == [str(SECOND)]


def test_daily_load_without_input_succeeds_with_empty_tables(odd, lake):
    result = runs.daily_load(lake, odd, HOLIDAY)
    assert collect_sorted_tuples(result.rows, "row_count") == [(0,)] * 9
    assert not lake.news_articles.exists()


def test_daily_and_backfill_loads_of_same_run_date_do_not_overwrite_each_other(
    odd, lake
):
    for load_type in (LoadType.DAILY, LoadType.BACKFILL, LoadType.DAILY):
        silver.load_prices(odd.bronze(), lake, load=load_type)
        silver.load_macro(odd.bronze(), lake, load=load_type)
    gold.rebuild_fact_prices(lake)
    gold.rebuild_fact_macro(lake)
    bars_df = lake.fact_prices.read().drop("month_key")
    assert_same_rows(
        collect_rows(bars_df), get_expected_rows("gold_fact_prices", odd.root)
    )
    assert_same_rows(
        collect_rows(lake.fact_macro.read()),
        get_expected_rows("gold_fact_macro", odd.root),
    )


def test_backfills_report_per_date_metrics(odd, lake):
    news_metrics = silver.backfill_news(odd.bronze(), lake, odd.tagger()).metrics
    assert (news_metrics["dates_written"], news_metrics["dates_skipped"]) == (
        list(map(str, RUN_DATES)),
        ["2026-01-03"],
    )
    company_metrics = silver.backfill_companies(
        odd.bronze(), lake, odd["ticker_book"]
    ).metrics
    assert company_metrics["per_date"]["2026-01-10"] == {"rows": 3, "stubs": 3}


def test_preview_writes_nothing(odd, lake):
    result = silver.load_news(odd.bronze(), lake, odd.tagger(), LAST, preview=True)
    assert_same_rows(
        collect_rows(result.rows), get_expected_rows("silver_news_daily", odd.root)
    )
    assert not lake.root.exists()


def test_out_of_order_and_repeated_upserts_match_rebuild(odd, lake):
    silver.load_prices(odd.bronze(), lake, load=LoadType.BACKFILL)
    gold.rebuild_fact_prices(lake)
    silver.load_prices(odd.bronze(), lake)
    for run_date in (FIRST, LAST, SECOND, LAST, FIRST):
        gold.upsert_fact_prices(lake, run_date)
    actual_rows = collect_rows(lake.fact_prices.read().drop("month_key"))
    assert_same_rows(actual_rows, get_expected_rows("gold_fact_prices", odd.root))
    assert collect_sorted_tuples(lake.quarantined_bars.read(), "date") == [
        (parse_date("1999-12-31"),),
        (parse_date("2031-01-01"),),
    ]
    latest_df = lake.latest_bars.read()
    assert collect_sorted_tuples(latest_df) == collect_sorted_tuples(
        prices.latest_bars(lake.fact_prices.read()), *latest_df.columns
    )


def test_upsert_retried_after_crash_writes_only_bars_for_run_date(
    spark, sample_dir, lake
):
    sample_views = Views(spark, sample_dir)
    run_date = sample_views.last_run_date(PRICES)
    bootstrap.fact_prices(sample_views.bronze(before=run_date), lake)
    files_before = set(lake.fact_prices.read().inputFiles())
    loaded_count = silver.load_prices(sample_views.bronze(), lake, run_date).metrics[
        "rows"
    ]

    with inject_crash(KeyedTable, "edit", after=True), pytest.raises(SimulatedCrash):
        gold.upsert_fact_prices(lake, run_date)
    assert gold.upsert_fact_prices(lake, run_date).metrics["written"] == 0

    facts_df = lake.fact_prices.read()
    latest_df = lake.latest_bars.read()
    assert files_before < set(facts_df.inputFiles())
    for subdir in ("/data/", "/deletes/"):
        new_files = [
            path for path in set(facts_df.inputFiles()) - files_before if subdir in path
        ]
        assert 0 < spark.read.parquet(*new_files).count() <= loaded_count
    expected_rows = get_expected_rows("gold_fact_prices", sample_dir)
    assert_same_rows(collect_rows(facts_df.drop("month_key")), expected_rows)
    assert collect_sorted_tuples(latest_df) == collect_sorted_tuples(
        prices.latest_bars(facts_df), *latest_df.columns
    )


def test_backfill_record_overrides_earlier_daily_record_in_rebuild_but_not_upsert(
    spark, lake
):
    bars = [
        make_price("AB", "2026-01-01", 1.0),
        make_price("AB", "2026-01-01", 2.0, is_backfill=True),
    ]
    observations = [
        make_macro_observation("KZ", "2025", 1.0),
        make_macro_observation("KZ", "2025", 2.0, is_backfill=True),
    ]
    lake.bronze.write(PRICES, make_dataframe(spark, "bronze_prices", bars))
    lake.bronze.write(MACRO, make_dataframe(spark, "bronze_macro", observations))
    for load_type in LoadType:
        silver.load_prices(lake.bronze, lake, load=load_type)
        silver.load_macro(lake.bronze, lake, load=load_type)

    gold.upsert_fact_prices(lake, FIRST)
    assert collect_sorted_tuples(lake.fact_prices.read(), "close") == [(1.0,)]
    gold.rebuild_fact_prices(lake)
    gold.rebuild_fact_macro(lake)
    assert collect_sorted_tuples(lake.fact_prices.read(), "close") == [(2.0,)]
    assert collect_sorted_tuples(lake.fact_macro.read(), "value") == [(2.0,)]


def test_extended_date_dimension_accepts_out_of_range_bars(odd, lake):
    silver.load_prices(odd.bronze(), lake)
    gold.rebuild_dim_date(lake, parse_date("1999-01-01"), parse_date("2031-12-31"))
    assert gold.rebuild_fact_prices(lake).metrics["quarantined"] == 0


def test_scd2_merge_is_idempotent_and_correction_replaces_version(spark, lake):
    def merge_profile(run_date, sector):
        profiles_df = make_dataframe(
            spark, "bronze_companies", [make_company_profile("AB", run_date, sector)]
        )
        lake.bronze.write(COMPANIES, profiles_df)
        silver.load_companies(lake.bronze, lake, run_date)
        gold.merge_dim_company(lake, run_date)
        return collect_sorted_tuples(
            lake.dim_company.read(), "valid_from", "sector", "is_current", "company_key"
        )

    initial_versions = merge_profile(FIRST, "Oil")
    updated_versions = merge_profile(SECOND, "Gas")
    assert [row[:3] for row in updated_versions] == [
        (FIRST, "Oil", False),
        (SECOND, "Gas", True),
    ]
    assert (
        merge_profile(SECOND, "Gas") == merge_profile(FIRST, "Oil") == updated_versions
    )
    assert [row[1] for row in merge_profile(SECOND, "Coal")] == ["Oil", "Coal"]
    assert merge_profile(SECOND, "Oil") == initial_versions


def test_late_arriving_snapshot_is_merged_in_order_or_rejected_without_history(
    spark, odd, lake
):
    profiles = [
        make_company_profile("AB", run_date, sector)
        for run_date, sector in zip(RUN_DATES, ("Oil", "Bank", "Oil"))
    ]
    lake.bronze.write(COMPANIES, make_dataframe(spark, "bronze_companies", profiles))
    for run_date in (FIRST, LAST, SECOND):
        silver.load_companies(lake.bronze, lake, run_date)
        gold.merge_dim_company(lake, run_date)
    assert collect_sorted_tuples(
        lake.dim_company.read(), "valid_from", "sector", "valid_to"
    ) == [
        (FIRST, "Oil", SECOND),
        (SECOND, "Bank", LAST),
        (LAST, "Oil", parse_date("9999-12-31")),
    ]

    lake_without_history = Lakehouse.temporary(spark)
    bootstrap.dim_company(odd.bronze(), lake_without_history, odd["ticker_book"])
    silver.load_companies(odd.bronze(), lake_without_history, SECOND)
    with pytest.raises(ValueError, match="no earlier day can be merged"):
        gold.merge_dim_company(lake_without_history, SECOND)


def test_incremental_merges_match_rebuild_including_surrogate_keys(odd, lake):
    silver.load_companies(odd.bronze(), lake)
    for run_date in RUN_DATES:
        gold.merge_dim_company(lake, run_date)
    merged_rows = collect_sorted_tuples(lake.dim_company.read())
    gold.rebuild_dim_company(lake)
    assert collect_sorted_tuples(lake.dim_company.read()) == merged_rows


def test_append_news_is_idempotent(odd, lake):
    silver.backfill_news(odd.bronze(), lake, odd.tagger())
    appended_counts = [
        gold.append_news(lake, run_date).metrics["rows"]
        for run_date in (*RUN_DATES, LAST, FIRST)
    ]
    assert appended_counts == [3, 3, 4, 0, 0]


def test_rebuild_news_writes_nothing_when_silver_is_empty(lake):
    assert gold.rebuild_news(lake).metrics == {"rows": 0}
    assert not lake.root.exists()


def test_bootstrap_produces_same_gold_tables_as_full_backfill(spark, odd, lake):
    runs.full_backfill(lake, odd, odd.bronze())
    bootstrapped_lake = Lakehouse.temporary(spark)
    bootstrap.build_all_tables(odd.bronze(), bootstrapped_lake, odd, odd.tagger())
    table_names = [table.name for table in (lake.root / "gold").children()]
    assert len(table_names) == 7
    for name in [*table_names, "quarantined_bars"]:
        assert collect_sorted_tuples(
            getattr(bootstrapped_lake, name).read()
        ) == collect_sorted_tuples(getattr(lake, name).read()), name


def test_daily_load_reports_failed_step_and_completes_on_restart(odd, lake):
    runs.full_backfill(lake, odd, odd.bronze(before=LAST), stages=[Stage.SILVER])
    assert not lake.fact_prices.exists()
    runs.full_backfill(lake, odd, stages=[Stage.GOLD])
    runs.land_bronze_lines(odd.bronze(), lake, LAST)
    articles_before = collect_sorted_tuples(lake.news_articles.read())

    with inject_crash(gold, "rebuild_fact_macro"), pytest.raises(
        StepFailed, match="fact_macro"
    ):
        runs.daily_load(lake, odd, LAST)
    assert collect_sorted_tuples(lake.news_articles.read()) == articles_before

    restart_result = runs.daily_load(lake, odd, LAST)
    assert_same_rows(
        collect_rows(restart_result.rows), get_expected_rows("run_daily_load", odd.root)
    )


def test_corrupt_file_fails_daily_load(odd, lake):
    partition_dir = Path(
        lake.bronze.root.path, "prices/feed=local/load=daily", f"period={FIRST}"
    )
    partition_dir.mkdir(parents=True)
    # Synthetic truncated JSON record.
    (partition_dir / "part-0.json").write_text('{"ticker": "AB", "clo')
    with pytest.raises(StepFailed, match="silver_prices"):
        runs.daily_load(lake, odd, FIRST)


def test_failing_news_feed_is_reported_without_blocking_other_feeds(odd, lake):
    failing_feed = NewsFeed("rss", lambda payloads: payloads.select("no_such_column"))
    feeds = {"rss": failing_feed, "cards": NEWS_FEEDS["cards"]}
    for _ in range(2):
        metrics = landing.land_news(lake, odd["raw_payloads"], feeds).metrics
    assert (metrics["articles"], list(metrics["failed"])) == ({"cards": 3}, ["rss"])
    assert lake.bronze.lines(NEWS).count() == 3


def test_history_mode_keeps_messages_from_other_dates(odd):
    counts = [
        channel_articles(odd["raw_payloads"], include_history).count()
        for include_history in (False, True)
    ]
    assert counts == [2, 3]


def test_corrupt_price_records_are_quarantined_with_path_and_text(odd, lake):
    landing.validate_price_files(lake, odd["raw_payloads"])
    quarantined_rows = collect_sorted_tuples(lake.corrupt_records.read(), "path", "raw")
    assert ("raw/local/2026-01-09.json", '{"close": "5"}') in quarantined_rows
    assert ("cut.json", '[{"ticker": ') in quarantined_rows
    assert ("NaN", None, 1.0) in collect_sorted_tuples(
        lake.price_file_records.read(), "ticker", "open", "close"
    )
