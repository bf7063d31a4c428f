"""Daily company snapshots and the Type 2 slowly changing dimension (SCD2) built from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.joins import as_of_join
from tapehouse.operators.ranking import keep_first, add_global_row_number
from tapehouse.operators.requests import deliver, get_ticker_requests
from tapehouse.sources.files import checkpoint_to_storage
from tapehouse.sources.schemas import DIM_COMPANY

# A change in any of these columns creates a new version. A name change alone does not.
TRACKED_COLUMNS = ["sector", "industry", "country", "market_cap", "currency"]
PROFILE_COLUMNS = ["short_name", *TRACKED_COLUMNS]
# Sentinel `valid_to` (exclusive) for current versions.
END_OF_TIME = date(9999, 12, 31)


def build_snapshots(raw_profiles: DataFrame) -> DataFrame:
    """Return the latest profile per run date and ticker among rows with a symbol and a sector."""
    return _keep_latest_per_day(_filter_valid_profiles(raw_profiles))


def build_snapshots_with_stubs(
    raw_profiles: DataFrame, ticker_reference: DataFrame
) -> DataFrame:
    """Build snapshots, adding a stub for each local ticker on run dates where it has no profile."""
    run_dates = raw_profiles.agg(F.collect_set("run_date")).scalar()
    stubs = (
        ticker_reference.filter(F.col("market") == "local")
        .select("ticker", run_dates.alias("run_dates"))
        .select(
            F.explode("run_dates").alias("run_date"),
            "ticker",
            F.lit("KZ").alias("country"),
            F.lit("KZT").alias("currency"),
        )
    )
    return _keep_latest_per_day(
        _filter_valid_profiles(raw_profiles).unionByName(
            stubs, allowMissingColumns=True
        )
    )


def _filter_valid_profiles(raw_profiles: DataFrame) -> DataFrame:
    valid_profiles = raw_profiles.filter(F.isnotnull("symbol") & F.isnotnull("sector"))
    return valid_profiles.withColumnRenamed("symbol", "ticker")


def _keep_latest_per_day(profiles: DataFrame) -> DataFrame:
    """Deduplicate by run date and ticker. Stubs have a null `line_id`, so real rows rank first."""
    return keep_first(
        profiles, ["run_date", "ticker"], [F.desc_nulls_last("line_id")]
    ).select(
        "run_date", "ticker", *PROFILE_COLUMNS, F.isnull("line_id").alias("is_stub")
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that differ from their ticker's previous one, with validity ranges."""
    return (
        _with_validity_range(snapshots)
        .filter("_opens")
        .drop("_opens", "run_date", "is_stub")
    )


def build_dimension(snapshots: DataFrame) -> DataFrame:
    """Build the full dimension in one pass. Rows and keys match those of a day-by-day merge."""
    return _assign_surrogate_keys(versions(snapshots), after=F.lit(0))


def compute_changed_versions(
    dimension: DataFrame, incoming: DataFrame, start_date: date
) -> DataFrame:
    """Return the versions to insert, expire, correct or delete (`is_removed`) from `start_date` on.

    For its tickers, `incoming` must hold every snapshot from `start_date` to the last merged date.
    Only their versions with `valid_to >= start_date` are read, each representing the snapshot that
    created it. Reprocessing is therefore idempotent, and a corrected snapshot replaces the version
    it created.
    """
    affected_versions = dimension.filter(F.col("valid_to") >= start_date).join(
        incoming, "ticker", "left_semi"
    )
    existing = affected_versions.select(
        "ticker",
        *PROFILE_COLUMNS,
        F.col("valid_from").alias("run_date"),
        F.struct(*DIM_COMPANY.names).alias("stored"),
    )
    combined = existing.unionByName(incoming.drop("is_stub"), allowMissingColumns=True)
    # Repartition by ticker so this aggregation and the following windows share one shuffle.
    snapshots = (
        combined.repartition("ticker")
        .groupBy("ticker", "run_date")
        .agg(
            F.max("stored").alias("stored"),
            F.max_by(F.struct(*PROFILE_COLUMNS), F.isnull("stored")).alias("profile"),
        )
        .select("ticker", "run_date", "profile.*", "stored", "stored.company_key")
    )
    recomputed_version = F.when(F.col("_opens"), F.struct(*DIM_COMPANY.names))
    changes = checkpoint_to_storage(
        _with_validity_range(snapshots).filter(
            ~recomputed_version.eqNullSafe(F.col("stored"))
        )
    )
    max_key = dimension.agg(F.zeroifnull(F.max("company_key"))).scalar()
    new_versions = _assign_surrogate_keys(
        changes.filter(F.isnull("stored")), after=max_key
    )
    updated_versions = changes.filter(F.isnotnull("stored")).select(
        *DIM_COMPANY.names, (~F.col("_opens")).alias("is_removed")
    )
    return new_versions.withColumn("is_removed", F.lit(False)).unionByName(
        updated_versions
    )


def _with_validity_range(snapshots: DataFrame) -> DataFrame:
    """Flag snapshots that start a version (`_opens`) and add the SCD2 validity columns.

    A ticker has at most one snapshot per day, so its partition is bounded by the number of days.
    """
    ticker_window = Window.partitionBy("ticker")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    is_new_version = ~tracked_values.eqNullSafe(
        F.lag(tracked_values).over(ticker_window.orderBy("run_date"))
    )
    later_dates_window = ticker_window.orderBy(F.desc("run_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_valid_from = F.min(F.when(F.col("_opens"), F.col("run_date"))).over(
        later_dates_window
    )
    validity_columns = {
        "valid_from": F.col("run_date"),
        "valid_to": F.coalesce(next_valid_from, F.lit(END_OF_TIME)),
        "is_current": next_valid_from.isNull(),
    }
    return snapshots.withColumn("_opens", is_new_version).withColumns(validity_columns)


def _assign_surrogate_keys(new_versions: DataFrame, after: Column) -> DataFrame:
    """Assign sequential keys in `valid_from` order. Hash keys would collide at billions of rows."""
    numbered = add_global_row_number(new_versions, ["valid_from", "ticker"], "number")
    return numbered.withColumn("company_key", after + F.col("number")).select(
        DIM_COMPANY.names
    )


def with_merge_action(dimension: DataFrame, run_date: date) -> DataFrame:
    """Add an `action` column describing how the merge for `run_date` affected each version."""
    starts_on_run_date = F.col("valid_from") == F.lit(run_date)
    is_first_version = F.col("valid_from") == F.min("valid_from").over(
        Window.partitionBy("ticker")
    )
    action = (
        F.when(starts_on_run_date & is_first_version, "new")
        .when(starts_on_run_date, "changed")
        .when(F.col("valid_to") == F.lit(run_date), "expired")
        .otherwise("kept")
    )
    return dimension.withColumn("action", action)


def get_current_companies(dimension: DataFrame) -> DataFrame:
    """Return the current version of every company, numbered in ticker order."""
    output_columns = ["ticker", *PROFILE_COLUMNS, "valid_from", "valid_to"]
    current = dimension.filter("is_current").select(output_columns)
    return add_global_row_number(current, ["ticker"], "position").select(
        "position", *output_columns
    )


def get_profiles_for_requests(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the version valid on each company request's date, or the latest if it has no date."""
    company_requests = get_ticker_requests(requests, "company", "on_date").withColumn(
        "day", F.coalesce("on_date", F.date_sub(F.lit(END_OF_TIME), 1))
    )
    lookup_keys = company_requests.select("ticker", "day").distinct()
    matched_versions = as_of_join(
        lookup_keys, dimension, "ticker", "day", "valid_from"
    ).filter(F.col("day") < F.col("version.valid_to"))
    version_columns = [
        f"version.{name}" for name in (*PROFILE_COLUMNS, "valid_from", "valid_to")
    ]
    results = deliver(company_requests, matched_versions, ["ticker", "day"])
    return results.select("request_id", "on_date", "ticker", *version_columns)
