"""Reference SCD Type 2 company dimension, built from daily snapshots without the surrogate key."""

from datetime import date

from tapehouse.queries.plain_sql import load_sql
from tests.brute_force.common import select_fields
from tests.support import read_input, run_sql

TRACKED_COLUMNS = ("sector", "industry", "country", "market_cap", "currency")


def gold_dim_company(folder):
    return _drop_action(
        _build_scd2_history(_load_snapshots(folder, "silver_companies_backfill"))
    )


def stream_company_history(folder):
    return _drop_action(
        _build_scd2_history(_load_snapshots(folder, "silver_companies_daily"))
    )


def gold_dim_company_merge(folder):
    merge_date = max(
        (row["run_date"] for row in read_input(folder, "bronze_companies")),
        default=None,
    )
    snapshots = _load_snapshots(folder, "silver_companies_backfill")
    return _build_scd2_history(
        [
            row
            for row in snapshots
            if row["run_date"] < merge_date or not row["is_stub"]
        ],
        merge_date,
    )


def _load_snapshots(folder, name):
    return run_sql(folder, load_sql(name)).to_pylist()


def _build_scd2_history(snapshots, merge_date=None):
    versions, current_by_ticker = [], {}
    for snapshot in sorted(snapshots, key=lambda row: row["run_date"]):
        previous = current_by_ticker.get(snapshot["ticker"])
        is_merge_date = snapshot["run_date"] == merge_date
        if previous and select_fields(previous, *TRACKED_COLUMNS) == select_fields(
            snapshot, *TRACKED_COLUMNS
        ):
            continue
        if previous:
            action = "expired" if is_merge_date else "kept"
            previous.update(
                valid_to=snapshot["run_date"], is_current=False, action=action
            )
        current_by_ticker[snapshot["ticker"]] = {
            **select_fields(snapshot, "ticker", "short_name", *TRACKED_COLUMNS),
            "valid_from": snapshot["run_date"],
            "valid_to": date(9999, 12, 31),
            "is_current": True,
            "action": ("changed" if previous else "new") if is_merge_date else "kept",
        }
        versions.append(current_by_ticker[snapshot["ticker"]])
    return versions


def _drop_action(versions):
    return [
        {name: value for name, value in row.items() if name != "action"}
        for row in versions
    ]
