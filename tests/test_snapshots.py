from datetime import date

import pytest

from roamledger.functions.dates import date_range
from roamledger.plans.books import MonthlyAccounts
from roamledger.plans.snapshots import (
    backfill_snapshots,
    restate_snapshot,
    store_snapshot,
)
from roamledger.rules import BillingRules, CountryOverride
from roamledger.sources.tables import ParquetTables
from tests.rows import NETWORKS, cards, product, make_usage_record
from tests.support import (
    assert_same_rows,
    get_data_folder,
    get_executed_plan,
    to_sorted_rows,
)

RUN_DATE = date(2025, 3, 21)
USAGE_COLUMNS = ["product_id", "country_code", "usage_gb", "traffic_gb"]


@pytest.fixture
def tables_with(tables_of):
    """Return a factory that builds source tables from usage records.

    Products `p` and `q` each have 10 GB of purchased data; `unbought` has none.
    """
    return lambda *records: tables_of(
        usage_records=records,
        network_countries=NETWORKS,
        sim_products=[product("p"), product("q", supplier_id=2), product("unbought")],
        **cards(
            ("c", "p", "2025-02-20", "2025-03-25"),
            ("d", "q", "2025-02-20", "2025-03-25"),
        ),
    )


def test_purchased_data_is_prorated_for_roaming_and_fully_allocated_to_local_usage(
    tables_with,
):
    tables = tables_with(
        make_usage_record(1),
        make_usage_record(2, mcc="214"),
        make_usage_record(1, is_local=1, mcc="262"),
        make_usage_record(1, is_local=None),
        make_usage_record(50, mcc="000"),
        make_usage_record(50, start="2025-02-27"),
        make_usage_record(3, product_id="unbought"),
        make_usage_record(4, product_id="unbought", is_local=1),
    )
    assert_same_rows(
        MonthlyAccounts(tables, RUN_DATE).snapshot().select(*USAGE_COLUMNS),
        [
            ("p", "FR", 1.0, 2.0),
            ("p", "ES", 2.0, 4.0),
            ("p", "DE", 1.0, 10.0),
            ("unbought", "FR", 4.0, None),
        ],
    )


def test_snapshot_handles_top_country_ties_and_zero_usage(tables_with):
    tied_records = [
        make_usage_record(2, is_local=1, mcc=mcc) for mcc in ("214", "262", "901")
    ]
    tables = tables_with(
        *tied_records,
        make_usage_record(is_local=1, up_flux="N/A"),
        make_usage_record(0, product_id="q"),
    )
    assert_same_rows(
        MonthlyAccounts(tables, RUN_DATE).snapshot().select(*USAGE_COLUMNS),
        [("p", "ES", 6.0, 10.0), ("q", "FR", 0.0, None)],
    )


def test_exclusions_and_country_overrides_are_configurable(tables_with):
    tables = tables_with(make_usage_record(1), make_usage_record(1, product_id="q"))
    rules = BillingRules((), (2,), (CountryOverride(("p",), "MC", "Monaco", "摩纳哥"),))
    assert to_sorted_rows(MonthlyAccounts(tables, RUN_DATE, rules).snapshot()) == [
        ("p", 1.0, 10.0, "MC", "Monaco", "摩纳哥", 2025, 3, 20)
    ]


def test_rerun_overwrites_partition_and_first_of_month_writes_to_previous_month(
    spark, tables_with, tmp_path
):
    tables = tables_with(make_usage_record(1))
    path = str(tmp_path / "snapshots")
    for run_date in (date(2025, 3, 1), RUN_DATE, RUN_DATE):
        store_snapshot(tables, run_date, path)
    assert to_sorted_rows(
        spark.read.parquet(path).select("snap_month", "snap_day")
    ) == [(2, 28), (3, 20)]


def test_backfill_matches_daily_runs_and_preserves_other_partitions(
    spark, tables_with, tmp_path
):
    tables = tables_with(
        make_usage_record(1, start="2025-02-10"),
        make_usage_record(up_flux=None, start="2025-02-26", mcc="214"),
        make_usage_record(
            2, start="2025-02-20", received="2025-02-27 23:59:59", mcc="214"
        ),
        make_usage_record(4, start="2025-02-25", received="2025-03-01"),
        make_usage_record(8, start="2025-03-01"),
    )
    start_date = date(2025, 2, 27)
    end_date = date(2025, 3, 2)
    backfill_path = str(tmp_path / "at_once")
    daily_path = str(tmp_path / "day_by_day")
    for run_date in (date(2025, 3, 1), RUN_DATE):
        store_snapshot(tables, run_date, backfill_path)
    backfill_snapshots(tables, start_date, end_date, backfill_path)
    for run_date in (RUN_DATE, *reversed(date_range(start_date, end_date))):
        store_snapshot(tables, run_date, daily_path, on_time_only=True)
    backfill_df = spark.read.parquet(backfill_path)
    assert_same_rows(backfill_df, spark.read.parquet(daily_path))
    assert to_sorted_rows(backfill_df.select("snap_month", "snap_day").distinct()) == [
        (2, 26),
        (2, 27),
        (3, 1),
        (3, 20),
    ]


def test_restatement_updates_top_country_idempotently_and_preserves_other_products(
    spark, tables_with, tmp_path
):
    path = str(tmp_path / "snapshots")
    on_time_records = [
        make_usage_record(1, is_local=1),
        make_usage_record(2, product_id="q"),
    ]
    store_snapshot(tables_with(*on_time_records), RUN_DATE, path)
    late_record = make_usage_record(3, is_local=1, mcc="214", received="2025-03-21")
    tables = tables_with(
        *on_time_records, late_record, make_usage_record(5, product_id="q")
    )
    assert_same_rows(
        restate_snapshot(tables, RUN_DATE, path),
        [
            ("p", "FR", "removed", 1.0, None, 10.0, None),
            ("p", "ES", "added", None, 4.0, None, 10.0),
        ],
    )
    assert_same_rows(
        restate_snapshot(tables, RUN_DATE, path),
        [("p", "ES", "kept", 4.0, 4.0, 10.0, 10.0)],
    )
    assert_same_rows(
        spark.read.parquet(path).select(*USAGE_COLUMNS),
        [("p", "ES", 4.0, 10.0), ("q", "FR", 2.0, 10.0)],
    )


def test_restatement_can_be_retried_after_partial_write(tables_with, tmp_path):
    tables = tables_with(
        make_usage_record(1), make_usage_record(2, received="2025-03-25")
    )
    path = str(tmp_path / "snapshots")
    restate_snapshot(tables, RUN_DATE, path)
    next(tmp_path.rglob("part-*")).unlink()
    assert_same_rows(
        restate_snapshot(tables, RUN_DATE, path),
        [("p", "FR", "kept", 1.0, 3.0, 10.0, 10.0)],
    )


def test_large_tables_are_scanned_once_with_predicate_pushdown(spark):
    plan = get_executed_plan(
        MonthlyAccounts(
            ParquetTables(spark, get_data_folder("sf0.01")), RUN_DATE
        ).snapshot()
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    (usage_scan,) = [scan for scan in scans if "up_flux" in scan]
    assert "EqualTo(usage_year,2025)" in usage_scan and "imsi" not in usage_scan
    assert len([scan for scan in scans if "imsi" in scan]) == 3
