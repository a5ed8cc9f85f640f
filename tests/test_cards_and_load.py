import random
from datetime import date, timedelta

import pytest

from roamledger.operators.cards import reconcile_billing, compute_usage_per_cycle
from roamledger.plans.reconciliation import EXCEPTION_TABLE, reconcile_usage
from roamledger.queries import usage
from tests.rows import (
    GB,
    NETWORKS,
    parse_timestamp,
    cards,
    make_ended_cycle,
    product,
    make_usage_record,
)
from tests.support import (
    assert_same_rows,
    configured,
    get_data_folder,
    get_executed_plan,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize("busy_rows", [1, 100, 10_000])
def test_cycle_usage_matches_range_join_for_any_skew_threshold(tables_of, busy_rows):
    rng = random.Random(5)

    def sample_timestamps(count):
        return [
            str(parse_timestamp("2025-03-01") + timedelta(minutes=20 * step))
            for step in sorted(rng.sample(range(40), count))
        ]

    imsis = ["hot"] * 6 + ["a", "b", "c", None]
    records = [
        make_usage_record(
            rng.randrange(-1, 9), *sample_timestamps(1), imsi=rng.choice(imsis)
        )
        for _ in range(300)
    ]
    cycles = {
        (rng.choice([*imsis, "silent"]), "p", *sample_timestamps(2)) for _ in range(80)
    }
    tables = tables_of(
        usage_records=[
            *records,
            *records[:50],
            make_usage_record(start="2025-03-01 05:00", imsi="hot", up_flux=""),
        ],
        cycle_history=[make_ended_cycle(*cycle) for cycle in cycles],
    )

    def sum_usage_gb(imsi, start, end):
        card_records = [row for row in records if imsi and row["imsi"] == imsi]
        return (
            sum(
                int(row["down_flux"])
                for row in card_records
                if parse_timestamp(start) <= row["start_time"] < parse_timestamp(end)
            )
            / GB
        )

    assert_same_rows(
        compute_usage_per_cycle(
            tables["cycle_history"], tables["usage_records"], busy_rows
        ),
        [
            (
                imsi,
                product_id,
                parse_timestamp(start),
                parse_timestamp(end),
                sum_usage_gb(imsi, start, end),
            )
            for imsi, product_id, start, end in cycles
        ],
    )


def test_outlier_outside_cycle_does_not_affect_cycle_usage(spark, tables_of):
    tables = tables_of(
        usage_records=[
            make_usage_record(start="2025-02-05", down_flux="1e30"),
            make_usage_record(12, "2025-03-05"),
        ],
        cycle_history=[
            make_ended_cycle("c", "q", "2025-02-01", "2025-03-01"),
            make_ended_cycle("c", "p", "2025-03-01", "2025-03-15"),
        ],
        sim_products=[product("p"), product("q")],
    )
    assert_same_rows(
        usage.card_cycle_usage(spark, tables.root),
        [("p", 1, 1, 12.0, 0.0, 2.0), ("q", 1, 1, 1e30 / GB, 0.0, 1e30 / GB)],
    )


@pytest.mark.parametrize("few_cycles", [0, 1, 200])
def test_reconcile_billing_reports_each_finding_for_any_skew_threshold(
    tables_of, few_cycles
):
    expected = [
        (make_usage_record(imsi=None), "unknown_card", []),
        (make_usage_record(imsi="stranger"), "unknown_card", []),
        (make_usage_record(start="2025-01-31 23:59:59.999999"), "no_cycle", []),
        (make_usage_record(start="2025-02-01"), "other_product", ["q"]),
        (make_usage_record(start="2025-02-25"), "several_products", ["p", "q"]),
        (make_usage_record(start="2025-03-01"), "matched", ["p"]),
        (
            make_usage_record(start="2025-03-20", product_id=None),
            "other_product",
            ["p"],
        ),
        (make_usage_record(start="2025-03-20 00:00:00.000001"), "no_cycle", []),
        (make_usage_record(start="1969-12-31", imsi="d"), "no_product", []),
    ]
    tables = tables_of(
        usage_records=[row for row, *_ in expected] * 2,
        cycle_history=[
            make_ended_cycle("c", "q", "2025-02-01", "2025-03-01"),
            make_ended_cycle("d", None, "1960-01-01", "2099-01-01"),
        ]
        * 2,
        **cards(
            ("c", "p", "2025-02-20", "2025-03-20"),
            ("e", "p", "2025-02-20", "2025-03-20"),
        ),
    )
    sources = (
        tables[name]
        for name in ("usage_records", "card_billing", "card_cycles", "cycle_history")
    )
    assert_same_rows(
        reconcile_billing(*sources, few_cycles).select(
            "record_id", "finding", "billed_products"
        ),
        [(row["record_id"], *outcome) for row, *outcome in expected],
    )


def test_rerun_overwrites_billing_exceptions(spark, tables_of, tmp_path):
    for unmatched_record in (
        make_usage_record(imsi="stranger"),
        make_usage_record(product_id="q"),
    ):
        tables = tables_of(
            usage_records=[make_usage_record(), unmatched_record],
            **cards(("c", "p", "2025-03-01", "2025-03-31")),
        )
        assert reconcile_usage(tables, str(tmp_path)).count() == 2
        exceptions_df = spark.read.parquet(str(tmp_path / EXCEPTION_TABLE))
        assert_same_rows(
            exceptions_df.select("record_id"), [(unmatched_record["record_id"],)]
        )


def test_reconciliation_shuffles_each_record_once(spark, tables_of, tmp_path):
    # Use long, random synthetic network codes so that the usage records dominate the shuffle size.
    rng, count, width = random.Random(1), 500, 4000
    records = [
        make_usage_record(plmn=rng.randbytes(width // 2).hex()) for _ in range(count)
    ]
    tables = tables_of(
        usage_records=records + records[:5],
        **cards(("c", "p", "2025-03-01", "2025-03-31")),
    )
    report = []
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: report.extend(reconcile_usage(tables, str(tmp_path)).collect()),
        )
    assert_same_rows(report, [(2025, 3, "p", "matched", count, 1, float(count))])
    assert shuffle_bytes < 1.5 * count * width


def test_peak_sessions_include_prior_day_sessions_unless_they_end_at_midnight(
    spark, tables_of
):
    hour, day = 3600, 86400
    ends_at_midnight = make_usage_record(start="2025-03-01 23:00", duration_s=hour)
    records = [
        ends_at_midnight,
        ends_at_midnight,
        make_usage_record(start="2025-03-01 23:30", duration_s=3 * day, imsi=None),
        make_usage_record(start="2025-03-02 08:00", duration_s=0),
        make_usage_record(start="2025-03-03 08:00", duration_s=hour),
        make_usage_record(start="2025-03-03 09:00", duration_s=day, imsi="d"),
        make_usage_record(start="2025-03-04 23:45", duration_s=None),
        make_usage_record(start="2025-03-09 12:00", duration_s=-5),
    ]
    folder = tables_of(usage_records=records, network_countries=NETWORKS * 2).root
    assert_same_rows(
        usage.daily_country_load(spark, folder),
        [
            ("FR", date(2025, 3, 1), 2, 1, 2.0, 2),
            ("FR", date(2025, 3, 2), 1, 1, 1.0, 1),
            ("FR", date(2025, 3, 3), 2, 2, 2.0, 2),
            ("FR", date(2025, 3, 4), 1, 1, 1.0, 2),
            ("FR", date(2025, 3, 9), 1, 1, 1.0, 0),
        ],
    )


def test_daily_load_scans_usage_records_once(spark):
    plan = get_executed_plan(
        usage.daily_country_load(spark, get_data_folder("sf0.001"))
    )
    assert (
        len(
            [
                line
                for line in plan.splitlines()
                if "FileScan" in line and "record_id" in line
            ]
        )
        == 1
    )


def test_ongoing_session_counts_on_day_without_start_or_end_events(spark, tables_of):
    records = [
        make_usage_record(start="2025-03-01 12:00", duration_s=3 * 86400),
        make_usage_record(start="2025-03-02", duration_s=0),
    ]
    load_df = usage.daily_country_load(
        spark, tables_of(usage_records=records, network_countries=NETWORKS).root
    )
    assert_same_rows(
        load_df.select("ds", "peak_sessions"),
        [(date(2025, 3, 1), 1), (date(2025, 3, 2), 1)],
    )
