import random
from datetime import date

import pytest

from roamledger.operators import fees, reports
from roamledger.plans import costs as cost_jobs
from roamledger.plans.costs import (
    close_day,
    close_days,
    month_to_date_cost,
    price_ladders,
)
from roamledger.plans.snapshots import restate_snapshot
from roamledger.rules import BillingRules
from roamledger.sources.catalog import CatalogIdentifier
from roamledger.sources.daily_tables import SNAPSHOT_SCHEMA, cost_table, snapshot_table
from roamledger.sources.scratch import scratch_namespace
from roamledger.sources.tables import ParquetTables
from tests.rows import NETWORKS, cards, product, make_usage_record, make_fee_tier
from tests.support import assert_same_rows, get_data_folder

RUN_DATE = date(2025, 3, 21)
DAY = date(2025, 3, 20)


def test_price_tiers_use_highest_fee_as_entered_and_average_equal_bounds(tables_of):
    tiers = [
        make_fee_tier(0, 10, 0.5, flux_unit="MB"),
        make_fee_tier(0, 10, 2.0, mccs="208,208"),
        make_fee_tier(-1, 10, 5.0),
        make_fee_tier(10, -1, None),
        make_fee_tier(10, -1, 0.001, flux_unit="MB", mccs="208, 214"),
    ]
    tables = tables_of(
        fee_tiers=tiers,
        network_countries=NETWORKS,
        sim_products=[product(settle_accounts_rate=0.5)],
    )
    assert_same_rows(
        price_ladders(tables),
        [
            ("p", "FR", 0.0, 10.0, 1.5),
            ("p", "FR", 10.0, fees.UNBOUNDED_FINISH_GB, 0.512),
            ("p", None, 10.0, fees.UNBOUNDED_FINISH_GB, 0.512),
        ],
    )
    per_gb_df = price_ladders(tables, BillingRules(compare_fees_as_entered=False))
    assert_same_rows(
        per_gb_df.filter("start_gb = 0").select("usd_per_gb"), [((256 + 2.5) / 2,)]
    )


def test_tiered_fees_match_naive_per_gb_pricing(spark):
    rng = random.Random(3)
    tier_rows, traffic, expected = [], [], []
    for product_id in map(str, range(400)):
        bounds = sorted(
            {tuple(rng.sample(range(16), 2)) for _ in range(rng.randrange(1, 6))}
        )
        tiers = [
            (start, finish, rng.choice([None, 0.0, *[rng.uniform(1, 9)] * 8]))
            for start, finish in bounds
        ]
        volume = rng.randrange(-2, 30)
        prices = [
            price
            for start, finish, price in tiers
            if start < volume
            for _ in range(start, finish)
        ][:volume]
        tier_rows += [
            (product_id, "FR", float(start), float(finish), price)
            for start, finish, price in tiers
        ]
        traffic.append((product_id, "FR", float(volume)))
        if None not in prices and sum(prices) > 0:
            expected.append((*traffic[-1], sum(prices)))
    key_schema = "product_id string, country_code string"
    charges_df = fees.tier_charges(
        spark.createDataFrame(traffic, f"{key_schema}, traffic_gb double"),
        spark.createDataFrame(
            tier_rows,
            f"{key_schema}, start_gb double, finish_gb double, usd_per_gb double",
        ),
    )
    assert len(expected) > 150
    assert_same_rows(fees.total_fees(charges_df), expected)


def test_costs_use_only_the_stored_snapshot_for_the_day(spark, tables_of, tmp_path):
    names = ["shared", "single", "unused", "no_traffic"]
    tables = tables_of(
        sim_products=[*map(product, names), product("p", package_type=1)],
        network_countries=NETWORKS,
        fee_tiers=[make_fee_tier(0, 2, 3.0), make_fee_tier(2, -1, 1.0)],
        **cards(*[(name, name, "2025-03-01", "2025-03-31") for name in names]),
    )
    traffic = [
        ("shared", "FR", 1.0, 20),
        ("shared", None, 3.0, 20),
        ("single", "FR", 1.0, 20),
        ("single", "FR", 2.0, 20),
        ("single", "ES", 2.0, 19),
        ("no_traffic", "FR", 0.0, 20),
        ("no_traffic", "ES", None, 20),
        ("p", "FR", 2.0, 20),
        ("p", "FR", 3.0, 20),
    ]
    rows = [
        (name, 1.0, gb, country, None, None, 2025, 3, day)
        for name, country, gb, day in traffic
    ]
    table = snapshot_table(spark, str(tmp_path / "snapshots"))
    table.replace(
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA), [date(2025, 3, 19), DAY]
    )
    assert_same_rows(
        month_to_date_cost(tables, RUN_DATE, table.path),
        [
            ("shared", "FR", 5.0, "Regular", DAY),
            ("shared", None, 15.0, "Regular", DAY),
            ("single", "FR", 20.0, "Regular", DAY),
            ("unused", None, 20.0, "Regular", DAY),
            ("no_traffic", "FR", None, "Regular", DAY),
            ("no_traffic", "ES", None, "Regular", DAY),
            ("p", "FR", 9.0, "Pooling", DAY),
        ],
    )


def test_close_day_resumes_after_interruption_and_reflects_restatement(
    spark, tables_of, tmp_path, monkeypatch
):
    def make_tables(*records):
        card_tables = cards(("c", "p", "2025-03-01", "2025-03-31"))
        return tables_of(
            usage_records=records,
            sim_products=[product()],
            network_countries=NETWORKS,
            **card_tables,
        )

    def raise_interrupted(*_):
        raise InterruptedError

    def list_part_files():
        return set(tmp_path.rglob("part-*"))

    paths = str(tmp_path / "snapshots"), str(tmp_path / "costs")
    tables = make_tables(make_usage_record(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cost_jobs, "price_ladders", raise_interrupted)
        close_day(tables, RUN_DATE, *paths)
    snapshot_files = list_part_files()
    assert_same_rows(
        close_day(tables, RUN_DATE, *paths).costs, [("p", "FR", 20.0, "Regular", DAY)]
    )
    assert_same_rows(
        close_day(tables, RUN_DATE, *paths).costs, [("p", "FR", 20.0, "Regular", DAY)]
    )
    assert snapshot_files and snapshot_files == set(
        tmp_path.glob("snapshots/**/part-*")
    )

    tables = make_tables(
        make_usage_record(1), make_usage_record(3, mcc="214", received="2025-03-22")
    )
    restate_snapshot(tables, RUN_DATE, paths[0])
    close_day(tables, RUN_DATE, *paths)
    assert_same_rows(
        cost_table(spark, paths[1]).read(DAY),
        [("p", "FR", 5.0, "Regular", DAY), ("p", "ES", 15.0, "Regular", DAY)],
    )


def test_close_day_rerun_applies_updated_fee(tables_of, tmp_path):
    for fee in (1.0, 5.0):
        tables = tables_of(
            usage_records=[make_usage_record(1)],
            sim_products=[product(package_type=1)],
            network_countries=NETWORKS,
            fee_tiers=[make_fee_tier(0, -1, fee)],
            **cards(("c", "p", "2025-03-01", "2025-03-31")),
        )
        result = close_day(
            tables, RUN_DATE, str(tmp_path / "snapshots"), str(tmp_path / "costs")
        )
        assert_same_rows(
            result.costs.filter("cost_type = 'Pooling'").select("cost_usd"),
            [(10 * fee,)],
        )


def test_ledger_tracks_costs_across_month_end_and_rerun_is_idempotent(spark, tables_of):
    tables = tables_of(
        usage_records=[
            make_usage_record(1, "2025-02-26"),
            make_usage_record(3, "2025-02-27", mcc="214"),
            make_usage_record(1, "2025-03-01"),
        ],
        sim_products=[product()],
        network_countries=NETWORKS,
        **cards(("c", "p", "2025-02-20", "2025-03-20")),
    )
    namespace = scratch_namespace(spark).name
    start_date = date(2025, 2, 27)
    end_date = date(2025, 3, 2)
    targets = CatalogIdentifier(f"{namespace}.snapshots"), CatalogIdentifier(
        f"{namespace}.costs"
    )
    close_days(tables, start_date, end_date, *targets)
    close_days(tables, end_date, end_date, *targets)
    expected = {
        date(2025, 2, 26): [
            ("FR", 1, 20.0, 20.0),
            ("ES", 0, 0.0, 0.0),
            (None, 0, 0.0, 0.0),
        ],
        date(2025, 2, 27): [
            ("FR", 1, 5.0, -15.0),
            ("ES", 1, 15.0, 15.0),
            (None, 0, 0.0, 0.0),
        ],
        date(2025, 2, 28): [
            ("FR", 0, 0.0, 0.0),
            ("ES", 0, 0.0, 0.0),
            (None, 1, 20.0, 20.0),
        ],
        date(2025, 3, 1): [
            ("FR", 1, 20.0, 20.0),
            ("ES", 0, 0.0, 0.0),
            (None, 0, 0.0, -20.0),
        ],
    }
    assert_same_rows(
        reports.cost_movements(spark.table(targets[1].name), start_date, end_date).drop(
            "cost_type"
        ),
        [(period, *row) for period, rows in expected.items() for row in rows],
    )


def test_multi_day_costs_match_single_day_runs(spark, tmp_path):
    tables = ParquetTables(spark, get_data_folder("sf0.01"))
    snapshot_path = str(tmp_path / "snapshots")
    run_dates = date(2025, 3, 11), date(2025, 3, 12)
    multi_day_df = close_days(
        tables, *run_dates, snapshot_path, str(tmp_path / "costs")
    )
    first_day_df, second_day_df = (
        month_to_date_cost(tables, run_date, snapshot_path) for run_date in run_dates
    )
    assert multi_day_df.select("cost_type", "period").distinct().count() == 4
    assert_same_rows(multi_day_df, first_day_df.union(second_day_df))
