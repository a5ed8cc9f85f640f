"""Test reports and audits on small datasets against manually calculated results."""

from datetime import date, timedelta

import pytest

from roamledger.queries import costs, forecasts, prices, usage
from tests.rows import (
    NETWORKS,
    cards,
    days,
    make_offer,
    product,
    make_usage_record,
    make_fee_tier,
)
from tests.support import assert_same_rows, write_tables

MARCH = "2025-03-01", "2025-03-31"
FIRST_DAY = date(2024, 11, 1)


def test_exclusion_audit_assigns_first_matching_outcome(spark, tables_of):
    records = [
        make_usage_record(1, start="2025-02-01", product_id="stranger"),
        make_usage_record(2, product_id=None),
        make_usage_record(3, product_id="unbilled", mcc="000"),
        make_usage_record(4, mcc=None, is_local=2),
        make_usage_record(5, is_local=None),
        make_usage_record(6, product_id="unbought"),
        make_usage_record(7, product_id="unbought", is_local=1),
        make_usage_record(up_flux="N/A"),
        *[make_usage_record(8)] * 2,
    ]
    products = [product(), product("unbought"), product("unbilled", supplier_id=2275)]
    card_tables = cards(("c", "p", *MARCH))
    tables = tables_of(
        usage_records=records,
        sim_products=products,
        network_countries=NETWORKS * 2,
        **card_tables,
    )
    assert_same_rows(
        usage.usage_exclusion_audit(spark, tables.root),
        [
            ("other_month", None, 1, 1.0),
            ("unknown_product", None, 1, 2.0),
            ("not_billable", 2275, 1, 3.0),
            ("unknown_mcc", 1, 1, 4.0),
            ("bad_flag", 1, 1, 5.0),
            ("nothing_purchased", 1, 1, 6.0),
            ("bad_flux", 1, 1, None),
            ("counted", 1, 3, 23.0),
        ],
    )


def test_arrival_delays_report_cumulative_completeness(spark, tables_of):
    on_time = [
        make_usage_record(1, "2025-03-10"),
        make_usage_record(1, "2025-03-10 09:00", received="2025-03-10 23:59"),
    ]
    late = [
        make_usage_record(1, "2025-03-10", received="2025-03-11"),
        make_usage_record(1, "2025-03-10", received="2025-03-14"),
    ]
    assert_same_rows(
        usage.usage_arrival_delays(spark, tables_of(usage_records=on_time + late).root),
        [
            (date(2025, 3, 10), *row)
            for row in [(0, 2, 2.0, 0.5), (1, 1, 1.0, 0.75), (4, 1, 1.0, 1.0)]
        ],
    )


def test_card_utilization_counts_idle_and_over_allowance_cards(spark, tables_of):
    records = [
        *[make_usage_record(6, imsi="over")] * 2,
        make_usage_record(10, imsi="full"),
        make_usage_record(-1, imsi="refund"),
    ]
    records += [
        make_usage_record(9, imsi="idle", product_id="q"),
        make_usage_record(9, "2025-02-10", imsi="idle"),
        make_usage_record(9, imsi="unpaid"),
    ]
    card_tables = cards(
        *[(imsi, "p", *MARCH) for imsi in ("over", "over", "full", "refund", "idle")]
    )
    tables = tables_of(usage_records=records, sim_products=[product()], **card_tables)
    assert_same_rows(
        usage.card_utilization(spark, tables.root), [("p", 4, 2, 1, 21.0, 12.0)]
    )


def test_fee_tier_audit_counts_each_violation_type(spark, tables_of):
    invalid_tiers = [
        make_fee_tier(1, 10, 1.0),
        make_fee_tier(5, 8, None),
        make_fee_tier(10, 20, 1.0),
        make_fee_tier(30, 25, 1.0),
        make_fee_tier(None, 5, 1.0),
    ]
    valid_tiers = [
        make_fee_tier(0, 5, 2.0, mccs="214,901"),
        make_fee_tier(5, -1, 1.0, mccs="214"),
    ]
    tables = tables_of(
        fee_tiers=invalid_tiers + valid_tiers,
        network_countries=NETWORKS,
        sim_products=[product()],
    )
    assert_same_rows(
        costs.fee_tier_audit(spark, tables.root),
        [
            ("p", "FR", 5, 2, 1, 1, 1, False, False),
            ("p", "ES", 2, 0, 0, 0, 0, True, True),
        ],
    )


@pytest.fixture(scope="module")
def charged_folder(tmp_path_factory):
    """Write source tables for five products, each with 10 GB purchased.

    All except `free` cost 20 USD, and `twice` is also charged 2 USD per GB.
    """
    products = [
        product("p"),
        product("unused"),
        product("lost"),
        product("free", package_price=0.0, supplier_id=2),
    ]
    products.append(product("twice", package_type=1, supplier_id=2))
    records = [
        make_usage_record(4),
        make_usage_record(3, product_id="free"),
        make_usage_record(5, product_id="twice"),
    ]
    records += [
        make_usage_record(0, product_id="lost", mcc=mcc) for mcc in ("208", "214")
    ]
    return write_tables(
        tmp_path_factory.mktemp("charged"),
        usage_records=records,
        sim_products=products,
        network_countries=NETWORKS,
        fee_tiers=[make_fee_tier(0, -1, 2.0, product_id="twice")],
        **cards(*[(row["product_id"], row["product_id"], *MARCH) for row in products]),
    )


def test_spend_and_usage_per_supplier(spark, charged_folder):
    assert_same_rows(
        costs.supplier_cost_summary(spark, charged_folder),
        [(1, 3, 4.0, 10.0, 40.0, 10.0, 0.5), (2, 2, 8.0, 20.0, 40.0, 5.0, 0.5)],
    )


def test_cost_coverage_audit_reports_each_finding_type(spark, charged_folder):
    assert_same_rows(
        costs.cost_coverage_audit(spark, charged_folder),
        [
            ("lost", "lost_in_split", 0.0, 20.0, 0.0, 0.0),
            ("twice", "charged_twice", 5.0, 20.0, 20.0, 20.0),
            ("free", "not_charged", 3.0, 0.0, 0.0, 0.0),
            ("unused", "unused", 0.0, 20.0, 20.0, 0.0),
        ],
    )


@pytest.fixture(scope="module")
def priced_folder(tmp_path_factory):
    sheets = [
        make_offer("a", "Orange", "20801", 0.5),
        make_offer("a", "Orange", "20801", 0.25),
        make_offer("c", "Orange", price=0.25),
        make_offer("a", "Movistar", "21407", 0.0, country="Spain"),
        make_offer("a", "Telekom", "tbc", 0.1, country="Germany"),
        make_offer("a", "Ship", "90112", None, country=None),
        make_offer("e", "Lister", "20801, 20802", 1.0),
        make_offer("e", "Not Found", "20803", 0.1),
    ]
    records = [
        make_usage_record(1),
        make_usage_record(2, plmn="20802"),
        make_usage_record(1, plmn="20803"),
        make_usage_record(9, is_local=1),
        make_usage_record(-3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("priced"),
        price_sheets=sheets,
        usage_records=records,
        network_countries=NETWORKS,
        country_spellings=[{"country": "France", "country_code": "FR"}],
    )


def test_ranks_two_cheapest_vendors_with_alphabetical_tiebreak(spark, priced_folder):
    assert_same_rows(
        prices.cheapest_vendor_per_network(spark, priced_folder),
        [("20801", 3, "a", 0.25, "c", 0.25), ("20802", 1, "e", 1.0, None, None)],
    )


def test_reprices_roaming_usage_per_vendor(spark, priced_folder):
    assert_same_rows(
        prices.usage_repriced_by_vendor(spark, priced_folder),
        [
            ("208", "a", 1.0, 256.0, 0.25),
            ("208", "c", 1.0, 256.0, 0.25),
            ("208", "e", 3.0, 3072.0, 0.75),
            ("208", "best", 3.0, 2304.0, 0.75),
        ],
    )


def test_price_summary_is_sorted_by_country(spark, priced_folder):
    countries = [
        row.country for row in prices.four_vendor_prices(spark, priced_folder).collect()
    ]
    assert countries == [None, "France", "France", "Germany", "Spain"]


@pytest.fixture(scope="module")
def rising_folder(tmp_path_factory):
    """Write daily usage rising from 0 to 90 for FR and a three-day series for ES.

    The first day of each series has no lag value.
    """
    return write_tables(
        tmp_path_factory.mktemp("rising"),
        country_days=days("FR", 91, float) + days("ES", 3, float),
    )


def day(offset):
    return FIRST_DAY + timedelta(days=offset)


def test_last_thirty_rows_are_held_out(spark, rising_folder):
    assert_same_rows(
        forecasts.holdout_split(spark, rising_folder)
        .filter("label = 'usage'")
        .drop("label"),
        [
            ("FR", 60, 30, day(60), 30.5, day(61), day(90), 2265.0, 90.0, True),
            ("ES", 0, 2, None, None, day(1), day(2), 3.0, 2.0, False),
        ],
    )


def test_baseline_backtest_on_increasing_series(spark, rising_folder):
    # Over days 1 to 30, the day-of-week means (starting from day 1) are 15, 16, 13.5, 14.5, 15.5, 16.5 and 17.5.
    weekday_total = 4 * 108.5 + 13.5 + 14.5
    base_metrics = [
        ("last", 900.0, 15.5),
        ("mean", 465.0, 30.0),
        ("weekday", weekday_total, (1365 - weekday_total) / 30),
    ]
    assert_same_rows(
        forecasts.baseline_backtest(spark, rising_folder)
        .filter("label = 'usage'")
        .drop("country_code", "label"),
        [
            (block, method, day(start), 1365.0 + increase, total + increase, mae)
            for block, start, increase in [(2, 31, 0), (1, 61, 900)]
            for method, total, mae in base_metrics
        ],
    )
