from datetime import date

import pytest

from roamledger.operators import costs, cycles
from roamledger.plans.books import MonthlyAccounts
from roamledger.rules import BillingRules
from tests.rows import cards, make_ended_cycle, product
from tests.support import assert_same_rows, configured, collect_task_metrics

RUN_DATE = date(2025, 3, 21)


def test_card_in_both_batches_counts_as_one_package(tables_of):
    tables = tables_of(
        sim_products=[product(in_flux_package_amount=9999.0, billing_cycle="30天")],
        **cards(
            ("a", "p", "2025-02-05", "2025-03-06"),
            ("a", "p", "2025-03-07", "2025-04-05"),
            ("b", "p", "2025-03-07", "2025-04-05"),
            ("lapsed", "p", "2025-01-07", "2025-02-05"),
            ("endless", "p", "2025-03-07", "2099-03-05"),
        ),
    )
    assert_same_rows(
        MonthlyAccounts(tables, RUN_DATE).purchased,
        [(RUN_DATE, "p", "few", 2, 2 * 60 * 31 / 30)],
    )


def test_product_with_many_cycles_prorates_active_and_ended_cycles(tables_of):
    tables = tables_of(
        sim_products=[product(), product("idle")],
        cycle_history=[
            *[make_ended_cycle("a", "p", "2025-02-11", "2025-03-11")] * 2,
            make_ended_cycle("b", "p", "2025-02-01", "2025-03-01"),
            make_ended_cycle("b", "p", "2025-01-01", "2025-02-01"),
        ],
        **cards(
            ("a", "p", "2025-03-11", "2025-04-10"),
            ("b", "p", "2025-02-22", "2025-03-21 00:00:01"),
            ("future", "p", "2025-03-22", "2025-04-21"),
            *[
                (f"i{day}", "idle", f"2025-03-2{day}", "2025-04-20")
                for day in (2, 3, 4)
            ],
        ),
    )
    accounts = MonthlyAccounts(tables, RUN_DATE)
    packages = (21 + 21 + 10 + 0) / 31
    assert_same_rows(accounts.purchased, [(RUN_DATE, "p", "many", 4, packages * 10)])
    charges_df = cycles.package_charges(accounts.cycle_summary)
    assert_same_rows(charges_df, [("p", "many", None, 3, packages * 10, packages * 20)])


@pytest.mark.parametrize(
    ("run_date", "active_days"), [(date(2024, 12, 28), 12), (date(2025, 1, 5), 19)]
)
def test_cycle_spanning_year_end_counts_in_both_months(
    tables_of, run_date, active_days
):
    tables = tables_of(
        **cards(
            ("a", "p", "2024-12-20", "2025-01-19"),
            ("b", "p", "2023-12-20", "2024-01-19"),
        )
    )
    assert_same_rows(
        MonthlyAccounts(tables, run_date).current_cycles.select("cards", "active_days"),
        [(1, active_days)],
    )


def test_regular_cost_deduplicates_equal_batches_and_excludes_unknown_cycles(tables_of):
    tables = tables_of(
        sim_products=[
            product("equal"),
            product("unequal"),
            product("weekly", billing_cycle="7天"),
        ],
        **cards(
            ("a", "equal", "2025-03-01", "2025-03-31"),
            ("b", "equal", "2025-03-05", "2025-04-04"),
            ("c", "unequal", "2025-03-01", "2025-03-31"),
            ("d", "unequal", "2025-03-05", "2025-04-04"),
            ("e", "unequal", "2025-03-05", "2025-04-04"),
            ("f", "weekly", "2025-03-20", "2025-03-27"),
        ),
    )
    charges_df = cycles.package_charges(MonthlyAccounts(tables, RUN_DATE).cycle_summary)
    expected = [("equal", 10.0, 20.0), ("unequal", 10.0, 20.0), ("unequal", 20.0, 40.0)]
    assert_same_rows(costs.regular_cost(charges_df, BillingRules()), expected)
    assert_same_rows(
        costs.regular_cost(charges_df, BillingRules(merge_equal_batches=False)),
        [*expected, expected[0]],
    )


def test_accrual_prorates_cycle_by_days_in_each_month(tables_of):
    history = [
        make_ended_cycle("a", "p", "2024-12-30 23:00", "2025-02-15 01:00"),
        make_ended_cycle("b", "p", "2025-01-09", "2025-01-02"),
    ]
    accounts = MonthlyAccounts(
        tables_of(sim_products=[product()], cycle_history=history * 2), RUN_DATE
    )
    assert_same_rows(
        cycles.monthly_accrual(
            accounts.tables["cycle_history"], accounts.billable_terms
        ),
        [
            ("p", date(2024, 12, 1), 1, 2, 20 / 31, 40 / 31),
            ("p", date(2025, 1, 1), 1, 31, 10.0, 20.0),
            ("p", date(2025, 2, 1), 1, 14, 5.0, 10.0),
        ],
    )


def test_date_range_matches_single_day_runs_and_extra_shuffle_is_bounded_by_output(
    spark, tables_of
):
    names = [str(i) for i in range(50)]
    intervals = [
        ("2025-02-04", "2025-03-03"),
        ("2025-03-10 08:00", "2025-03-12 08:00"),
        ("2025-03-21", "2025-04-20"),
    ]
    tables = tables_of(
        sim_products=map(product, names),
        cycle_history=[make_ended_cycle("old", "0", "2025-02-11", "2025-03-11")],
        **cards(
            *(
                (f"{name} {start}", name, start, end)
                for name in names
                for start, end in intervals
            )
        ),
    )

    def collect_summary_and_shuffle_count(accounts):
        rows = []
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            tasks = collect_task_metrics(
                spark, lambda: rows.extend(accounts.cycle_summary.collect())
            )
        return rows, sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    month_rows, month_shuffle_count = collect_summary_and_shuffle_count(
        MonthlyAccounts(tables, date(2025, 3, 31), first_run_date=date(2025, 3, 1))
    )
    for day in (date(2025, 3, 4), date(2025, 3, 12), RUN_DATE):
        day_rows, day_shuffle_count = collect_summary_and_shuffle_count(
            MonthlyAccounts(tables, day)
        )
        assert_same_rows([row for row in month_rows if row.run_date == day], day_rows)
        assert month_shuffle_count <= day_shuffle_count + len(month_rows)
