"""Jobs that maintain the utilization snapshot table: the daily run, backfills and restatements.

Each run writes to the partition for the day before its run date. Jobs overwrite whole days, so they
are idempotent and can be rerun or restarted after an interruption without creating duplicates.
"""

from datetime import date

from pyspark.sql import DataFrame

from roamledger.functions.dates import day_before, date_range
from roamledger.operators import usage
from roamledger.operators.reports import diff_snapshots
from roamledger.plans.books import MonthlyAccounts, build_monthly_accounts
from roamledger.rules import DEFAULT_RULES, BillingRules
from roamledger.sources.catalog import Target
from roamledger.sources.daily_tables import snapshot_table
from roamledger.sources.scratch import materialize
from roamledger.sources.tables import SourceTables


def store_snapshot(
    tables: SourceTables,
    run_date: date,
    snapshot_target: Target,
    rules: BillingRules = DEFAULT_RULES,
    *,
    on_time_only: bool = False,
) -> DataFrame:
    """Write month-to-date usage and purchased traffic per product and country, and return the stored rows.

    With `on_time_only`, records that arrived after the start of the run date are left for `restate_snapshot`.
    """
    accounts = MonthlyAccounts(tables, run_date, rules)
    table = snapshot_table(tables.spark, snapshot_target)
    table.replace(
        accounts.snapshot(accounts.network_usage(on_time_only=on_time_only)),
        [accounts.closing_day],
    )
    return table.read(accounts.closing_day)


def ensure_snapshot(
    accounts: MonthlyAccounts, snapshot_target: Target, *, on_time_only: bool = False
) -> DataFrame:
    """Return the stored snapshot for `accounts.run_date`, writing it first if it is missing or incomplete."""
    table = snapshot_table(accounts.tables.spark, snapshot_target)
    if not table.version(accounts.closing_day):
        table.replace(
            accounts.snapshot(accounts.network_usage(on_time_only=on_time_only)),
            [accounts.closing_day],
        )
    return table.read(accounts.closing_day)


def backfill_snapshots(
    tables: SourceTables,
    first_run_date: date,
    last_run_date: date,
    snapshot_target: Target,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill snapshots for a range of run dates, using the records available as of each date.

    All run dates in a month are computed and committed together, in a single pass over the sources.
    Returns the stored rows for the range.
    """
    for accounts in build_monthly_accounts(
        tables, first_run_date, last_run_date, rules
    ):
        store_snapshots_as_of(accounts, snapshot_target)
    return snapshot_table(tables.spark, snapshot_target).read(
        *map(day_before, date_range(first_run_date, last_run_date))
    )


def store_snapshots_as_of(
    accounts: MonthlyAccounts, snapshot_target: Target
) -> DataFrame:
    """Write a snapshot of the records available as of each of `accounts.run_dates`, and return the stored rows."""
    table = snapshot_table(accounts.tables.spark, snapshot_target)
    usage_as_of = usage.network_usage_as_of(
        accounts.tables["usage_records"], accounts.run_dates[0], accounts.run_date
    )
    table.replace(accounts.snapshot(usage_as_of), accounts.closing_days)
    return table.read(*accounts.closing_days)


def restate_snapshot(
    tables: SourceTables,
    run_date: date,
    snapshot_target: Target,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Restate a stored snapshot to include records that arrived after the start of its run date.

    A late record changes its product's total and therefore all of its shares, so every row of an
    affected product is recomputed. Other rows are unchanged. Returns the affected products' metrics
    before and after. If the day is missing or incomplete, its on-time snapshot is written first.
    """
    accounts = MonthlyAccounts(tables, run_date, rules, store_cycles=True)
    # Materialize the snapshot because the diff still needs its rows after the files are overwritten.
    previous_snapshot = materialize(
        ensure_snapshot(accounts, snapshot_target, on_time_only=True), "snapshot_before"
    )
    late_records = tables["usage_records"].filter(
        usage.is_in_usage_month(accounts.month) & ~usage.arrived_before(run_date)
    )
    affected_products = materialize(
        late_records.select("product_id").distinct(), "touched_products"
    )

    def filter_to_affected(df: DataFrame) -> DataFrame:
        return df.join(affected_products, "product_id", "left_semi")

    restated_df = accounts.snapshot(filter_to_affected(accounts.network_usage()))
    table = snapshot_table(tables.spark, snapshot_target)
    table.replace(
        previous_snapshot.join(
            affected_products, "product_id", "left_anti"
        ).unionByName(restated_df),
        [accounts.closing_day],
    )
    return diff_snapshots(
        filter_to_affected(previous_snapshot),
        filter_to_affected(table.read(accounts.closing_day)),
    )
