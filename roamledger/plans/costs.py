"""The month-to-date cost job, and the daily close that runs it after the snapshot job."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, date_sub, lit, make_date

from roamledger.operators import costs, cycles, fees
from roamledger.operators.combine import skew_join
from roamledger.plans.books import MonthlyAccounts, build_monthly_accounts
from roamledger.plans.snapshots import ensure_snapshot, store_snapshots_as_of
from roamledger.rules import DEFAULT_RULES, BillingRules
from roamledger.sources.catalog import Target
from roamledger.sources.daily_tables import cost_table
from roamledger.sources.tables import SourceTables


def price_ladders(
    tables: SourceTables,
    rules: BillingRules = DEFAULT_RULES,
    products: DataFrame | None = None,
) -> DataFrame:
    """Return one tiered price schedule in USD per product and country, optionally limited to `products`."""
    tiers = tables["fee_tiers"]
    if products is not None:
        tiers = skew_join(
            tiers, products.select("product_id").distinct(), ["product_id"], "left_semi"
        )
    network_tiers = fees.explode_tiers_by_network(
        fees.convert_tiers_to_gb(tiers), tables["network_countries"]
    )
    return fees.convert_fees_to_usd(
        fees.country_fees(network_tiers, rules), tables["sim_products"]
    )


@dataclass(frozen=True)
class CostPipeline:
    """The steps that compute cost rows from a month's accounts and snapshot, as lazy DataFrames.

    If `books` spans a range of run dates, the snapshot covers all of them and each step has a `run_date` column.
    """

    books: MonthlyAccounts
    snapshot: DataFrame

    @cached_property
    def regular(self) -> DataFrame:
        charges = cycles.package_charges(self.books.cycle_summary, self._per)
        return costs.regular_cost(charges, self.books.rules, self._per)

    @cached_property
    def split(self) -> DataFrame:
        return costs.allocate_cost_to_countries(
            self.regular, self._dated_snapshot, self._per
        )

    @cached_property
    def pooling_candidates(self) -> DataFrame:
        return costs.pooling_candidates(
            self._dated_snapshot, self.books.cycle_summary, self._per
        )

    @cached_property
    def tier_charges(self) -> DataFrame:
        price_tiers = price_ladders(
            self.books.tables, self.books.rules, self.pooling_candidates
        )
        return fees.tier_charges(self.pooling_candidates, price_tiers, self._per)

    @cached_property
    def pooling_fees(self) -> DataFrame:
        return fees.total_fees(self.tier_charges, self._per)

    @cached_property
    def cost_rows(self) -> DataFrame:
        period = date_sub("run_date", 1) if self._per else lit(self.books.closing_day)
        return costs.cost_rows(self.split, self.pooling_fees, period)

    @property
    def _per(self) -> list[str]:
        return ["run_date"] if self.books.first_run_date else []

    @property
    def _dated_snapshot(self) -> DataFrame:
        run_date = date_add(make_date("snap_year", "snap_month", "snap_day"), 1)
        return self.books.by_product_run(self.snapshot.withColumn("run_date", run_date))


class ClosedDay(NamedTuple):
    """The snapshot rows and cost rows for a single day."""

    snapshot: DataFrame
    costs: DataFrame


def month_to_date_cost(
    tables: SourceTables,
    run_date: date,
    snapshots: Target,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute package costs and volume fees in USD per product and country, through the day before `run_date`.

    Reads that day's stored snapshot, writing it first if it is missing.
    """
    accounts = MonthlyAccounts(tables, run_date, rules, store_cycles=True)
    return CostPipeline(accounts, ensure_snapshot(accounts, snapshots)).cost_rows


def close_day(
    tables: SourceTables,
    run_date: date,
    snapshots: Target,
    ledger: Target,
    rules: BillingRules = DEFAULT_RULES,
) -> ClosedDay:
    """Write the run date's snapshot unless it is already complete, then write its costs to `ledger`.

    Costs are always recomputed, so rerunning a day picks up changes to fees, prices, cards or rules,
    as well as a rerun or restated snapshot.
    """
    accounts = MonthlyAccounts(tables, run_date, rules, store_cycles=True)
    snapshot = ensure_snapshot(accounts, snapshots)
    table = cost_table(tables.spark, ledger)
    table.replace(CostPipeline(accounts, snapshot).cost_rows, [accounts.closing_day])
    return ClosedDay(snapshot, table.read(accounts.closing_day))


def close_days(
    tables: SourceTables,
    first_run: date,
    last_run: date,
    snapshots: Target,
    ledger: Target,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill snapshots and costs for a range of run dates, using only records received before each.

    Each month's run dates are processed as one batch. Only days in the range are overwritten, and an
    interrupted run is safe to retry. Returns the stored costs for the range.
    """
    monthly_accounts = build_monthly_accounts(
        tables, first_run, last_run, rules, store_cycles=True
    )
    table = cost_table(tables.spark, ledger)
    for accounts in monthly_accounts:
        table.replace(
            CostPipeline(
                accounts, store_snapshots_as_of(accounts, snapshots)
            ).cost_rows,
            accounts.closing_days,
        )
    return table.read(
        *(day for accounts in monthly_accounts for day in accounts.closing_days)
    )
