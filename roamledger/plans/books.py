"""Pipeline steps shared by the usage and cost jobs, bound to source tables and a run date."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame

from roamledger.functions.dates import Month, day_before, date_range
from roamledger.operators import cycles, usage
from roamledger.operators.products import product_terms
from roamledger.operators.tasks import task_count
from roamledger.rules import DEFAULT_RULES, BillingRules
from roamledger.sources.scratch import materialize
from roamledger.sources.tables import SourceTables


@dataclass(frozen=True)
class MonthlyAccounts:
    """Billing and usage data for the month of `run_date`, as lazy DataFrames.

    If `first_run_date` is set to an earlier day of the same month, purchases are computed for every
    run date from that day on. If `store_cycles` is set, the cycle summary is materialized on first use,
    so the card tables are scanned only once no matter how many steps use the summary.
    """

    tables: SourceTables
    run_date: date
    rules: BillingRules = DEFAULT_RULES
    first_run_date: date | None = None
    store_cycles: bool = False

    @property
    def month(self) -> Month:
        return Month.of(self.run_date)

    @property
    def closing_day(self) -> date:
        """The partition date for the run's output."""
        return day_before(self.run_date)

    @property
    def run_dates(self) -> list[date]:
        return date_range(self.first_run_date or self.run_date, self.run_date)

    @property
    def closing_days(self) -> list[date]:
        return [day_before(run_date) for run_date in self.run_dates]

    @cached_property
    def terms(self) -> DataFrame:
        return product_terms(self.tables["sim_products"], self.month, self.rules)

    @cached_property
    def billable_terms(self) -> DataFrame:
        return self.terms.filter("billable")

    @cached_property
    def cycle_cards(self) -> DataFrame:
        return cycles.cycle_cards(
            self.tables["card_billing"], self.tables["card_cycles"], self.month
        )

    @cached_property
    def current_cycles(self) -> DataFrame:
        return cycles.current_cycles(self.cycle_cards, self.month)

    @cached_property
    def carried_cycles(self) -> DataFrame:
        return cycles.carried_cycles(self.tables["cycle_history"], self.month)

    @cached_property
    def cycle_summary(self) -> DataFrame:
        """The cycle summary of the billable products, with their terms."""
        summary = cycles.cycle_summary(
            self.cycle_cards,
            self.current_cycles,
            self.carried_cycles,
            self.run_dates,
            self.billable_terms,
        )
        return self.by_product_run(
            materialize(summary, "cycle_summary") if self.store_cycles else summary
        )

    @cached_property
    def purchased(self) -> DataFrame:
        return cycles.purchased_traffic(self.cycle_summary)

    def by_product_run(self, df: DataFrame) -> DataFrame:
        """Repartition by run date and product and hint a sort-merge join, if there are multiple run dates.

        A product's rows change little from day to day and compress so well that Spark underestimates their
        size. It would otherwise coalesce their partitions or broadcast them, overloading individual tasks.
        """
        if not self._range_tasks:
            return df
        return df.repartition(self._range_tasks, *usage.PRODUCT_RUN).hint("merge")

    def network_usage(self, *, on_time_only: bool = False) -> DataFrame:
        """Return the month's usage per network, optionally limited to records received before the run date."""
        records = self.tables["usage_records"]
        if on_time_only:
            records = records.filter(usage.arrived_before(self.run_date))
        return usage.network_usage(records, self.run_date)

    def country_usage(self, network_usage: DataFrame | None = None) -> DataFrame:
        """Return billable usage per country, using all of the month's records unless `network_usage` is given."""
        if network_usage is None:
            network_usage = self.network_usage()
        networks = self.tables["network_countries"]
        return usage.country_usage(
            network_usage, networks, self.billable_terms, self._range_tasks
        )

    def allocated_traffic(self, network_usage: DataFrame | None = None) -> DataFrame:
        return usage.allocate_traffic(
            usage.attribute_usage(self.country_usage(network_usage)), self.purchased
        )

    def snapshot(self, network_usage: DataFrame | None = None) -> DataFrame:
        allocated = self.allocated_traffic(network_usage)
        return usage.to_snapshot_rows(
            allocated, self.tables["network_countries"], self.rules
        )

    @property
    def _range_tasks(self) -> int | None:
        return task_count(self.tables.spark) if len(self.run_dates) > 1 else None


def build_monthly_accounts(
    tables: SourceTables,
    first_run: date,
    last_run: date,
    rules: BillingRules,
    *,
    store_cycles: bool = False,
) -> list[MonthlyAccounts]:
    """Split a range of run dates by month and return one `MonthlyAccounts` for each month's dates."""
    if first_run > last_run:
        raise ValueError(
            f"the first run date {first_run} is after the last, {last_run}"
        )
    dates_by_month = (
        list(run_dates)
        for _, run_dates in groupby(date_range(first_run, last_run), Month.of)
    )
    return [
        MonthlyAccounts(tables, run_dates[-1], rules, run_dates[0], store_cycles)
        for run_dates in dates_by_month
    ]
