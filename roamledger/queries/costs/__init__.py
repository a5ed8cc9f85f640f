"""Queries on package costs, volume fees and the daily close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roamledger.functions.dates import Month
from roamledger.operators import costs, cycles, fees, reports
from roamledger.plans import costs as cost_jobs
from roamledger.plans.books import MonthlyAccounts
from roamledger.plans.costs import ClosedDay, CostPipeline
from roamledger.queries import RUN_DATE
from roamledger.sources.catalog import CatalogIdentifier
from roamledger.sources.scratch import materialize, scratch_namespace, scratch_path
from roamledger.sources.tables import ParquetTables, SourceTables


def fee_tier_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per fee tier and listed network, with its country, bounds in GB and price in USD per GB."""
    tables = ParquetTables(spark, folder)
    usd_tiers = fees.convert_fees_to_usd(
        fees.convert_tiers_to_gb(tables["fee_tiers"]), tables["sim_products"]
    )
    return fees.explode_tiers_by_network(usd_tiers, tables["network_countries"]).select(
        "fee_id",
        "product_id",
        "mcc",
        "country_code",
        "start_gb",
        "finish_gb",
        "usd_per_gb",
    )


def tier_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return one tiered fee schedule per product and country, using the highest fee where entries conflict."""
    return cost_jobs.price_ladders(ParquetTables(spark, folder))


def fee_tier_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each fee schedule for gaps, overlaps, invalid or unpriced tiers, and an unbounded top tier."""
    return fees.audit_fee_schedules(tier_prices(spark, folder))


def pooling_candidates(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return snapshot usage and traffic per country for products eligible for volume fees."""
    return _build_cost_pipeline(spark, folder, run_date).pooling_candidates


def pooling_tier_charges(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Itemize volume fees by tier for reconciliation against supplier invoices."""
    return _build_cost_pipeline(spark, folder, run_date).tier_charges.drop("traffic_gb")


def pooling_fee(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the month-to-date volume fee per product and country."""
    return _build_cost_pipeline(spark, folder, run_date).pooling_fees


def regular_cost_few_cycles(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the full-month package cost per cycle for products purchased in one or two batches."""
    charges = cycles.package_charges(
        _build_accounts(spark, folder, run_date).cycle_summary
    )
    return charges.filter(col("cycle_class") == cycles.FEW_CYCLES).select(
        "product_id", "cycle.*", "traffic_gb", "cost_usd"
    )


def regular_cost_many_cycles(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the package cost prorated by day for products whose cards renew on many dates."""
    charges = cycles.package_charges(
        _build_accounts(spark, folder, run_date).cycle_summary
    )
    return charges.filter(col("cycle_class") == cycles.MANY_CYCLES).select(
        "product_id", col("accrued_cycles").alias("cycles"), "traffic_gb", "cost_usd"
    )


def regular_cost(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the month's package charges for all products, before allocation to countries."""
    accounts = _build_accounts(spark, folder, run_date)
    return costs.regular_cost(
        cycles.package_charges(accounts.cycle_summary), accounts.rules
    )


def country_cost_split(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Allocate package costs to countries by their share of the product's traffic."""
    return _build_cost_pipeline(spark, folder, run_date).split


def country_traffic_share(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each country's share of traffic for products that span multiple countries."""
    shares = costs.with_traffic_share(
        costs.aggregate_by_product_country(
            _build_accounts(spark, folder, run_date).snapshot()
        )
    )
    return shares.filter(col("countries") > 1).select(
        "product_id",
        "country_code",
        "countries",
        "traffic_gb",
        "product_traffic_gb",
        "traffic_share",
    )


def month_to_date_cost(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the cost job and return package costs and volume fees in USD per product and country."""
    tables = ParquetTables(spark, folder)
    return cost_jobs.month_to_date_cost(
        tables, run_date, scratch_path(spark, "snapshots")
    )


def daily_close(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily close and report utilization and cost per GB used by product and country."""
    return reports.unit_economics(
        *_run_daily_close(ParquetTables(spark, folder), run_date)
    )


def daily_cost_ledger(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the previous and current month's daily closes into catalog tables and report cost changes by country."""
    first_run_date = Month.of(run_date).shift(-1).first_day.replace(day=2)
    namespace = scratch_namespace(spark).name
    targets = CatalogIdentifier(f"{namespace}.snapshots"), CatalogIdentifier(
        f"{namespace}.costs"
    )
    daily_costs = cost_jobs.close_days(
        ParquetTables(spark, folder), first_run_date, run_date, *targets
    )
    return reports.cost_movements(daily_costs, first_run_date, run_date)


def supplier_cost_summary(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return month-to-date spend, usage and cost per GB used for each supplier."""
    tables = ParquetTables(spark, folder)
    return reports.supplier_summary(
        *_run_daily_close(tables, run_date), tables["sim_products"]
    )


def cost_coverage_audit(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report products that are charged twice, used but not charged, unused, or dropped during country allocation."""
    pipeline = _build_cost_pipeline(spark, folder, run_date)
    return reports.audit_cost_coverage(
        pipeline.snapshot, pipeline.regular, pipeline.split, pipeline.pooling_fees
    )


def monthly_cycle_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Return the traffic and cost of all completed cycles per billable product and calendar month."""
    accounts = _build_accounts(spark, folder, RUN_DATE)
    return cycles.monthly_accrual(
        accounts.tables["cycle_history"], accounts.billable_terms
    )


def _build_accounts(
    spark: SparkSession, folder: str, run_date: date
) -> MonthlyAccounts:
    return MonthlyAccounts(ParquetTables(spark, folder), run_date)


def _build_cost_pipeline(
    spark: SparkSession, folder: str, run_date: date
) -> CostPipeline:
    accounts = MonthlyAccounts(
        ParquetTables(spark, folder), run_date, store_cycles=True
    )
    return CostPipeline(accounts, materialize(accounts.snapshot(), "snapshot"))


def _run_daily_close(tables: SourceTables, run_date: date) -> ClosedDay:
    warehouse = scratch_path(tables.spark, "close")
    return cost_jobs.close_day(
        tables, run_date, f"{warehouse}/snapshots", f"{warehouse}/costs"
    )
