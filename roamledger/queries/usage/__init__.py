"""Queries on usage, billing cycles and the utilization snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roamledger.functions.dates import Month
from roamledger.operators import cards, cycles, load, reports, sketches, usage
from roamledger.plans import reconciliation, snapshots
from roamledger.plans.books import MonthlyAccounts
from roamledger.queries import RUN_DATE
from roamledger.sources.scratch import scratch_path
from roamledger.sources.tables import ParquetTables


def roaming_usage_by_country(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return month-to-date roaming usage per billable product and visited country."""
    country_usage = MonthlyAccounts(
        ParquetTables(spark, folder), run_date
    ).country_usage()
    return country_usage.filter(col("is_local") == usage.ROAMING).select(
        "product_id", "country_code", "usage_gb"
    )


def product_usage_total(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return month-to-date usage per billable product, regardless of `is_local`."""
    country_usage = MonthlyAccounts(
        ParquetTables(spark, folder), run_date
    ).country_usage()
    return country_usage.groupBy("product_id").agg(F.sum("usage_gb").alias("usage_gb"))


def local_usage_top_country(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return month-to-date local usage per billable product and the country with the largest share."""
    country_usage = MonthlyAccounts(
        ParquetTables(spark, folder), run_date
    ).country_usage()
    attributed_usage = usage.attribute_usage(
        country_usage.filter(col("is_local") == usage.LOCAL)
    )
    return attributed_usage.select(
        "product_id", col("country_code").alias("top_country"), "usage_gb"
    )


def product_terms(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each product's billable flag, cycle length, allowance and USD price for the month."""
    terms = MonthlyAccounts(ParquetTables(spark, folder), run_date).terms
    return terms.select(
        "product_id",
        "billable",
        "billing_days",
        "cycle_ratio",
        "package_gb",
        "price_usd",
    )


def billing_cycles(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return card count, active days and prorated traffic and cost for each billing cycle overlapping the month."""
    accounts = MonthlyAccounts(ParquetTables(spark, folder), run_date)
    terms = accounts.billable_terms.join(
        cycles.cycle_counts(accounts.current_cycles), "product_id"
    )
    prorated_cycles = cycles.prorate_cycles(
        accounts.current_cycles, "active_days", terms
    )
    return prorated_cycles.select(
        *accounts.current_cycles.columns, "traffic_gb", "cost_usd", "cycle_count"
    )


def history_cycle_tails(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return traffic and cost carried over from the previous month's completed cycles for products with many cycles."""
    accounts = MonthlyAccounts(ParquetTables(spark, folder), run_date)
    many_cycle_products = cycles.cycle_counts(accounts.current_cycles).filter(
        col("cycle_count") > cycles.MAX_FEW_CYCLES
    )
    terms = accounts.billable_terms.join(many_cycle_products, "product_id", "left_semi")
    prorated_cycles = cycles.prorate_cycles(accounts.carried_cycles, "tail_days", terms)
    return prorated_cycles.select(
        *accounts.carried_cycles.columns, "traffic_gb", "cost_usd"
    )


def purchased_traffic(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the number of cards and GB purchased per product for the month."""
    return MonthlyAccounts(ParquetTables(spark, folder), run_date).purchased.drop(
        "run_date"
    )


def roaming_traffic_allocation(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Allocate each product's purchased traffic to its roaming countries in proportion to usage.

    For products with no prepaid traffic, `purchased_gb` falls back to the country's usage.
    """
    allocated_traffic = MonthlyAccounts(
        ParquetTables(spark, folder), run_date
    ).allocated_traffic()
    purchased_gb = expr("if(purchased_gb = 0, usage_gb, purchased_gb)").alias(
        "purchased_gb"
    )
    return allocated_traffic.filter(col("is_local") == usage.ROAMING).select(
        "product_id",
        "country_code",
        "usage_gb",
        "cards",
        purchased_gb,
        "utilization",
        "traffic_gb",
    )


def daily_utilization_snapshot(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily snapshot job and return the stored rows."""
    return snapshots.store_snapshot(
        ParquetTables(spark, folder), run_date, scratch_path(spark, "snapshots")
    )


def snapshot_backfill(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill snapshots for the previous month and the current month to date, and return daily totals by country."""
    first_run_date = Month.of(run_date).shift(-1).first_day.replace(day=2)
    tables = ParquetTables(spark, folder)
    path = scratch_path(spark, "snapshots")
    return reports.daily_country_totals(
        snapshots.backfill_snapshots(tables, first_run_date, run_date, path)
    )


def snapshot_late_restatement(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the on-time snapshot, restate it with late-arriving records and report the differences."""
    return snapshots.restate_snapshot(
        ParquetTables(spark, folder), run_date, scratch_path(spark, "snapshots")
    )


def usage_exclusion_audit(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize all usage records by supplier and outcome: included in the snapshot or excluded by a named rule."""
    tables = ParquetTables(spark, folder)
    accounts = MonthlyAccounts(tables, run_date)
    return reports.summarize_record_outcomes(
        tables["usage_records"],
        accounts.terms,
        tables["network_countries"],
        accounts.purchased,
        accounts.month,
    )


def usage_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival delays for each day's records, which indicate how long its snapshots need restating."""
    return reports.arrival_delays(ParquetTables(spark, folder)["usage_records"])


def card_utilization(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each product's paid cards that are idle this month and those that exceed their allowance."""
    tables = ParquetTables(spark, folder)
    accounts = MonthlyAccounts(tables, run_date)
    return cards.card_utilization(
        accounts.cycle_cards,
        tables["usage_records"],
        accounts.billable_terms,
        accounts.month,
    )


def card_cycle_usage(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return unused allowance and overage per product for completed cycles starting in the previous month or later."""
    tables = ParquetTables(spark, folder)
    accounts = MonthlyAccounts(tables, run_date)
    start_date = accounts.month.shift(-1).first_day
    return cards.compute_allowance_usage(
        tables["cycle_history"],
        tables["usage_records"],
        accounts.billable_terms,
        start_date,
    )


def usage_billing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether usage records fall within a billing cycle and match the billed product, per month and product."""
    return reconciliation.reconcile_usage(
        ParquetTables(spark, folder), scratch_path(spark, "reconciliation")
    )


def daily_country_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions, active cards, usage and peak concurrent sessions per country and day."""
    tables = ParquetTables(spark, folder)
    return load.daily_load(tables["usage_records"], tables["network_countries"])


def approx_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and month-to-date distinct card counts per country."""
    tables = ParquetTables(spark, folder)
    return sketches.estimate_active_cards(
        tables["usage_records"], tables["network_countries"]
    )


def approx_card_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of monthly usage per card in each country."""
    tables = ParquetTables(spark, folder)
    return sketches.estimate_card_usage_quantiles(
        tables["usage_records"], tables["network_countries"]
    )


def approx_heavy_product_networks(
    spark: SparkSession, folder: str, min_share: float = 0.001
) -> DataFrame:
    """Find the (product, network prefix) pairs that account for at least `min_share` of all records."""
    return sketches.find_heavy_hitters(
        ParquetTables(spark, folder)["usage_records"], min_share
    )
