"""Reports and audits over snapshots and costs.

Reports that combine metrics from several tables by key union the tables and then aggregate.
This needs a single shuffle with map-side aggregation, and preserves null keys as a group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    every,
    explode,
    lag,
    lit,
    make_date,
    sequence,
    some,
    trunc,
    try_divide,
    when,
)

from roamledger.functions.dates import Month, cast_to_date, day_before
from roamledger.functions.numbers import record_usage_gb, sum_or_zero
from roamledger.operators.combine import union_by_name
from roamledger.operators.costs import POOLING, PRODUCT_COUNTRY, REGULAR
from roamledger.operators.usage import ROAMING, is_in_usage_month, has_valid_local_flag

# Cost changes below this threshold are treated as rounding noise.
SMALLEST_CHANGE_USD = 0.0001


def cost_movements(costs: DataFrame, first_run: date, last_run: date) -> DataFrame:
    """Compute month-to-date cost and its daily change by country and cost type for every period in a range.

    On the first run date, and on a run date that starts a month, the change equals the full cost.
    """
    keys = ["country_code", "cost_type"]
    totals = costs.groupBy("period", *keys).agg(
        count("*").alias("cost_rows"), F.sum("cost_usd").alias("cost_usd")
    )
    periods = explode(sequence(lit(day_before(first_run)), lit(day_before(last_run))))
    month_window = Window.partitionBy(
        *keys, trunc(date_add("period", 1), "month")
    ).orderBy("period")
    change = col("cost_usd") - lag("cost_usd", default=0.0).over(month_window)
    return (
        union_by_name(
            totals, totals.select(*keys).distinct().withColumn("period", periods)
        )
        .groupBy("period", *keys)
        .agg(
            sum_or_zero("cost_rows").alias("cost_rows"),
            sum_or_zero("cost_usd").alias("cost_usd"),
        )
        .withColumn(
            "change_usd",
            when(F.abs(change) < SMALLEST_CHANGE_USD, 0.0).otherwise(change),
        )
    )


def daily_country_totals(snapshots: DataFrame) -> DataFrame:
    """Aggregate row count, product count, usage and traffic by snapshot date and country."""
    snapshot_date = make_date("snap_year", "snap_month", "snap_day").alias(
        "snapshot_date"
    )
    return snapshots.groupBy(snapshot_date, "country_code").agg(
        count("*").alias("snapshot_rows"),
        count_distinct("product_id").alias("products"),
        *_sums("usage_gb", "traffic_gb"),
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare usage and traffic by product and country between two versions of a daily snapshot."""

    def tag_version(df: DataFrame, version: str) -> DataFrame:
        column_mapping = {
            "usage_gb": f"usage_{version}",
            "traffic_gb": f"traffic_{version}",
        }
        return df.withColumnsRenamed(column_mapping).withColumn(
            "is_after", lit(version == "after")
        )

    change_kind = (
        when(every("is_after"), "added")
        .when(some("is_after"), "kept")
        .otherwise("removed")
    )
    metrics = _sums("usage_before", "usage_after", "traffic_before", "traffic_after")
    combined = union_by_name(tag_version(before, "before"), tag_version(after, "after"))
    return combined.groupBy(*PRODUCT_COUNTRY).agg(
        change_kind.alias("change_kind"), *metrics
    )


def unit_economics(snapshot: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute usage, traffic, regular and pooling cost, utilization and cost per used GB by product and country."""

    def sum_cost(cost_type: str) -> Column:
        return F.sum(when(col("cost_type") == cost_type, col("cost_usd")))

    return (
        union_by_name(snapshot, costs)
        .groupBy(*PRODUCT_COUNTRY)
        .agg(
            *_sums("usage_gb", "traffic_gb"),
            sum_cost(REGULAR).alias("regular_usd"),
            sum_cost(POOLING).alias("pooling_usd"),
            try_divide(F.sum("usage_gb"), F.sum("traffic_gb")).alias("utilization"),
            try_divide(F.sum("cost_usd"), F.sum("usage_gb")).alias("usd_per_used_gb"),
        )
    )


def supplier_summary(
    snapshot: DataFrame, costs: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute product count, usage, traffic, cost, cost per used GB and share of total cost by supplier.

    `costs` is scanned twice, so pass a materialized table.
    """
    metrics = _sums("usage_gb", "traffic_gb", "cost_usd")
    total_cost = costs.agg(F.sum("cost_usd")).scalar()
    return (
        union_by_name(snapshot, costs)
        .groupBy("product_id")
        .agg(*metrics)
        .join(products.select("product_id", "supplier_id"), "product_id", "left")
        .groupBy("supplier_id")
        .agg(count("*").alias("products"), *metrics)
        .withColumn("usd_per_used_gb", try_divide("cost_usd", "usage_gb"))
        .withColumn("cost_share", try_divide("cost_usd", total_cost))
    )


def audit_cost_coverage(
    snapshot: DataFrame,
    package_costs: DataFrame,
    split_costs: DataFrame,
    pooling_fees: DataFrame,
) -> DataFrame:
    """Find products whose usage, package cost, split cost and pooling fees don't reconcile."""
    costs = {
        "package_usd": package_costs,
        "split_usd": split_costs,
        "pooling_usd": pooling_fees,
    }
    amounts = union_by_name(
        snapshot.select("product_id", "usage_gb"),
        *(
            df.select("product_id", col("cost_usd").alias(name))
            for name, df in costs.items()
        ),
    )
    metric_cols = ["usage_gb", *costs]
    has_usage, has_package_cost, has_pooling_fee = (
        col(name) > 0 for name in ("usage_gb", "package_usd", "pooling_usd")
    )
    finding = (
        when(has_package_cost & (col("split_usd") == 0), "lost_in_split")
        .when(has_package_cost & has_pooling_fee, "charged_twice")
        .when(has_usage & ~has_package_cost & ~has_pooling_fee, "not_charged")
        .when(has_package_cost & ~has_usage, "unused")
    )
    return (
        amounts.groupBy("product_id")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
        .select("product_id", finding.alias("finding"), *metric_cols)
        .filter(col("finding").isNotNull())
    )


def summarize_record_outcomes(
    records: DataFrame,
    terms: DataFrame,
    networks: DataFrame,
    purchases: DataFrame,
    month: Month,
) -> DataFrame:
    """Aggregate record count and usage by supplier and outcome (counted in the snapshot, or an exclusion reason).

    Records are pre-aggregated on the fields that the rules check, so the lookup joins run on the aggregates.
    """
    pre_aggregated = (
        records.withColumn("gb", record_usage_gb())
        .groupBy(
            "product_id",
            "mcc",
            "is_local",
            is_in_usage_month(month).alias("in_month"),
            col("gb").isNull().alias("unreadable"),
        )
        .agg(count("*").alias("records"), F.sum("gb").alias("usage_gb"))
    )
    outcome = (
        when(~col("in_month"), "other_month")
        .when(col("billable").isNull(), "unknown_product")
        .when(~col("billable"), "not_billable")
        .when(col("known_mcc").isNull(), "unknown_mcc")
        .when(~has_valid_local_flag(), "bad_flag")
        .when(
            (col("is_local") == ROAMING) & col("cycle_class").isNull(),
            "nothing_purchased",
        )
        .when(col("unreadable"), "bad_flux")
        .otherwise("counted")
    )
    return (
        pre_aggregated.join(
            networks.select("mcc", lit(True).alias("known_mcc")).distinct(),
            "mcc",
            "left",
        )
        .join(
            terms.select("product_id", "supplier_id", "billable"), "product_id", "left"
        )
        .join(purchases.select("product_id", "cycle_class"), "product_id", "left")
        .groupBy(outcome.alias("outcome"), "supplier_id")
        .agg(*_sums("records", "usage_gb"))
    )


def arrival_delays(records: DataFrame) -> DataFrame:
    """Aggregate received usage by usage date and `days_late`, with each date's cumulative `completeness`.

    Only records that are 0 days late reach the next morning's snapshot. Duplicates are counted, as in the snapshot.
    """
    cumulative_window = Window.partitionBy("ds").orderBy("days_late")
    return (
        records.groupBy(
            cast_to_date("start_time").alias("ds"),
            cast_to_date("received_at").alias("received_on"),
        )
        .agg(count("*").alias("records"), F.sum(record_usage_gb()).alias("usage_gb"))
        .select(
            "ds",
            datediff("received_on", "ds").alias("days_late"),
            "records",
            "usage_gb",
        )
        .withColumn(
            "completeness",
            F.sum("records").over(cumulative_window)
            / F.sum("records").over(Window.partitionBy("ds")),
        )
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
