"""Transformations that build the utilization snapshot from usage records.

Records are aggregated per product and network before any join, so map-side aggregation reduces the
skew from a dominant product or country. Each product then has at most a few rows per country, which
bounds the size of the per-product window partitions in this module.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from roamledger.functions.dates import Month, cast_to_date, start_of_day
from roamledger.functions.numbers import record_usage_gb
from roamledger.operators.combine import skew_join
from roamledger.rules import BillingRules

# Values of is_local.
ROAMING = 0
LOCAL = 1

PRODUCT_RUN = ["run_date", "product_id"]
COUNTRY_COLUMNS = ["country_code", "description", "country_name"]
_NETWORK_KEYS = ["product_id", "mcc", "is_local"]


def is_in_usage_month(month: Month) -> Column:
    """Return whether a usage record belongs to `month`. Enables pruning on tables partitioned by usage day."""
    return (col("usage_year") == month.year) & (col("usage_month") == month.number)


def arrived_before(run_date: date) -> Column:
    """Return whether a usage record was received before the start of `run_date`."""
    return col("received_at") < start_of_day(run_date)


def has_valid_local_flag() -> Column:
    """Return whether `is_local` is either ROAMING or LOCAL. The result is never null."""
    return coalesce(col("is_local").isin(ROAMING, LOCAL), lit(False))


def join_country_codes(
    df: DataFrame, networks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every distinct non-null `country_code` for its mcc."""
    countries = (
        networks.filter(col("country_code").isNotNull())
        .select("mcc", "country_code")
        .distinct()
    )
    return skew_join(df, countries, ["mcc"], how)


def network_usage(records: DataFrame, run_date: date) -> DataFrame:
    """Sum `usage_gb` per product, mcc and is_local for the month of `run_date`."""
    return (
        records.filter(is_in_usage_month(Month.of(run_date)))
        .groupBy(*_NETWORK_KEYS)
        .agg(F.sum(record_usage_gb()).alias("usage_gb"))
        .withColumn("run_date", lit(run_date))
    )


def network_usage_as_of(
    records: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Compute `network_usage` for a range of run dates in one month, using only records received before each.

    The records are scanned once and aggregated by arrival date. The running total is then forward-filled
    across run dates until the next arrival.
    """
    first_seen = greatest(date_add(cast_to_date("received_at"), 1), lit(first_run))
    arrival_window = Window.partitionBy(*_NETWORK_KEYS).orderBy("first_seen")
    last_seen = coalesce(
        date_sub(lead("first_seen").over(arrival_window), 1), lit(last_run)
    )
    return (
        records.filter(is_in_usage_month(Month.of(last_run)) & arrived_before(last_run))
        .groupBy(*_NETWORK_KEYS, first_seen.alias("first_seen"))
        .agg(F.sum(record_usage_gb()).alias("arrived_gb"))
        .withColumns(
            {
                "usage_gb": F.sum("arrived_gb").over(arrival_window),
                "last_seen": last_seen,
            }
        )
        .withColumn("run_date", explode(sequence("first_seen", "last_seen")))
        .select(*_NETWORK_KEYS, "usage_gb", "run_date")
    )


def country_usage(
    usage: DataFrame,
    networks: DataFrame,
    billable: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Roll up the `network_usage` of billable products from mcc to country_code.

    Usage is counted once per matching mcc row in `networks`. Rows are repartitioned by product into
    `num_partitions` partitions; if it is not set, Spark chooses the count.
    """
    with_country = usage.join(networks.select("mcc", "country_code"), "mcc")
    # The catalogue join, this aggregation and the per-product windows all reuse this one shuffle.
    by_product = (
        with_country.repartition(num_partitions, "product_id")
        if num_partitions
        else with_country.repartition("product_id")
    )
    return (
        by_product.join(billable.select("product_id"), "product_id")
        .groupBy(*PRODUCT_RUN, "country_code", "is_local")
        .agg(F.sum("usage_gb").alias("usage_gb"))
    )


def attribute_usage(usage: DataFrame) -> DataFrame:
    """Attribute `country_usage` rows to reporting countries and add each product's total as `product_gb`.

    Roaming usage is attributed to the visited country. All local usage is attributed to the country
    with the most local usage, with ties broken by the highest country code.
    """
    product_window = Window.partitionBy(*PRODUCT_RUN)
    is_local = col("is_local") == LOCAL
    rank_key = when(is_local, struct("usage_gb", "country_code"))
    local_gb = F.sum(when(is_local, col("usage_gb"))).over(product_window)
    return (
        usage.select(
            *PRODUCT_RUN,
            "country_code",
            "is_local",
            when(is_local, local_gb).otherwise(col("usage_gb")).alias("usage_gb"),
            F.sum("usage_gb").over(product_window).alias("product_gb"),
            (rank_key == F.max(rank_key).over(product_window)).alias("is_top_local"),
        )
        .filter((col("is_local") == ROAMING) | col("is_top_local"))
        .drop("is_top_local")
    )


def allocate_traffic(attributed: DataFrame, purchased: DataFrame) -> DataFrame:
    """Allocate each product's purchased traffic across its `attribute_usage` rows, as `traffic_gb`.

    Roaming rows are allocated traffic in proportion to usage, and are dropped if nothing was purchased. The
    local row is allocated the full amount, so a product with both kinds of usage shows more than was purchased.
    """
    is_local = col("is_local") == LOCAL
    utilization = coalesce(try_divide("product_gb", "purchased_gb"), lit(1.0))
    traffic_gb = when(is_local, col("purchased_gb")).otherwise(
        try_divide("usage_gb", utilization)
    )
    return (
        attributed.join(purchased, PRODUCT_RUN, "left")
        .filter(is_local | col("cycle_class").isNotNull())
        .withColumns({"utilization": utilization, "traffic_gb": traffic_gb})
    )


def to_snapshot_rows(
    allocated: DataFrame, networks: DataFrame, rules: BillingRules
) -> DataFrame:
    """Convert allocated traffic to the snapshot table's schema, dated the day before its run date.

    A row is repeated for each distinct spelling of its country's name and description in `networks`.
    """
    with_country_names = allocated.join(
        networks.select(*COUNTRY_COLUMNS).distinct(), "country_code", "left"
    )
    snapshot_date = date_sub("run_date", 1)
    return with_country_names.select(
        "product_id",
        "usage_gb",
        "traffic_gb",
        *(
            _apply_country_override(column, rules).alias(column)
            for column in COUNTRY_COLUMNS
        ),
        year(snapshot_date).alias("snap_year"),
        F.month(snapshot_date).alias("snap_month"),
        dayofmonth(snapshot_date).alias("snap_day"),
    )


def _apply_country_override(column: str, rules: BillingRules) -> Column:
    value = col(column)
    for override in rules.fixed_countries:
        value = when(
            col("product_id").isin(*override.products), getattr(override, column)
        ).otherwise(value)
    return value
