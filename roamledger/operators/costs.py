"""Month-to-date cost per product and country, from the utilization snapshot.

A product has at most a few snapshot rows per country and day, which bounds the per-product window
partitions. To compute costs for several days at once, pass the column identifying the day in `extra_keys`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from roamledger.operators.products import REGULAR_PACKAGE_TYPE
from roamledger.rules import BillingRules

# Values of cost_type.
REGULAR = "Regular"
POOLING = "Pooling"

PRODUCT_COUNTRY = ["product_id", "country_code"]


def aggregate_by_product_country(
    snapshot: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count snapshot rows and sum usage and traffic per product and country."""
    return snapshot.groupBy(*extra_keys, *PRODUCT_COUNTRY).agg(
        count("*").alias("snapshot_rows"),
        F.sum("usage_gb").alias("usage_gb"),
        F.sum("traffic_gb").alias("traffic_gb"),
    )


def pooling_candidates(
    snapshot: DataFrame, summary: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by product and country, excluding regular packages that have a cycle this month in `summary`."""
    regular_packages = summary.filter(col("package_type") == REGULAR_PACKAGE_TYPE)
    return aggregate_by_product_country(
        snapshot.join(regular_packages, [*extra_keys, "product_id"], "left_anti"),
        extra_keys,
    )


def regular_cost(
    charges: DataFrame, rules: BillingRules, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the payable package charges, at most two rows per product."""
    amounts = charges.select(*extra_keys, "product_id", "traffic_gb", "cost_usd")
    return amounts.distinct() if rules.merge_equal_batches else amounts


def with_traffic_share(df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Add the product's `countries` count and `product_traffic_gb`, and each row's `traffic_share` of that total."""
    product_window = Window.partitionBy(*extra_keys, "product_id")
    totals = {
        # Wrap the code in a struct so that null counts as a country.
        "countries": size(
            collect_set(struct("country_code")).over(product_window)
        ).cast("bigint"),
        "product_traffic_gb": F.sum("traffic_gb").over(product_window),
    }
    share = try_divide("traffic_gb", "product_traffic_gb")
    return df.withColumns(totals).withColumn("traffic_share", share)


def allocate_cost_to_countries(
    regular_costs: DataFrame, snapshot: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Allocate the output of `regular_cost` to countries.

    For a product in several countries, the total is split across its snapshot rows in proportion to traffic.
    Other products keep their charges (at most two) under their only country, or null if they have none.
    """
    product_charges = regular_costs.groupBy(*extra_keys, "product_id").agg(
        F.sum("cost_usd").alias("total_usd"),
        collect_list(struct("cost_usd")).alias("charges"),
    )
    is_multi_country = col("countries") > 1
    allocation_rows = (
        with_traffic_share(
            snapshot.select(*extra_keys, *PRODUCT_COUNTRY, "traffic_gb"), extra_keys
        )
        .withColumn(
            "position",
            row_number().over(
                Window.partitionBy(*extra_keys, "product_id").orderBy("country_code")
            ),
        )
        .filter(is_multi_country | (col("position") == 1))
    )
    allocated_cost = array(col("total_usd") * col("traffic_share"))
    amounts = when(is_multi_country, allocated_cost).otherwise(col("charges.cost_usd"))
    return product_charges.join(
        allocation_rows, [*extra_keys, "product_id"], "left"
    ).select(*extra_keys, *PRODUCT_COUNTRY, explode(amounts).alias("cost_usd"))


def cost_rows(
    allocated_costs: DataFrame, pooling_fees: DataFrame, period: Column
) -> DataFrame:
    """Union package costs and volume fees using the cost table schema."""

    def to_cost_schema(df: DataFrame, cost_type: str) -> DataFrame:
        return df.select(
            *PRODUCT_COUNTRY,
            "cost_usd",
            lit(cost_type).alias("cost_type"),
            period.alias("period")
        )

    return to_cost_schema(allocated_costs, REGULAR).unionByName(
        to_cost_schema(pooling_fees, POOLING)
    )
