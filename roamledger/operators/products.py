"""Billing terms of the product catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from roamledger.functions.dates import Month
from roamledger.functions.numbers import clip_upper
from roamledger.rules import BillingRules

# Billing cycle labels used in the catalogue: one calendar month, or a fixed number of days.
MONTHLY_CYCLE = "1月"
FIXED_CYCLE_DAYS = {"28天": 28, "30天": 30, "90天": 90}

REGULAR_PACKAGE_TYPE = 0


def billing_days(month_length: Column) -> Column:
    """Return the product's billing cycle length in days, or null for an unknown cycle label."""
    label = col("billing_cycle")
    days = when(label == MONTHLY_CYCLE, month_length)
    for fixed_label, length in FIXED_CYCLE_DAYS.items():
        days = days.when(label == fixed_label, length)
    return days


def is_billable(rules: BillingRules) -> Column:
    """Check that a product has a supplier and that neither the product nor the supplier is excluded."""
    supplier = col("supplier_id")
    is_excluded = col("product_id").isin(*rules.excluded_products) | supplier.isin(
        *rules.excluded_suppliers
    )
    return coalesce(supplier.isNotNull() & ~is_excluded, lit(False))


def product_terms(products: DataFrame, month: Month, rules: BillingRules) -> DataFrame:
    """Compute each product's billing terms for `month`.

    `cycle_ratio` is the number of billing cycles in the month. `package_gb` and
    `price_usd` are per card per cycle.
    """
    days = billing_days(lit(month.length))
    exchange_rate = expr(
        "if(balance_currency = 'USD', balance_rate, settle_accounts_rate)"
    )
    return products.select(
        "product_id",
        "supplier_id",
        "package_type",
        "billing_cycle",
        is_billable(rules).alias("billable"),
        days.alias("billing_days"),
        (month.length / days).alias("cycle_ratio"),
        clip_upper("in_flux_package_amount", rules.cap_gb).alias("package_gb"),
        coalesce("package_price_withusd", col("package_price") * exchange_rate).alias(
            "price_usd"
        ),
    )


def package_value(package_count: Column) -> dict[str, Column]:
    """Compute traffic and cost for a possibly fractional package count, using the row's product terms."""
    return {
        "traffic_gb": package_count * col("package_gb"),
        "cost_usd": package_count * col("price_usd"),
    }
