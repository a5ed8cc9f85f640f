"""Volume fees: tiered fee schedules per product and country, and the resulting traffic charges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    every,
    explode,
    greatest,
    least,
    lit,
    rank,
    some,
    split,
    try_divide,
    when,
)

from roamledger.functions.numbers import MB_PER_GB
from roamledger.operators.combine import skew_join
from roamledger.rules import BillingRules

# Sentinel upper bound for "no limit", which fee lists encode as a negative number.
UNBOUNDED_FINISH_GB = 999999999.0

# Allocated traffic comes from a division. Round it so floating-point error can't push it into the next tier.
CHARGED_DECIMALS = 6

FEE_SCHEDULE_KEYS = ["product_id", "country_code"]
_BOUNDS = ["start_gb", "finish_gb"]


def convert_tiers_to_gb(fee_tiers: DataFrame) -> DataFrame:
    """Add each tier's `start_gb`, `finish_gb` and `fee_per_gb`."""
    start = col("flux_start_val")
    finish = col("flux_finish_val")
    return fee_tiers.withColumns(
        {
            "start_gb": when(start < 0, 0.0).otherwise(start),
            "finish_gb": when(finish < 0, UNBOUNDED_FINISH_GB).otherwise(finish),
            "fee_per_gb": col("flux_fee")
            * when(col("flux_unit") == "MB", MB_PER_GB).otherwise(1),
        }
    )


def explode_tiers_by_network(tiers: DataFrame, networks: DataFrame) -> DataFrame:
    """Explode tiers by `mcc` and left join `networks` to add `country_code`, giving one row per match."""
    exploded = tiers.withColumn("mcc", explode(split("mccs", ","))).drop("mccs")
    return exploded.join(networks.select("mcc", "country_code"), "mcc", "left")


def country_fees(fees: DataFrame, rules: BillingRules) -> DataFrame:
    """Reduce the output of `explode_tiers_by_network` to one fee schedule per product and country.

    Among entries with the same start volume, those with the highest fee are kept, and ties with equal
    bounds are averaged. Duplicate entries are aggregated before ranking, so the window processes
    each of them only once.
    """
    fee = col("flux_fee" if rules.compare_fees_as_entered else "fee_per_gb").alias(
        "compared_fee"
    )
    rank_window = Window.partitionBy(*FEE_SCHEDULE_KEYS, "flux_start_val").orderBy(
        desc_nulls_last("compared_fee")
    )
    return (
        fees.groupBy(*FEE_SCHEDULE_KEYS, "flux_start_val", fee, *_BOUNDS)
        .agg(
            F.sum("fee_per_gb").alias("fee_total"), count("fee_per_gb").alias("entries")
        )
        .withColumn("fee_rank", rank().over(rank_window))
        .filter(col("fee_rank") == 1)
        .groupBy(*FEE_SCHEDULE_KEYS, *_BOUNDS)
        .agg(try_divide(F.sum("fee_total"), F.sum("entries")).alias("fee_per_gb"))
    )


def convert_fees_to_usd(fees: DataFrame, products: DataFrame) -> DataFrame:
    """Replace `fee_per_gb` with `usd_per_gb`, converted at the product's settlement rate."""
    return (
        skew_join(
            fees,
            products.select("product_id", "settle_accounts_rate"),
            ["product_id"],
            "left",
        )
        .withColumn("usd_per_gb", col("fee_per_gb") * col("settle_accounts_rate"))
        .drop("fee_per_gb", "settle_accounts_rate")
    )


def tier_charges(
    traffic: DataFrame, fee_schedules: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the volume and charge for each tier reached by a product and country's `traffic_gb`.

    Traffic fills the tiers in order, each up to its width. The volume below a tier is therefore a running
    sum of widths, and each tier can be charged independently. `extra_keys` lists additional keys of `traffic`.
    """
    width = col("finish_gb") - col("start_gb")
    volume = F.round("traffic_gb", CHARGED_DECIMALS)
    tiers = fee_schedules.filter(_is_valid_tier()).withColumn(
        "filled_gb", coalesce(F.sum(width).over(_lower_tiers_window()), lit(0.0))
    )
    return (
        traffic.join(tiers, FEE_SCHEDULE_KEYS)
        .filter(greatest("start_gb", "filled_gb") < volume)
        .withColumn("charged_gb", least(width, volume - col("filled_gb")))
        .withColumn("charge_usd", col("charged_gb") * col("usd_per_gb"))
        .select(
            *extra_keys,
            *FEE_SCHEDULE_KEYS,
            "traffic_gb",
            *_BOUNDS,
            "charged_gb",
            "usd_per_gb",
            "charge_usd",
        )
    )


def total_fees(charges: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum `tier_charges` and keep positive totals. Totals with an unpriced tier are unknown and are omitted."""
    return (
        charges.groupBy(*extra_keys, *FEE_SCHEDULE_KEYS)
        .agg(
            F.max("traffic_gb").alias("traffic_gb"),
            when(every(col("usd_per_gb").isNotNull()), F.sum("charge_usd")).alias(
                "cost_usd"
            ),
        )
        .filter(col("cost_usd") > 0)
    )


def audit_fee_schedules(fee_schedules: DataFrame) -> DataFrame:
    """Count the data quality issues that silently distort fees, per fee schedule."""
    is_valid = _is_valid_tier()
    start = col("start_gb")
    max_prior_finish = coalesce(
        F.max(when(is_valid, col("finish_gb"))).over(_lower_tiers_window()), lit(0.0)
    )
    checks = {
        "invalid_tiers": ~is_valid,
        "gap_tiers": is_valid & (start > col("reach")),
        "overlapping_tiers": is_valid & (start < col("reach")),
        "unpriced_tiers": is_valid & col("usd_per_gb").isNull(),
    }
    return (
        fee_schedules.filter(
            col("product_id").isNotNull() & col("country_code").isNotNull()
        )
        .withColumn("reach", max_prior_finish)
        .groupBy(*FEE_SCHEDULE_KEYS)
        .agg(
            count("*").alias("tiers"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
            some(is_valid & (col("finish_gb") >= UNBOUNDED_FINISH_GB)).alias(
                "open_ended"
            ),
        )
        .withColumn("sound", col("open_ended") & (greatest(*checks) == 0))
    )


def _is_valid_tier() -> Column:
    return coalesce(col("finish_gb") >= col("start_gb"), lit(False))


def _lower_tiers_window() -> WindowSpec:
    return (
        Window.partitionBy(*FEE_SCHEDULE_KEYS)
        .orderBy(*_BOUNDS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
