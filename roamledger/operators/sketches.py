"""Approximate aggregations over usage records, using fixed-size mergeable sketches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    concat,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    left,
    lit,
    percentile_approx,
    spark_partition_id,
    substr,
    substring_index,
    trunc,
    xxhash64,
)

from roamledger.functions.dates import cast_to_date
from roamledger.functions.numbers import record_usage_gb
from roamledger.operators.usage import join_country_codes

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
REGISTER_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_gb": 0.5, "p90_gb": 0.9, "p99_gb": 0.99}

COUNTERS_PER_HEAVY_PAIR = 10
SKETCH_MERGE_TASKS = 512


def estimate_active_cards(records: DataFrame, networks: DataFrame) -> DataFrame:
    """Estimate distinct cards per country, daily (`day_cards`) and month to date (`month_cards`).

    HyperLogLog sketches are built once per network and day, then merged by country and month.
    """
    month_to_date_window = Window.partitionBy(
        "country_code", trunc("ds", "month")
    ).orderBy("ds")
    sketches = (
        records.filter(col("imsi").isNotNull()).groupBy(
            "mcc", cast_to_date("start_time").alias("ds")
        )
        # Hash the imsi so that empty strings, which the sketch ignores, are counted.
        .agg(hll_sketch_agg(xxhash64("imsi"), REGISTER_BITS).alias("cards"))
    )
    return (
        join_country_codes(sketches, networks)
        .groupBy("country_code", "ds")
        .agg(hll_union_agg("cards").alias("cards"))
        .select(
            "country_code",
            "ds",
            hll_sketch_estimate("cards").alias("day_cards"),
            hll_sketch_estimate(
                hll_union_agg("cards").over(month_to_date_window)
            ).alias("month_cards"),
        )
    )


def estimate_card_usage_quantiles(records: DataFrame, networks: DataFrame) -> DataFrame:
    """Return the card count and approximate quantiles of per-card usage for each country and month."""
    group_keys = ["country_code", "usage_year", "usage_month"]
    approx_quantiles = percentile_approx(
        "card_gb", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_country_codes(records.filter(col("imsi").isNotNull()), networks)
        .groupBy(*group_keys, "imsi")
        .agg(F.sum(record_usage_gb()).alias("card_gb"))
        .filter(col("card_gb").isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("cards"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_heavy_hitters(records: DataFrame, min_share: float) -> DataFrame:
    """Find the (product_id, mcc) pairs with at least `min_share` of the records where both are non-null.

    Exact counts would shuffle a table that grows with the product catalogue, so this uses a frequent-items
    sketch with a fixed number of counters. It has no false negatives and overestimates a pair's share by less
    than half of `min_share`. Partial sketches are merged in two stages, so no single task receives them all.
    """
    num_counters = math.ceil(COUNTERS_PER_HEAVY_PAIR / min_share)
    encoded_pair = concat_ws(
        ":", char_length("product_id"), concat("product_id", "mcc")
    )
    product_id_length = substring_index("item", ":", 1).cast("int")
    concatenated_ids = substr("item", instr("item", ":") + 1)
    return (
        records.filter(col("product_id").isNotNull() & col("mcc").isNotNull())
        .select(
            encoded_pair.alias("pair"),
            (spark_partition_id() % SKETCH_MERGE_TASKS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {num_counters}) AS sketch"),
            count("*").alias("records"),
        )
        # Group by a constant: a global aggregate would also run the combine on empty input and fail.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("records").alias("records"),
        )
        .select(
            "records", inline(expr(f"approx_top_k_estimate(sketch, {num_counters})"))
        )
        .filter(col("count") / col("records") >= min_share)
        .select(
            left(concatenated_ids, product_id_length).alias("product_id"),
            substr(concatenated_ids, product_id_length + 1).alias("mcc"),
            col("count").alias("est_records"),
            col("records").alias("total_records"),
        )
    )
