"""Vendor comparisons over the merged price lists: by network, by country and against actual traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    size,
    struct,
    when,
)

from roamledger.functions.dates import Month
from roamledger.functions.numbers import MB_PER_GB, record_usage_gb
from roamledger.functions.text import split_codes, trim_space
from roamledger.operators.combine import union_by_name
from roamledger.operators.components import find_connected_components
from roamledger.operators.prices import CODE_SEPARATORS, filter_sheet
from roamledger.operators.running import find_large_groups, with_running_total
from roamledger.operators.usage import ROAMING, is_in_usage_month

# Maps each vendor to its price column, in USD per MB. Vendor d uses its lowest revenue band.
SUMMARY_PRICES = {"a": "price_a", "b": "price_b", "c": "price_c", "d": "band_low"}
VENDOR_PRICES = {**SUMMARY_PRICES, "e": "price_e"}

# Vendor label for the scenario in which each network is bought from its cheapest vendor.
BEST_MIX = "best"


def network_prices(summary: DataFrame, list_offers: DataFrame) -> DataFrame:
    """Return one row per valid network code, with each vendor's lowest price in a column named by its letter."""
    offers = union_by_name(
        summary.withColumn("plmn", trim_space("plmn")),
        list_offers.select(explode("codes").alias("plmn"), "price_e"),
    )
    return (
        offers.filter(col("plmn").rlike(r"\A[0-9]++\z"))
        .groupBy("plmn")
        .agg(*_min_price_aggs(VENDOR_PRICES))
    )


def cheapest_vendors(prices: DataFrame) -> DataFrame:
    """Return the cheapest and second-cheapest vendor for each priced code in `network_prices`."""
    ranking = array_sort(_quotes_array(list(VENDOR_PRICES)))
    best = get("ranking", 0)
    runner_up = get("ranking", 1)
    return (
        prices.filter(coalesce(*VENDOR_PRICES).isNotNull())
        .withColumn("ranking", ranking)
        .select(
            "plmn",
            size("ranking").cast("bigint").alias("vendor_count"),
            best["vendor"].alias("best_vendor"),
            best["price"].alias("best_price"),
            runner_up["vendor"].alias("next_vendor"),
            runner_up["price"].alias("next_price"),
        )
    )


def reprice_roaming(records: DataFrame, prices: DataFrame, month: Month) -> DataFrame:
    """Compute the coverage and cost of the month's roaming usage at `network_prices`, per mcc and vendor."""
    # Clamp null and negative usage to zero instead of filtering, so each byte count is parsed only once.
    traffic = (
        records.filter(is_in_usage_month(month) & (col("is_local") == ROAMING))
        .groupBy("mcc", "plmn")
        .agg(F.sum(greatest(record_usage_gb(), lit(0.0))).alias("gb"))
        .filter(col("gb") > 0)
    )
    vendor_aggs = [
        struct(
            lit(vendor).alias("vendor"),
            F.sum(when(col(vendor).isNotNull(), col("gb"))).alias("covered_gb"),
            F.sum(col("gb") * MB_PER_GB * col(vendor)).alias("cost_usd"),
        )
        for vendor in [*VENDOR_PRICES, BEST_MIX]
    ]
    return (
        traffic.join(prices.withColumn(BEST_MIX, least(*VENDOR_PRICES)), "plmn", "left")
        .groupBy("mcc")
        .agg(F.sum("gb").alias("total_gb"), array(*vendor_aggs).alias("outcomes"))
        .select("mcc", inline("outcomes"), "total_gb")
        .filter(col("covered_gb").isNotNull())
        .withColumn("coverage", col("covered_gb") / col("total_gb"))
        .drop("total_gb")
    )


def summarize_country_coverage(summary: DataFrame) -> DataFrame:
    """Return the count and share of priced carriers and the min, median and max price per country and vendor.

    The exact median is computed from cumulative counts over the distinct prices, because the built-in
    median would collect all of a country's prices in one task.
    """
    group_keys = ["country_code", "vendor"]
    carriers = (
        summary.dropna(subset=["country_code", "carrier"])
        .groupBy("country_code", "carrier")
        .agg(*_min_price_aggs(SUMMARY_PRICES))
    )
    price_counts = (
        carriers.select("country_code", inline(_quotes_array(list(SUMMARY_PRICES))))
        .groupBy(*group_keys, "price")
        .agg(count("*").alias("carriers"))
    )
    price_bucket = floor(log("price") * 100)
    cumulative_counts = with_running_total(
        price_counts,
        find_large_groups(price_counts, group_keys),
        ["price"],
        "carriers",
        price_bucket,
    )
    midpoint_offset = 2 * col("running_total") - col("group_total")
    median_bounds = [
        F.min(when(cond, col("price")))
        for cond in (midpoint_offset >= 0, midpoint_offset > 0)
    ]
    price_stats = cumulative_counts.groupBy(*group_keys).agg(
        F.sum("carriers").alias("carriers"),
        F.min("price").alias("min_price"),
        ((median_bounds[0] + median_bounds[1]) / 2).alias("median_price"),
        F.max("price").alias("max_price"),
    )
    carrier_counts = carriers.groupBy("country_code").agg(
        count("*").alias("all_carriers")
    )
    coverage = (col("carriers") / col("all_carriers")).alias("coverage")
    return price_stats.join(carrier_counts, "country_code").select(
        *group_keys, "carriers", coverage, "min_price", "median_price", "max_price"
    )


def find_connected_codes(sheets: DataFrame) -> DataFrame:
    """Return each listed network code with the minimum code and the size of its connected component.

    Each code list becomes a star graph centred on its minimum code, giving the same components as all-pairs edges.
    """
    code_lists = union_by_name(
        *(
            filter_sheet(sheets, vendor).select(
                array_remove(split_codes("plmn", separator), "").alias("codes")
            )
            for vendor, separator in CODE_SEPARATORS.items()
        )
    )
    edges = code_lists.withColumn("node", array_min("codes")).select(
        "node", explode("codes").alias("other")
    )
    return find_connected_components(edges).withColumnsRenamed(
        {"node": "plmn", "least_node": "group_code"}
    )


def _min_price_aggs(price_columns: dict[str, str]) -> list[Column]:
    """Build a minimum-price aggregate per vendor, ignoring zero and negative prices, which are placeholders."""
    return [
        F.min(when(col(column) > 0, col(column))).alias(vendor)
        for vendor, column in price_columns.items()
    ]


def _quotes_array(vendors: list[str]) -> Column:
    """Build an array of (price, vendor) structs from the row's non-null vendor columns."""
    quotes = [
        struct(col(vendor).alias("price"), lit(vendor).alias("vendor"))
        for vendor in vendors
    ]
    return F.filter(array(*quotes), lambda quote: quote["price"].isNotNull())
