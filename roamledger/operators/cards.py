"""Per-card usage compared with purchased allowances."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log10,
    size,
    sort_array,
    struct,
    timestamp_diff,
    when,
)

from roamledger.functions.dates import Month, truncate_to_hour, start_of_day
from roamledger.functions.numbers import BYTES_PER_GB, record_usage_gb
from roamledger.operators.combine import skew_join, union_by_name, deduplicate_rows
from roamledger.operators.intervals import MAX_ARRAY_INTERVALS, with_covering_labels
from roamledger.operators.running import LARGE_GROUP_ROWS, with_running_total
from roamledger.operators.usage import is_in_usage_month
from roamledger.sources.scratch import materialize

CARD_MONTH_KEY = ["imsi", "usage_year", "usage_month"]
MATCHED = "matched"

# Running totals use exact decimals with 20 integer digits, leaving precision headroom for sums.
_METER_TYPE = "decimal(26, 6)"
_METER_LIMIT = 9.999999999999999e19


def card_utilization(
    cards: DataFrame, records: DataFrame, terms: DataFrame, month: Month
) -> DataFrame:
    """Count the paid `cards` that are idle or over their allowance in `month`, per product in `terms`."""
    card_keys = ["product_id", "imsi"]
    card_usage = (
        records.filter(is_in_usage_month(month))
        .groupBy(*card_keys)
        .agg(F.sum(record_usage_gb()).alias("card_gb"))
    )
    card_gb = coalesce("card_gb", lit(0.0))
    return (
        cards.select(*card_keys)
        .distinct()
        .join(terms.select("product_id", "package_gb"), "product_id")
        # Join on the card keys last to spread a large product across all tasks before aggregating.
        .join(card_usage, card_keys, "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("cards"),
            count_if(card_gb <= 0).alias("idle_cards"),
            count_if(card_gb > col("package_gb")).alias("over_cards"),
            F.sum(card_gb).alias("usage_gb"),
            F.max(card_gb).alias("max_card_gb"),
        )
    )


def compute_usage_per_cycle(
    cycles: DataFrame, records: DataFrame, skew_threshold: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Add the card's `usage_gb` in [cycle_time, next_cycle_time) to each distinct cycle.

    A range join would pair every record of a card with every cycle of that card. Instead, usage is
    the difference between the card's running totals at the two cycle boundaries. Totals use exact
    decimals, and byte counts that would overflow are summed separately in larger units, so records
    outside a cycle never affect it. Cards with at least `skew_threshold` rows are partitioned by hour.
    """
    volume = col("volume")
    exponent = (
        least(greatest(floor(log10(F.abs(volume)) / 10) - 1, lit(0)), lit(29)) * 10
    )
    records = (
        records.filter(col("imsi").isNotNull())
        .select(
            "record_id",
            "imsi",
            col("start_time").alias("time"),
            (record_usage_gb() * BYTES_PER_GB).alias("volume"),
        )
        .fillna({"volume": 0.0})
        .withColumn("unit", F.pow(10, exponent))
    )
    card_cycles = cycles.filter(col("imsi").isNotNull())
    card_units = union_by_name(
        records.select("imsi", "unit"),
        card_cycles.select("imsi", lit(1.0).alias("unit")),
    )
    outliers = card_units.groupBy("imsi").agg(
        count("*").alias("rows"), collect_set("unit").alias("units")
    )
    outliers = materialize(
        outliers.filter((col("rows") >= skew_threshold) | (array_max("units") > 1)),
        "special_cards",
    )
    outliers = outliers.select("imsi", "rows", explode("units").alias("unit"))

    amount = least(
        greatest(volume / col("unit"), lit(-_METER_LIMIT)), lit(_METER_LIMIT)
    ).cast(_METER_TYPE)
    traffic = records.distinct().select(
        "imsi", "unit", "time", amount.alias("amount"), lit(True).alias("is_traffic")
    )
    boundaries = array(
        struct(col("cycle_time").alias("time"), lit(False).alias("is_end")),
        struct(col("next_cycle_time").alias("time"), lit(True).alias("is_end")),
    )
    boundary_rows = (
        skew_join(card_cycles, outliers.drop("rows"), ["imsi"], "left")
        .fillna({"unit": 1.0})
        .select(
            "*",
            inline(boundaries),
            lit(0).cast(_METER_TYPE).alias("amount"),
            lit(False).alias("is_traffic"),
        )
    )
    hot_keys = outliers.filter(col("rows") >= skew_threshold).select("imsi", "unit")
    # Boundaries sort before traffic with the same timestamp, so that traffic counts toward the cycle starting then.
    totals = with_running_total(
        union_by_name(boundary_rows, traffic),
        hot_keys,
        ["time", "is_traffic"],
        "amount",
        truncate_to_hour("time"),
    )
    return (
        totals.filter(~col("is_traffic"))
        .groupBy(*cycles.columns, "unit")
        .agg(
            F.sum(
                when(col("is_end"), col("running_total")).otherwise(
                    -col("running_total")
                )
            ).alias("used")
        )
        .groupBy(*cycles.columns)
        .agg((F.sum(col("used") * col("unit")) / BYTES_PER_GB).alias("usage_gb"))
        .union(cycles.filter(col("imsi").isNull()).withColumn("usage_gb", lit(0.0)))
    )


def compute_allowance_usage(
    cycle_history: DataFrame, records: DataFrame, terms: DataFrame, since: date
) -> DataFrame:
    """Sum unused allowance and overage per product in `terms`, for ended cycles starting on or after `since`."""
    start = col("cycle_time")
    cycles = (
        cycle_history.filter(
            (start >= start_of_day(since)) & (start < col("next_cycle_time"))
        )
        .distinct()
        .join(
            terms.filter(col("package_gb") > 0).select("product_id", "package_gb"),
            "product_id",
        )
    )
    excess = col("usage_gb") - col("package_gb")
    return (
        compute_usage_per_cycle(
            materialize(cycles, "cycles"),
            records.filter(col("start_time") >= start_of_day(since)),
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("cycles"),
            count_if(excess > 0).alias("over_cycles"),
            F.sum("usage_gb").alias("usage_gb"),
            F.sum(greatest(lit(0.0), -excess)).alias("unused_gb"),
            F.sum(greatest(lit(0.0), excess)).alias("excess_gb"),
        )
    )


def find_cap_crossings(
    traffic: DataFrame, hot_keys: DataFrame, cap_gb: float
) -> DataFrame:
    """Return the first record at which cumulative usage exceeds `cap_gb`, per card and month.

    `traffic` must contain distinct records with a positive `gb`. `hot_keys` lists the card and month
    combinations with too many records for one task.
    """
    order_cols = ["start_time", "record_id"]
    return (
        with_running_total(
            traffic,
            hot_keys.select(*CARD_MONTH_KEY),
            order_cols,
            "gb",
            truncate_to_hour("start_time"),
        )
        .filter(col("running_total") > cap_gb)
        .groupBy(*CARD_MONTH_KEY)
        .agg(
            F.min(struct(*order_cols)).alias("crossing"),
            F.max("group_total").alias("usage_gb"),
        )
        .select(
            *CARD_MONTH_KEY,
            col("crossing.record_id").alias("crossed_record_id"),
            col("crossing.start_time").alias("crossed_at"),
            "usage_gb",
        )
    )


def reconcile_billing(
    records: DataFrame,
    billing: DataFrame,
    current: DataFrame,
    history: DataFrame,
    max_array_cycles: int = MAX_ARRAY_INTERVALS,
) -> DataFrame:
    """Deduplicate records and add the card's `billed_products` as of each start time, plus a `finding`.

    A historical cycle has its own product and an exclusive end. The latest cycle has an inclusive end
    and applies to all products that the card is currently billed under.
    """

    def to_intervals(
        cycles: DataFrame, end: Column, product: Column, is_latest: bool
    ) -> DataFrame:
        label = struct(
            product.cast("string").alias("product_id"),
            lit(is_latest).alias("is_latest"),
        )
        return cycles.select(
            "imsi",
            _epoch_micros("cycle_time").alias("since"),
            end.alias("until"),
            label.alias("label"),
        )

    cycles = union_by_name(
        to_intervals(
            history, _epoch_micros("next_cycle_time"), col("product_id"), False
        ),
        to_intervals(current, _epoch_micros("cycle_end_time") + 1, lit(None), True),
    )
    card_rows = union_by_name(billing, current.select("imsi"), history.select("imsi"))
    known_cards = card_rows.groupBy("imsi").agg(
        collect_set("product_id").alias("card_products")
    )
    deduplicated = deduplicate_rows(records, "record_id")
    labeled = with_covering_labels(
        deduplicated,
        cycles,
        "imsi",
        _epoch_micros("start_time"),
        max_array_cycles,
        known_cards,
    )

    labels = col("labels")
    billed_products = col("billed_products")
    current_products = when(
        array_contains(labels["is_latest"], True), col("card_products")
    ).otherwise(array())
    finding = (
        when(isnull("card_products"), "unknown_card")
        .when(size(labels) == 0, "no_cycle")
        .when(size(billed_products) == 0, "no_product")
        .when(
            isnull("product_id") | ~array_contains(billed_products, col("product_id")),
            "other_product",
        )
        .when(size(billed_products) > 1, "several_products")
        .otherwise(MATCHED)
    )
    products = sort_array(
        array_union(array_compact(labels["product_id"]), current_products)
    )
    return labeled.withColumn("billed_products", products).select(
        *records.columns, finding.alias("finding"), billed_products
    )


def _epoch_micros(timestamp_col: str) -> Column:
    return timestamp_diff(
        "MICROSECOND", start_of_day(date(1970, 1, 1)), col(timestamp_col)
    )
