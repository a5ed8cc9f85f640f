"""Billing cycles: how many packages of each product a month pays for.

One product can own a large share of all cards. So cards are joined by card and counted with
map-side aggregation, and product terms are attached only to the counts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    trunc,
    when,
)

from roamledger.functions.dates import Month, cast_to_date
from roamledger.operators.combine import skew_join, union_by_name
from roamledger.operators.products import billing_days, package_value

# A product whose cards share one or two cycles in a month is bought in batches, so whole packages
# count. With more cycles the cards renew one by one, and packages are pro-rated by day.
MAX_FEW_CYCLES = 2
FEW_CYCLES = "few"
MANY_CYCLES = "many"


def cycle_cards(
    card_billing: DataFrame, card_cycles: DataFrame, month: Month
) -> DataFrame:
    """The distinct (imsi, product_id, cycle_time, cycle_end_time) of the cycles that touch `month`."""
    ends_here = month.holds("cycle_end_time")
    runs_in = month.shift(-1).holds("cycle_time") & ends_here
    starts_here = month.holds("cycle_time") & (
        ends_here | month.shift(1).holds("cycle_end_time")
    )
    # Repeats go before the join, where they would multiply.
    cycles = card_cycles.filter(runs_in | starts_here).select(
        "imsi", "cycle_time", "cycle_end_time"
    )
    cards = card_billing.filter(col("product_id").isNotNull()).select(
        "imsi", "product_id"
    )
    return skew_join(cards.distinct(), cycles.distinct(), ["imsi"])


def current_cycles(cards: DataFrame, month: Month) -> DataFrame:
    """Per product and cycle of `cycle_cards`: its `cards`, and the `active_days` it has in `month`."""
    days_from_start = month.length - dayofmonth("cycle_time") + 1
    active_days = when(month.holds("cycle_time"), days_from_start).otherwise(
        dayofmonth("cycle_end_time")
    )
    return (
        cards.groupBy("product_id", "cycle_time", "cycle_end_time")
        .agg(count("*").alias("cards"))
        .withColumn("active_days", active_days)
    )


def carried_cycles(cycle_history: DataFrame, month: Month) -> DataFrame:
    """Per product and ended cycle begun in the month before: its `cards` and `tail_days` in `month`."""
    return (
        cycle_history.filter(
            month.shift(-1).holds("cycle_time") & month.holds("next_cycle_time")
        )
        .groupBy("product_id", "cycle_time", "next_cycle_time")
        .agg(count_distinct("imsi").alias("cards"))
        .withColumn("tail_days", dayofmonth("next_cycle_time") - 1)
    )


def cycle_counts(current: DataFrame) -> DataFrame:
    """The `cycle_count` of each product in `current_cycles`."""
    return current.groupBy("product_id").agg(count("*").alias("cycle_count"))


def prorate_cycles(cycles: DataFrame, days: str, terms: DataFrame) -> DataFrame:
    """The cycles joined with `terms`, plus the traffic and cost of the days in column `days`."""
    packages = col(days) / col("billing_days") * col("cards")
    return skew_join(cycles, terms, ["product_id"]).withColumns(package_value(packages))


def cycle_summary(
    cards: DataFrame,
    current: DataFrame,
    carried: DataFrame,
    run_dates: Sequence[date],
    terms: DataFrame,
) -> DataFrame:
    """One row per run date and product of `terms` with a current cycle, holding all that billing needs.

    `cycle_class` tells how the product is billed. For few cycles, `first_cycle` and `last_cycle` are
    all there are, with `distinct_cards` between them. For many, the month accrues the cycles that cover
    the run date and the tails carried in: `accrued_cards` and `card_days` sum them, and `accrued_cycles`
    counts those with a day.

    Cycles are first summed per stretch of run dates that they cover, of which a month has a bounded number.
    A product is repeated for the run dates last, so nothing is sorted or joined once per run date.
    """
    distinct_cards = cards.groupBy("product_id").agg(
        count_distinct("imsi").alias("distinct_cards")
    )
    cycles = union_by_name(
        current.withColumn("is_current", lit(True)),
        carried.withColumn("is_current", lit(False)),
    )
    is_current = col("is_current")
    days = coalesce("active_days", "tail_days")
    since = greatest(when(is_current, cast_to_date("cycle_time")), lit(min(run_dates)))
    until = least(when(is_current, cast_to_date("cycle_end_time")), lit(max(run_dates)))
    cycle = when(is_current, struct("cycle_time", "cycle_end_time", "cards"))
    products = (
        cycles.groupBy("product_id", since.alias("since"), until.alias("until"))
        .agg(
            count_if(is_current).alias("cycle_count"),
            F.min(cycle).alias("first_cycle"),
            F.max(cycle).alias("last_cycle"),
            count_if(days > 0).alias("cycles"),
            F.sum("cards").alias("cards"),
            F.sum(days * col("cards")).alias("card_days"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("cycle_count").alias("cycle_count"),
            F.min("first_cycle").alias("first_cycle"),
            F.max("last_cycle").alias("last_cycle"),
            collect_list(
                struct("since", "until", "cycles", "cards", "card_days")
            ).alias("stretches"),
        )
        .filter(col("cycle_count") > 0)
    )
    accruing = F.filter(
        "stretches",
        lambda stretch: col("run_date").between(stretch["since"], stretch["until"]),
    )

    def accrued(name: str) -> Column:
        return aggregate(
            col("accruing")[name],
            lit(0).cast("bigint"),
            lambda total, part: total + part,
        )

    accrues = size("accruing") > 0
    has_few = col("cycle_count") <= MAX_FEW_CYCLES
    return (
        products.join(distinct_cards, "product_id", "left")
        .join(terms, "product_id")
        .withColumn("run_date", _explode_run_dates(run_dates))
        .withColumn("accruing", accruing)
        .select(
            "product_id",
            "run_date",
            "cycle_count",
            "first_cycle",
            "last_cycle",
            accrued("cycles").alias("accrued_cycles"),
            when(accrues, accrued("cards")).alias("accrued_cards"),
            when(accrues, accrued("card_days")).alias("card_days"),
            when(has_few, FEW_CYCLES).otherwise(MANY_CYCLES).alias("cycle_class"),
            "distinct_cards",
            *terms.drop("product_id").columns,
        )
    )


def purchased_traffic(summary: DataFrame) -> DataFrame:
    """The `cards` and `purchased_gb` of each row of a `cycle_summary` joined with product terms.

    With few cycles, a card that is in both buys one package. A many-cycle product that accrues
    nothing has no row.
    """
    paid_cards = when(_has_few_cycles(), col("distinct_cards")).otherwise(
        col("accrued_cards")
    )
    return summary.filter(paid_cards.isNotNull()).select(
        "run_date",
        "product_id",
        "cycle_class",
        paid_cards.alias("cards"),
        (_billable_packages(paid_cards) * col("package_gb")).alias("purchased_gb"),
    )


def package_charges(summary: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """What the month's packages cost, from a `cycle_summary` joined with product terms.

    A product with few cycles has a row for each, described by `cycle`; one with many has a single
    row. Charges that buy no traffic are left out. `per` names further keys to keep, such as `run_date`.
    """
    batches = when(
        _has_few_cycles(), array_distinct(array("first_cycle", "last_cycle"))
    )
    return (
        summary.withColumn("cycle", explode_outer(batches))
        .withColumns(package_value(_billable_packages(col("cycle.cards"))))
        .filter(col("traffic_gb") > 0)
        .select(
            *per,
            "product_id",
            "cycle_class",
            "cycle",
            "accrued_cycles",
            "traffic_gb",
            "cost_usd",
        )
    )


def monthly_accrual(cycle_history: DataFrame, terms: DataFrame) -> DataFrame:
    """Ended cycles of the products in `terms`, pro-rated over the calendar months that they cover."""
    first_day = cast_to_date("cycle_time")
    last_day = date_sub(cast_to_date("next_cycle_time"), 1)
    months = sequence(
        trunc(first_day, "month"), trunc(last_day, "month"), expr("interval 1 month")
    )
    month_end = F.last_day("month_start")
    covered_days = (
        datediff(least(last_day, month_end), greatest(first_day, "month_start")) + 1
    )
    value = package_value(col("card_days") / billing_days(dayofmonth(month_end)))
    return (
        cycle_history.filter(first_day <= last_day)
        .distinct()
        .withColumn("month_start", explode(months))
        .groupBy("product_id", "month_start")
        .agg(
            count_distinct("imsi").alias("cards"),
            F.sum(covered_days).alias("card_days"),
        )
        .join(terms, "product_id")
        .withColumns(value)
        .select("product_id", "month_start", "cards", "card_days", *value)
    )


def _explode_run_dates(run_dates: Sequence[date]) -> Column:
    """One row per run date. A single date stays a constant, which drops out of join keys."""
    return lit(run_dates[0]) if len(run_dates) == 1 else explode(lit(list(run_dates)))


def _has_few_cycles() -> Column:
    return col("cycle_class") == FEW_CYCLES


def _billable_packages(batch_cards: Column) -> Column:
    """Packages paid for: a month's worth per card with few cycles, the accrued days' worth with many."""
    whole_month = batch_cards * col("cycle_ratio")
    return when(_has_few_cycles(), whole_month).otherwise(
        col("card_days") / col("billing_days")
    )
