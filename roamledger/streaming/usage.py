"""Streaming jobs over usage records.

Each job incrementally updates a result table. No watermarks are used, because billing can't drop
late records. Streaming state would then never expire, so the queries are stateless: totals and
seen record IDs are stored in tables partitioned by month, where old partitions are pruned on read.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, trunc, when

from roamledger.functions.dates import truncate_to_hour
from roamledger.functions.numbers import record_usage_gb
from roamledger.operators.cards import CARD_MONTH_KEY, find_cap_crossings
from roamledger.operators.combine import skew_join
from roamledger.operators.products import is_billable
from roamledger.operators.running import LARGE_GROUP_ROWS
from roamledger.operators.usage import ROAMING, is_in_usage_month, join_country_codes
from roamledger.plans.books import MonthlyAccounts
from roamledger.rules import DEFAULT_RULES, FAIR_USE_GB, BillingRules
from roamledger.sources.parquet import overwrite_table
from roamledger.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    USAGE_MONTH,
    schema_of,
)
from roamledger.sources.scratch import materialize
from roamledger.sources.tables import SourceTables
from roamledger.streaming.jobs import RunningJob, Sink, start_streaming_job
from roamledger.streaming.tables import (
    LEDGER_SCHEMA,
    BatchTable,
    UpsertTable,
    TotalsTable,
    deduplicate_across_batches,
    key_bucket,
)

# Purchased traffic counts as exhausted only when usage exceeds it by more than this tolerance.
EXHAUSTION_MARGIN_GB = 1e-6

MONTH_TO_DATE_SCHEMA = schema_of(
    usage_year=INT,
    usage_month=INT,
    product_id=TEXT,
    country_code=TEXT,
    is_local=INT,
    records=BIGINT,
    usage_gb=DOUBLE,
)
HOURLY_SCHEMA = schema_of(
    country_code=TEXT,
    hour_start=TIMESTAMP,
    records=BIGINT,
    roaming_records=BIGINT,
    usage_gb=DOUBLE,
    month_start=DATE,
)
ALERT_SCHEMA = schema_of(
    imsi=TEXT,
    usage_year=INT,
    usage_month=INT,
    crossed_record_id=BIGINT,
    crossed_at=TIMESTAMP,
    usage_gb=DOUBLE,
)
UTILIZATION_SCHEMA = schema_of(
    product_id=TEXT,
    purchased_gb=DOUBLE,
    usage_gb=DOUBLE,
    utilization=DOUBLE,
    exhausted_day=INT,
    month_start=DATE,
)
_CARD_TOTAL_SCHEMA = schema_of(
    imsi=TEXT, usage_year=INT, usage_month=INT, gb=DOUBLE, records=BIGINT
)
_CARD_TRAFFIC_SCHEMA = schema_of(
    imsi=TEXT,
    usage_year=INT,
    usage_month=INT,
    record_id=BIGINT,
    start_time=TIMESTAMP,
    gb=DOUBLE,
)
_PRODUCT_DAY_SCHEMA = schema_of(
    product_id=TEXT, usage_day=INT, usage_gb=DOUBLE, month_start=DATE
)


def month_to_date_table(path: str) -> BatchTable:
    """Return the result table of `month_to_date_usage`."""
    keys = [*USAGE_MONTH, "product_id", "country_code", "is_local"]
    return TotalsTable(path, MONTH_TO_DATE_SCHEMA, USAGE_MONTH, keys)


def hourly_table(path: str) -> BatchTable:
    """Return the result table of `hourly_country_usage`."""
    return TotalsTable(
        path,
        HOURLY_SCHEMA,
        ["month_start"],
        ["month_start", "country_code", "hour_start"],
    )


def alert_table(path: str) -> BatchTable:
    """Return the result table of `card_cap_alerts`."""
    return UpsertTable(
        path, ALERT_SCHEMA, USAGE_MONTH, CARD_MONTH_KEY, key_bucket("imsi")
    )


def utilization_table(path: str) -> BatchTable:
    """Return the result table of `product_utilization`."""
    return UpsertTable(
        path, UTILIZATION_SCHEMA, ["month_start"], ["month_start", "product_id"]
    )


def month_to_date_usage(
    records: DataFrame,
    tables: SourceTables,
    sink: Sink,
    rules: BillingRules = DEFAULT_RULES,
) -> RunningJob:
    """Maintain record counts and usage totals by month, billable product, country and is_local.

    The product table is joined after aggregation, to avoid shuffling raw records by product.
    """
    table = month_to_date_table(sink.table_path)
    billable_df = tables["sim_products"].filter(is_billable(rules))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(*table.keys).agg(
            count("*").alias("records"), F.sum("gb").alias("usage_gb")
        )
        table.write(totals_df.join(billable_df, "product_id", "left_semi"), batch_id)

    usage_df = records.join(
        tables["network_countries"].select("mcc", "country_code"), "mcc"
    )
    return start_streaming_job(
        usage_df.select(*table.keys, record_usage_gb().alias("gb")),
        table,
        sink,
        write_batch,
    )


def hourly_country_usage(
    records: DataFrame, tables: SourceTables, sink: Sink
) -> RunningJob:
    """Maintain record counts and usage by country and session start hour, deduplicating redelivered records."""
    table = hourly_table(sink.table_path)
    networks_df = tables["network_countries"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = (
            join_country_codes(
                deduplicate_across_batches(batch_df, batch_id, sink.state_path),
                networks_df,
                "left",
            )
            .withColumns(
                {
                    "month_start": trunc("start_time", "month"),
                    "hour_start": truncate_to_hour("start_time"),
                }
            )
            .groupBy(*table.keys)
            .agg(
                count("*").alias("records"),
                count_if(col("is_local") == ROAMING).alias("roaming_records"),
                F.sum("gb").alias("usage_gb"),
            )
        )
        table.write(hourly_df, batch_id)

    usage_df = records.select(
        *LEDGER_SCHEMA.names,
        "mcc",
        "is_local",
        "start_time",
        record_usage_gb().alias("gb"),
    )
    return start_streaming_job(usage_df, table, sink, write_batch)


def card_cap_alerts(
    records: DataFrame, sink: Sink, cap_gb: float = FAIR_USE_GB
) -> RunningJob:
    """Maintain one alert per card and month with usage above `cap_gb`, identifying the record that crossed the cap.

    A card's history is reread only when it first exceeds the cap, or when a late record starts
    at or before the recorded crossing and could therefore change it.
    """
    alerts = alert_table(sink.table_path)
    state_path = sink.state_path
    card_bucket = key_bucket("imsi")
    totals = TotalsTable(
        f"{state_path}/totals",
        _CARD_TOTAL_SCHEMA,
        USAGE_MONTH,
        CARD_MONTH_KEY,
        card_bucket,
    )
    history = BatchTable(
        f"{state_path}/traffic",
        _CARD_TRAFFIC_SCHEMA,
        USAGE_MONTH,
        ["record_id"],
        card_bucket,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = deduplicate_across_batches(batch_df, batch_id, state_path)
        batch_totals_df = new_records_df.groupBy(*CARD_MONTH_KEY).agg(
            F.sum("gb").alias("gb"),
            count("*").alias("records"),
            F.min("start_time").alias("earliest"),
        )
        history.write(new_records_df, batch_id)
        totals.write(batch_totals_df, batch_id)
        over_cap_df = (
            batch_totals_df.select(*CARD_MONTH_KEY, "earliest")
            .join(
                totals.look_up(new_records_df, batch_id + 1).filter(col("gb") > cap_gb),
                CARD_MONTH_KEY,
            )
            .join(alerts.look_up(new_records_df, batch_id), CARD_MONTH_KEY, "left")
            .withColumn(
                "is_settled", coalesce(col("earliest") > col("crossed_at"), lit(False))
            )
        )
        over_cap_df = overwrite_table(over_cap_df, f"{state_path}/over_cap")
        updates_df = (
            over_cap_df.filter("is_settled")
            .withColumn("usage_gb", col("gb"))
            .select(*ALERT_SCHEMA.names)
        )
        recompute_df = over_cap_df.filter(~col("is_settled"))
        traffic_df = skew_join(
            history.look_up(recompute_df, batch_id + 1),
            recompute_df,
            CARD_MONTH_KEY,
            "left_semi",
        )
        crossings_df = find_cap_crossings(
            traffic_df, recompute_df.filter(col("records") >= LARGE_GROUP_ROWS), cap_gb
        )
        alerts.write(updates_df.unionByName(crossings_df), batch_id)

    usage_df = records.select(
        *LEDGER_SCHEMA.names, "imsi", "start_time", record_usage_gb().alias("gb")
    )
    return start_streaming_job(
        usage_df.filter(col("imsi").isNotNull() & (col("gb") > 0)),
        alerts,
        sink,
        write_batch,
    )


def product_utilization(
    records: DataFrame,
    tables: SourceTables,
    run_date: date,
    sink: Sink,
    rules: BillingRules = DEFAULT_RULES,
) -> RunningJob:
    """Maintain each product's utilization of purchased traffic and its exhaustion day for the month of `run_date`.

    Purchases are snapshotted once at job start, as of `run_date`. Each month needs its own sink.
    """
    accounts = MonthlyAccounts(tables, run_date, rules)
    purchased_df = accounts.purchased.filter(col("purchased_gb") > 0).select(
        "product_id", "purchased_gb"
    )
    purchased_df = materialize(purchased_df, "purchased_traffic")
    table = utilization_table(sink.table_path)
    product_bucket = key_bucket("product_id")
    keys = [*table.keys, "usage_day"]
    daily_totals = TotalsTable(
        f"{sink.state_path}/days",
        _PRODUCT_DAY_SCHEMA,
        table.partition,
        keys,
        product_bucket,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = batch_df.groupBy(*keys).agg(F.sum("gb").alias("usage_gb"))
        batch_totals_df = overwrite_table(batch_totals_df, f"{sink.state_path}/added")
        daily_totals.write(batch_totals_df, batch_id)
        daily_df = daily_totals.look_up(batch_totals_df, batch_id + 1).join(
            batch_totals_df, "product_id", "left_semi"
        )
        table.write(
            _summarize_exhaustion(daily_df.join(purchased_df, "product_id")), batch_id
        )

    usage_df = (
        records.filter(is_in_usage_month(accounts.month))
        .join(tables["network_countries"].select("mcc"), "mcc")
        .select(
            lit(accounts.month.first_day).alias("month_start"),
            "product_id",
            "usage_day",
            record_usage_gb().alias("gb"),
        )
    )
    return start_streaming_job(usage_df, table, sink, write_batch)


def _summarize_exhaustion(daily_df: DataFrame) -> DataFrame:
    """Return each product's total usage, its utilization and the first day it exceeded its purchased traffic.

    The input holds at most one month of daily rows per product.
    """
    cumulative_gb = F.sum("usage_gb").over(
        Window.partitionBy("product_id").orderBy("usage_day")
    )
    return (
        daily_df.withColumn(
            "is_over", cumulative_gb - col("purchased_gb") > EXHAUSTION_MARGIN_GB
        )
        .groupBy("month_start", "product_id", "purchased_gb")
        .agg(
            F.sum("usage_gb").alias("usage_gb"),
            F.min(when(col("is_over"), col("usage_day"))).alias("exhausted_day"),
        )
        .filter(col("usage_gb").isNotNull())
        .withColumn("utilization", col("usage_gb") / col("purchased_gb"))
    )
