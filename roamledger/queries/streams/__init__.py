"""Streaming queries that process all available usage records and return the sink table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roamledger.queries import RUN_DATE
from roamledger.sources.scratch import scratch_path
from roamledger.sources.tables import ParquetTables
from roamledger.streaming import usage as streams
from roamledger.streaming.jobs import Sink


def stream_month_to_date_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate record counts and usage by month, billable product, country and `is_local`."""
    tables = ParquetTables(spark, folder)
    return streams.month_to_date_usage(
        tables.stream("usage_records"), tables, _create_scratch_sink(spark)
    ).final_rows()


def stream_hourly_country_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by country and session start hour, deduplicating redelivered records."""
    tables = ParquetTables(spark, folder)
    job = streams.hourly_country_usage(
        tables.stream("usage_records"), tables, _create_scratch_sink(spark)
    )
    return job.final_rows().drop("month_start")


def stream_card_cap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per card and month in which usage exceeded the fair-use cap."""
    records = ParquetTables(spark, folder).stream("usage_records")
    return streams.card_cap_alerts(records, _create_scratch_sink(spark)).final_rows()


def stream_product_utilization(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the utilization of each product's purchased traffic and the date it was exhausted."""
    tables = ParquetTables(spark, folder)
    job = streams.product_utilization(
        tables.stream("usage_records"), tables, run_date, _create_scratch_sink(spark)
    )
    return job.final_rows().drop("month_start")


def _create_scratch_sink(spark: SparkSession) -> Sink:
    folder = scratch_path(spark, "stream")
    return Sink(f"{folder}/table", f"{folder}/state")
