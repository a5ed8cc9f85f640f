"""Ingest delivered usage files into the day-partitioned usage table and quarantine invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from roamledger.functions.numbers import parse_number, record_usage_gb
from roamledger.operators.combine import skew_join, union_by_name, deduplicate_rows
from roamledger.operators.usage import has_valid_local_flag
from roamledger.sources.csv_files import read_csv
from roamledger.sources.parquet import (
    cluster_for_write,
    iter_partition_paths,
    read_partitions,
    read_table,
)
from roamledger.sources.schemas import (
    TEXT,
    USAGE_DAY,
    USAGE_MONTH,
    USAGE_RECORDS,
    schema_of,
)
from roamledger.sources.scratch import materialize
from roamledger.sources.tables import SourceTables

ACCEPTED_STATUS = "accepted"

# Columns that all downstream jobs assume are non-null.
MANDATORY_COLUMNS = ["record_id", "start_time", "received_at", *USAGE_DAY]

_DELIVERY_SCHEMA = StructType([*USAGE_RECORDS, *schema_of(bad_line=TEXT)])
QUARANTINE_SCHEMA = StructType([*_DELIVERY_SCHEMA, *schema_of(status=TEXT)])


def read_deliveries(
    spark: SparkSession, input_paths: Sequence[str], *, single_line: bool = False
) -> DataFrame:
    """Read records from CSV files or directories. `bad_line` holds the text of corrupt or incomplete records."""
    raw_records = read_csv(
        spark,
        input_paths,
        _DELIVERY_SCHEMA,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="bad_line",
        recursiveFileLookup="true",
        multiLine=str(not single_line),
    )
    is_incomplete = greatest(*map(isnull, MANDATORY_COLUMNS))
    incomplete_line = when(is_incomplete, to_csv(struct(*USAGE_RECORDS.names)))
    return raw_records.withColumn("bad_line", coalesce("bad_line", incomplete_line))


def with_validation_status(
    records: DataFrame, products: DataFrame, networks: DataFrame
) -> DataFrame:
    """Add a `status` column with each record's first failed validation check, or 'accepted'.

    `records` is scanned twice, first to find product ids missing from the catalogue. These are usually few
    enough to broadcast regardless of the catalogue's size, which avoids shuffling the records.
    """
    status = (
        when(col("bad_line").isNotNull(), "malformed")
        .when(isnull("up_bytes") | isnull("down_bytes"), "bad_flux")
        .when(least("up_bytes", "down_bytes") < 0, "negative_flux")
        .when(isnull("product_id") | col("is_unlisted"), "unknown_product")
        .when(col("known_mcc").isNull(), "unknown_mcc")
        .when(~has_valid_local_flag(), "bad_flag")
        .otherwise(ACCEPTED_STATUS)
    )
    product_ids = union_by_name(
        records.select("product_id"),
        products.select("product_id", lit(True).alias("is_listed")),
    )
    unknown_products = product_ids.groupBy("product_id").agg(
        (count("is_listed") == 0).alias("is_unlisted")
    )
    unknown_products = materialize(
        unknown_products.filter("is_unlisted").hint("rebalance"), "unlisted_products"
    )
    known_networks = networks.select("mcc", lit(True).alias("known_mcc")).distinct()
    with_product = skew_join(records, unknown_products, ["product_id"], "left")
    return (
        skew_join(with_product, known_networks, ["mcc"], "left")
        .withColumns(
            {
                "up_bytes": parse_number("up_flux"),
                "down_bytes": parse_number("down_flux"),
            }
        )
        .select(*records.columns, status.alias("status"))
    )


def ingest_usage_files(
    tables: SourceTables,
    input_paths: Sequence[str],
    usage_path: str,
    quarantine_path: str,
    *,
    single_line: bool = False
) -> DataFrame:
    """Append records from CSV files or directories to the usage table or the quarantine table.

    Records already in either table are skipped. Duplicates share a usage day, so only ids from the
    delivered days are looked up. The load is therefore idempotent and safe to retry, provided that
    loads don't run concurrently. Returns the `build_ingest_report` summary for the delivered days.

    Set `single_line` only if no field contains a line break; it lets Spark split large files across tasks.
    """
    incoming = materialize(
        read_deliveries(tables.spark, input_paths, single_line=single_line), "delivery"
    )
    validated = with_validation_status(
        incoming, tables["sim_products"], tables["network_countries"]
    )
    validated = deduplicate_rows(validated, "record_id")
    existing = _read_loaded_for_delivery_days(incoming, usage_path, quarantine_path)
    # A malformed record may have no id, so also match on its text.
    join_condition = [
        validated[column].eqNullSafe(existing[column])
        for column in ("record_id", "bad_line")
    ]
    new_records = validated.join(existing, join_condition, "left_anti")
    accepted = new_records.filter(col("status") == ACCEPTED_STATUS).select(
        *USAGE_RECORDS.names
    )
    cluster_for_write(accepted, USAGE_DAY).write.parquet(
        usage_path, mode="append", partitionBy=USAGE_DAY
    )
    rejected = new_records.filter(col("status") != ACCEPTED_STATUS)
    cluster_for_write(rejected, USAGE_MONTH).write.parquet(
        quarantine_path, mode="append", partitionBy=USAGE_MONTH
    )
    return _aggregate_by_day_and_status(
        _read_loaded_for_delivery_days(incoming, usage_path, quarantine_path)
    )


def read_loaded_records(
    spark: SparkSession, usage_path: str, quarantine_path: str
) -> DataFrame:
    """Return the union of the usage and quarantine tables, with each record's `status`."""
    accepted = read_table(spark, usage_path, USAGE_RECORDS)
    return _union_with_quarantine(
        accepted, read_table(spark, quarantine_path, QUARANTINE_SCHEMA)
    )


def build_ingest_report(
    spark: SparkSession, usage_path: str, quarantine_path: str
) -> DataFrame:
    """Return the stored record count and total usage per usage day and status."""
    return _aggregate_by_day_and_status(
        read_loaded_records(spark, usage_path, quarantine_path)
    )


def _read_loaded_for_delivery_days(
    incoming: DataFrame, usage_path: str, quarantine_path: str
) -> DataFrame:
    spark = incoming.sparkSession
    accepted = read_partitions(
        spark, usage_path, USAGE_RECORDS, iter_partition_paths(incoming, USAGE_DAY)
    )
    monthly_quarantine = read_partitions(
        spark,
        quarantine_path,
        QUARANTINE_SCHEMA,
        iter_partition_paths(incoming, USAGE_MONTH),
    )
    days = incoming.select(struct(*USAGE_DAY).alias("day")).distinct()
    quarantined = skew_join(
        monthly_quarantine.withColumn("day", struct(*USAGE_DAY)),
        days,
        ["day"],
        "left_semi",
    )
    return _union_with_quarantine(accepted, quarantined.drop("day"))


def _union_with_quarantine(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    return quarantined.unionByName(
        accepted.withColumn("status", lit(ACCEPTED_STATUS)), allowMissingColumns=True
    )


def _aggregate_by_day_and_status(records: DataFrame) -> DataFrame:
    grouped = records.groupBy(*USAGE_DAY, "status")
    return grouped.agg(
        count("*").alias("records"), F.sum(record_usage_gb()).alias("usage_gb")
    )
