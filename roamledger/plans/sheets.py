"""Load vendor price sheet files into tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructField, StructType

from roamledger.operators.combine import union_by_name
from roamledger.sources.csv_files import read_csv, sanitize_column_names
from roamledger.sources.parquet import overwrite_table, read_table
from roamledger.sources.schemas import PRICE_SHEETS, TEXT

# Per-vendor mapping from price_sheets column to CSV header, in file order.
SHEET_HEADERS = {
    "a": {
        "country": "Territory",
        "carrier": "Network",
        "plmn": "MCC MNC",
        "price": "Data/MB (USD)",
    },
    "b": {
        "country": "Country/Area",
        "carrier": "Operator",
        "plmn": "mccmnc",
        "price": "price",
        "network_types": "Network（NSA 5G only）",
    },
    "c": {"country": "Country", "carrier": "Network ", "price": "Data (MB)"},
    "d": {
        "country": "Country",
        "carrier": "Operator",
        "band_low": "<250K (US$)\nAnnualized Revenue",
        "band_mid": "≥250K and <500K  (US$)\nAnnualized Revenue",
        "band_high": "≥500K (US$)\nAnnualized Revenue",
    },
    "e": {"carrier": "carrier", "plmn": "PLMN", "price": "price"},
}

SheetHeaders = Mapping[str, Mapping[str, str]]


def import_price_sheets(
    spark: SparkSession,
    files: Mapping[str, str],
    warehouse: str,
    headers: SheetHeaders = SHEET_HEADERS,
    line_ending: str = "\n",
) -> dict[str, DataFrame]:
    """Overwrite `<warehouse>/sheet_<name>` with each sheet's CSV data and return the tables.

    Column names are validated for all sheets before any table is written. `line_ending` is passed to
    Spark explicitly because auto-detection would pick up a line break inside a quoted header.
    """
    schemas = {sheet: _stored_schema(headers[sheet]) for sheet in files}
    tables = {}
    for sheet, path in files.items():
        raw_df = read_csv(
            spark, [path], _renamed_schema(headers[sheet]), lineSep=line_ending
        )
        tables[sheet] = overwrite_table(
            raw_df.toDF(*schemas[sheet].names), _sheet_path(warehouse, sheet)
        )
    return tables


def store_stacked_sheets(
    spark: SparkSession, warehouse: str, headers: SheetHeaders = SHEET_HEADERS
) -> DataFrame:
    """Union all imported sheets and overwrite `<warehouse>/price_sheets`, the input to the vendor price job."""
    sheet_dfs = [
        read_table(spark, _sheet_path(warehouse, sheet), _stored_schema(columns))
        .toDF(*columns)
        .withColumn("sheet", lit(sheet))
        for sheet, columns in headers.items()
    ]
    combined_df = union_by_name(*sheet_dfs).withColumn(
        "row_id", monotonically_increasing_id()
    )
    extra_fields = [
        field for field in combined_df.schema if field.name not in PRICE_SHEETS.names
    ]
    return overwrite_table(
        combined_df.to(StructType([*PRICE_SHEETS, *extra_fields])),
        f"{warehouse}/price_sheets",
    )


def profile_sheets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, non-null and distinct value counts for each column of each sheet."""

    def unpivot_sheet(sheet: str, df: DataFrame) -> DataFrame:
        string_values = array(*(col(name).cast("string") for name in df.columns))
        cell = explode(map_from_arrays(lit(df.columns), string_values)).alias(
            "column_name", "value"
        )
        # Add an all-null row with zero weight so that an empty sheet's columns still appear in the profile.
        padded_df = union_by_name(
            df.withColumn("_rows", lit(1)), df.sparkSession.sql("SELECT 0 AS _rows")
        )
        return padded_df.select(lit(sheet).alias("sheet"), cell, "_rows")

    return (
        union_by_name(*(unpivot_sheet(sheet, df) for sheet, df in tables.items()))
        .groupBy("sheet", "column_name")
        .agg(
            F.sum("_rows").alias("row_count"),
            count("value").alias("filled"),
            count_distinct("value").alias("distinct_values"),
        )
    )


def _sheet_path(warehouse: str, sheet: str) -> str:
    return f"{warehouse}/sheet_{sheet}"


def _renamed_schema(column_mapping: Mapping[str, str]) -> StructType:
    """Build a schema of the given price_sheets columns under their mapped names. Extra columns are strings."""
    types = {field.name: field.dataType for field in PRICE_SHEETS}
    return StructType(
        [
            StructField(name, types.get(column, TEXT))
            for column, name in column_mapping.items()
        ]
    )


def _stored_schema(headers: Mapping[str, str]) -> StructType:
    return _renamed_schema(
        dict(zip(headers, sanitize_column_names(list(headers.values()))))
    )
