"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roamledger.queries.statements import load_statements
from roamledger.sources.schemas import SOURCE_SCHEMAS

SQL_STATEMENTS = load_statements()

# Source tables with a unique key, which never contain duplicate rows.
KEYED_TABLES = {
    "sim_products",
    "fee_tiers",
    "price_sheets",
    "sim_stock",
    "purchase_plans",
}


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return its task metrics from the Spark event log."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    action()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as events:
        events.seek(start_offset)
        tasks = [
            json.loads(line)
            for line in events
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    return [task["Task Metrics"] for task in tasks if "Task Metrics" in task]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in collect_task_metrics(spark, action)
    )


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with a source table's schema, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables and return their folder. Tables not provided are written empty."""
    assert set(tables) <= set(SOURCE_SCHEMAS)
    for table in SOURCE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each source table in `folder`."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def to_sorted_rows(table: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return non_float_key, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    connection = connect_duckdb(folder)
    expected = connection.sql(statement)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())
