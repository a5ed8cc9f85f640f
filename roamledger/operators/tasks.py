"""Helpers for applying a numeric kernel to many groups of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import roamledger

# A group's columns, keyed by name. A column of equal-length arrays becomes a matrix with one row per record.
Group = Mapping[str, np.ndarray]
Result = Mapping[str, ArrayLike]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(roamledger)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a small but compute-heavy stage whose partitions AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    kernel: Callable[[Group], Result],
    output_schema: StructType,
    num_waves: int = 1,
) -> DataFrame:
    """Apply `kernel` to each group, sorted by `order_by`, and return the keys and the `output_schema` columns.

    Each group must fit in a task's memory, so `keys` must bound the group size. `num_waves` multiplies
    the task count, which balances the load when groups take seconds each.
    """
    schema = StructType([*(df.schema[name] for name in keys), *output_schema])
    arrow_schema = to_arrow_schema(schema)
    register_pickle_by_value()

    def apply_kernel(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(order_by)
        result = kernel(
            {
                name: _to_numpy(table[name].combine_chunks())
                for name in table.column_names
            }
        )
        columns = [result[name] for name in output_schema.names]
        return pa.table(
            [*(pa.repeat(value, len(columns[0])) for value in key), *columns],
            schema=arrow_schema,
        )

    return (
        df.repartition(num_waves * task_count(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(apply_kernel, schema)
    )


def iter_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Group]]:
    """Yield each row as a single-row batch, together with its values keyed by column name."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            row = batch.slice(row_index, 1)
            yield row, {name: _to_numpy(row[name])[0] for name in row.schema.names}


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        items = _to_numpy(column.flatten())
        return items.reshape(len(column), -1, *items.shape[1:])
    return column.to_numpy(zero_copy_only=False)
