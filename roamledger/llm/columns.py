"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from roamledger.functions.text import named
from roamledger.operators.tasks import task_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FILTER_BUCKETS = 1 << 20
_COPIES_PER_CHUNK = 4096


def text_or_empty(column_name: str) -> Column:
    return coalesce(named(column_name), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite join key from the document id and a hash of its text."""
    return struct(
        named(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def eval_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once per row.

    The optimizer may inline a named column into a lambda or filter, causing it to be recomputed
    for each element or reference. Lambda variables are never inlined.
    """
    return transform(array(expr), lambda x: func(x))[0]


def array_prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return eval_once(
        values,
        lambda xs: aggregate(
            sequence(lit(0), log2(size(xs) + 1).cast("int")), xs, scan_step
        ),
    )


def pack_passthrough_columns(column_names: Sequence[str]) -> Column:
    """Pack passthrough columns into a `carried` struct to avoid name collisions with intermediate columns."""
    return struct(*(named(name) for name in column_names)).alias("carried")


def unpack_passthrough_columns(
    df: DataFrame, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Select the fields of `carried` followed by `result_columns`, which replace fields with the same name."""
    passthrough_names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in result_columns.items()),
    )


def replicate_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Replicate each row `count_column` times, numbering the copies from 0 in `index_column`.

    Counts must be positive. A row's copies are distributed across tasks in chunks.
    """
    last_index = col(count_column) - 1
    chunks_df = df.withColumn(
        index_column, explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    copy_indices = sequence(
        index_column, least(col(index_column) + _COPIES_PER_CHUNK - 1, last_index)
    )
    return (
        chunks_df.repartition(task_count(df.sparkSession))
        .withColumn(index_column, explode(copy_indices))
        .drop(count_column)
    )


def prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> DataFrame:
    """Prefilter `df` to rows whose `join_key` may be in `keys_df`, to reduce the size of a downstream shuffle.

    False positives are possible, but no matching row is dropped. Only hash buckets are broadcast,
    at most about a million regardless of the size of `keys_df`.
    """
    bucket = pmod(xxhash64(join_key), lit(_FILTER_BUCKETS))
    buckets_df = keys_df.select(bucket.alias("wanted_bucket")).distinct()
    return df.join(broadcast(buckets_df), bucket == col("wanted_bucket"), "left_semi")
