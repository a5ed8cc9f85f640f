"""Helpers for applying Python functions to a partition's Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamledger.operators.tasks import register_pickle_by_value

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, ArrayLike]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield column mappings that match `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    register_pickle_by_value()

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_on_label_change(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same label."""
    if len(labels):
        boundaries = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(labels)]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def rebatch_by_text_size(
    batches: Batches, text_column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `max_bytes` of text. Each row counts as at least 64 bytes and is never split."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch[text_column]).fill_null(0).to_numpy(), 64
        )
        yield from split_on_label_change(
            batch, np.cumsum(row_sizes, dtype=np.int64) // max_bytes
        )
