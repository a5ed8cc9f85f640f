"""Merge-on-read tables for streaming jobs. Each micro-batch writes only its own changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, lit, max_by, pmod, unix_date
from pyspark.sql.types import StructType

from roamledger.functions.dates import cast_to_date
from roamledger.sources.folders import Folder
from roamledger.sources.parquet import (
    overwrite_table,
    iter_partition_paths,
    read_partitions,
)
from roamledger.sources.schemas import BIGINT, INT, TIMESTAMP, USAGE_MONTH, schema_of

# Compaction fan-in: the number of change folders at one level that are merged into one at the next.
MERGED_AT_ONCE = 16
KEY_BUCKETS = 1024

# Columns required to check records against the deduplication ledger.
LEDGER_SCHEMA = schema_of(
    record_id=BIGINT, received_at=TIMESTAMP, usage_year=INT, usage_month=INT
)

_ROWS_PER_PAGE = 500
_BATCH_MARKER_PREFIX = "_batch-"


def key_bucket(key: str) -> Column:
    return pmod(F.hash(key), lit(KEY_BUCKETS))


@dataclass(frozen=True)
class BatchTable:
    """A table to which each micro-batch appends one folder. Every batch from 0 on must write, even if empty.

    Tiered compaction periodically merges the latest folders into the current batch's folder, so the folder
    count grows logarithmically. A batch overwrites only an inactive folder and is committed once its marker
    exists. An interrupted write therefore loses no data, and replaying a batch is idempotent.

    Folders are partitioned by `partition`, such as the month. Within a partition, rows are sorted by
    `bucket`, an integer expression, so a lookup reads only the Parquet pages of the buckets it needs.
    """

    path: str
    schema: StructType
    partition: Sequence[str]
    keys: Sequence[str] = ()
    bucket: Column | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a micro-batch's rows or changes, compacting earlier folders when due."""
        spark = df.sparkSession
        old_folders = _active_folders(batch_id)
        new_folders = _active_folders(batch_id + 1)
        if self._batches_written(spark) not in (batch_id, batch_id + 1):
            raise ValueError(
                f"the table at {self.path} doesn't belong to a stream that is at batch {batch_id}"
            )
        df = df.select(*self.schema.names, lit(batch_id).cast("bigint").alias("batch"))
        if folders_to_compact := [
            folder for folder in old_folders if folder not in new_folders
        ]:
            df = self._merged(
                self._stored(spark, folders_to_compact).drop("bucket").unionByName(df)
            )
        if self.bucket is not None:
            sort_cols = [*self.partition, "bucket"]
            repartitioned_df = df.withColumn("bucket", self.bucket).repartitionByRange(
                *sort_cols, *self.keys
            )
            df = repartitioned_df.sortWithinPartitions(*sort_cols)
        writer = df.write.partitionBy(*self.partition).option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        )
        writer.parquet(f"{self.path}/{new_folders[-1]}", mode="overwrite")
        Folder(spark, f"{self.path}/{new_folders[-1]}").touch(
            f"{_BATCH_MARKER_PREFIX}{batch_id}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table as of the last committed batch."""
        changes_df = self._stored(spark, _active_folders(self._batches_written(spark)))
        return self._merged(changes_df).select(*self.schema.names)

    def look_up(self, keys_df: DataFrame, n_batches: int) -> DataFrame:
        """Return all rows in the partitions and buckets of `keys_df`, as of the first `n_batches` batches."""
        folders, buckets = [], []
        if n_batches:
            partitions = iter_partition_paths(keys_df, self.partition)
            folders = [
                f"{folder}/{partition}"
                for partition in partitions
                for folder in _active_folders(n_batches)
            ]
            buckets = sorted(
                row[0] for row in keys_df.select(self.bucket).distinct().collect()
            )
        changes_df = self._stored(keys_df.sparkSession, folders).filter(
            _bucket_range_filter(buckets)
        )
        return self._merged(changes_df).select(*self.schema.names)

    def _batches_written(self, spark: SparkSession) -> int:
        folders = (
            Folder(spark, f"{self.path}/{name}")
            for name in Folder(spark, self.path).names()
        )
        markers = [
            name
            for folder in folders
            for name in folder.names()
            if name.startswith(_BATCH_MARKER_PREFIX)
        ]
        return max(
            (int(marker.removeprefix(_BATCH_MARKER_PREFIX)) + 1 for marker in markers),
            default=0,
        )

    def _stored(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, *schema_of(batch=BIGINT, bucket=INT)])
        return read_partitions(spark, self.path, schema, folders)

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        return changes_df

    @property
    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]


class UpsertTable(BatchTable):
    """A table that upserts rows, keeping the latest for each key. Null is a valid key value."""

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        latest_values = [max_by(name, "batch").alias(name) for name in self._values]
        return changes_df.groupBy(*self.keys).agg(
            *latest_values, F.max("batch").alias("batch")
        )


class TotalsTable(BatchTable):
    """A table that sums written rows into one row of totals per key. Null is a valid key value."""

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in self._values]
        return changes_df.groupBy(*self.keys).agg(
            *totals, F.max("batch").alias("batch")
        )


def deduplicate_across_batches(
    records: DataFrame, batch_id: int, state_path: str
) -> DataFrame:
    """Return the distinct records not seen in earlier batches, and permanently add their IDs to a ledger.

    This replaces `dropDuplicates`, which would keep every ID in streaming state and shuffle all
    duplicates of a record to one task. Duplicates have the same received_at as the original record,
    so only the arrival hours present in the batch are looked up.
    """
    arrival_hour = unix_date(cast_to_date("received_at")) * 24 + hour("received_at")
    ledger = BatchTable(
        f"{state_path}/ledger", LEDGER_SCHEMA, USAGE_MONTH, ["record_id"], arrival_hour
    )
    new_records_df = records.distinct().join(
        ledger.look_up(records, batch_id), "record_id", "left_anti"
    )
    new_records_df = overwrite_table(new_records_df, f"{state_path}/admitted")
    ledger.write(new_records_df, batch_id)
    return new_records_df


def _active_folders(n_batches: int) -> list[str]:
    """Return the active change folders after `n_batches` batches, oldest first.

    Each digit of `n_batches` in base `MERGED_AT_ONCE` is the folder count at that compaction level.
    """
    folders, level = [], 0
    while n_batches:
        n_batches, n_folders = divmod(n_batches, MERGED_AT_ONCE)
        folders[:0] = [f"changes={level}_{index}" for index in range(n_folders)]
        level += 1
    return folders


def _bucket_range_filter(buckets: Sequence[int]) -> str:
    """Build a SQL predicate for sorted buckets, using ranges because a long IN list prevents Parquet page skipping."""
    runs = [
        [bucket for _, bucket in run]
        for _, run in groupby(enumerate(buckets), lambda item: item[1] - item[0])
    ]
    predicates = [f"bucket >= {run[0]} AND bucket <= {run[-1]}" for run in runs] or [
        "false"
    ]
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[start : start + 2])})"
            for start in range(0, len(predicates), 2)
        ]
    return predicates[0]
