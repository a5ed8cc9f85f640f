"""Daily partitioned result tables with a completion marker for each partition."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roamledger.sources.catalog import CatalogIdentifier, Target
from roamledger.sources.folders import Folder
from roamledger.sources.parquet import cluster_for_write, overwrite_partitions
from roamledger.sources.schemas import DATE, DOUBLE, INT, TEXT, schema_of

SNAPSHOT_SCHEMA = schema_of(
    product_id=TEXT,
    usage_gb=DOUBLE,
    traffic_gb=DOUBLE,
    country_code=TEXT,
    description=TEXT,
    country_name=TEXT,
    snap_year=INT,
    snap_month=INT,
    snap_day=INT,
)

COST_SCHEMA = schema_of(
    product_id=TEXT, country_code=TEXT, cost_usd=DOUBLE, cost_type=TEXT, period=DATE
)


@dataclass(frozen=True)
class DailyTable:
    """A path-based Parquet table whose daily partitions are overwritten in full.

    After a partition is committed, an empty completion marker is written to it, named with a hash
    of its data file names. A partition left partially written or overwritten by an interrupted run
    has no matching marker and is treated as missing.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_of: Callable[[date], dict[str, object]]

    def read(self, *days: date) -> DataFrame:
        """Read the partitions for the given days without listing any others."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._day_path, days))

    def version(self, day: date) -> str | None:
        """Return a version identifier for the day's partition, or None if it is missing or incomplete."""
        folder = self._day_folder(day)
        marker = _completion_marker_name(_list_data_files(folder))
        return marker if folder.holds(marker) else None

    def replace(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for `days` with `df`, leaving other partitions unchanged."""
        partition_cols = list(self.partition_of(days[0]))
        folders = {day: self._day_folder(day) for day in days}
        previous_files = {
            day: _list_data_files(folder) for day, folder in folders.items()
        }
        df = df.select(*self.schema.names)
        overwrite_partitions(
            cluster_for_write(df, partition_cols) if len(days) > 1 else df,
            self.path,
            partition_cols,
        )
        for day, folder in folders.items():
            # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
            if previous_files[day] and previous_files[day] == _list_data_files(folder):
                df.drop(*partition_cols).limit(0).write.parquet(
                    self._day_path(day), mode="overwrite"
                )
        self._publish(days)
        for folder in folders.values():
            folder.touch(_completion_marker_name(_list_data_files(folder)))

    def _publish(self, days: Sequence[date]) -> None:
        """Make written partitions visible to readers. This is a no-op for path-based tables."""

    def _day_path(self, day: date) -> str:
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in self.partition_of(day).items()),
            ]
        )

    def _day_folder(self, day: date) -> Folder:
        return Folder(self.spark, self._day_path(day))


@dataclass(frozen=True)
class CatalogDailyTable(DailyTable):
    """A `DailyTable` registered as `name` and read through the catalog."""

    name: str

    def read(self, *days: date) -> DataFrame:
        """Read the partitions for the given days."""
        predicate = " OR ".join(
            f"({self._partition_clause(day, ' AND ')})" for day in days
        )
        return self.spark.table(self.name).filter(predicate).select(*self.schema.names)

    def _publish(self, days: Sequence[date]) -> None:
        partitions = " ".join(
            f"PARTITION ({self._partition_clause(day, ', ')})" for day in days
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(self.name)

    def _partition_clause(self, day: date, separator: str) -> str:
        return separator.join(
            f"{name} = '{value}'" for name, value in self.partition_of(day).items()
        )


def snapshot_table(spark: SparkSession, target: Target) -> DailyTable:
    """Return the utilization snapshot table: month-to-date usage and purchased traffic as of each day."""
    return _daily_table(
        spark,
        target,
        SNAPSHOT_SCHEMA,
        lambda day: {
            "snap_year": day.year,
            "snap_month": day.month,
            "snap_day": day.day,
        },
    )


def cost_table(spark: SparkSession, target: Target) -> DailyTable:
    """Return the table of month-to-date costs as of each day."""
    return _daily_table(spark, target, COST_SCHEMA, lambda day: {"period": day})


def _daily_table(
    spark: SparkSession,
    target: Target,
    schema: StructType,
    partition_of: Callable[[date], dict[str, object]],
) -> DailyTable:
    """Return a path-based or catalog table for `target`.

    A catalog table is created if missing. An existing one must be Parquet with the expected partition columns.
    """
    if not isinstance(target, CatalogIdentifier):
        return DailyTable(spark, target, schema, partition_of)
    name = target.name
    partition_cols = list(partition_of(date.min))
    layout = f"USING parquet PARTITIONED BY ({', '.join(partition_cols)})"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) {layout}")
    metadata_df = spark.sql(f"DESCRIBE EXTENDED {name}").filter(
        col("col_name").isin("Provider", "Location")
    )
    metadata = {row.col_name: row.data_type for row in metadata_df.collect()}
    actual_partition_cols = [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ]
    if (
        metadata.get("Provider", "").lower() != "parquet"
        or actual_partition_cols != partition_cols
    ):
        raise ValueError(f"table {name} exists, but wasn't created {layout}")
    return CatalogDailyTable(spark, metadata["Location"], schema, partition_of, name)


def _list_data_files(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _completion_marker_name(data_files: list[str]) -> str:
    digest = hashlib.sha256("\n".join(["", *data_files]).encode()).hexdigest()
    return f"_complete-{digest[:16]}"
