"""Helpers for reading and writing the Parquet tables that the jobs maintain."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from roamledger.sources.folders import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, path).exists():
        return _empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path`, regardless of its existing schema, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite the partitions present in `df`, leaving the others unchanged."""
    writer = df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")


def cluster_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write, so small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_cols)


def iter_partition_paths(df: DataFrame, partition_cols: Sequence[str]) -> Iterator[str]:
    """Iterate over the distinct partition paths for `df`, such as `year=2025/month=3`.

    Partition columns must be numbers or dates.
    """
    values = (
        coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
        for name in partition_cols
    )
    path_col = concat_ws(
        "/",
        *(
            concat(lit(f"{name}="), value)
            for name, value in zip(partition_cols, values)
        ),
    )
    return (
        row[0]
        for row in df.select(*partition_cols)
        .distinct()
        .select(path_col)
        .toLocalIterator()
    )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    """Read the given partition folders, skipping any that are missing. Other partitions are not listed."""
    table_folder = Folder(spark, path)
    existing_paths = [
        f"{path}/{folder}" for folder in folders if table_folder.holds(folder)
    ]
    if not existing_paths:
        return _empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*existing_paths)
        .select(*schema.names)
    )


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
