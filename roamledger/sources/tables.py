"""Access to the source tables by name, with their declared schemas enforced."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from roamledger.functions.text import named
from roamledger.sources.folders import Folder
from roamledger.sources.schemas import SOURCE_SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns from its declared schema."""


class SourceTables(ABC):
    """The source tables for one run: `tables["usage_records"]` returns a DataFrame.

    Each table is opened once, so all steps of the run see the same files. `locations` overrides
    the default location under `root` for individual tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root
        self.locations = dict(locations or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_further_columns(name).select(*SOURCE_SCHEMAS[name].names)

    def with_further_columns(self, name: str) -> DataFrame:
        """Return a table with its declared columns first, followed by any extra columns."""
        if name not in self._opened:
            self._opened[name] = self._open(name, SOURCE_SCHEMAS[name])
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream: existing files first, then new files as they arrive."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._open_stream(name, SOURCE_SCHEMAS[name], reader)

    @abstractmethod
    def _open(self, name: str, schema: StructType) -> DataFrame:
        """Read the named table with the columns of `schema` first, followed by any extra columns."""

    @abstractmethod
    def _open_stream(
        self, name: str, schema: StructType, reader: DataStreamReader
    ) -> DataFrame:
        """Stream the named table with exactly the columns of `schema`."""


class ParquetTables(SourceTables):
    """Tables stored as `<root>/<name>.parquet`, each a single file or an optionally partitioned folder."""

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}.parquet")

    def _open(self, name: str, schema: StructType) -> DataFrame:
        schema = _extend_schema(name, self.spark.read.parquet(self.path(name)), schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*map(named, schema.names))
        )

    def _open_stream(
        self, name: str, schema: StructType, reader: DataStreamReader
    ) -> DataFrame:
        path = self.path(name)
        if self.spark.read.schema(schema).parquet(path).inputFiles():
            _require_columns(name, self.spark.read.parquet(path), schema)
        if Folder(self.spark, path).is_file():
            # The streaming file source requires a folder or a glob, so build a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.schema(schema).parquet(path).select(*schema.names)


class CatalogTables(SourceTables):
    """Catalog tables named `<root>.<name>`. Compatible types, such as decimal prices, are cast to the declared ones."""

    def identifier(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}.{name}")

    def _open(self, name: str, schema: StructType) -> DataFrame:
        source_df = self.spark.table(self.identifier(name))
        return source_df.to(_extend_schema(name, source_df, schema))

    def _open_stream(
        self, name: str, schema: StructType, reader: DataStreamReader
    ) -> DataFrame:
        source_df = reader.table(self.identifier(name))
        _require_columns(name, source_df, schema)
        return source_df.to(schema)


def _extend_schema(name: str, source_df: DataFrame, schema: StructType) -> StructType:
    _require_columns(name, source_df, schema)
    return StructType(
        [
            *schema,
            *(
                field
                for field in source_df.schema
                if field.name.lower() not in schema.names
            ),
        ]
    )


def _require_columns(name: str, source_df: DataFrame, schema: StructType) -> None:
    """Raise `MissingColumnsError` if any declared column is missing.

    Spark reads a missing column as nulls, which would look like a month with no traffic.
    """
    actual_cols = {column.lower() for column in source_df.columns}
    missing_cols = [column for column in schema.names if column not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"table {name} lacks the columns: {', '.join(missing_cols)}"
        )
