"""Support for result tables stored in the session catalog instead of at a path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roamledger.sources.parquet import overwrite_table


@dataclass(frozen=True)
class CatalogIdentifier:
    """The SQL identifier of a table or namespace."""

    name: str


# Output location for a job's table or tables: a path or a catalog identifier.
Target = str | CatalogIdentifier


def overwrite_warehouse_table(warehouse: Target, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the data and schema of table `name` in a directory or namespace, and return the stored table."""
    if not isinstance(warehouse, CatalogIdentifier):
        return overwrite_table(df, f"{warehouse}/{name}")
    df.write.saveAsTable(
        f"{warehouse.name}.{name}", mode="overwrite", overwriteSchema="true"
    )
    return df.sparkSession.table(f"{warehouse.name}.{name}")
