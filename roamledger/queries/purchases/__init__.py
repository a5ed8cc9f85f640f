"""Queries on inventory and purchase plans."""

from pyspark.sql import DataFrame, SparkSession
from roamledger.sources.tables import ParquetTables
