"""Scratch space on shared storage, so intermediate results survive executor loss."""

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roamledger.sources.catalog import CatalogIdentifier
from roamledger.sources.folders import Folder
from roamledger.sources.parquet import overwrite_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is used for intermediate results.

    It may be unset only in local mode, which falls back to the system temporary directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on application exit."""
    folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    Folder(spark, folder).create_temporary()
    return f"{folder}/{name}"


def scratch_namespace(spark: SparkSession) -> CatalogIdentifier:
    """Create a catalog namespace whose tables are stored under a `scratch_path`."""
    namespace = CatalogIdentifier(f"scratch_{uuid.uuid4().hex}")
    spark.sql(
        f"CREATE NAMESPACE {namespace.name} LOCATION {{path}}",
        path=scratch_path(spark, "tables"),
    )
    return namespace


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the
    planner accurate size statistics, so a later join broadcasts the result only if it is small.
    """
    return overwrite_table(df, scratch_path(df.sparkSession, name))
