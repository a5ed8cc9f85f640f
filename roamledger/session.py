"""Build a Spark session with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results never depend on these settings, so any other session works too.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows sharing a hot key compress far better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Recording a Python call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("roamledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
