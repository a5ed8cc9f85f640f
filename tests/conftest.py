import pytest

from roamledger.session import build_session
from roamledger.sources.tables import ParquetTables
from tests.support import write_tables

# Excluded from the event log: the skew tests read only task metrics and don't need query plans.
LARGE_LISTENER_EVENTS = [
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.driver.memory": "6g",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.excludedPatterns": ",".join(LARGE_LISTENER_EVENTS),
        "spark.eventLog.rolling.enabled": "false",
        "spark.log.level": "ERROR",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that builds source tables from rows keyed by table name."""
    return lambda **tables: ParquetTables(
        spark, write_tables(tmp_path_factory.mktemp("source"), **tables)
    )
