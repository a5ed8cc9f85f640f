"""Test that each query with a DuckDB reference statement returns the same rows as that statement."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from roamledger.queries.catalog import QUERIES
from roamledger.sources.schemas import SOURCE_SCHEMAS
from tests.support import (
    KEYED_TABLES,
    SQL_STATEMENTS,
    assert_matches_sql,
    configured,
    get_data_folder,
    get_executed_plan,
    write_tables,
)

QUERIES_WITH_SQL = sorted(set(QUERIES) & set(SQL_STATEMENTS))

# Non-nullable columns for each table.
NON_NULL_COLUMNS = {
    "usage_records": {
        "record_id",
        "start_time",
        "received_at",
        "usage_year",
        "usage_month",
        "usage_day",
    },
    "sim_products": {"product_id"},
    "network_countries": {"mcc"},
    "card_billing": {"imsi"},
    "card_cycles": {"imsi"},
    "cycle_history": {"imsi"},
    "fee_tiers": {"fee_id"},
    "price_sheets": {"row_id", "sheet"},
    "country_spellings": set(),
    "country_days": {"country_code", "stat_year", "stat_month", "stat_day"},
    "sim_stock": {"stock_id", "product_id"},
    "purchase_plans": {"plan_id", "country_code"},
}

NON_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture(scope="module")
def damaged_folder(tmp_path_factory):
    """Write a copy of the smallest dataset with injected nulls, duplicate rows and randomized row order."""
    rng = random.Random(7)

    def inject_nulls(row, required_columns):
        # Seed from the row contents so that duplicate rows remain identical.
        row_rng = random.Random(repr(row))
        return {
            name: value
            for name, value in row.items()
            if name in required_columns or row_rng.random() > 0.04
        }

    def make_dirty_rows(table):
        source_rows = pq.read_table(
            f"{get_data_folder('sf0.001')}/{table}.parquet"
        ).to_pylist()
        rows = [inject_nulls(row, NON_NULL_COLUMNS[table]) for row in source_rows]
        if table not in KEYED_TABLES:
            rows += rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        **{table: make_dirty_rows(table) for table in SOURCE_SCHEMAS},
    )


@pytest.fixture(scope="class")
def results(request, session, folder):
    """Yield a mapping from each selected query name to a future for its executed DataFrame.

    Queries run concurrently because planning dominates the runtime at this data size.
    """

    def run_query(name):
        result = QUERIES[name](session, folder)
        result.collect()
        return result

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def session(spark):
    return spark


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnGivenTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls):
        return get_data_folder("sf0.01")

    def test_query_matches_reference_sql(self, results, folder, name):
        assert_matches_sql(results[name].result(), SQL_STATEMENTS[name], folder)

    def test_plan_avoids_cross_joins_and_row_wise_python_udfs(self, results, name):
        plan = get_executed_plan(results[name].result())
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
            if node in plan
        ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnDamagedTablesInAnUnusualSession:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, damaged_folder):
        return damaged_folder

    @pytest.fixture(scope="class")
    @classmethod
    def session(cls, spark):
        with configured(spark, NON_DEFAULT_SPARK_CONF):
            yield spark

    def test_query_matches_reference_sql(self, results, folder, name):
        assert_matches_sql(results[name].result(), SQL_STATEMENTS[name], folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"))

    def test_result_is_empty(self, results, name):
        assert results[name].result().collect() == []
