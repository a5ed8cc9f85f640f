from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from roamledger.sources.catalog import CatalogIdentifier
from roamledger.sources.daily_tables import COST_SCHEMA, cost_table
from roamledger.sources.parquet import iter_partition_paths, read_partitions
from roamledger.sources.schemas import BIGINT, TEXT, schema_of
from roamledger.sources.scratch import materialize, scratch_namespace, shared_folder
from roamledger.sources.tables import CatalogTables, MissingColumnsError, ParquetTables
from tests.support import to_sorted_rows, write_rows

MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)


def costs(spark, *rows):
    return spark.createDataFrame(
        [(product_id, "FR", 1.0, "Regular", day) for product_id, day in rows],
        COST_SCHEMA,
    )


@pytest.mark.parametrize("read", [ParquetTables.__getitem__, ParquetTables.stream])
def test_missing_column_raises_error(spark, tmp_path, read):
    spark.sql("SELECT 'c' AS imsi").write.parquet(
        str(tmp_path / "card_billing.parquet")
    )
    with pytest.raises(
        MissingColumnsError, match="card_billing lacks the columns: product_id"
    ):
        read(ParquetTables(spark, str(tmp_path)), "card_billing")


def test_catalog_tables_are_cast_to_declared_schema(spark):
    source_df = spark.createDataFrame(
        [("note", 1, "p", "208", Decimal("0.25"), 0, -1, "GB")],
        "remark string, FEE_ID int, product_id string, mccs string, flux_fee decimal(9, 2),"
        " flux_start_val int, flux_finish_val int, flux_unit string",
    )
    source_df.write.saveAsTable("default.fee_list")
    tiers_df = CatalogTables(spark, "default", {"fee_tiers": "default.fee_list"})[
        "fee_tiers"
    ]
    assert to_sorted_rows(tiers_df) == [(1, "p", "208", 0.25, 0.0, -1.0, "GB")]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert to_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("touched", [0, 3, 1500])
def test_reads_only_requested_partitions_regardless_of_count(spark, tmp_path, touched):
    for day in range(0, 1600, 100):
        write_rows(
            tmp_path / f"day={day}" / "part-0.parquet", "card_billing", [{"imsi": "c"}]
        )
    partition_paths = iter_partition_paths(spark.range(touched).toDF("day"), ["day"])
    result_df = read_partitions(
        spark, str(tmp_path), schema_of(imsi=TEXT, day=BIGINT), partition_paths
    )
    assert sorted(to_sorted_rows(result_df)) == [
        ("c", day) for day in range(0, touched, 100)
    ]
    assert len(result_df.inputFiles()) == len(range(0, touched, 100))


def test_catalog_table_preserves_other_partitions_on_rerun_and_validates_partitioning(
    spark,
):
    namespace = scratch_namespace(spark).name
    target = CatalogIdentifier(f"{namespace}.costs")
    cost_table(spark, target).replace(
        costs(spark, ("a", MONDAY), ("b", TUESDAY)), [MONDAY, TUESDAY]
    )
    cost_table(spark, target).replace(costs(spark, ("c", TUESDAY)), [TUESDAY])
    assert to_sorted_rows(spark.table(target.name).select("product_id", "period")) == [
        ("a", MONDAY),
        ("c", TUESDAY),
    ]
    cost_table(spark, target).replace(costs(spark), [MONDAY])
    assert to_sorted_rows(
        cost_table(spark, target).read(MONDAY, TUESDAY).select("product_id")
    ) == [("c",)]

    costs(spark).write.saveAsTable(f"{namespace}.unpartitioned")
    with pytest.raises(ValueError, match="PARTITIONED BY"):
        cost_table(spark, CatalogIdentifier(f"{namespace}.unpartitioned"))


def test_replace_preserves_other_partitions(spark, tmp_path):
    table = cost_table(spark, str(tmp_path / "costs"))
    table.replace(costs(spark, ("a", MONDAY), ("b", TUESDAY)), [MONDAY, TUESDAY])
    monday_version = table.version(MONDAY)
    tuesday_version = table.version(TUESDAY)
    table.replace(costs(spark, ("c", TUESDAY)), [TUESDAY])
    stored_df = spark.read.parquet(table.path).select("product_id", "period")
    assert to_sorted_rows(stored_df) == [("a", MONDAY), ("c", TUESDAY)]
    assert table.version(MONDAY) == monday_version and table.version(TUESDAY) not in (
        None,
        tuesday_version,
    )


def test_replace_with_empty_dataframe_commits_empty_partitions(spark, tmp_path):
    table = cost_table(spark, str(tmp_path / "costs"))
    table.replace(costs(spark, ("a", MONDAY)), [MONDAY])
    table.replace(costs(spark), [MONDAY, TUESDAY])
    assert table.version(MONDAY) and table.version(TUESDAY)
    assert table.read(MONDAY, TUESDAY).collect() == []


@pytest.mark.parametrize("lost", ["part-*", "_complete-*"])
def test_partially_written_partition_is_treated_as_missing(spark, tmp_path, lost):
    table = cost_table(spark, str(tmp_path / "costs"))
    assert table.version(MONDAY) is None
    table.replace(costs(spark, ("a", MONDAY), ("b", MONDAY)), [MONDAY])
    next(tmp_path.glob(f"costs/*/{lost}")).unlink()
    assert table.version(MONDAY) is None
