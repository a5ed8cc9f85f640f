from datetime import date

import pytest

from roamledger.cli import main
from tests.rows import NETWORKS, cards, product, make_usage_record
from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads back its output report."""

    def run_command(command):
        output_path = str(tmp_path_factory.mktemp("cli") / "report")
        main([*command.split(), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_close_accepts_run_date_exclusions_and_table_paths(
    spark, run, tables_of, tmp_path
):
    tables = tables_of(
        usage_records=[
            make_usage_record(4, start="2024-06-02"),
            make_usage_record(1, start="2024-06-02", product_id="q"),
        ],
        sim_products=[product("p", supplier_id=2275), product("q")],
        network_countries=NETWORKS,
        **cards(
            ("c", "p", "2024-06-01", "2024-06-30"),
            ("d", "q", "2024-06-01", "2024-06-30"),
        ),
    )
    report_df = run(
        f"close --source {tables.root} --run-date 2024-06-10 --excluded-products q --excluded-suppliers"
        f" --snapshots {tmp_path}/snapshots --costs {tmp_path}/costs"
    )
    assert_same_rows(report_df, [("p", "FR", 4.0, 10.0, 20.0, None, 0.4, 5.0)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/costs"),
        [("p", "FR", 20.0, "Regular", date(2024, 6, 9))],
    )


@pytest.mark.parametrize(
    "line",
    [
        "backfill --first-run-date 2025-03-03 --run-date 2025-03-04 --snapshots {work}/snapshots",
        "prices --warehouse {work} --named-cutoff 70",
        "decide --on-forecast --holdout 10 --horizon 30 --trees 5 --depths 3",
        "ledger --first-run-date 2025-03-20 --run-date 2025-03-21 --snapshots catalog:daily --costs {work}/costs",
        "reconcile --warehouse catalog:default",
        "cheapest",
        "stream hourly --result {work}/result --state {work}/state",
        "query product_terms --run-date 2025-02-10",
    ],
)
def test_jobs_run_from_the_command_line(run, tmp_path, line):
    assert (
        run(
            f"{line.format(work=tmp_path)} --source {get_data_folder('sf0.001')}"
        ).count()
        > 0
    )


def test_stream_reads_catalog_tables_and_overwrites_output_table(spark, tmp_path):
    folder = get_data_folder("sf0.001")
    spark.sql("CREATE DATABASE traffic")
    for table, partition_cols in {
        "usage_records": ["usage_year", "usage_month"],
        "network_countries": None,
    }.items():
        spark.read.parquet(f"{folder}/{table}.parquet").write.saveAsTable(
            f"traffic.{table}", partitionBy=partition_cols
        )
    spark.range(1).write.saveAsTable("traffic.hours")
    path_args = f"--result {tmp_path}/result --state {tmp_path}/state"
    main(
        f"stream hourly --catalog traffic {path_args} --output-table traffic.hours".split()
    )
    hourly_df = spark.table("traffic.hours").drop("month_start")
    assert_matches_sql(hourly_df, SQL_STATEMENTS["stream_hourly_country_usage"], folder)


def test_malformed_table_location_raises_usage_error():
    with pytest.raises(SystemExit):
        main(["decide", "--table", "sim_stock"])
