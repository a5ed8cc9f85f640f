import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roamledger.sources.folders import Folder
from roamledger.sources.schemas import BIGINT, INT, TEXT, schema_of
from roamledger.sources.tables import ParquetTables
from roamledger.streaming import tables as batch_tables
from roamledger.streaming import usage as streams
from roamledger.streaming.jobs import Sink
from roamledger.streaming.tables import BatchTable, UpsertTable, TotalsTable, key_bucket
from tests.rows import NETWORKS, parse_timestamp, cards, product, make_usage_record
from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    collect_task_metrics,
    write_rows,
)

JOBS = {
    "stream_month_to_date_usage": streams.month_to_date_usage,
    "stream_hourly_country_usage": streams.hourly_country_usage,
    "stream_card_cap_alerts": lambda records_df, _, sink: streams.card_cap_alerts(
        records_df, sink
    ),
    "stream_product_utilization": lambda records_df, tables, sink: streams.product_utilization(
        records_df, tables, date(2025, 3, 21), sink
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_with_out_of_order_records_and_restart(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(batch_tables, "MERGED_AT_ONCE", 2)
    data_dir = get_data_folder("sf0.001")
    input_dir = tmp_path / "arrivals"
    records = pq.read_table(f"{data_dir}/usage_records.parquet").to_pylist()
    random.Random(1).shuffle(records)
    tables = ParquetTables(spark, data_dir, {"usage_records": str(input_dir)})
    sink = Sink(str(tmp_path / "result"), str(tmp_path / "state"))

    def process_batches(**batches):
        for file_stem, rows in batches.items():
            write_rows(input_dir / f"{file_stem}.parquet", "usage_records", rows)
        return JOBS[name](
            tables.stream("usage_records", files_per_batch=1), tables, sink
        ).final_rows()

    def fail_after_write(write):
        def wrapper(*args):
            write(*args)
            raise RuntimeError("stopped before the batch was committed")

        return wrapper

    process_batches(first=records[:1000])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(BatchTable, "write", fail_after_write(BatchTable.write))
        process_batches(second=records[1000:2900])
    result_df = process_batches(empty=[], third=records[2900:])
    assert_matches_sql(result_df.drop("month_start"), SQL_STATEMENTS[name], data_dir)


def test_cap_alert_is_backdated_by_late_record_and_ignores_duplicates(spark, tmp_path):
    tables = ParquetTables(spark, str(tmp_path))
    sink = Sink(str(tmp_path / "result"), str(tmp_path / "state"))
    first_record = make_usage_record(1, "2025-03-01")
    middle_record = make_usage_record(60, "2025-03-05")
    last_record = make_usage_record(5, "2025-03-09")

    def process_batch(file_stem, *records):
        write_rows(
            tmp_path / "usage_records.parquet" / f"{file_stem}.parquet",
            "usage_records",
            records,
        )
        return streams.card_cap_alerts(
            tables.stream("usage_records"), sink
        ).final_rows()

    assert_same_rows(process_batch("first", middle_record, middle_record), [])
    assert_same_rows(
        process_batch("second", last_record),
        [("c", 2025, 3, last_record["record_id"], parse_timestamp("2025-03-09"), 65.0)],
    )
    assert_same_rows(
        process_batch("third", first_record, last_record),
        [
            (
                "c",
                2025,
                3,
                middle_record["record_id"],
                parse_timestamp("2025-03-05"),
                66.0,
            )
        ],
    )
    assert_same_rows(
        process_batch("fourth", make_usage_record(4, "2025-03-06")),
        [
            (
                "c",
                2025,
                3,
                middle_record["record_id"],
                parse_timestamp("2025-03-05"),
                70.0,
            )
        ],
    )


def test_hourly_usage_deduplicates_across_batches_and_groups_late_records_by_event_time(
    spark, tables_of, tmp_path
):
    input_dir = tmp_path / "arrivals"
    tables = ParquetTables(
        spark,
        tables_of(network_countries=NETWORKS).root,
        {"usage_records": str(input_dir)},
    )
    sink = Sink(str(tmp_path / "result"), str(tmp_path / "state"))
    first_record = make_usage_record(1, "2025-03-01")
    late_record = make_usage_record(2, "2025-03-01 00:30", received="2025-03-10")
    for batch_id, records in enumerate(
        [
            [first_record, make_usage_record(4, "2025-03-09")],
            [first_record, late_record, late_record],
        ]
    ):
        write_rows(input_dir / f"{batch_id}.parquet", "usage_records", records)
        job = streams.hourly_country_usage(tables.stream("usage_records"), tables, sink)
        hourly_df = job.final_rows().select("hour_start", "records", "usage_gb")
    assert_same_rows(
        hourly_df,
        [
            (parse_timestamp("2025-03-01"), 2, 3.0),
            (parse_timestamp("2025-03-09"), 1, 4.0),
        ],
    )


def test_running_job_has_no_stateful_operators(spark, tables_of, tmp_path):
    tables = tables_of(
        usage_records=[make_usage_record(2)],
        sim_products=[product()],
        network_countries=NETWORKS,
    )
    sink = Sink(str(tmp_path / "result"), str(tmp_path / "state"), interval="1 second")
    job = streams.month_to_date_usage(tables.stream("usage_records"), tables, sink)
    job.query.processAllAvailable()
    job.query.stop()
    assert_same_rows(job.final_rows(), [(2025, 3, "p", "FR", 0, 1, 2.0)])
    assert job.query.recentProgress[0].stateOperators == []


@pytest.mark.parametrize(
    ("kind", "merged_value"), [(UpsertTable, 4), (TotalsTable, 10)]
)
def test_batches_interrupted_or_replayed_during_merge_are_applied_exactly_once(
    spark, tmp_path, monkeypatch, kind, merged_value
):
    monkeypatch.setattr(batch_tables, "MERGED_AT_ONCE", 2)
    schema = schema_of(key=TEXT, value=BIGINT, month=INT)
    table = kind(str(tmp_path), schema, ["month"], ["key", "month"], key_bucket("key"))

    def raise_interrupted(*_):
        raise InterruptedError

    for batch_id in range(5):
        batch_df = spark.createDataFrame(
            [(None, batch_id, 1), (f"key {batch_id}", 7, batch_id)], schema
        )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "touch", raise_interrupted)
            table.write(batch_df, batch_id)
        assert table.read(spark).filter("key IS NOT NULL").count() == batch_id
        table.write(batch_df, batch_id)
        table.write(batch_df, batch_id)
    assert_same_rows(
        table.read(spark),
        [
            (None, merged_value, 1),
            *((f"key {batch_id}", 7, batch_id) for batch_id in range(5)),
        ],
    )
    assert len(list(tmp_path.iterdir())) == 3
    with pytest.raises(ValueError, match="doesn't belong"):
        table.write(batch_df, 0)


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_after_large_batch_has_bounded_io(spark, tables_of, tmp_path, name):
    def make_record(index, gb):
        start = str(parse_timestamp("2025-03-01") + timedelta(seconds=25 * index))
        return make_usage_record(
            gb, start, imsi=str(index), product_id=str(index % 3000)
        )

    large_batch_size = 60_000
    input_dir = tmp_path / "arrivals"
    card_tables = cards(
        *[(str(i), str(i), "2025-03-01", "2025-03-31") for i in range(3000)]
    )
    static_tables = tables_of(
        sim_products=[product(str(i)) for i in range(3000)],
        network_countries=NETWORKS,
        **card_tables,
    )
    tables = ParquetTables(spark, static_tables.root, {"usage_records": str(input_dir)})
    sink = Sink(
        str(tmp_path / "result"), str(tmp_path / "state"), interval="100 milliseconds"
    )
    write_rows(
        input_dir / "large.parquet",
        "usage_records",
        [make_record(i, 1) for i in range(large_batch_size)],
    )
    write_rows(
        tmp_path / "small.parquet",
        "usage_records",
        [make_record(i, 70) for i in range(0, large_batch_size, 6007)],
    )
    query = JOBS[name](tables.stream("usage_records"), tables, sink).query

    def process_small_batch():
        (input_dir / "small.parquet").hardlink_to(tmp_path / "small.parquet")
        query.processAllAvailable()

    try:
        query.processAllAvailable()
        task_metrics = collect_task_metrics(spark, process_small_batch)
    finally:
        query.stop()
    assert (
        0
        < sum(task["Output Metrics"]["Records Written"] for task in task_metrics)
        <= 100
    )
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
        < large_batch_size / 2
    )
