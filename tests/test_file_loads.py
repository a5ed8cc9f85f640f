import random
from datetime import date

import pytest

from roamledger.operators.usage import network_usage
from roamledger.plans.ingest import ingest_usage_files, read_loaded_records
from roamledger.plans.sheets import (
    import_price_sheets,
    profile_sheets,
    store_stacked_sheets,
)
from roamledger.sources.csv_files import ColumnCollisionError, sanitize_column_names
from roamledger.sources.schemas import USAGE_RECORDS
from roamledger.sources.tables import ParquetTables
from tests.rows import NETWORKS, product, make_usage_record
from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    measure_shuffle_bytes,
)


def write_csv(path, *lines, ending="\n"):
    """Write rows to a CSV file, quoting all string values. Lines passed as strings are written verbatim."""

    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    text = "".join(
        (line if isinstance(line, str) else ",".join(map(format_field, line))) + ending
        for line in lines
    )
    path.write_bytes(text.encode())
    return str(path)


def write_usage_csv(path, *records):
    lines = [
        row if isinstance(row, str) else [row[name] for name in USAGE_RECORDS.names]
        for row in records
    ]
    return write_csv(path, USAGE_RECORDS.names, *lines)


@pytest.fixture
def load(spark, tables_of, tmp_path):
    """Return a function that ingests usage files and reads back all records stored so far."""
    tables = tables_of(sim_products=[product()], network_countries=NETWORKS * 2)
    paths = str(tmp_path / "usage_records.parquet"), str(tmp_path / "quarantine")

    def ingest(*files):
        ingest_usage_files(tables, files, *paths)
        return read_loaded_records(spark, *paths)

    return ingest


def test_ingest_deduplicates_and_keeps_first_validation_error_and_raw_values(
    load, tmp_path
):
    # The invalid values and malformed lines in this test are synthetic.
    expected = [
        (make_usage_record(up_flux=" 12 ", imsi=""), "accepted"),
        (
            make_usage_record(up_flux='read "failed",\nretry \\N', product_id=None),
            "bad_flux",
        ),
        (make_usage_record(up_flux=""), "bad_flux"),
        (make_usage_record(up_flux=None), "bad_flux"),
        (make_usage_record(up_flux="-1", mcc="000"), "negative_flux"),
        (make_usage_record(product_id="p ", mcc=None), "unknown_product"),
        (make_usage_record(mcc="", is_local=2), "unknown_mcc"),
        (make_usage_record(is_local=None), "bad_flag"),
    ]
    records = [row for row, _ in expected]
    malformed = [
        "cut,off",
        make_usage_record(duration_s="long"),
        make_usage_record(record_id=None),
        make_usage_record(usage_day=None),
    ]
    csv_path = write_usage_csv(
        tmp_path / "monday.csv", *records, *records, *malformed, *malformed
    )
    load(csv_path)
    stored_df = load(csv_path)
    assert_same_rows(
        stored_df.filter("bad_line IS NULL").select(*USAGE_RECORDS.names, "status"),
        [
            (*(row[name] for name in USAGE_RECORDS.names), status)
            for row, status in expected
        ],
    )
    bad_lines = [
        row.bad_line for row in stored_df.filter("status = 'malformed'").collect()
    ]
    assert len(bad_lines) == len(malformed) and "cut,off" in bad_lines


def test_late_records_are_partitioned_by_usage_date_and_reads_prune_partitions(
    spark, load, tmp_path
):
    on_time = make_usage_record(1)
    late = make_usage_record(2, received="2025-03-15")
    february = make_usage_record(4, start="2025-02-28")
    load(write_usage_csv(tmp_path / "monday.csv", on_time, february))
    load(write_usage_csv(tmp_path / "saturday.csv", late, on_time))
    usage_df = network_usage(
        ParquetTables(spark, str(tmp_path))["usage_records"], date(2025, 3, 21)
    )
    assert_same_rows(usage_df.select("usage_gb"), [(3.0,)])
    assert "PartitionFilters: [isnotnull(usage_year" in get_executed_plan(usage_df)


def test_ingest_shuffles_each_record_once_with_large_product_table(
    spark, tables_of, tmp_path
):
    # Use long, random synthetic network codes so that the usage records dominate the shuffle size.
    rng, count, width = random.Random(1), 500, 4000
    records = [
        make_usage_record(product_id=str(i), plmn=rng.randbytes(width // 2).hex())
        for i in range(count)
    ]
    tables = tables_of(
        sim_products=[product(str(i)) for i in range(1, 5000)],
        network_countries=NETWORKS,
    )
    files = [write_usage_csv(tmp_path / "monday.csv", *records, *records[:5])]
    report = []

    def ingest():
        report.extend(
            ingest_usage_files(
                tables, files, f"{tmp_path}/usage", f"{tmp_path}/quarantine"
            ).collect()
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4KB"}):
        assert measure_shuffle_bytes(spark, ingest) < 1.5 * count * width
    assert_same_rows(
        report,
        [
            (2025, 3, 10, "accepted", count - 1, count - 1.0),
            (2025, 3, 10, "unknown_product", 1, 1.0),
        ],
    )


def test_ingest_rejects_header_that_does_not_match_schema(load, tmp_path):
    with pytest.raises(Exception, match="header does not conform"):
        load(
            write_csv(
                tmp_path / "swapped.csv",
                USAGE_RECORDS.names[::-1],
                [1] * len(USAGE_RECORDS),
            )
        )


def test_sanitize_column_names():
    headers = ["Data/MB (USD)", "Network ", "≥500K (US$)\nRevenue", "préço"]
    assert sanitize_column_names(headers) == [
        "Data_MB__USD",
        "Network",
        "500K__US___Revenue",
        "pr__o",
    ]


@pytest.mark.parametrize(
    "headers", [("Network", "network "), ("a b", "a/b"), ("Network", "国家")]
)
def test_sheet_import_rejects_column_name_collisions_before_writing(
    spark, tmp_path, headers
):
    layouts = {
        "a": {"carrier": "Name"},
        "c": dict(zip(["carrier", "country"], headers)),
    }
    files = {
        sheet: write_csv(tmp_path / f"{sheet}.csv", layout.values())
        for sheet, layout in layouts.items()
    }
    with pytest.raises(ColumnCollisionError):
        import_price_sheets(spark, files, str(tmp_path / "warehouse"), layouts)
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_sheet_import_preserves_values_and_overwrites_table_with_different_schema(
    spark, tmp_path, ending
):
    layouts = {
        "d": {"carrier": "Operator ", "band_low": "<250K\nRevenue"},
        "e": {"plmn": "PLMN"},
    }
    names = [
        None,
        "",
        " ",
        "\tA　",
        'say "B", C\\',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "#𠮷",
        "NULL",
        "\\N",
        " ",
    ]
    rows = [(name, None if name is None else 0.1 + 0.2) for name in names]
    files = {
        "d": write_csv(tmp_path / "d.csv", layouts["d"].values(), *rows, ending=ending),
        "e": write_csv(tmp_path / "e.csv", ["PLMN"]),
    }
    spark.range(1).write.parquet(str(tmp_path / "sheet_d"))

    tables = import_price_sheets(spark, files, str(tmp_path), layouts, ending)

    assert_same_rows(tables["d"], rows)
    assert_same_rows(
        profile_sheets(tables),
        [
            ("d", "Operator", 12, 11, 10),
            ("d", "250K_Revenue", 12, 11, 1),
            ("e", "PLMN", 0, 0, 0),
        ],
    )
    stacked_df = store_stacked_sheets(spark, str(tmp_path), layouts)
    assert_same_rows(
        stacked_df.select("sheet", "carrier", "band_low"), [("d", *row) for row in rows]
    )
    assert stacked_df.select("row_id").distinct().count() == len(rows)
