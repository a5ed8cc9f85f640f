import pytest

from roamledger.operators import prices, vendors
from roamledger.plans.prices import (
    FOUR_VENDOR_TABLE,
    THREE_VENDOR_TABLE,
    PriceTables,
    compare_vendor_prices,
    list_omissions,
    review_matches,
)
from roamledger.sources.scratch import scratch_namespace
from roamledger.sources.tables import ParquetTables
from tests.rows import NETWORKS, make_offer
from tests.support import assert_same_rows

SUMMARY_SCHEMA = ", ".join(
    f"{column} {'double' if column.startswith(('price', 'band')) else 'string'}"
    for column in prices.SUMMARY_COLUMNS
)


def test_joins_five_vendors_by_code_name_and_code_list(spark, tables_of, tmp_path):
    list_offer = make_offer("e", "Orange SA", "99999, 20801 ,20802", 0.5)
    sheets = [
        *(make_offer("a", "Orange France", "20801", 0.1) for _ in range(2)),
        make_offer("b", "Orange", "20801/20802/20803", 1.0),
        make_offer("c", "Reliance ORANGE", price=0.3),
        make_offer("c", "Zzz", price=0.9, country="Hong Kong"),
        make_offer("d", "Oranje FR", band_low=0.4),
        make_offer("e", "Not Found", "20803", 0.6),
        list_offer,
    ]
    spellings = [{"country": "France", "country_code": "FR"}] * 2
    tables = tables_of(
        price_sheets=sheets, network_countries=NETWORKS, country_spellings=spellings
    )
    for table in (THREE_VENDOR_TABLE, FOUR_VENDOR_TABLE):
        spark.range(1).write.parquet(str(tmp_path / table))

    comparison_df = compare_vendor_prices(tables, str(tmp_path))

    assert_same_rows(
        comparison_df.drop("list_carrier", "plmn", "band_mid", "band_high"),
        [
            (
                list_offer["row_id"],
                0.5,
                "20801",
                "France",
                "Orange France",
                "FR",
                0.1,
                0.13,
                None,
                None,
            ),
            (None, None, "20803", "France", "Orange", "FR", None, 0.13, 0.3, 0.4),
            (None, None, None, "CN HongKong", "Zzz", "HK", None, None, 0.9, None),
        ],
    )
    c_columns, d_columns = (
        [f"{name}_{sheet}" for name in prices.MATCH_COLUMNS] for sheet in "cd"
    )
    assert spark.read.parquet(str(tmp_path / THREE_VENDOR_TABLE)).columns == [
        *prices.THREE_VENDOR_COLUMNS,
        *c_columns,
    ]
    assert spark.read.parquet(str(tmp_path / FOUR_VENDOR_TABLE)).columns == [
        *prices.SUMMARY_COLUMNS,
        *c_columns,
        *d_columns,
    ]


def test_review_lists_fuzzy_matches_with_both_spellings_and_runner_up(spark, tables_of):
    reference_offers = [
        make_offer("a", "abcd", "1", 0.1),
        make_offer("a", "ABCD", "2", 0.1),
        make_offer("a", "wxyz", "3", 0.1),
    ]
    sheets = [
        *reference_offers,
        make_offer("c", "abcd"),
        make_offer("c", "abce"),
        make_offer("d", "wxy"),
        make_offer("d", "qqq"),
    ]
    spellings = [{"country": "France", "country_code": "FR"}]
    tables = tables_of(
        price_sheets=sheets, network_countries=NETWORKS, country_spellings=spellings
    )
    namespace = scratch_namespace(spark)
    spark.range(1).write.saveAsTable(f"{namespace.name}.{THREE_VENDOR_TABLE}")
    assert_same_rows(
        review_matches(PriceTables(tables, namespace)).drop("country", "country_code"),
        [
            ("c", "abce", "ABCD", 75.0, "abcd", 75.0, True),
            ("d", "wxy", "wxyz", 600 / 7, None, None, False),
        ],
    )
    saved_df = spark.table(f"{namespace.name}.{FOUR_VENDOR_TABLE}")
    assert_same_rows(
        saved_df.filter("plmn = '3'").select("carrier", "carrier_d"), [("wxyz", "wxy")]
    )


def test_lists_omitted_prices_and_preserves_extra_columns_from_sheet_e(
    spark, tables_of, tmp_path
):
    list_offer = make_offer("e", "Lister", "1, 2", 0.25)
    reference_offers = [
        make_offer("a", "A", "1", 0.3),
        make_offer("a", "B", "1", 0.2),
        make_offer("a", "C", "2", 0.0),
        make_offer("a", "D", "3", 0.1),
    ]
    tables = tables_of(
        price_sheets=[*reference_offers, list_offer, make_offer("e", "Later", "1", 0.1)]
    )
    sheets_df = tables["price_sheets"].selectExpr(
        "*", "'west' AS `Zone (5G.x)`", "7 AS Price_A"
    )
    sheets_df.write.parquet(str(tmp_path / "sheets"))
    price_tables = PriceTables(
        ParquetTables(spark, tables.root, {"price_sheets": str(tmp_path / "sheets")}),
        str(tmp_path),
    )
    assert_same_rows(
        list_omissions(price_tables).select(
            "carrier", "reason", "list_row_id", "undercuts"
        ),
        [
            ("B", "later_row", list_offer["row_id"], True),
            ("C", "later_code", list_offer["row_id"], False),
        ],
    )
    assert_same_rows(
        price_tables.comparison.select(
            "list_carrier", "price_a", "list_country", "Zone__5G_x", "list_Price_A"
        ),
        [
            ("Lister", 0.3, "France", "west", 7),
            ("Later", 0.3, "France", "west", 7),
            (None, 0.1, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("quoted", "median"),
    [
        ([5], 5),
        ([1, 2], 1.5),
        ([1, 1, 1, 9], 1),
        ([1, 1, 4, 4], 2.5),
        ([9, 0, 2, 2, 7], 4.5),
    ],
)
def test_median_price_is_exact(spark, quoted, median):
    rows = [
        (None, str(carrier), "FR", None, float(price), *[None] * 5)
        for carrier, price in enumerate(quoted)
    ]
    coverage_df = vendors.summarize_country_coverage(
        spark.createDataFrame(rows * 2, SUMMARY_SCHEMA)
    )
    assert_same_rows(
        coverage_df.select("vendor", "median_price"), [("a", float(median))]
    )


def test_median_price_is_exact_when_country_spans_multiple_tasks(spark):
    summary_df = spark.range(1, 50_001).selectExpr(
        "'FR' AS country_code",
        "string(id) AS carrier",
        *(f"id / 1000 AS {column}" for column in vendors.SUMMARY_PRICES.values()),
    )
    coverage_df = vendors.summarize_country_coverage(summary_df)
    assert_same_rows(
        coverage_df,
        [("FR", vendor, 50_000, 1.0, 0.001, 25.0005, 50.0) for vendor in "abcd"],
    )
