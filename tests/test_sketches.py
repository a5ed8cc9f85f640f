"""Test that sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from roamledger.queries import usage
from tests.rows import NETWORKS, make_usage_record
from tests.support import SQL_STATEMENTS, connect_duckdb, get_data_folder, write_tables


@pytest.fixture(scope="module", params=["large", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "large":
        return get_data_folder("sf0.1")
    records = [
        *[make_usage_record(2)] * 3,
        make_usage_record(imsi=""),
        make_usage_record(imsi=None, product_id=None),
        make_usage_record(imsi="d", up_flux="N/A", start="2025-03-11"),
        make_usage_record(-1, start="2025-02-28", product_id="3:𠮷", mcc="214"),
        make_usage_record(product_id="p2", mcc="08"),
        make_usage_record(product_id="", mcc="901"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        usage_records=records,
        network_countries=NETWORKS * 2,
    )


def query_exact_results(folder, statement_name):
    with connect_duckdb(folder) as connection:
        return connection.sql(SQL_STATEMENTS[statement_name]).fetchall()


def test_approx_active_cards_within_relative_error(spark, folder):
    exact = {
        row[:2]: row[2:] for row in query_exact_results(folder, "exact_active_cards")
    }
    estimates = {
        row[:2]: row[2:] for row in usage.approx_active_cards(spark, folder).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05)


def test_approx_card_usage_quantiles_within_rank_error(spark, folder):
    exact = {
        row[:3]: row[3] for row in query_exact_results(folder, "sorted_card_usage")
    }
    rows = usage.approx_card_usage_quantiles(spark, folder).collect()
    assert {row[:3]: row.cards for row in rows} == {
        key: len(values) for key, values in exact.items()
    }
    for row in rows:
        values, tolerance = exact[row[:3]], 0.01 * row.cards + 1
        for quantile, estimate in (
            (0.5, row.p50_gb),
            (0.9, row.p90_gb),
            (0.99, row.p99_gb),
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.cards <= max_rank + tolerance
            )


def test_approx_heavy_hitters_within_count_error(spark, folder):
    exact = {
        row[:2]: row[2] for row in query_exact_results(folder, "exact_pair_counts")
    }
    total = sum(exact.values())
    rows = usage.approx_heavy_product_networks(spark, folder).collect()
    assert {row[:2] for row in rows} >= {
        pair for pair, count in exact.items() if count >= total / 1000
    }
    for row in rows:
        assert row.total_records == total and exact[row[:2]] >= total / 2000
        assert abs(row.est_records - exact[row[:2]]) <= total / 2000
