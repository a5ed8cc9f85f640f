"""Test that skewed data is distributed across tasks.

A single hot key (product, card, network, market or record) accounts for a third of the rows.
"""

import pytest

from roamledger.queries.catalog import QUERIES
from roamledger.sources.schemas import SOURCE_SCHEMAS
from tests.rows import NETWORKS, make_offer, product
from tests.support import KEYED_TABLES, configured, collect_task_metrics, write_rows

ROW_COUNT = 120_000

# Simulate a cluster at small scale: broadcast only tiny tables and lower the skew threshold to a few kilobytes.
SMALL_CLUSTER_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.autoBroadcastJoinThreshold": "2KB",
    "spark.sql.shuffle.partitions": "24",
}


def build_hot_key_expr(hot_key, default_expr, salt):
    return f"if(pmod(hash(id, {salt}), 3) = 0, '{hot_key}', {default_expr})"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    product_expr = f"{build_hot_key_expr('0', 'string(id % 5000)', 1)} AS product_id"
    country_expr = f"{build_hot_key_expr('FR', 'string(id % 5000)', 5)} AS country_code"
    start_expr = (
        "timestamp_ntz'2025-03-01 00:00:00' + make_dt_interval(0, 0, 0, id * 13)"
    )
    exprs_by_table = {
        "usage_records": [
            "id AS record_id",
            f"{build_hot_key_expr('0', 'string(id % 9000)', 2)} AS imsi",
            product_expr,
            f"{build_hot_key_expr('208', 'string(214 + id % 2 * 48)', 3)} AS mcc",
            "'' AS plmn, '0' AS up_flux, '9000000000' AS down_flux, 0 AS is_local",
            f"{start_expr} AS start_time, 600 AS duration_s, start_time AS received_at",
            "2025 AS usage_year, 3 AS usage_month, day(start_time) AS usage_day",
        ],
        "card_billing": ["string(id) AS imsi", product_expr],
        "card_cycles": [
            "string(id) AS imsi",
            f"{start_expr} AS cycle_time, {start_expr} + interval 30 days AS cycle_end_time",
        ],
        "cycle_history": [
            f"{build_hot_key_expr('0', 'string(id)', 2)} AS imsi",
            product_expr,
            f"{start_expr} - interval 28 days AS cycle_time, {start_expr} AS next_cycle_time",
        ],
        "fee_tiers": [
            "id AS fee_id, '208' AS mccs, id AS flux_fee, id % 4 AS flux_start_val",
            product_expr,
        ],
        "price_sheets": [
            "id AS row_id, if(id % 10 = 0, 'a', 'b') AS sheet, 'France' AS country, string(id) AS carrier",
            f"if(sheet = 'a', string(id), {build_hot_key_expr('0', 'string(id - 1)', 4)}) AS plmn",
        ],
        "sim_stock": [
            "id AS stock_id, string(id % 7) AS product_id, 'Pack' AS product_name, id % 2 AS is_local, 0 AS pooling",
            country_expr,
        ],
        "purchase_plans": [
            "id AS plan_id, '1' AS spare_product_id, array(struct('1' AS product_id, id AS cards)) AS plan_lines",
            country_expr,
        ],
    }
    for table, expressions in exprs_by_table.items():
        id_expr = "id" if table in KEYED_TABLES else "if(id % 3 = 0, 0, id) AS id"
        df = spark.sql(
            f"SELECT {', '.join(expressions)} FROM (SELECT {id_expr} FROM range(0, {ROW_COUNT}, 1, 16))"
        )
        df.to(SOURCE_SCHEMAS[table]).write.parquet(str(folder / f"{table}.parquet"))
    write_rows(
        folder / "sim_products.parquet",
        "sim_products",
        [product(str(i)) for i in range(5000)],
    )
    write_rows(folder / "network_countries.parquet", "network_countries", NETWORKS)
    write_rows(
        folder / "country_spellings.parquet",
        "country_spellings",
        [{"country": "France"}],
    )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "billing_cycles",
        "card_cycle_usage",
        "card_utilization",
        "daily_country_load",
        "daily_utilization_snapshot",
        "network_price_merge",
        "stream_card_cap_alerts",
        "tier_prices",
    ],
)
def test_hot_keys_are_distributed_across_tasks(spark, folder, name):
    with configured(spark, SMALL_CLUSTER_CONF):
        tasks = collect_task_metrics(
            spark, lambda: QUERIES[name](spark, folder).collect()
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < ROW_COUNT / 6
    )


@pytest.mark.parametrize(
    ("name", "sheet"), [("three_vendor_prices", "c"), ("four_vendor_prices", "d")]
)
def test_null_key_join_fanout_is_distributed_across_write_tasks(
    spark, tables_of, name, sheet
):
    null_key_offers = [
        make_offer("a", None, str(code), 0.1, country=None) for code in range(2000)
    ]
    unmatched_offers = [
        make_offer(sheet, f"carrier {i}", country=None) for i in range(2000)
    ]
    folder = tables_of(price_sheets=null_key_offers + unmatched_offers).root
    counts = []
    tasks = collect_task_metrics(
        spark, lambda: counts.append(QUERIES[name](spark, folder).count())
    )
    assert counts == [2000 * 2000]
    assert (
        max(task["Output Metrics"]["Records Written"] for task in tasks) < counts[0] / 5
    )
