"""Test the generic operators against the naive implementations they replace."""

import random
from collections import Counter
from functools import reduce
from operator import and_

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, sort_array, spark_partition_id

from roamledger.operators import combine
from roamledger.operators.combine import outer_merge, deduplicate_rows
from roamledger.operators.components import find_connected_components
from roamledger.operators.intervals import with_covering_labels
from roamledger.operators.running import find_large_groups, with_running_total
from tests.support import assert_same_rows, configured, to_sorted_rows


@pytest.mark.parametrize("nulls_match", [True, False])
@pytest.mark.parametrize("rows_per_cell", [1, combine.ROWS_PER_CELL])
def test_outer_merge_matches_full_outer_join(
    spark, monkeypatch, nulls_match, rows_per_cell
):
    monkeypatch.setattr(combine, "ROWS_PER_CELL", rows_per_cell)
    rng = random.Random(1)

    def make_input_df(codes, schema):
        rows = [
            (rng.choice(codes), rng.choice([1, 2, None]), rng.choice([0, 7, 8, None]))
            for _ in range(25)
        ]
        return spark.createDataFrame(rows + rows[:5], schema)

    left = make_input_df(["a", "b", "", None], "code string, part int, shared int")
    right = make_input_df(["b", "c", None], "code string, piece int, shared int")
    join_keys = [(left.code, right.code), (left.part, right.piece)]
    join_condition = reduce(
        and_,
        [lhs.eqNullSafe(rhs) if nulls_match else lhs == rhs for lhs, rhs in join_keys],
    )
    expected_df = left.join(right, join_condition, "full").select(
        coalesce(left.code, right.code),
        "part",
        coalesce(left.shared, right.shared),
        "piece",
    )
    merged_df = outer_merge(
        left, right, ["code", "part"], ["code", "piece"], nulls_match=nulls_match
    )
    assert merged_df.columns == ["code", "part", "shared", "piece"]
    assert_same_rows(merged_df, expected_df)


def test_running_total_matches_window_sum_and_distributes_skewed_key(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, -1, id % 50) AS key", "id", "id % 11 - 3 AS amount"
    )
    large_groups_df = find_large_groups(df, ["key"], min_rows=1000)
    assert to_sorted_rows(large_groups_df) == [(-1,)]
    totals_df = with_running_total(
        df, large_groups_df, ["id"], "amount", floor(col("id") / 30)
    )
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", F.sum("amount").over(window.orderBy("id")), F.sum("amount").over(window)
    )
    assert_same_rows(totals_df, expected_df)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            row.task
            for row in totals_df.withColumn("task", spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 750


def test_connected_components_handle_long_chain_star_and_small_components(spark):
    groups = [
        [f"{kind}{i:04}" for i in range(size)]
        for kind, size in (("chain", 600), ("hub", 400))
    ]
    chain, spokes = groups
    edges = [
        *zip(chain, chain[1:]),
        *[(spoke, spokes[77]) for spoke in spokes] * 2,
        ("x", "x"),
        ("z", "y"),
    ]
    expected = [
        (node, min(group), len(group))
        for group in [*groups, ["x"], ["y", "z"]]
        for node in group
    ]
    assert_same_rows(
        find_connected_components(
            spark.createDataFrame(edges, "node string, other string")
        ),
        expected,
    )


def test_covering_labels_match_range_join_for_skewed_and_regular_keys(spark):
    rng = random.Random(2)
    keys = ["hot"] * 30 + ["a", "b", None]
    starts = [rng.randrange(-500, 500) for _ in range(400)]
    intervals = [
        (rng.choice(keys), start, start + rng.randrange(-3, 40), rng.randrange(25))
        for start in starts
    ]
    points = list(
        {
            (rng.choice([*keys[28:], "alone"]), rng.randrange(-520, 540))
            for _ in range(900)
        }
    )
    labeled_df = with_covering_labels(
        spark.createDataFrame(points, "key string, at long"),
        spark.createDataFrame(
            [*intervals, ("hot", None, 5, 99)],
            "key string, since long, until long, label int",
        ),
        "key",
        col("at"),
    )
    expected = [
        (
            key,
            at,
            sorted(
                {
                    label
                    for k, start, end, label in intervals
                    if key and k == key and start <= at < end
                }
            ),
        )
        for key, at in points
    ]
    assert_same_rows(labeled_df.withColumn("labels", sort_array("labels")), expected)


@pytest.mark.parametrize("bitmap_words", [1, 1000])
def test_deduplicate_rows_matches_distinct_despite_bitmap_collisions(
    spark, bitmap_words
):
    rng = random.Random(4)
    rows = [(rng.randrange(600), rng.choice(["a", "b", None])) for _ in range(300)]
    df = spark.createDataFrame(
        [*rows, (None, "a"), (None, "a"), (None, "b")], "id bigint, value string"
    )
    assert_same_rows(deduplicate_rows(df, "id", bitmap_words), df.distinct())
