import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from roamledger.llm import queries
from roamledger.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import read_fixture_rows, write_table, table, split_words
from tests.support import assert_same_rows, configured

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


def test_sources_reach_targets_regardless_of_partitioning(spark, tmp_path):
    fixture_rows = read_fixture_rows("documents", "doc_id", "text", "source")
    rows = [
        (doc_id, text, "hot" if doc_id % 3 else source)
        for doc_id, text, source in fixture_rows
    ]
    rows += [
        (-1, None, None),
        (-2, "a b c", None),
        (-3, "", "Zero"),
        (-4, "w " * 50_000, "𠮷"),
        (-5, "x y", "￮"),
    ]
    data_dir = write_table(spark, tmp_path, "documents", rows, DOCUMENT_SCHEMA)
    result = {row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()}

    rows_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        assert result[doc_id].size == len(split_words(text))
        rows_by_source[source].append(result[doc_id])
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert (
        0 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    for source, group in rows_by_source.items():
        rate = targets[source] / (sizes[source] or 1)
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in group
        )
        assert {row.copies for row in group} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in group) - rate * len(group)) < 1
        assert abs(sum(row.taken for row in group) - targets[source]) <= max(
            row.size for row in group
        )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(queries.source_mix(spark, data_dir), result.values())


def test_mix_upsamples_whole_rows_and_drops_unweighted_sources(spark):
    upsampled = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d", None),
        (None, None, None),
    ]
    sampled_once = [(2, "a b c d e f", "x")]
    unweighted = [(3, "a b c", "y"), (4, "a b c", "z")]
    weights = table(
        spark,
        [(None, 1.0), (None, 1.0), ("x", 1.0), ("y", None), ("absent", 9.0)],
        WEIGHT_SCHEMA,
    )
    mixed = mix_sources(
        table(spark, upsampled + sampled_once + unweighted, DOCUMENT_SCHEMA), weights
    )
    assert_same_rows(mixed, table(spark, upsampled * 2 + sampled_once, DOCUMENT_SCHEMA))


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = table(
        spark, [(1, "a", "x"), (2, "a b", "y"), (2, "a b", "y")], DOCUMENT_SCHEMA
    )
    plan = plan_mix(
        docs,
        table(spark, [("x", 1.0), ("y", 1.0)], WEIGHT_SCHEMA),
        settings=MixSettings(9, max_epochs=2),
    )
    assert_same_rows(plan, [(1, 1, 2, 1, 2.0), (2, 2, 2, 4, 8.0), (2, 2, 2, 4, 8.0)])


def test_plan_spreads_heavily_duplicated_row_across_partitions(spark):
    plan = plan_mix(
        table(spark, [(1, "a b", "x")] * 30_000, DOCUMENT_SCHEMA),
        table(spark, [("x", 1.0)], WEIGHT_SCHEMA),
    )
    rows = plan.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == {(1, 2, 1, 60_000, 60_000.0): 30_000}
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_duplicate_rows_are_sampled_individually(spark):
    rows = [(1, "a b", "x", {"crawl": i % 100}) for i in range(900)]
    rows += [(doc_id, "c d", "y", None) for doc_id in range(2, 302)]
    docs = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, repeat map<string, int>")
    weights = table(spark, [("x", 1.0), ("y", 1.0)], WEIGHT_SCHEMA)
    plan_counts = Counter(
        (row.doc_id == 1, row.copies) for row in plan_mix(docs, weights).collect()
    )
    assert plan_counts == {(True, 1): 600, (True, 0): 300, (False, 2): 300}

    mixed = mix_sources(docs.repartition(7), weights).select(
        "source", col("repeat")["crawl"]
    )
    assert Counter(map(tuple, mixed.collect())) == {("y", None): 600} | {
        ("x", crawl): 6 for crawl in range(100)
    }


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []
