import random
import zlib
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from roamledger.llm import queries
from roamledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import read_fixture_rows, write_table, table
from tests.support import assert_same_rows

RECORDS_SCHEMA = "doc_id long, host string, bytes long"


def shard_records(spark, rows, num_shards):
    records = table(spark, rows, RECORDS_SCHEMA)
    return assign_shards(
        records, num_shards, key=col("host"), size=col("bytes"), tie_break=col("doc_id")
    )


def group_by_shard(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shards = {
        shard: list(group)
        for shard, group in groupby(sorted_rows, lambda row: row.shard)
    }
    assert all(
        [row.slot for row in group] == list(range(len(group)))
        for group in shards.values()
    )
    return shards


def test_documents_are_balanced_across_forty_shards(spark, tmp_path):
    rows = read_fixture_rows("documents", "doc_id", "text") + [
        (-1, None),
        (-2, ""),
        (-3, "é𠮷"),
    ]
    result = queries.balanced_shards(
        spark, write_table(spark, tmp_path, "documents", rows)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:4] for row in result],
        [(n, len(b) + 16, zlib.crc32(b), "bytes") for n, b in encoded],
    )
    sizes = [
        sum(row.size for row in group) for group in group_by_shard(result).values()
    ]
    assert len(sizes) == 40
    assert max(abs(size - sum(sizes) / 40) for size in sizes) <= max(
        row.size for row in result
    )


def test_keys_stay_sorted_and_only_oversized_key_is_split(spark, tmp_path):
    rng = random.Random(3)
    hosts = [
        "hot" if i % 3 == 0 else f"{rng.choice('aéz')}{rng.randrange(4000)}"
        for i in range(20_000)
    ]
    rows = [
        (doc_id, host, rng.choice([5, 20, 90])) for doc_id, host in enumerate(hosts)
    ]
    rows += [(None, None, 30), (None, None, 30), (7, "", 30)]
    write_shards(shard_records(spark, rows, 6), str(tmp_path / "shards"))
    result = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("doc_id", "host", "bytes", "shard", "slot")
        .collect()
    )

    shards = group_by_shard(result)
    assert_same_rows([row[:3] for row in result], rows)
    keys = [
        (row.host is not None, row.host) for group in shards.values() for row in group
    ]
    assert keys == sorted(keys)
    sizes = [sum(row.bytes for row in group) for group in shards.values()]
    assert all(abs(6 * size / sum(sizes) - 1) <= 1 / 64 for size in sizes)
    host_shards = {(row.host, row.shard) for row in result}
    assert (
        len([host for host, _ in host_shards if host != "hot"])
        == len({row.host for row in result}) - 1
    )
    files = sorted(tmp_path.glob("shards/shard=2/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(len(shards[2])))


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    rows = [(doc_id, f"host {doc_id}", 10) for doc_id in range(8_000)] + [
        (None, "host 5", 10)
    ] * 4_000
    result = (
        shard_records(spark, rows, 6)
        .select("doc_id", "host", "bytes", "shard", "slot")
        .collect()
    )
    assert_same_rows([row[:3] for row in result], rows)
    shards = group_by_shard(result)
    assert [row.host for group in shards.values() for row in group] == sorted(
        host for _, host, _ in rows
    )
    assert all(abs(len(group) / 2_000 - 1) <= 1 / 64 for group in shards.values())


def test_handles_fewer_records_than_shards_and_null_or_extreme_sizes(spark):
    rows = [
        (1, "a", None),
        (2, "b", 0),
        (3, "c", 10**12),
        (3, "c", 10**12),
        (4, "d", -5),
    ]
    shards = group_by_shard(shard_records(spark, rows, 40).collect())
    assert {
        shard: [row.doc_id for row in group] for shard, group in shards.items()
    } == {0: [1, 2], 20: [3, 3], 39: [4]}


def test_empty_input_returns_no_rows(spark):
    assert shard_records(spark, [], 4).collect() == []
