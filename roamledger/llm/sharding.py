"""Sample-based range partitioning into shards of nearly equal size, each a contiguous key range.

A size-weighted sample of keys gives quantile boundaries for many more ranges than shards. Exact range
sizes are then computed, oversized ranges are resampled and split, and consecutive ranges are grouped
into shards. No task ever sorts more than a range.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from roamledger.llm.columns import pack_passthrough_columns, unpack_passthrough_columns
from roamledger.operators.tasks import register_pickle_by_value
from roamledger.sources.scratch import materialize

RANGES_PER_SHARD = 128
RANGE_BYTES = 128 << 20
SAMPLES_PER_RANGE = 8
# Beyond this count, ranges grow in size instead. This bounds the samples collected and the boundaries broadcast.
MAX_RANGES = 1 << 18
MAX_SHARDS = MAX_RANGES // 4
MAX_UNSPLIT_ROWS = 1024

# A record's sort position: (key is not null, key, tie-breaker hash).
Position = tuple[bool, object, int]
_MIN_TIE_BREAKER = -(1 << 63)


class _Range(NamedTuple):
    index: int
    size: int
    n_rows: int
    divisible: bool


def assign_shards(
    records: DataFrame,
    n_shards: int,
    *,
    key: Column,
    size: Column,
    tie_break: Column,
    keep: Sequence[str] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the records, or their `keep` columns, with a `shard` and a consecutive `slot` in it, both zero-based.

    `key` is an integer, string or binary value, and is non-decreasing across slots and shards, with nulls
    first. Records with equal keys share a shard unless they overflow a range, in which case they are split
    by a hash of `tie_break`, such as an ID. Up to `MAX_UNSPLIT_ROWS` rows with the same key and tie-breaker
    are treated as one record and get adjacent slots; larger groups are split in arbitrary order. A `size` that
    is null or less than 1 counts as 1. A shard's size is within 1/64 of the mean, or within the size of the
    largest record if that is greater, so small inputs can leave shards empty. Above 2048 shards, that
    tolerance grows with the shard count.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    df = records.select(
        pack_passthrough_columns(keep or records.columns),
        key.alias("key"),
        xxhash64(tie_break).alias("tie"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    boundaries, ranges = _split_into_ranges(df, n_shards, seed)
    if skewed_range_ids := [
        key_range.index
        for key_range in ranges
        if not key_range.divisible and key_range.n_rows > MAX_UNSPLIT_ROWS
    ]:
        df = _assign_unique_tie_breakers(_with_range(df, boundaries), skewed_range_ids)
        boundaries, ranges = _split_into_ranges(df, n_shards, seed)
    layout_df = records.sparkSession.createDataFrame(
        _build_shard_layout(ranges, n_shards)
    )
    offset_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1
    )
    sharded_df = _with_range(df, boundaries).join(broadcast(layout_df), "range")
    return unpack_passthrough_columns(
        sharded_df, {"shard": col("shard"), "slot": col("first_slot") + offset_in_range}
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory per shard. File name order matches slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _split_into_ranges(
    df: DataFrame, n_shards: int, seed: int
) -> tuple[list[Position], list[_Range]]:
    """Split until no splittable range exceeds twice the target size. Return the boundaries and non-empty ranges."""
    positions = materialize(df.select("key", "tie", "size"), "shard_keys")
    boundaries: list[Position] = []
    ranged_df = positions.withColumn("range", lit(0))
    ranges = _collect_range_stats(ranged_df)
    total_size = sum(key_range.size for key_range in ranges)
    target_size = total_size / min(
        MAX_RANGES,
        max(n_shards * RANGES_PER_SHARD, math.ceil(total_size / RANGE_BYTES)),
    )
    while oversized := {
        key_range.index: key_range.size
        for key_range in ranges
        if key_range.divisible and key_range.size > 2 * target_size
    }:
        seed += 1
        for range_id, samples in groupby(
            _sample_positions(ranged_df, list(oversized), target_size, seed),
            key=lambda sample: sample[0],
        ):
            boundaries += _choose_split_points(
                [sample[1:] for sample in samples],
                math.ceil(oversized[range_id] / target_size),
            )
        boundaries = sorted(set(boundaries))
        ranged_df = _with_range(positions, boundaries)
        ranges = _collect_range_stats(ranged_df)
    return boundaries, ranges


def _assign_unique_tie_breakers(
    ranged_df: DataFrame, range_ids: list[int]
) -> DataFrame:
    """Return all rows, giving those in `range_ids` a unique `tie`, materialized so retries see the same values."""
    salted_df = _join_ranges(ranged_df, range_ids, "left_semi").withColumn(
        "tie", xxhash64(monotonically_increasing_id())
    )
    return (
        _join_ranges(ranged_df, range_ids, "left_anti")
        .union(materialize(salted_df, "equal_records"))
        .drop("range")
    )


def _join_ranges(ranged_df: DataFrame, range_ids: list[int], how: str) -> DataFrame:
    range_ids_df = ranged_df.sparkSession.createDataFrame(
        pa.table({"range": pa.array(range_ids, pa.int32())})
    )
    return ranged_df.join(broadcast(range_ids_df), "range", how)


def _collect_range_stats(ranged_df: DataFrame) -> list[_Range]:
    position_hash = xxhash64("key", "tie")
    stats_df = ranged_df.groupBy("range").agg(
        F.sum("size"), count("*"), F.min(position_hash) != F.max(position_hash)
    )
    return sorted(_Range(*row) for row in stats_df.collect())


def _sample_positions(
    ranged_df: DataFrame, range_ids: list[int], target_size: float, seed: int
) -> list[tuple[int, Position, float]]:
    """Return a sorted, size-weighted sample of positions from `range_ids`, each with the bytes it represents."""
    bytes_per_sample = target_size / SAMPLES_PER_RANGE
    position_sizes = (
        _join_ranges(ranged_df, range_ids, "left_semi")
        .groupBy("range", "key", "tie")
        .agg(F.sum("size").alias("size"))
    )
    uniform_draw = pmod(xxhash64(lit(seed), "key", "tie"), lit(1 << 53)) / (1 << 53)
    samples = position_sizes.filter(
        uniform_draw * bytes_per_sample < col("size")
    ).collect()
    return sorted(
        (range_id, (key is not None, key, tie), max(size, bytes_per_sample))
        for range_id, key, tie, size in samples
    )


def _choose_split_points(
    samples: list[tuple[Position, float]], n_subranges: int
) -> Iterator[Position]:
    """Yield boundaries at the weighted quantiles of one range's samples. Only keys larger than a subrange are split."""
    subrange_weight = sum(weight for _, weight in samples) / n_subranges
    cumulative_weight = 0.0
    for key, group in groupby(samples, key=lambda sample: sample[0][:2]):
        key_samples = list(group)
        is_hot_key = sum(weight for _, weight in key_samples) > subrange_weight
        for (*_, tie), weight in key_samples:
            if (
                cumulative_weight + weight
            ) // subrange_weight > cumulative_weight // subrange_weight:
                yield (*key, tie if is_hot_key else _MIN_TIE_BREAKER)
            if weight > subrange_weight:
                yield (*key, tie + 1)
            cumulative_weight += weight


def _with_range(df: DataFrame, boundaries: list[Position]) -> DataFrame:
    broadcast_boundaries = df.sparkSession.sparkContext.broadcast(boundaries)
    register_pickle_by_value()

    @arrow_udf("int")
    def find_range_ids(keys: pa.Array, ties: pa.Array) -> pa.Array:
        pairs = zip(keys.to_pylist(), ties.to_pylist())
        return pa.array(
            [
                bisect_right(broadcast_boundaries.value, (key is not None, key, tie))
                for key, tie in pairs
            ],
            pa.int32(),
        )

    # Without the coalesce, a join on `range` would infer an IS NOT NULL filter and evaluate the UDF twice.
    return df.withColumn("range", coalesce(find_range_ids("key", "tie"), lit(0)))


def _build_shard_layout(ranges: list[_Range], n_shards: int) -> pa.Table:
    """Map each range to the shard containing its midpoint byte, and to its first slot in that shard."""
    total_size = sum(key_range.size for key_range in ranges)
    shard_row_counts = [0] * n_shards
    cumulative_size = 0
    assignments = []
    for key_range in ranges:
        shard = (2 * cumulative_size + key_range.size) * n_shards // (2 * total_size)
        assignments.append(
            {
                "range": key_range.index,
                "shard": shard,
                "first_slot": shard_row_counts[shard],
            }
        )
        shard_row_counts[shard] += key_range.n_rows
        cumulative_size += key_range.size
    return pa.Table.from_pylist(
        assignments,
        pa.schema({"range": pa.int32(), "shard": pa.int32(), "first_slot": pa.int64()}),
    )
