"""Join, union and deduplication operations that Spark lacks or runs poorly on skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from roamledger.operators.tasks import task_count
from roamledger.sources.scratch import materialize

# Approximate maximum number of output rows per salt grid cell in a full outer join.
ROWS_PER_CELL = 4096
_MAX_BROADCAST_KEYS = 10_000
# Maximum number of 64-bit words in the duplicate-key bitmap, regardless of table size.
_BITMAP_WORDS = 2**19


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed `keys`, which must have the same types on both sides.

    Adaptive query execution (AQE) splits a hot key only if the join has its own shuffle on both sides
    and no later step relies on its partitioning. A join with an aggregate on the same key meets neither
    condition. Adding the key hash to the join keys satisfies both, and a small side is still broadcast.
    """
    left, right = (
        side.withColumn("key_hash", xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def deduplicate_rows(
    df: DataFrame, key: str, bitmap_words: int = _BITMAP_WORDS
) -> DataFrame:
    """Remove exact duplicate rows from a stored table whose `key` is mostly unique.

    Only the keys are shuffled to find duplicates, which are recorded in a bitmap of bounded size.
    Rows whose bit is unset are unique and skip the shuffle. The rest are compared on all columns, so
    hash collisions add shuffling but never lose rows.
    """
    key_hash = xxhash64(key)
    word_idx = pmod(shiftright(key_hash, 6), lit(bitmap_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1)
    bitmap = materialize(
        duplicate_keys.groupBy(word_idx.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        ),
        "repeated_keys",
    )
    joined = df.withColumn("word", word_idx).join(broadcast(bitmap), "word", "left")
    maybe_duplicate = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    unique_rows, candidates = (
        joined.filter(condition).select(*df.columns)
        for condition in (~maybe_duplicate, maybe_duplicate)
    )
    return unique_rows.union(candidates.distinct())


def outer_merge(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    *,
    nulls_match: bool,
) -> DataFrame:
    """Full outer join two DataFrames, coalescing shared columns with the left value first.

    AQE can't split a skewed key in a full outer join, and wouldn't detect a small key with a large
    fan-out. Both sides are therefore materialized and counted, and each key is salted across a grid
    of cells sized to its output. Each input is read once.
    """
    combined = union_by_name(
        _with_join_key(left, left_keys, "ours", nulls_match),
        _with_join_key(right, right_keys, "theirs", nulls_match),
    )
    combined = materialize(
        combined.withColumn("draw", xxhash64(monotonically_increasing_id())),
        "merge_sides",
    )
    counts = combined.groupBy("key").agg(
        count("ours").alias("ours"), count("theirs").alias("theirs")
    )
    hot_keys = counts.select(
        "key",
        _parts("ours", "theirs"),
        _parts("theirs", "ours"),
        (least("ours", "theirs") > 0).alias("is_paired"),
    ).filter(greatest("ours_parts", "theirs_parts") > 1)
    if (num_hot_keys := hot_keys.count()) <= _MAX_BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys) if num_hot_keys else hot_keys.limit(0)
    salted_keys = ["key", "ours_part", "theirs_part"]

    def salt_side(side: str, other_side: str) -> DataFrame:
        salt = when(isnull("key"), col("draw")).otherwise(
            pmod("draw", col(f"{side}_parts"))
        )
        other_salts = sequence(lit(0), col(f"{other_side}_parts") - 1)
        return (
            skew_join(combined.filter(col(side).isNotNull()), hot_keys, ["key"], "left")
            .fillna({"ours_parts": 1, "theirs_parts": 1, "is_paired": False})
            .withColumns(
                {f"{side}_part": salt, f"{other_side}_part": explode(other_salts)}
            )
            .select(*salted_keys, side, col("is_paired").alias(f"{side}_is_paired"))
            .repartition(task_count(left.sparkSession), *salted_keys)
        )

    # A replicated row whose matches all fall in other grid cells must not be emitted as unmatched.
    is_spurious = (isnull("theirs") & col("ours_is_paired")) | (
        isnull("ours") & col("theirs_is_paired")
    )
    merged = (
        salt_side("ours", "theirs")
        .join(salt_side("theirs", "ours"), salted_keys, "full")
        .filter(~is_spurious)
    )
    columns_by_side = {"ours": left.columns, "theirs": right.columns}
    output_cols = [
        coalesce(
            *(
                col(side)[name]
                for side, names in columns_by_side.items()
                if name in names
            )
        ).alias(name)
        for name in dict.fromkeys(left.columns + right.columns)
    ]
    return merged.select(*output_cols)


def _parts(side: str, other_side: str) -> Column:
    """Return the number of salt buckets for `side`. Grid cells are square unless the other side has few rows."""
    other_rows_per_cell = least(greatest(other_side, lit(1)), lit(ROWS_PER_CELL**0.5))
    return greatest(
        ceil(col(side) * other_rows_per_cell / ROWS_PER_CELL), lit(1)
    ).alias(f"{side}_parts")


def _with_join_key(
    df: DataFrame, keys: Sequence[str], side: str, nulls_match: bool
) -> DataFrame:
    """Pack the join key and the row into structs. Null struct fields compare equal, but a null struct never matches."""
    key = struct(*(col(name).alias(f"part_{index}") for index, name in enumerate(keys)))
    if not nulls_match:
        key = when(reduce(and_, (col(name).isNotNull() for name in keys)), key)
    return df.select(key.alias("key"), struct(*df.columns).alias(side))
