"""Point-in-interval range joins that handle hot keys with many points and many intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from roamledger.operators.combine import skew_join
from roamledger.sources.scratch import materialize

MAX_ARRAY_INTERVALS = 200


def with_covering_labels(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    position: Column,
    max_array_intervals: int = MAX_ARRAY_INTERVALS,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add the distinct `labels` of the intervals that share each point's `key` and contain its `position`.

    `points` must be distinct. Each interval has the `key`, a `label` and integer bounds [`since`, `until`).
    Intervals with a null bound match nothing. For most keys, intervals are joined to the points as one short
    array. For hot keys with more than `max_array_intervals`, they are split into aligned bins with power-of-two
    sizes, and each point looks up one bin per size. Both strategies limit fan-out and give the same result.

    `attributes` must have at most one row per key. Its other columns are added with left join semantics,
    but are joined to the intervals first so that the points are shuffled only once.
    """
    intervals = intervals.filter(col("since") < col("until"))
    hot_keys = materialize(
        intervals.groupBy(key)
        .count()
        .filter(col("count") > max_array_intervals)
        .select(key),
        "crowded_keys",
    )

    def join_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return skew_join(df, hot_keys, [key], how).select(*df.columns)

    if hot_keys.isEmpty():
        return _range_join_by_array(points, intervals, key, position, attributes)
    regular_rows = _range_join_by_array(
        join_hot_keys(points, "left_anti"),
        join_hot_keys(intervals, "left_anti"),
        key,
        position,
        attributes,
    )
    hot_key_rows = _range_join_by_bins(
        join_hot_keys(points, "left_semi"),
        join_hot_keys(intervals, "left_semi"),
        key,
        position,
    )
    if attributes is not None:
        hot_key_rows = skew_join(
            hot_key_rows, join_hot_keys(attributes, "left_semi"), [key], "left"
        )
    return regular_rows.unionByName(hot_key_rows)


def _range_join_by_array(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    position: Column,
    attributes: DataFrame | None,
) -> DataFrame:
    intervals_by_key = intervals.groupBy(key).agg(
        collect_list(struct("since", "until", "label")).alias("spans")
    )
    if attributes is not None:
        intervals_by_key = intervals_by_key.join(attributes, key, "full")
    matches = F.filter(
        "spans",
        lambda interval: (interval["since"] <= position)
        & (position < interval["until"]),
    )
    labels = coalesce(array_distinct(matches["label"]), array())
    added_cols = [labels.alias("labels"), *intervals_by_key.drop(key, "spans").columns]
    return skew_join(points, intervals_by_key, [key], "left").select(
        *points.columns, *added_cols
    )


def _range_join_by_bins(
    points: DataFrame, intervals: DataFrame, key: str, position: Column
) -> DataFrame:
    def to_bin_index(value: Column) -> Column:
        return call_function("shiftright", value, col("level"))

    # Of the bins fully inside an interval, only the first and last can lack a parent bin that is also inside it.
    start_bin = -to_bin_index(-col("since"))
    stop_bin = to_bin_index(col("until"))
    boundary_bins = array_compact(
        array(
            when(start_bin % 2 != 0, start_bin), when(stop_bin % 2 != 0, stop_bin - 1)
        )
    )
    bins = (
        intervals.withColumn("level", explode(sequence(lit(0), lit(62))))
        .filter(start_bin < stop_bin)
        .select(key, "level", explode(boundary_bins).alias("cell"), "label")
    )
    bins = materialize(bins.distinct(), "span_cells")
    levels = bins.groupBy(key).agg(collect_set("level").alias("levels"))
    probes = skew_join(points, levels, [key]).select(
        *points.columns, explode("levels").alias("level")
    )
    joined = skew_join(
        probes.withColumn("cell", to_bin_index(position)),
        bins,
        [key, "level", "cell"],
        "left",
    )
    return joined.groupBy(*points.columns).agg(collect_set("label").alias("labels"))
