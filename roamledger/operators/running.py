"""Running totals over skewed groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from roamledger.operators.combine import skew_join
from roamledger.sources.scratch import materialize

LARGE_GROUP_ROWS = 20_000

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_UNBOUNDED_FOLLOWING = Window.unboundedFollowing


def find_large_groups(
    df: DataFrame, keys: Sequence[str], min_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Return a materialized table of the keys with at least `min_rows` rows."""
    counts = df.groupBy(*keys).count()
    return materialize(
        counts.filter(col("count") >= min_rows).select(*keys), "large_groups"
    )


def with_running_total(
    df: DataFrame,
    large_groups: DataFrame,
    order_by: Sequence[str],
    amount_col: str,
    bucket: Column,
) -> DataFrame:
    """Add the `running_total` and `group_total` of `amount_col` within each group.

    The columns of `large_groups` are the group keys, and its rows identify groups too large to sort
    in one task. These are split by `bucket`, a coarse value that must be non-decreasing in `order_by`,
    such as a timestamp truncated to the hour. Buckets are summed separately, and only their subtotals
    go through the group-wide window. Which groups are marked as large doesn't affect the result.

    Bucket and amount values must not be null. `df` is scanned twice if `large_groups` is non-empty.
    """
    keys = large_groups.columns
    bucket_keys = [*keys, "stretch"]
    bucketed = skew_join(
        df, large_groups.withColumn("is_large", lit(True)), keys, "left"
    )
    bucketed = bucketed.withColumn("stretch", when(col("is_large"), bucket))
    group_window = Window.partitionBy(*keys).orderBy("stretch")
    bucket_offsets = (
        bucketed.filter("is_large")
        .groupBy(*bucket_keys)
        .agg(F.sum(amount_col).alias("subtotal"))
        .select(
            *bucket_keys,
            F.sum("subtotal")
            .over(group_window.rowsBetween(_UNBOUNDED_PRECEDING, -1))
            .alias(amount_col),
            F.sum("subtotal")
            .over(group_window.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING))
            .alias("large_total"),
        )
    )
    # Each bucket of a large group starts with an offset row holding the total of the preceding buckets.
    is_input_row = col("large_total").isNull()
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(is_input_row, *order_by)
    full_window = bucket_window.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING)
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "running_total": F.sum(amount_col).over(
                    bucket_window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
                ),
                "group_total": coalesce(
                    F.max("large_total").over(full_window),
                    F.sum(amount_col).over(full_window),
                ),
            }
        )
        .filter(is_input_row)
        .select(*df.columns, "running_total", "group_total")
    )
