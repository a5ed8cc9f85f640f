"""Statistical expressions whose results don't depend on row order or partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cos,
    covar_pop,
    exp,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    signum,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

# Deviations and errors below this threshold are treated as floating-point noise.
NOISE_FLOOR = 1e-9

# Minimum denominator for relative error, to avoid dividing by zero when the actual value is zero.
RELATIVE_ERROR_EPSILON = 2.0**-52


def zero_below_noise_floor(value: Column) -> Column:
    return when(value < NOISE_FLOOR, 0.0).otherwise(value)


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array, summing in ascending order so that row order can't affect ties."""
    return aggregate(sort_array(values), lit(0.0), lambda acc, x: acc + x) / size(
        values
    )


def window_stddev(column_name: str, window: WindowSpec) -> Column:
    """Return the population standard deviation over a window, or exactly 0 if it is below `NOISE_FLOOR`."""
    return zero_below_noise_floor(stddev_pop(column_name).over(window))


def ordered_unbounded_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window spanning the entire partition, ordered so that sums over it are deterministic."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def normal_density(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the normal probability density at `value`, or null if `stddev` is zero."""
    z_score = try_divide(value - mean, stddev)
    return try_divide(exp(-z_score * z_score / 2), stddev * math.sqrt(2 * math.pi))


def deterministic_randn(seed: int, *key_columns: str) -> Column:
    """Generate a deterministic standard normal value from the seed and key columns using the Box-Muller transform.

    `randn` can return different values after a repartition or task retry.
    """

    def sample_uniform(stream_id: int) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), lit(stream_id), *key_columns), 11)
        return (bits + 1) / 2.0**53

    return sqrt(-2 * log(sample_uniform(0))) * cos(2 * math.pi * sample_uniform(1))


def relative_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error as a fraction of the actual value.

    If `actual` is zero, the error is divided by epsilon, so the result can be very large instead of null.
    """
    return F.abs(actual - predicted) / greatest(
        F.abs(actual), lit(RELATIVE_ERROR_EPSILON)
    )


def correlation(col1: Column, col2: Column) -> Column:
    """Aggregate the Pearson correlation over rows where both values are finite. Return null if either is constant."""
    is_finite = (F.abs(col1.cast("double")) < math.inf) & (
        F.abs(col2.cast("double")) < math.inf
    )
    x = when(is_finite, col1)
    y = when(is_finite, col2)
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
        signum(corr) * zero_below_noise_floor(F.abs(corr)) + 0.0,
    )
