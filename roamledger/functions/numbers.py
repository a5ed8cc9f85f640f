"""Numeric expressions that behave the same whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, when

BYTES_PER_GB = 2**30
MB_PER_GB = 1024

_DECIMAL_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_number(column_name: str) -> Column:
    """Parse a string column as a finite decimal number, returning null for invalid values.

    A plain cast to double would also accept 'NaN', 'Infinity', '1f' and hexadecimal floats. Nearly
    all values contain only digits, so a bigint cast serves as a fast path that skips the regex. That
    cast has its own trimming rules, so it is only applied to strings that start and end with a digit.
    """
    column = col(column_name)
    parsed_double = column.try_cast("double")
    is_finite_decimal = column.rlike(_DECIMAL_NUMBER) & (
        F.abs(parsed_double) < float("inf")
    )
    starts_and_ends_with_digit = substring(column, 1, 1).between("0", "9") & substring(
        column, -1, 1
    ).between("0", "9")
    parsed_integer = when(
        starts_and_ends_with_digit, column.try_cast("bigint").cast("double")
    )
    return coalesce(parsed_integer, when(is_finite_decimal, parsed_double))


def record_usage_gb() -> Column:
    """Return a usage record's total traffic in GB, or null if either byte count can't be parsed."""
    return (parse_number("up_flux") + parse_number("down_flux")) / BYTES_PER_GB


def clip_upper(column_name: str, upper_bound: float) -> Column:
    """Cap a column at `upper_bound`. Unlike `least`, this preserves nulls."""
    return when(col(column_name) > upper_bound, float(upper_bound)).otherwise(
        col(column_name)
    )


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 for groups with no non-null values."""
    return coalesce(F.sum(column), lit(0))
