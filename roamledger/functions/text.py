"""String expressions for cleaning manually entered names and code lists from spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    contains,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# The lookbehind avoids rescanning a long run of interior whitespace once per character.
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def trim_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. `trim` would leave tabs, non-breaking and ideographic spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def strip_tokens(text: str, tokens: Sequence[Column]) -> Column:
    """Remove all occurrences of each literal token in order, trimming the text after each token that matches."""

    def remove_token(acc: Column, token: Column) -> Column:
        return when(contains(acc, token), trim_space(replace(acc, token))).otherwise(
            acc
        )

    return aggregate(array(*tokens), col(text), remove_token)


def split_codes(column_name: str, separator: str) -> Column:
    """Split a delimited string into an array of trimmed items, preserving their order."""
    return transform(split(column_name, rf"\Q{separator}\E"), trim_space)
