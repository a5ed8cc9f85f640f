"""CSV dialect and column name sanitization for input files."""

import re
import uuid
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 with a header line. An empty field is null, whereas "" is an empty string.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ColumnCollisionError(ValueError):
    """Raised when a file's headers produce duplicate or empty column names."""


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files whose header matches `schema`, preserving whitespace and quoted line breaks.

    A header mismatch is an error, as is a malformed row unless `options` overrides the mode. Multiline
    parsing prevents Spark from splitting a file, so disable `multiLine` for large files without quoted line breaks.
    """
    # By default Spark also reads "" as null. Prevent that with a null marker that no file contains.
    defaults = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(**{**CSV_DIALECT, **defaults, **options}).csv(
        list(paths), schema=schema
    )


def sanitize_column_names(headers: Sequence[str]) -> list[str]:
    """Sanitize headers to ASCII letters, digits and underscores, which every table format accepts.

    Spark resolves names case-insensitively, so names that differ only in case are rejected.
    """
    names = [_sanitize_name(header) for header in headers]
    name_counts = Counter(name.lower() for name in names)
    invalid_headers = [
        header
        for header, name in zip(headers, names)
        if not name or name_counts[name.lower()] > 1
    ]
    if invalid_headers:
        raise ColumnCollisionError(
            f"these headers don't give distinct column names: {invalid_headers}"
        )
    return names


def make_unique_column_names(
    headers: Sequence[str], existing_names: Sequence[str], prefix: str
) -> list[str]:
    """Sanitize the names of a table's extra columns, prepending `prefix` until each is non-empty and unique."""
    used_names = {"", *(name.lower() for name in existing_names)}
    names = []
    for name in map(_sanitize_name, headers):
        while name.lower() in used_names:
            name = prefix + name
        used_names.add(name.lower())
        names.append(name)
    return names


def _sanitize_name(header: str) -> str:
    return re.sub(r"\W", "_", header, flags=re.ASCII).strip("_")
