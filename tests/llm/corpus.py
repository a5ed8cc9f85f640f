"""Helpers for building small test corpora and reading fixture tables."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamledger import llm
from tests.support import assert_same_rows, get_data_folder

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate and output columns.
COLLIDING_COLUMN_NAMES = """
    carried row id key tie size range shard slot group rank copies document block pool copy draw digest payload archive
    signals votes kept known learned findings license notices folder low needed score a.b
""".split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, adding `COLLIDING_COLUMN_NAMES` as extra columns to expose name collisions."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def write_table(
    spark: SparkSession,
    folder: Path,
    name: str,
    rows: list[tuple],
    schema: str = DOCUMENT_SCHEMA,
) -> str:
    """Write the DataFrame built by `table` to `folder` as Parquet, and return the folder path."""
    table(spark, rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def read_fixture_rows(name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{get_data_folder('sf0.01')}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random words mixed with English stop words."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = (
            rng.choice(["the", "of", "and", "to"])
            if i % 3 == 1
            else "".join(rng.choices("bcdlmnraeiou", k=6))
        )
        words.append(word + "." if i % 12 == 11 else word)
    return " ".join(words)


def format_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def assert_matches_sql(
    result_df: DataFrame, query_name: str, folder: str, table_name: str
) -> None:
    """Assert that `result_df` has the same columns and rows as the named DuckDB query run on `table_name`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet/*.parquet").create_view(
            table_name
        )
        expected = connection.sql(
            Path(llm.__file__).with_name(f"{query_name}.sql").read_text()
        )
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
