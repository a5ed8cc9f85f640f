"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema.
Every stage accepts an empty DataFrame, and extra columns are passed through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roamledger.llm.jaccard import drop_near_duplicates
from roamledger.llm.mixing import assign_cyclic_weights, mix_sources
from roamledger.llm.pii import mask_personal_data
from roamledger.llm.quality import filter_quality
from roamledger.llm.queries import (
    SOURCE_WEIGHTS,
    pack_documents,
    read_repartitioned_documents,
)
from roamledger.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Near-duplicates have a Jaccard similarity of at least 80% on five-word shingles.
    Rows with no words or a null id never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and nulls are preserved."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, using the input's total word count as the budget.

    Each row appears zero to three times, unchanged. A null source is treated as a separate source,
    and null text counts as zero words.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences. `copy` distinguishes duplicate rows; null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_identifiers),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_repartitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
