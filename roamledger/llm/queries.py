"""Predefined reports, each applying one operator to a full table in a folder of Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, lit, octet_length, sha2, size

from roamledger.llm.columns import text_or_empty
from roamledger.llm.jaccard import JaccardJoinSettings, jaccard_join
from roamledger.llm.mixing import assign_cyclic_weights, plan_mix
from roamledger.llm.packing import pack_examples
from roamledger.llm.pii import find_personal_data
from roamledger.llm.pii_forms import RECOGNIZERS
from roamledger.llm.quality import score_quality
from roamledger.llm.secret_scan import KNOWN_KINDS, OPAQUE, scan_secrets
from roamledger.llm.sharding import assign_shards
from roamledger.llm.spans import format_spans
from roamledger.llm.tokens import resolve_tokenizer_path
from roamledger.llm.topk import quantize_vector, top_k
from roamledger.llm.warc import index_pages, read_warc, write_warc
from roamledger.operators.tasks import task_count
from roamledger.sources.scratch import scratch_path

# Training configuration: source weights (assigned cyclically), the tokenizer, and the end-of-document token ID.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents for CPU-heavy steps. A single file may have only one row group, so it is repartitioned."""
    docs = read_table(spark, folder, "documents")
    return docs.repartition(task_count(spark)) if len(docs.inputFiles()) == 1 else docs


def secret_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets, treating `source` as the owner and `lang` as a repository of that owner."""
    findings_df = scan_secrets(
        read_repartitioned_documents(spark, folder), owner="source", repository="lang"
    )
    findings = col("findings")
    return findings_df.select(
        "doc_id",
        *(_count_spans(findings, "kind", kind.name) for kind in KNOWN_KINDS),
        sha2(
            format_spans(
                F.filter(findings, lambda finding: finding["kind"] != OPAQUE.name)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        *(
            _count_spans(findings, "verdict", verdict)
            for verdict in ("live", "shared", "example", "inert")
        ),
        format_spans(
            F.filter(findings, lambda finding: finding["verdict"] == "live")
        ).alias("live_spans"),
    )


def quality_posterior(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main signals, whether it passes the filter, and its probability of being good."""
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(read_repartitioned_documents(spark, folder)).select(
        "doc_id",
        *(f"signals.{name}" for name in signal_names),
        col("below_floor").alias("base_failed"),
        "kept",
        "quality",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document chunk's position in the 4096-token sequences, with a checksum of its token IDs."""
    return pack_documents(read_table(spark, folder, "documents")).drop(
        "copy", "token_ids"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` using the training configuration and return the chunks with their `token_ids`."""
    return pack_examples(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    ).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "copy",
        "token_ids",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, ordered by a hash of the text."""
    text = text_or_empty("text")
    sized_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        sized_df,
        NUM_SHARDS,
        key=col("text_crc32"),
        size=col("size"),
        tie_break=col("doc_id"),
    )
    return sharded_df.select(
        *sized_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's connected component and degree, at 90% Jaccard similarity of three-word shingles."""
    return jaccard_join(
        read_table(spark, folder, "documents"),
        settings=JaccardJoinSettings(shingle_words=3, percent=90),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's emails, IP addresses, card and phone numbers, and the identifiers learned from them."""
    known_spans = col("known")
    return find_personal_data(read_repartitioned_documents(spark, folder)).select(
        "doc_id",
        *(
            _count_spans(known_spans, "kind", recognizer.kind)
            for recognizer in RECOGNIZERS
        ),
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(concat(known_spans, "learned")).alias("spans"),
        size("learned").cast("long").alias("n_learned"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector whose ID is divisible by 50, return the top five other vectors by quantized inner product."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "vector", quantize_vector(col("embedding"), 256)
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, 5).withColumnRenamed(
        "candidate_id", "vec_id"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the page index."""
    archive_path = scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), archive_path, datetime.now(UTC))
    index = index_pages(read_warc(spark, archive_path))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )
