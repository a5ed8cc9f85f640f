"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, one random offset is added to the cumulative sum of the documents' expected copy
counts, and a document is emitted once for each integer that its interval crosses. Documents are sorted
by size, so a source misses its target by at most the word count of its largest document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from roamledger.functions.text import named
from roamledger.llm.columns import (
    WORD_PATTERN,
    pack_passthrough_columns,
    document_key,
    prefilter_by_key_hash,
    replicate_rows,
    text_or_empty,
    unpack_passthrough_columns,
)
from roamledger.operators.combine import skew_join, union_by_name
from roamledger.operators.tasks import task_count
from roamledger.sources.scratch import materialize

# The key that identifies duplicate rows: id, text and source.
_ROW_KEY = ["document", "group"]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `total_share` times the corpus word count, with each source capped at `max_epochs`."""

    total_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total_share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "total_share must not be negative, and max_epochs must be positive"
            )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources in code point order and null last."""
    sources = docs.select(
        named(source).alias("source"), lit(0).alias("group")
    ).distinct()
    ranked = _rank_within_groups(sources, ["group"], [col("source").asc_nulls_last()])
    weight = array(*(lit(float(value)) for value in cycle))[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the id, `size` in words, `copies` in the mix, `source_size` and `target` for each row of `docs`.

    `weights` has the columns `source` and `weight`. The word budget is allocated by weight, and any excess over a
    source's `max_epochs` cap is redistributed to the others. Null is treated as a regular source. Sources with no
    positive weight or no words are not sampled, and multiple weights for a source are summed. Null and empty
    texts have size 0, and long ones are not truncated. Ties in size are broken by a seeded hash, so the result
    is deterministic. Duplicate rows are sampled separately, so their copy counts may differ by one.
    """
    plan = _build_mix_plan(docs, weights, id_column, text, source, settings)
    return plan.select(
        col("document")["id"].alias(id_column),
        "size",
        "copies",
        "source_size",
        "target",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Build the mix by replicating each row, with all its columns, according to its `copies` in `plan_mix`.

    Rows with the same id, text and source are matched to plan entries in order of a hash of their other columns.
    """
    plan = _build_mix_plan(docs, weights, id_column, text, source, settings)
    keyed_docs = docs.select(
        pack_passthrough_columns(docs.columns),
        document_key(id_column, text).alias("document"),
        struct(named(source).alias("source")).alias("group"),
    )
    duplicates = _number_duplicates(
        keyed_docs, plan.filter(col("repeat") == 1).select(*_ROW_KEY)
    )
    sampled = union_by_name(
        skew_join(keyed_docs, plan.filter(~col("is_repeated")), _ROW_KEY),
        duplicates.join(plan.filter("is_repeated"), [*_ROW_KEY, "repeat"]),
    ).filter(col("copies") > 0)
    return unpack_passthrough_columns(
        sampled.withColumn("copy", explode(sequence(lit(1), "copies"))), {}
    )


def _number_duplicates(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return the rows matching `duplicate_keys`, with a zero-based `repeat` index per key."""
    duplicates = skew_join(
        prefilter_by_key_hash(df, duplicate_keys, "document"), duplicate_keys, _ROW_KEY
    )
    # `tie` lets range partitioning split identical rows. It is materialized so that retries see the same values.
    sort_columns = {
        "variant": xxhash64(to_json("carried")),
        "tie": monotonically_increasing_id(),
    }
    ranked = _rank_within_groups(
        materialize(duplicates.withColumns(sort_columns), "repeated_rows"),
        _ROW_KEY,
        list(sort_columns),
    )
    return ranked.select(*df.columns, col("rank").alias("repeat"))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    id_column: str,
    text: str,
    source: str,
    settings: MixSettings,
) -> DataFrame:
    doc_sizes = docs.select(
        document_key(id_column, text).alias("document"),
        struct(named(source).alias("source")).alias("group"),
        regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    doc_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(
        count("*").alias("n_rows"), (count("*") > 1).alias("is_repeated")
    )
    sort_columns = [
        "size",
        xxhash64(lit(settings.seed), "document"),
        "document",
        "repeat",
    ]
    ranked = _rank_within_groups(
        replicate_rows(doc_counts, "n_rows", "repeat"), ["group"], sort_columns
    )
    source_targets = _compute_source_targets(
        ranked.groupBy("group").agg(F.sum("size").alias("source_size")),
        weights,
        settings,
    )

    # Every document in a source has `rate` expected copies, so its exclusive prefix sum is rank * rate.
    # The integer part is kept out of the sum, where rounding error could add a copy beyond the cap.
    base_copies = floor("rate")
    fraction = col("rate") - base_copies
    offset = pmod(xxhash64(lit(settings.seed), "group"), lit(1 << 30)) / (1 << 30)
    extra_copies = floor(offset + fraction * (col("rank") + 1)) - floor(
        offset + fraction * col("rank")
    )
    return skew_join(ranked, source_targets, ["group"]).withColumn(
        "copies", base_copies + least(extra_copies, lit(1))
    )


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `target` word count and sampling `rate` (expected copies per document)."""
    weights_by_source = weights.filter(col("weight") > 0).groupBy(
        struct("source").alias("group")
    )
    weighted = sources.join(
        weights_by_source.agg(F.sum(col("weight").cast("double")).alias("weight")),
        "group",
        "left",
    )
    weighted = materialize(weighted.fillna({"weight": 0.0}), "source_weights")
    size = col("source_size")
    weight = col("weight")
    max_words = size * float(settings.max_epochs)

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        totals = weighted.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(size).alias("words"),
            F.sum(when(is_capped, size).otherwise(0)).alias("full_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            break
        n_capped = totals.n_full
        words_per_weight = (
            settings.total_share * totals.words
            - settings.max_epochs * totals.full_words
        ) / totals.open_weight

    rate = when(
        size > 0,
        least(weight * words_per_weight / size, lit(float(settings.max_epochs))),
    ).otherwise(0.0)
    return weighted.select(
        "group",
        size,
        least(weight * words_per_weight, max_words).alias("target"),
        rate.alias("rate"),
    )


def _rank_within_groups(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence
) -> DataFrame:
    """Add a zero-based row number, `rank`, within each group of non-null `keys`, for groups of any size.

    Rows are range-partitioned, sorted and materialized. Only the per-partition counts go through a window.
    """
    sorted_df = df.repartitionByRange(
        task_count(df.sparkSession), *keys, *sort_columns
    ).sortWithinPartitions(*keys, *sort_columns)
    numbered = sorted_df.withColumns(
        {"range": spark_partition_id(), "number": monotonically_increasing_id()}
    )
    numbered = materialize(numbered, "sorted_rows")
    partition_stats = numbered.groupBy(*keys, "range").agg(
        count("*").alias("n"), F.min("number").alias("first")
    )
    n_preceding = F.sum("n").over(Window.partitionBy(*keys).orderBy("range")) - col("n")
    offsets = materialize(
        partition_stats.select(
            *keys, "range", (n_preceding - col("first")).alias("shift")
        ),
        "range_offsets",
    )
    ranked = skew_join(numbered, offsets, [*keys, "range"])
    return ranked.select(*df.columns, (col("number") + col("shift")).alias("rank"))
