"""PII detection by bootstrapping context patterns (Agichtein and Gravano, 2000).

Identifiers in a known format are the seeds. Their surrounding words become patterns, such as
`reach me _`. A pattern is trusted if, across the corpus, its slot holds accepted identifiers more often
than ordinary words. Other values in that slot are then accepted too, and support further patterns.
Names and short tokens resemble ordinary words, so they are accepted only if they occur mostly in trusted slots.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, islice
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    element_at,
    explode,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    product,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from roamledger.functions.text import named
from roamledger.llm.columns import (
    pack_passthrough_columns,
    document_key,
    eval_once,
    prefilter_by_key_hash,
    array_prefix_scan,
    text_or_empty,
    unpack_passthrough_columns,
)
from roamledger.llm.pii_forms import PHONE, find_pii_spans, matches_pii_format
from roamledger.llm.spans import mask_spans, find_matches, make_span
from roamledger.operators.combine import skew_join
from roamledger.sources.scratch import materialize

LEARNED_KIND = "identifier"

# Matches candidate identifiers: a phone number, or a token containing a digit, `@` or `_`.
# Single punctuation marks inside a token, and single spaces between digits, don't end it.
_IDENTIFIER_PATTERN = (
    rf"{PHONE.pattern}|(?<![\p{{L}}0-9@_.%+/-])(?=[\p{{L}}.%+/-]*+[0-9@_])"
    r"(?:[\p{L}0-9@_]|[.%+/-](?=[\p{L}0-9@_])|(?<=[0-9])\x20(?=[0-9]))++"
)
_TOKEN_PATTERN = (
    rf"{_IDENTIFIER_PATTERN}|\p{{L}}(?:[\p{{L}}\p{{M}}]|[.'-](?=\p{{L}}))*+"
)
# Segments cover the whole text, so any value that doesn't start or end mid-word is a contiguous run of segments.
_SEGMENT_PATTERN = r"(?s)[\p{L}\p{M}0-9]++|."
_CONTEXT_CHARS = 60
_PATTERN_KEY = ["side", "phrase"]


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting patterns and accepting identifiers.

    A pattern is trusted if it reaches `min_confidence` and at least `min_support` distinct accepted identifiers
    fill its slot. An ordinary word in the slot is negative evidence with weight 1, and an unknown identifier
    with weight `unknown_weight`.
    A token that is all letters, or shorter than `min_length`, is an ordinary word unless it is an explicit seed
    or the fraction of its occurrences in trusted slots is at least `min_confidence`.
    `max_rounds`, if set, caps the number of expansion steps from the seeds to limit semantic drift.
    """

    min_confidence: float = 0.5
    min_support: int = 3
    unknown_weight: float = 0.25
    min_length: int = 5
    max_rounds: int | None = None


def find_personal_data(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each document's `known` spans (see `find_pii_spans`) and its `learned` spans sorted by start offset.

    `seeds` may supply additional known identifiers in a `value` column. These and the discovered identifiers
    are matched wherever they occur, except inside a longer word. A seed may contain multiple words.
    Null and empty texts have no spans, and long texts are not truncated.
    IDs may be null or duplicated. Duplicate rows each get their spans, but add no support to a pattern.
    """
    spans_df = _with_pii_spans(docs, id_column, text, keep, seeds, settings)
    return unpack_passthrough_columns(
        spans_df, {"known": col("known"), "learned": col("learned")}
    )


def mask_personal_data(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace the PII detected by `find_personal_data` with placeholders such as `[EMAIL]` and `[IP]`.

    All rows and columns are preserved. Null text stays null.
    """
    spans_df = _with_pii_spans(docs, id_column, text, docs.columns, seeds, settings)
    columns = {name: col("carried")[name] for name in docs.columns}
    columns[text] = eval_once(
        concat("known", "learned"), lambda spans: mask_spans(col("text"), spans)
    )
    return spans_df.select(*(column.alias(name) for name, column in columns.items()))


def bootstrap_identifiers(graph: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return each accepted `value` and its `confidence`, computed from the pattern-identifier graph.

    Each row of `graph` records that `value`, which may be a seed (`is_seed`), fills the pattern (`side`,
    `phrase`) `fills` times. `occurrences` is the phrase's corpus frequency, and `all_fills` is how many of those
    occurrences identifiers fill. A pattern's confidence is its fraction of positive evidence, with each accepted
    value weighted by its own confidence. A value's confidence is the probability that at least one of its
    trusted patterns is correct. Iteration stops when a round accepts no new values.
    """
    seeds = (
        graph.filter("is_seed").select("value", lit(1.0).alias("confidence")).distinct()
    )
    accepted, n_accepted = seeds, seeds.count()
    for _ in islice(count(), settings.max_rounds if n_accepted else 0):
        trusted_patterns = _select_trusted_patterns(graph, accepted, settings)
        discovered = (
            skew_join(graph.filter(~col("is_seed")), trusted_patterns, _PATTERN_KEY)
            .groupBy("value")
            .agg((1 - product(1 - col("trust"))).alias("confidence"))
        )
        accepted = materialize(seeds.unionByName(discovered), "accepted_identifiers")
        n_previous = n_accepted
        n_accepted = accepted.count()
        if n_accepted == n_previous:
            break
    return accepted


def _select_trusted_patterns(
    graph: DataFrame, accepted: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    positive_evidence = F.sum(col("fills") * col("confidence"))
    all_fills = F.max("all_fills")
    negative_evidence = (
        F.max("occurrences")
        - all_fills
        + settings.unknown_weight * (all_fills - positive_evidence)
    )
    confidence = positive_evidence / (positive_evidence + negative_evidence + 1)
    return (
        skew_join(graph, accepted, ["value"])
        .groupBy(*_PATTERN_KEY)
        .agg(F.round(confidence, 12).alias("trust"), F.count("*").alias("support"))
        .filter(
            (col("trust") >= settings.min_confidence)
            & (col("support") >= settings.min_support)
        )
    )


def _with_pii_spans(
    docs: DataFrame,
    id_column: str,
    text: str,
    keep: Sequence[str],
    seeds: DataFrame | None,
    settings: BootstrapSettings,
) -> DataFrame:
    df = docs.select(
        pack_passthrough_columns(keep),
        document_key(id_column, text).alias("document"),
        named(text).alias("text"),
    )
    mentions = materialize(
        _find_candidate_mentions(df, seeds, settings), "identifier_mentions"
    )
    while True:
        graph = materialize(
            _build_pattern_graph(df, mentions, settings), "pattern_graph"
        )
        accepted = bootstrap_identifiers(graph, settings)
        trusted_patterns = materialize(
            _select_trusted_patterns(graph, accepted, settings), "trusted_patterns"
        )
        if (
            trusted_patterns.isEmpty()
            or (
                new_identifiers := _discover_new_identifiers(
                    df, trusted_patterns, mentions, settings
                )
            ).isEmpty()
        ):
            break
        new_mentions = _find_value_mentions(df, new_identifiers).withColumn(
            "is_seed", col("has_form")
        )
        mentions = materialize(
            mentions.unionByName(new_mentions), "identifier_mentions"
        )
    unrecognized_mentions = mentions.filter(~col("has_form"))
    identifiers = (
        accepted.select("value")
        .union(unrecognized_mentions.filter("is_seed").select("value"))
        .distinct()
    )
    learned_spans = (
        skew_join(unrecognized_mentions, identifiers, ["value"])
        .groupBy("document")
        .agg(sort_array(collect_set("span")).alias("learned"))
    )
    return skew_join(
        df, materialize(learned_spans, "learned_spans"), ["document"], "left"
    ).withColumns(
        {
            "known": find_pii_spans(text_or_empty("text")),
            "learned": coalesce("learned", array()),
        }
    )


def _extract_context_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _context_columns(before: Column, after: Column) -> list[Column]:
    context_chars = lit(_CONTEXT_CHARS)
    return [
        F.slice(
            reverse(_extract_context_words(right(before, context_chars))), 1, 2
        ).alias("leftwards"),
        F.slice(_extract_context_words(left(after, context_chars)), 1, 2).alias(
            "rightwards"
        ),
    ]


def _with_mention_context(mentions: DataFrame) -> DataFrame:
    """Expand each `mention` into its span, its value and its left and right context words."""
    mention = col("mention")
    return mentions.select(
        "document",
        make_span(LEARNED_KIND, mention).alias("span"),
        mention["value"].alias("value"),
        matches_pii_format(mention["value"]).alias("has_form"),
        *_context_columns(mention["before"], mention["after"]),
    )


def _find_candidate_mentions(
    df: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """Find every mention of a candidate identifier or an explicit seed."""
    mentions = _with_mention_context(
        df.filter(col("text").rlike("[0-9@_]"))
        .select(
            "document",
            explode(find_matches(col("text"), _IDENTIFIER_PATTERN)).alias("mention"),
        )
        .filter(length("mention.value") >= settings.min_length)
    )
    if seeds is None:
        return mentions.withColumn("is_seed", col("has_form"))
    seed_values = seeds.select(col("value").cast("string"), lit(True).alias("is_seed"))
    seed_values = seed_values.filter(col("value").rlike(r"\S")).distinct()
    mentions = materialize(mentions, "token_mentions")
    seed_mentions = skew_join(
        _find_value_mentions(df, seed_values),
        mentions,
        ["document", "span"],
        "left_anti",
    )
    mentions = mentions.unionByName(seed_mentions)
    return skew_join(mentions, seed_values, ["value"], "left").withColumn(
        "is_seed", coalesce("is_seed", "has_form")
    )


def _split_segments(text: str) -> Column:
    return regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0)


def _concat_segments(segments: Column, first: Column, last: Column) -> Column:
    return array_join(transform(sequence(first, last), lambda i: get(segments, i)), "")


def _find_candidate_occurrences(df: DataFrame, target_values: DataFrame) -> DataFrame:
    """Return the `document` and the `first` and `last` segment index for each occurrence of a target `value`.

    The hash prefilter may also let through occurrences of other values.
    """
    ngram_sizes = [
        size
        for (size,) in target_values.select(F.size(_split_segments("value")))
        .distinct()
        .collect()
    ]

    def build_ngrams(segments: Column) -> Column:
        def build_ngram(first: Column, last: Column) -> Column:
            value = when(
                last < F.size(segments), _concat_segments(segments, first, last)
            )
            return struct(
                first.alias("first"), last.alias("last"), value.alias("value")
            )

        return transform(segments, lambda _, i: build_ngram(i, i + col("size") - 1))

    sized_df = df.select(
        "document", "text", explode(lit(ngram_sizes).cast("array<int>")).alias("size")
    )
    return prefilter_by_key_hash(
        sized_df.select(
            "document", inline(eval_once(_split_segments("text"), build_ngrams))
        ),
        target_values,
        "value",
    )


def _find_value_mentions(df: DataFrame, target_values: DataFrame) -> DataFrame:
    """Find every mention of a target `value`, regardless of its format."""

    def build_mentions(segments: Column, end_offsets: Column) -> Column:
        def build_mention(hit: Column) -> Column:
            first, last = hit["first"], hit["last"]
            before = _concat_segments(segments, first - _CONTEXT_CHARS, first - 1)
            after = _concat_segments(segments, last + 1, last + _CONTEXT_CHARS)
            return struct(
                (end_offsets[last] - length(hit["value"])).alias("start"),
                end_offsets[last].alias("end"),
                hit["value"].alias("value"),
                element_at(split(before, _IDENTIFIER_PATTERN), -1).alias("before"),
                split(after, _IDENTIFIER_PATTERN)[0].alias("after"),
            )

        return transform("hits", build_mention)

    def locate_mentions(segments: Column) -> Column:
        return eval_once(
            array_prefix_scan(
                transform(segments, lambda segment: length(segment)), add
            ),
            lambda end_offsets: build_mentions(segments, end_offsets),
        )

    hits = (
        skew_join(
            _find_candidate_occurrences(df, target_values),
            target_values.select("value"),
            ["value"],
        )
        .groupBy("document")
        .agg(collect_set(struct("first", "last", "value")).alias("hits"))
    )
    hits = materialize(hits, "value_hits")
    matched_docs = skew_join(
        prefilter_by_key_hash(df, hits, "document"), hits, ["document"]
    )
    return _with_mention_context(
        matched_docs.select(
            "document",
            explode(eval_once(_split_segments("text"), locate_mentions)).alias(
                "mention"
            ),
        )
    )


def _discover_new_identifiers(
    df: DataFrame,
    trusted_patterns: DataFrame,
    mentions: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Return each token `value` not yet in `mentions` whose fraction of occurrences in trusted slots is high enough."""

    def with_context(tokens: Column) -> Column:
        def get_word(i: Column) -> Column:
            return when(~get(tokens, i).rlike("[0-9@_]"), get(tokens, i))

        def build_token_context(token: Column, i: Column) -> Column:
            before = when(
                get_word(i - 1).isNotNull(),
                concat_ws(" ", get_word(i - 2), get_word(i - 1)),
            )
            after = when(
                get_word(i + 1).isNotNull(),
                concat_ws(" ", get_word(i + 1), get_word(i + 2)),
            )
            return struct(
                token.alias("value"), before.alias("before"), after.alias("after")
            )

        return transform(tokens, build_token_context)

    candidate_docs = prefilter_by_key_hash(
        df,
        prefilter_by_key_hash(_extract_phrases(df), trusted_patterns, "phrase"),
        "document",
    )
    tokens = candidate_docs.select(
        inline(
            eval_once(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0), with_context)
        )
    )
    tokens = tokens.select("value", *_context_columns(col("before"), col("after")))
    slots = tokens.withColumn("place", monotonically_increasing_id()).select(
        "value", "place", inline(_context_patterns())
    )
    candidates = (
        skew_join(slots, trusted_patterns, _PATTERN_KEY)
        .groupBy("value")
        .agg(count_distinct("place").alias("in_slots"))
    )
    candidates = materialize(
        candidates.join(mentions.select("value").distinct(), "value", "left_anti"),
        "plain_fillers",
    )
    if candidates.isEmpty():
        return candidates
    candidate_counts = candidates.join(
        _find_candidate_occurrences(df, candidates).groupBy("value").count(), "value"
    )
    return materialize(
        candidate_counts.filter(
            col("in_slots") >= settings.min_confidence * col("count")
        ),
        "new_names",
    )


def _context_patterns() -> Column:
    """Build the array of context patterns from the `leftwards` and `rightwards` words."""

    def make_pattern(side: str, phrase: Column) -> Column:
        return struct(lit(side).alias("side"), phrase.alias("phrase"))

    space = lit(" ")
    return array(
        make_pattern("left", get("leftwards", 0)),
        make_pattern("left", concat(get("leftwards", 1), space, get("leftwards", 0))),
        make_pattern(
            "right", concat(get("rightwards", 0), space, get("rightwards", 1))
        ),
    )


def _build_pattern_graph(
    df: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build the input to `bootstrap_identifiers`, pruning patterns that would fail even with all values accepted."""
    edges = (
        mentions.select("value", "is_seed", inline(_context_patterns()))
        .filter(col("phrase").isNotNull())
        .groupBy(*_PATTERN_KEY, "value", "is_seed")
        .agg(F.count("*").alias("fills"))
    )
    patterns = edges.groupBy(*_PATTERN_KEY).agg(
        F.count("*").alias("values"), F.sum("fills").alias("all_fills")
    )
    supported_patterns = materialize(
        patterns.filter(col("values") >= settings.min_support), "supported_patterns"
    )
    candidate_patterns = (
        supported_patterns.join(
            _count_phrases(df, supported_patterns), "phrase", "left"
        )
        .withColumn("occurrences", greatest("count", "all_fills"))
        .filter(col("all_fills") >= settings.min_confidence * col("occurrences"))
    )
    return skew_join(
        edges,
        candidate_patterns.select(*_PATTERN_KEY, "occurrences", "all_fills"),
        _PATTERN_KEY,
    )


def _count_phrases(df: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count the occurrences of each target `phrase` (a unigram or bigram) across the corpus."""
    return (
        prefilter_by_key_hash(_extract_phrases(df), target_phrases, "phrase")
        .groupBy("phrase")
        .count()
    )


def _extract_phrases(df: DataFrame) -> DataFrame:
    def build_phrases(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, bigrams)

    return df.select(
        "document",
        explode(eval_once(_extract_context_words(col("text")), build_phrases)).alias(
            "phrase"
        ),
    )
