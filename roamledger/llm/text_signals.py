"""Text statistics used as inputs to the quality rules."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roamledger.llm.columns import WORD_PATTERN, eval_once

PASSAGE_WORDS = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by are this from
    der die das und zu den von mit ist des im für auf nicht ein eine dem als sich
    le la les de et un une du est en que qui dans pour pas par sur
    el los las y del se por con una para es al lo no
""".split()


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts over the full text, which must be non-null. Words are split on ASCII whitespace.

    - `n_words`: word count; `word_chars`: total code points in those words;
    - `n_symbols`: characters among `#*$%&|<>`; `n_capitals`: uppercase letters;
    - `n_odd_words`: words without a letter or digit, or ending in a run of symbols or exclamation marks;
    - `n_stop_words`; `n_sentences`: words ending in a letter or digit followed by a single `.`, `?` or `!`;
    - `n_stutters`: words that repeat either of the previous two words;
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_signals(words: Column, lines: Column) -> Column:
        def repeats_recent_word(word: Column, i: Column) -> Column:
            return word.eqNullSafe(get(words, i - 1)) | word.eqNullSafe(
                get(words, i - 2)
            )

        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_odd_words": count_matches(
                r"[^\s\p{L}\p{N}](?:(?<!\S.)[^\s\p{L}\p{N}]*+|(?<=[#*$%&|<>!]{2}))(?!\S)"
            ),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_sentences": count_matches(r"[.?!](?<=[\p{L}\p{N}].)(?!\S)"),
            "n_stutters": size(F.filter(words, repeats_recent_word)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_passage_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return eval_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: eval_once(
            non_blank_lines, lambda lines: build_signals(words, lines)
        ),
    )


def _count_repeated_passage_words(words: Column) -> Column:
    def count_from_hashes(passage_hashes: Column) -> Column:
        has_duplicates = size(array_distinct(passage_hashes)) < size(passage_hashes)
        return when(
            has_duplicates,
            eval_once(
                _find_repeated_passage_starts(passage_hashes), _count_covered_words
            ),
        ).otherwise(0)

    return when(
        size(words) > PASSAGE_WORDS, eval_once(_hash_passages(words), count_from_hashes)
    ).otherwise(0)


def _hash_passages(words: Column) -> Column:
    """Return a 64-bit hash of each passage (word 8-gram), built by repeatedly combining half-length n-gram hashes."""

    def combine_hashes(hashes: Column, length: int) -> Column:
        next_hashes = F.slice(hashes, length + 1, size(hashes))
        return zip_with(
            hashes,
            next_hashes,
            lambda left, right: shiftleft(left, length).bitwiseXOR(right),
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for length in (1, 2, 4):
        hashes = eval_once(hashes, partial(combine_hashes, length=length))
    return F.slice(hashes, 1, size(words) - PASSAGE_WORDS + 1)


def _find_repeated_passage_starts(passage_hashes: Column) -> Column:
    """Return the sorted start positions of duplicate passages, found by sorting hashes and comparing adjacent ones."""

    def find_duplicate_starts(sorted_passages: Column) -> Column:
        def has_same_hash(item: Column, i: Column) -> Column:
            return item["passage"].eqNullSafe(get(sorted_passages, i)["passage"])

        return sort_array(
            F.filter(
                sorted_passages,
                lambda item, i: has_same_hash(item, i - 1) | has_same_hash(item, i + 1),
            )["start"]
        )

    indexed_passages = transform(
        passage_hashes,
        lambda passage, i: struct(passage.alias("passage"), i.alias("start")),
    )
    return eval_once(sort_array(indexed_passages), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the passages at the sorted `starts`, without double-counting overlaps."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(PASSAGE_WORDS))
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)
