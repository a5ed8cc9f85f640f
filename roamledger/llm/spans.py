"""Column expressions for finding, formatting and masking text spans.

A span is a struct of `kind`, `start` and `end`. Offsets are zero-based code point positions, and `end` is exclusive.
All expressions run in subquadratic time in both the text length and the number of spans.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from roamledger.llm.columns import eval_once, array_prefix_scan


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has `start`, `end` and `value`, plus the text `before` and `after` it up to the adjacent matches.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        ends = array_prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)), add
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    return eval_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: eval_once(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_match_structs(values, gaps),
        ),
    )


def make_span(kind: str, match: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
    )


def running_max_end(spans: Column) -> Column:
    """Return the maximum `end` before each span, followed by the overall maximum. Spans must be sorted by `start`."""
    return array_prefix_scan(array_prepend(spans["end"], 0), greatest)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the first span's kind."""

    def apply_masks(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_chars = transform(sequence(start, end - 1), lambda i: chars[i])
            return when(start < end, array_join(slice_chars, "")).otherwise("")

        def render_segment(span: Column, i: Column) -> Column:
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), mask),
            )

        tail = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, render_segment), ""), tail)

    spans_by_start = sort_array(
        transform(
            spans,
            lambda s: struct(
                *(s[name].alias(name) for name in ("start", "end", "kind"))
            ),
        )
    )
    masked_text = eval_once(
        split(text, ""),
        lambda chars: eval_once(
            spans_by_start,
            lambda s: eval_once(
                running_max_end(s), lambda max_ends: apply_masks(chars, s, max_ends)
            ),
        ),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)
