"""Licence scanning: match notices to templates, falling back to the nearest licence file in the directory tree."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from roamledger.functions.text import named
from roamledger.llm.columns import (
    pack_passthrough_columns,
    eval_once,
    text_or_empty,
    unpack_passthrough_columns,
)
from roamledger.llm.license_templates import PROPRIETARY, build_standard_templates
from roamledger.operators.combine import skew_join
from roamledger.sources.scratch import materialize

MIN_COSINE = 0.6
# Assigned to a licence file that matches no template. It overrides the licences of parent folders.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^([a-z0-9]+[-_])?((un)?licen[cs]e|copying|copyright)([-_][a-z0-9-]+(\.[0-9]+)?)?"
    r"(\.(txt|md|rst|lesser|lib|mit|bsd|gpl|apache))?$"
)
# Keywords that flag a sentence as part of a notice, in addition to the template vocabulary.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|warrant|"
    r"permi[st]|distribut|software|liab|conditions|damages|disclaim|express or implied|"
    r"merchantab|later version|applicable law|documentation|contributors|terms of|obtain"
)
_SENTENCE_END_PATTERN = r"\n|(?<=\.)\x20"
_BLANK_LINE_PATTERN = r"\n[\t\r\x20]*+\n\s*+"
# Licence files are matched in sliding windows of paragraphs, as they may contain several licences or a long one.
_PARAGRAPH_WINDOW_SIZES = (1, 2, 3, 5, 8)
# A licence file with more legal sentences is a full licence text, whose sentences may mention other licences.
_SHORT_FILE_SENTENCES = 20
_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
# Stop words are deprioritised as key terms. This saves work without changing which texts reach the threshold.
_STOP_WORD_PATTERN = r"\b(a|an|and|are|as|at|be|by|for|if|in|is|it|not|of|on|or|that|the|this|to|was|with|you)\b|\x20"


@dataclass(frozen=True)
class _TemplatePrefilter:
    """Two necessary conditions for a text's cosine similarity to any template to reach `min_cosine`.

    By Cauchy-Schwarz, the similarity is bounded by the fraction of either vector's norm in the shared terms.
    """

    key_terms: list[str]
    vocabulary: list[str]
    min_cosine: float

    def has_key_term(self, terms: Column) -> Column:
        return exists(terms, lambda term: term.isin(self.key_terms))

    def is_familiar(self, terms: Column) -> Column:
        """Check whether in-vocabulary terms could account for enough of the text's norm to match.

        Their IDF never exceeds an unknown term's, and n occurrences give a squared log frequency of 1 to 2n - 1.
        """

        def can_reach_threshold(known_terms: Column) -> Column:
            n_distinct = F.size(array_distinct(known_terms))
            known_upper_bound = 2 * F.size(known_terms) - n_distinct
            n_unknown = F.size(array_distinct(terms)) - n_distinct
            return sqrt(known_upper_bound) >= self.min_cosine * sqrt(
                known_upper_bound + n_unknown
            )

        return eval_once(
            F.filter(terms, lambda term: term.isin(self.vocabulary)),
            can_reach_threshold,
        )

    def admits(self, text: Column) -> Column:
        return eval_once(
            _extract_terms(text),
            lambda terms: self.has_key_term(terms) & self.is_familiar(terms),
        )


def scan_licenses(
    files: DataFrame,
    *,
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    templates: DataFrame | None = None,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return each file's `license`, its `cosine` similarity, its `origin` and the declaring path (`stated_in`).

    `origin` is `license_file` for files named like LICENSE or COPYING; `header` for a file with its own
    notice anywhere in its text; `inherited` if taken from the nearest licence file in the same or an ancestor
    folder of the repository; or `none`, with nulls. A licence file gets the first licence found in it. Among
    several notices in a header, or licence files in a folder, the one with the highest term overlap is used.
    Ties are broken by licence name, then path. "All rights reserved" applies only if no licence is found.
    A template fragment that mentions no licence, such as `version = 2`, is not a notice.

    Paths are split on `/`; empty and `.` segments are ignored. Null repositories form one group. A file with a
    null path inherits nothing, and a null or empty text has no notice. Duplicate rows each get the same result.
    """
    segments = F.filter(split(named(path), "/"), lambda segment: ~segment.isin("", "."))
    parsed_files = files.select(
        pack_passthrough_columns(keep),
        struct(named(repository).alias("name")).alias("repository"),
        named(path).alias("path"),
        eval_once(
            segments,
            lambda parts: F.slice(parts, 1, greatest(F.size(parts) - 1, lit(0))),
        ).alias("folder"),
        coalesce(
            try_element_at(segments, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
        ).alias("is_license_file"),
        text_or_empty(text).alias("text"),
    )
    templates = (
        build_standard_templates(files.sparkSession) if templates is None else templates
    )
    prefilter = _build_prefilter(templates, min_cosine)
    excerpts = parsed_files.withColumns(
        {
            "excerpt": _extract_license_excerpt(prefilter),
            "row": monotonically_increasing_id(),
        }
    ).drop("text")
    excerpts = materialize(excerpts, "license_excerpts")
    declared = materialize(
        _detect_declared_licenses(excerpts, templates, prefilter, min_cosine),
        "stated_licenses",
    )
    resolved = skew_join(
        excerpts.drop("excerpt").join(declared.select("row", "stated"), "row", "left"),
        _resolve_inherited_licenses(
            excerpts.select("repository", "folder").distinct(),
            declared.filter("is_license_file"),
        ),
        ["repository", "folder"],
        "left",
    )
    effective = coalesce("stated", "inherited")
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("stated").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return unpack_passthrough_columns(
        resolved,
        {
            "license": effective["license"],
            "cosine": effective["cosine"],
            "origin": origin,
            "stated_in": effective["path"],
        },
    )


def match_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the closest template's `license`, `cosine` and `overlap` for each `key` in `notices` (key, text).

    Texts are compared as TF-IDF vectors of unigrams and bigrams, with logarithmic term frequencies. IDF is
    computed over the licences in `templates` (license, text), so distinguishing terms get the highest
    weights and scores are independent of the corpus. `overlap` is the dot product. Notices that share
    no term with any template are dropped. `template_words` is the template's word count.
    """
    template_terms, add_weights = _fit_term_weights(templates)

    def build_vectors(terms: DataFrame, name: str) -> DataFrame:
        weighted = materialize(add_weights(terms), name)
        norms = weighted.groupBy("key").agg(
            sqrt(F.sum(col("weight") ** 2)).alias("length")
        )
        return (
            weighted.filter(col("n_licenses") > 0)
            .join(norms, "key")
            .select("key", "term", "weight", "length")
        )

    postings = build_vectors(template_terms, "template_weights").toDF(
        "template", "term", "its_weight", "its_length"
    )
    dot_products = (
        skew_join(
            build_vectors(_compute_term_frequencies(notices), "notice_weights"),
            materialize(postings, "postings"),
            ["term"],
        )
        .groupBy("key", "template")
        .agg(
            F.sum(col("weight") * col("its_weight")).alias("overlap"),
            F.max(col("length") * col("its_length")).alias("lengths"),
        )
    )
    cosine = F.round(col("overlap") / col("lengths"), 9)
    scores = cosine.alias("cosine"), F.round("overlap", 6).alias("overlap")
    template_words = col("template.n_words").alias("template_words")
    sort_key = struct(
        (-cosine).alias("order"), "template.license", *scores, template_words
    )
    return (
        dot_products.groupBy("key")
        .agg(F.min(sort_key).alias("best"))
        .select("key", "best.*")
        .drop("order")
    )


def _fit_term_weights(
    templates: DataFrame,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the templates' term frequencies and a function that adds a TF-IDF `weight` to any term frequencies."""
    key = struct(
        "license",
        xxhash64("text").alias("variant"),
        F.size(_tokenize(col("text"))).alias("n_words"),
    )
    keyed_templates = templates.select(key.alias("key"), "text").distinct()
    template_terms = materialize(
        _compute_term_frequencies(keyed_templates), "template_terms"
    )
    n_licenses = templates.select("license").distinct().count()
    vocabulary = template_terms.groupBy("term").agg(
        count_distinct("key.license").alias("n_licenses")
    )
    # Out-of-vocabulary terms get the same IDF as terms that occur in a single licence.
    weight = col("frequency") * log(1 + n_licenses / coalesce("n_licenses", lit(1)))
    return template_terms, lambda terms: skew_join(
        terms, vocabulary, ["term"], "left"
    ).withColumn("weight", weight)


def _build_prefilter(templates: DataFrame, min_cosine: float) -> _TemplatePrefilter:
    """Build the prefilter. A template's key terms omit the stop words and short terms that can't match on their own."""
    # Allow for similarities being rounded to nine decimal places before comparison.
    threshold = min_cosine - 1e-9
    template_terms, add_weights = _fit_term_weights(templates)
    template_window = Window.partitionBy("key")
    squared_norm = F.sum(col("weight") ** 2)
    cumulative_window = template_window.orderBy(
        length(regexp_replace("term", _STOP_WORD_PATTERN, "")), length("term"), "term"
    )
    norm_fractions = add_weights(template_terms).withColumn(
        "share",
        sqrt(squared_norm.over(cumulative_window) / squared_norm.over(template_window)),
    )
    terms = sorted(norm_fractions.groupBy("term").agg(F.max("share")).collect())
    return _TemplatePrefilter(
        [term for term, fraction in terms if fraction >= threshold],
        [term for term, _ in terms],
        threshold,
    )


def _extract_license_excerpt(prefilter: _TemplatePrefilter) -> Column:
    """Extract the text that may declare a licence: all of a licence file, or the legal passages of any other file."""
    text = col("text")
    legal_text = array_join(_extract_legal_passages(text, prefilter), "\n\n")
    return when(col("is_license_file"), text).when(
        prefilter.has_key_term(_extract_terms(text)), legal_text
    )


def _extract_candidate_notices(prefilter: _TemplatePrefilter) -> Column:
    """Split `excerpt` into (place, text) candidates: the full text, sentences, paragraph windows starting at `place`,
    and legal passages. Passages are also split into sliding windows, as other legal lines may adjoin a notice.
    """
    excerpt = col("excerpt")
    is_license_file = col("is_license_file")

    def make_candidate(text: Column, position: Column | int = 0) -> Column:
        return struct(lit(position).alias("place"), text.alias("text"))

    def build_sentence_candidates(allow_fragments: Column) -> Column:
        sentences = when(
            allow_fragments, split(excerpt, _SENTENCE_END_PATTERN)
        ).otherwise(array())
        return transform(sentences, lambda sentence: make_candidate(sentence))

    def build_paragraph_candidates(paragraphs: Column) -> Column:
        def build_windows(_: Column, start: Column) -> Column:
            windows = (
                concat_ws(
                    "\n", *(get(paragraphs, start + offset) for offset in range(n))
                )
                for n in _PARAGRAPH_WINDOW_SIZES
            )
            return array(*(make_candidate(window, start) for window in windows))

        return flatten(transform(paragraphs, build_windows))

    def build_passage_candidates(allow_fragments: Column) -> Column:
        def split_passage(lines: Column) -> Column:
            full_passage = array(array_join(lines, "\n"))
            return (
                when(F.size(lines) < 2, array())
                .when(allow_fragments, _sliding_line_windows(lines))
                .otherwise(full_passage)
            )

        passages = when(
            is_license_file, _extract_legal_passages(excerpt, prefilter)
        ).otherwise(split(excerpt, "\n\n"))
        texts = flatten(
            transform(
                passages, lambda passage: eval_once(split(passage, "\n"), split_passage)
            )
        )
        # Only paragraph windows record which licence comes first in a licence file, so passages rank after them.
        position = when(is_license_file, length(excerpt)).otherwise(0)
        return eval_once(
            position,
            lambda pos: transform(texts, lambda text: make_candidate(text, pos)),
        )

    paragraph_candidates = when(
        is_license_file,
        eval_once(split(excerpt, _BLANK_LINE_PATTERN), build_paragraph_candidates),
    ).otherwise(array())
    legal_sentences = array_compact(
        _select_legal_sentences(split(excerpt, _SENTENCE_END_PATTERN))
    )
    allow_fragments = ~is_license_file | (
        F.size(legal_sentences) <= _SHORT_FILE_SENTENCES
    )
    sentences_and_passages = eval_once(
        allow_fragments,
        lambda allow: concat(
            build_sentence_candidates(allow), build_passage_candidates(allow)
        ),
    )
    return concat(
        array(make_candidate(excerpt)), sentences_and_passages, paragraph_candidates
    )


def _sliding_line_windows(lines: Column) -> Column:
    """Return sliding windows of 2, 4, 8, ... up to all `lines`, with a stride of a quarter of the window size."""

    def build_windows(size: Column) -> Column:
        last_start = greatest(F.size(lines) - size, lit(0))
        stride = ceil(size / 4).cast("int")

        def join_lines(start: Column) -> Column:
            return array_join(
                transform(sequence(start, start + size - 1), lambda i: get(lines, i)),
                "\n",
            )

        return transform(
            sequence(lit(0), last_start + stride - 1, stride),
            lambda start: join_lines(least(start, last_start)),
        )

    exponents = sequence(lit(1), ceil(log2(F.size(lines))))
    return flatten(
        transform(
            exponents,
            lambda exponent: eval_once(F.pow(2, exponent).cast("int"), build_windows),
        )
    )


def _extract_legal_passages(text: Column, prefilter: _TemplatePrefilter) -> Column:
    """Group consecutive legal sentences into passages, one sentence per line. Lines without tokens are ignored."""
    sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_TERM_PATTERN),
    )
    masked_text = array_join(
        _select_legal_sentences(sentences, prefilter), "\n", null_replacement=""
    )
    return split(btrim(masked_text, lit("\n")), r"\n{2,}")


def _select_legal_sentences(
    all_sentences: Column, prefilter: _TemplatePrefilter | None = None
) -> Column:
    """Null out sentences with no legal keyword or template wording, unless there is a match nearby on both sides."""

    def apply_mask(sentences: Column, is_legal: Column) -> Column:
        def has_legal_neighbour(i: Column, direction: int) -> Column:
            return get(is_legal, i + direction) | get(is_legal, i + 2 * direction)

        return transform(
            sentences,
            lambda sentence, i: when(
                is_legal[i] | (has_legal_neighbour(i, -1) & has_legal_neighbour(i, 1)),
                sentence,
            ),
        )

    def mask_non_legal(sentences: Column) -> Column:
        def has_template_wording(words: Column, i: Column) -> Column:
            prev_word = try_element_at(get(words, i - 1), lit(-1))
            next_word = get(get(words, i + 1), 0)
            context_terms = concat(
                words[i],
                eval_once(
                    concat(array(prev_word), words[i], array(next_word)), _bigrams
                ),
            )
            return prefilter.has_key_term(context_terms) & eval_once(
                _extract_terms(sentences[i]), prefilter.is_familiar
            )

        def flag_legal_sentences(words: Column) -> Column:
            return transform(
                keyword_mask,
                lambda has_keyword, i: has_keyword | has_template_wording(words, i),
            )

        keyword_mask = transform(
            sentences, lambda sentence: sentence.rlike(_LEGAL_KEYWORD_PATTERN)
        )
        legal_mask = (
            eval_once(transform(sentences, _tokenize), flag_legal_sentences)
            if prefilter
            else keyword_mask
        )
        return eval_once(legal_mask, partial(apply_mask, sentences))

    return eval_once(all_sentences, mask_non_legal)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    return array_compact(
        transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))
    )


def _extract_terms(text: Column) -> Column:
    return eval_once(_tokenize(text), lambda words: concat(words, _bigrams(words)))


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    terms = explode(_extract_terms(col("text")))
    grouped_terms = texts.select("key", terms.alias("term")).groupBy("key", "term")
    return grouped_terms.agg((1 + log(count("*"))).alias("frequency"))


def _is_license_notice() -> Column:
    """Check whether a match is a licence notice. `plain_words` is null if its text contains a legal keyword.

    A few rare terms dominate a short template's weight, so `version = 2`, a date or the German `Mit.` score
    highly. A notice must also have a legal keyword, half its template's word count, or a phrase naming the licence.
    """
    words = col("plain_words")
    contains_name = arrays_overlap(
        words, regexp_extract_all(lower("license"), lit(r"\p{L}+"), 0)
    )
    names_license = contains_name & ((F.size(words) > 1) | col("is_license_file"))
    return words.isNull() | (2 * F.size(words) >= col("template_words")) | names_license


def _detect_declared_licenses(
    excerpts: DataFrame,
    templates: DataFrame,
    prefilter: _TemplatePrefilter,
    min_cosine: float,
) -> DataFrame:
    """Return licence files and files with a recognised notice, with the declared licence in `stated`."""
    content_hash = md5(concat(col("is_license_file").cast("string"), "excerpt"))
    files = excerpts.filter(col("is_license_file") | (col("excerpt") != "")).withColumn(
        "content", content_hash
    )
    distinct_excerpts = files.select("content", "is_license_file", "excerpt").distinct()
    candidates = F.filter(
        _extract_candidate_notices(prefilter),
        lambda notice: prefilter.admits(notice["text"]),
    )
    notices = distinct_excerpts.select("content", "is_license_file", inline(candidates))
    notices = notices.withColumn("key", md5("text"))
    matches = match_templates(
        notices.select("key", "text").distinct(), templates
    ).filter(col("cosine") >= min_cosine)
    overlap_desc = (-col("overlap")).alias("order")
    precedence = struct(
        col("license") == PROPRIETARY,
        "place",
        overlap_desc,
        "license",
        -col("cosine"),
        "cosine",
    )
    plain_words = when(
        ~col("text").rlike(_LEGAL_KEYWORD_PATTERN), _tokenize(col("text"))
    )
    scored = skew_join(
        notices.withColumn("plain_words", plain_words).drop("text"), matches, ["key"]
    )
    best_matches = (
        scored.filter(_is_license_notice())
        .groupBy("content")
        .agg(F.min(precedence).alias("best"))
    )
    declared = struct(
        coalesce("best.order", lit(0.0)).alias("order"),
        coalesce("best.license", lit(UNRECOGNISED)).alias("license"),
        "path",
        "best.cosine",
    )
    return (
        skew_join(files.drop("excerpt"), best_matches, ["content"], "left")
        .filter(col("best").isNotNull() | col("is_license_file"))
        .select(
            "row", "repository", "folder", "is_license_file", declared.alias("stated")
        )
    )


def _resolve_inherited_licenses(
    folders: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Join each folder's ancestors, itself included, to the folders with a licence file, and keep the deepest."""
    by_folder = license_files.groupBy("repository", col("folder").alias("ancestor"))
    folder_licenses = by_folder.agg(F.min("stated").alias("stated"))
    ancestors = folders.withColumn(
        "depth", explode(sequence(lit(0), array_size("folder")))
    )
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    return (
        skew_join(ancestors, folder_licenses, ["repository", "ancestor"])
        .groupBy("repository", "folder")
        .agg(max_by("stated", "depth").alias("inherited"))
    )
