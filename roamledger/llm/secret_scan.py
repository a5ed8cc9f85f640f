"""Secret scanning that classifies each candidate by how many owners and repositories in the corpus contain it.

A key from a tutorial appears under many owners, whereas a leaked credential appears under only one,
no matter how many of that owner's repositories contain it (Meli, McNiece and Reaves, 2019).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from roamledger.functions.text import named
from roamledger.llm.columns import (
    pack_passthrough_columns,
    eval_once,
    text_or_empty,
    unpack_passthrough_columns,
)
from roamledger.llm.spans import running_max_end, find_matches
from roamledger.operators.combine import skew_join
from roamledger.sources.scratch import materialize


class SecretKind(NamedTuple):
    """A regex, the capture group that holds the secret, and that group's minimum length."""

    name: str
    pattern: str
    group: int
    min_length: int


# Known secret formats, which are always reported.
KNOWN_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretKind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
# Any other long token. Reported only if the ownership and randomness checks classify it as a live credential.
OPAQUE = SecretKind("opaque", r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}", 0, 20)

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx|1234567|abcdefg"


@dataclass(frozen=True)
class OwnershipRules:
    """Thresholds for classifying secrets.

    A value is widely copied if it has at least `example_owners` owners, or appears in at least
    `example_repositories` repositories across multiple owners.
    """

    example_owners: int = 3
    example_repositories: int = 10
    min_entropy_bits: float = 2.5


def scan_secrets(
    files: DataFrame,
    *,
    text: str = "text",
    owner: str = "owner",
    repository: str = "repository",
    keep: Sequence[str] = ("doc_id",),
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Return each file's `findings`, ordered by start offset and then kind.

    A finding is the span of a full match, with the secret's `sha256` (never the secret itself), the
    counts of distinct `repositories` and `owners` that contain it anywhere in `files`, and a `verdict`:

    - `example`: widely copied;
    - `inert`: a placeholder, or too predictable to have been randomly generated;
    - `shared`: looks real, but appears under a few owners, e.g. after a fork;
    - `live`: looks real and belongs to one owner.

    Repository names are scoped to their owner. Null counts as one owner, and as one repository per owner.
    Null and empty texts have no findings, and long texts are not truncated. Duplicate rows each get their
    findings, but don't increase the counts.
    """
    scanned_df = files.select(
        pack_passthrough_columns(keep),
        named(owner).alias("owner"),
        named(repository).alias("repository"),
        eval_once(
            text_or_empty(text),
            lambda full_text: _find_candidate_secrets(full_text, rules),
        ).alias("candidates"),
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", monotonically_increasing_id()), "secret_candidates"
    )
    candidates = scanned_df.select("row", "owner", "repository", inline("candidates"))
    classified_df = skew_join(
        candidates, _compute_ownership_counts(candidates), ["sha256"]
    ).withColumn("verdict", _classify_secret(rules))
    finding = struct(
        "start",
        "kind_order",
        "end",
        "kind",
        "sha256",
        "repositories",
        "owners",
        "verdict",
    )
    findings_per_file = (
        classified_df.filter((col("kind") != OPAQUE.name) | (col("verdict") == "live"))
        .groupBy("row")
        .agg(
            transform(
                sort_array(collect_list(finding)), lambda f: f.dropFields("kind_order")
            ).alias("findings")
        )
    )
    result_df = scanned_df.select("row", "carried").join(
        findings_per_file, "row", "left"
    )
    return unpack_passthrough_columns(
        result_df, {"findings": coalesce("findings", array())}
    )


def _find_candidate_secrets(text: Column, rules: OwnershipRules) -> Column:
    """Return all matches of the known kinds, plus any opaque tokens not contained in one of those matches."""

    def drop_covered_tokens(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != OPAQUE.name) | (span["end"] > max_ends[i]),
        )

    matches = concat(
        *(
            _find_secrets_of_kind(text, kind, kind_order, rules)
            for kind_order, kind in enumerate((*KNOWN_KINDS, OPAQUE))
        )
    )
    return eval_once(
        sort_array(matches),
        lambda spans: eval_once(
            running_max_end(spans),
            lambda max_ends: drop_covered_tokens(spans, max_ends),
        ),
    )


def _find_secrets_of_kind(
    text: Column, kind: SecretKind, kind_order: int, rules: OwnershipRules
) -> Column:
    def build_candidate(match: Column, secret: Column) -> Column:
        candidate = struct(
            match["start"].alias("start"),
            lit(kind_order).alias("kind_order"),
            match["end"].alias("end"),
            lit(kind.name).alias("kind"),
            sha2(secret, 256).alias("sha256"),
            _looks_generated(secret, rules).alias("looks_generated"),
        )
        return when(length(secret) >= kind.min_length, candidate)

    def extract_candidate(match: Column) -> Column:
        return eval_once(
            regexp_extract(match["value"], kind.pattern, kind.group),
            lambda secret: build_candidate(match, secret),
        )

    return array_compact(transform(find_matches(text, kind.pattern), extract_candidate))


def _looks_generated(secret: Column, rules: OwnershipRules) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - length(replace(secret, char)) / length(secret)
        return acc - frequency * log2(frequency)

    entropy = aggregate(array_distinct(split(secret, "")), lit(0.0), add_entropy_term)
    has_mixed_chars = secret.rlike("[A-Za-z]") & secret.rlike("[0-9]|^AKIA")
    return (
        has_mixed_chars
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= rules.min_entropy_bits)
    )


def _compute_ownership_counts(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret, in stages so a hot key's rows never land on one task."""
    repositories = candidates.select("sha256", "owner", "repository").distinct()
    owners = repositories.groupBy("sha256", "owner").count()
    return owners.groupBy("sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _classify_secret(rules: OwnershipRules) -> Column:
    n_owners = col("owners")
    n_repositories = col("repositories")
    is_widely_copied = (n_owners >= rules.example_owners) | (
        (n_owners > 1) & (n_repositories >= rules.example_repositories)
    )
    return (
        when(is_widely_copied, "example")
        .when(~col("looks_generated"), "inert")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
