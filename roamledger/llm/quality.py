"""Quality filtering by weak supervision.

Rules vote on a document or abstain. Each rule's accuracy is estimated from rule agreement across
the corpus, without labels (Dawid and Skene, 1979), and a document is scored by its posterior
probability of being good. A single negative vote from an unreliable rule therefore doesn't reject it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, md5, when

from roamledger.llm.columns import (
    pack_passthrough_columns,
    text_or_empty,
    unpack_passthrough_columns,
)
from roamledger.llm.text_signals import compute_text_signals
from roamledger.operators.combine import skew_join
from roamledger.sources.scratch import materialize

# Each rule has three outcomes, so the model is fitted to at most 3^12 vote patterns.
MAX_RULES = 12

# Model priors, and their strength as a pseudo-count of documents.
_PRIOR_ACCURACY_ON_GOOD = 0.97
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_DOCUMENTS = 10.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labeling function: votes 1 if the measure is `good` or better, -1 if `bad` or worse, and otherwise abstains.

    `measure` maps the struct from `compute_text_signals` to a number, or to null to abstain.
    """

    name: str
    measure: Callable[[Column], Column]
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        normalized_score = (self.measure(signals) - self.bad) / (self.good - self.bad)
        return (
            when(normalized_score >= 1, 1).when(normalized_score <= 0, -1).otherwise(0)
        )


def signal_ratio(
    numerator: str, denominator: str, min_denominator: int = 1
) -> Callable[[Column], Column]:
    """Return a measure that divides two signals, or abstains if the denominator is below `min_denominator`."""
    return lambda signals: when(
        signals[denominator] >= min_denominator,
        signals[numerator] / signals[denominator],
    )


DEFAULT_RULES = (
    QualityRule("symbols", signal_ratio("n_symbols", "n_words"), good=0.02, bad=0.1),
    QualityRule(
        "odd_words", signal_ratio("n_odd_words", "n_words"), good=0.1, bad=0.25
    ),
    QualityRule(
        "capitals", signal_ratio("n_capitals", "word_chars"), good=0.1, bad=0.3
    ),
    QualityRule("word_length", signal_ratio("word_chars", "n_words"), good=8, bad=11),
    QualityRule(
        "stop_words", signal_ratio("n_stop_words", "n_words", 30), good=0.08, bad=0.02
    ),
    QualityRule(
        "sentences", signal_ratio("n_sentences", "n_words", 60), good=0.02, bad=0.005
    ),
    QualityRule("stutter", signal_ratio("n_stutters", "n_words"), good=0.08, bad=0.2),
    QualityRule(
        "repeated_lines", signal_ratio("n_dup_lines", "n_lines", 3), good=0.1, bad=0.3
    ),
    QualityRule(
        "repeated_passages",
        signal_ratio("n_repeat_words", "n_words"),
        good=0.05,
        bad=0.3,
    ),
)


@dataclass(frozen=True)
class QualitySettings:
    """The rules, the minimum posterior, and hard limits on length and repetition that override the votes."""

    rules: tuple[QualityRule, ...] = DEFAULT_RULES
    min_probability: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30

    def __post_init__(self) -> None:
        if not 1 <= len(self.rules) <= MAX_RULES:
            raise ValueError(f"between 1 and {MAX_RULES} rules are needed")


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the weights of each rule's positive and negative votes.

        A rule that does no better than chance gets zero weight, so a vote's effect is never inverted.
        """
        positive_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        negative_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            positive_weights.clip(min=0),
            negative_weights.clip(max=0),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, positive_weights, negative_weights = self.log_odds()
        evidence = (
            when(votes[i] > 0, float(positive_weight))
            .when(votes[i] < 0, float(negative_weight))
            .otherwise(0.0)
            for i, (positive_weight, negative_weight) in enumerate(
                zip(positive_weights, negative_weights)
            )
        )
        return 1 / (1 + exp(-reduce(add, evidence, lit(prior))))


def score_quality(
    docs: DataFrame,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return each document's `signals`, `votes` (one per rule), `quality` (the posterior), `below_floor` and `kept`.

    Null and empty texts have no words and are flagged `below_floor`. Long texts are not truncated. The
    `min_probability` threshold is inclusive. Duplicate rows each count in the fit and get the same result.
    """
    signals_df = docs.select(
        pack_passthrough_columns(keep),
        compute_text_signals(text_or_empty(text)).alias("signals"),
    )
    signals, votes = col("signals"), col("votes")
    rule_votes = array(*(rule.vote(signals) for rule in settings.rules))
    votes_df = materialize(signals_df, "text_signals").withColumn("votes", rule_votes)
    quality = fit_label_model(votes_df, len(settings.rules)).probability(votes)
    too_repetitive = (
        100 * signals["n_repeat_words"]
        > settings.max_repeat_percent * signals["n_words"]
    )
    fails_hard_limits = (signals["n_words"] < settings.min_words) | too_repetitive
    passes_filter = ~fails_hard_limits & (quality >= settings.min_probability)
    results = {
        "signals": signals,
        "votes": votes,
        "quality": quality,
        "below_floor": fails_hard_limits,
        "kept": passes_filter,
    }
    return unpack_passthrough_columns(votes_df, results)


def filter_quality(
    docs: DataFrame,
    *,
    text: str = "text",
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all columns unchanged. Identical texts get the same result."""
    full_text = text_or_empty(text)
    df = docs.select(
        pack_passthrough_columns(docs.columns),
        full_text.alias("text"),
        md5(full_text).alias("digest"),
    )
    rejected_digests = (
        score_quality(df, keep=["digest"], settings=settings)
        .filter(~col("kept"))
        .select("digest")
    )
    return unpack_passthrough_columns(
        skew_join(
            df.drop("text"), rejected_digests.distinct(), ["digest"], "left_anti"
        ),
        {},
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the `votes` column by expectation-maximization.

    Documents with identical votes are equivalent to the model, so Spark counts the vote patterns once and the
    iterations run on those counts on the driver. For empty input, the result is the prior.
    """
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern["votes"] for pattern in patterns]).reshape(-1, n_rules)
    doc_counts = np.array([pattern["count"] for pattern in patterns], dtype=float)
    is_positive = votes > 0
    is_negative = votes < 0
    has_voted = votes != 0

    def estimate_rate(
        successes: np.ndarray, total: np.ndarray, prior_rate: float
    ) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * prior_rate) / (total + _PRIOR_DOCUMENTS)

    good_counts = bad_counts = np.zeros_like(doc_counts)
    for _ in range(_MAX_ITERATIONS):
        model = LabelModel(
            float(
                estimate_rate(
                    good_counts.sum(),
                    good_counts.sum() + bad_counts.sum(),
                    _PRIOR_GOOD_SHARE,
                )
            ),
            estimate_rate(
                good_counts @ is_positive,
                good_counts @ has_voted,
                _PRIOR_ACCURACY_ON_GOOD,
            ),
            estimate_rate(
                bad_counts @ is_negative, bad_counts @ has_voted, _PRIOR_ACCURACY_ON_BAD
            ),
        )
        prior, positive_weights, negative_weights = model.log_odds()
        prev_good_counts = good_counts
        good_counts = doc_counts / (
            1
            + np.exp(
                -(
                    prior
                    + is_positive @ positive_weights
                    + is_negative @ negative_weights
                )
            )
        )
        bad_counts = doc_counts - good_counts
        if np.all(np.abs(good_counts - prev_good_counts) <= _TOLERANCE * doc_counts):
            break
    return model
