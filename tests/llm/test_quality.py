from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roamledger.llm import queries
from roamledger.llm.quality import filter_quality, fit_label_model, score_quality
from tests.llm.corpus import (
    read_fixture_rows,
    generate_text,
    write_table,
    table,
    split_words,
)
from tests.support import assert_same_rows

# Synthetic, deliberately malformed texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a b 𠮷 <|>\n\n \n \nx\nx\r\nx\nx",
    "w " * 8,
    "w " * 9,
    f"{generate_text(1, 8)} gap {generate_text(1, 10)}\n{generate_text(1, 9)} {generate_text(2, 70)}",
    f"{generate_text(3, 60_000)} {generate_text(3, 9)}",
]


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


@pytest.fixture(scope="module")
def judged(spark, tmp_path_factory):
    rows = read_fixture_rows("documents", "doc_id", "text") + [
        (-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    result = queries.quality_posterior(
        spark, write_table(spark, tmp_path_factory.mktemp("corpus"), "documents", rows)
    )
    return dict(rows), {row.doc_id: row for row in result.collect()}


def test_counts_match_reference_implementation(judged):
    texts, result = judged
    assert {doc_id: row[1:7] for doc_id, row in result.items()} == {
        n: compute_reference_counts(text) for n, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in result.values())


def test_predictions_agree_with_held_out_labels(judged):
    labelled = [
        (judged[1][doc_id], label)
        for doc_id, label in read_fixture_rows("labels", "doc_id", "quality")
    ]
    good, bad = (
        [row.kept for row, label in labelled if label == target and not row.base_failed]
        for target in (1, 0)
    )
    assert np.mean(good) >= 0.99 and len(bad) > 10 and np.mean(bad) <= 0.1


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.6])
    accuracy_on_bad = np.array([0.8, 0.6, 0.9, 0.3, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


def test_single_negative_vote_does_not_drop_document_from_clean_corpus(spark):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
    rows += [
        (doc_id, generate_text(doc_id).replace(".", "")) for doc_id in range(200, 230)
    ]
    result = score_quality(table(spark, rows)).collect()
    assert (
        all(row.kept for row in result) and sum(-1 in row.votes for row in result) == 30
    )


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    good = [(doc_id, generate_text(doc_id)) for doc_id in range(40)] + [
        (0, generate_text(0)),
        (None, generate_text(99)),
    ]
    bad = [
        (doc_id, " | ".join(generate_text(doc_id).split()[::3]))
        for doc_id in range(40, 48)
    ] + [(50, None), (51, "")]
    assert_same_rows(filter_quality(table(spark, good + bad)), table(spark, good))


def test_empty_input_returns_no_rows(spark):
    assert score_quality(table(spark, [])).collect() == []
