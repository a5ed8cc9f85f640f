import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roamledger.models.similarity import (
    find_best_matches,
    make_pairwise_scorer,
    subsequence_ratio,
)
from roamledger.operators.matching import best_matches
from tests.support import assert_same_rows

NAME_STRATEGY = st.text("ab é𠮷", min_size=1, max_size=12) | st.text(
    "abc", min_size=60, max_size=140
)


def compute_reference_ratio(left: str, right: str) -> float:
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(row[j], prev_row[j + 1])
            )
    return 200 * row[-1] / (len(left) + len(right))


def array(names) -> np.ndarray:
    return np.array(list(names), dtype=object)


def run_best_matches(spark, offers, candidates, **options):
    return best_matches(
        spark.createDataFrame(offers, "country string, name string"),
        spark.createDataFrame(
            candidates, "country string, name string, carrier string"
        ),
        block="country",
        name="name",
        label="carrier",
        **options,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(NAME_STRATEGY, NAME_STRATEGY), min_size=1, max_size=6))
def test_subsequence_ratio_matches_reference_implementation(pairs):
    left, right = map(array, zip(*pairs))
    indices = np.arange(len(pairs))
    assert subsequence_ratio(left, right, indices, indices).tolist() == [
        compute_reference_ratio(*pair) for pair in pairs
    ]


def test_long_names_are_compared_without_truncation():
    prefix = "".join(random.Random(1).choices("abcdefgh ", k=5000))
    offer_idx, candidate_idx, best_scores = find_best_matches(
        array([prefix + "xy"]),
        array([prefix + "qq", prefix + "xq"]),
        50,
        subsequence_ratio,
    )
    assert (offer_idx.tolist(), candidate_idx.tolist(), best_scores.tolist()) == (
        [0],
        [1],
        [200 * 5001 / 10004],
    )


def test_pruning_preserves_matches_when_alphabet_exceeds_bound_columns():
    rng = random.Random(2)
    alphabet = [chr(0x4E00 + offset) for offset in range(900)]
    candidates = [
        "".join(rng.choices(alphabet, k=rng.randrange(2, 9))) for _ in range(200)
    ]
    offers = [rng.choice(alphabet) + rng.choice(candidates)[1:] for _ in range(300)]
    scores = np.array(
        [
            [compute_reference_ratio(offer, candidate) for candidate in candidates]
            for offer in offers
        ]
    )
    offer_idx, candidate_idx, best_scores = find_best_matches(
        array(offers), array(candidates), 60, subsequence_ratio
    )
    assert offer_idx.tolist() == np.flatnonzero(scores.max(axis=1) >= 60).tolist()
    assert candidate_idx.tolist() == scores.argmax(axis=1)[offer_idx].tolist()
    assert best_scores.tolist() == scores.max(axis=1)[offer_idx].tolist()


@pytest.mark.parametrize(("cutoff", "names_per_tile"), [(50, 4096), (50, 7), (80, 25)])
def test_best_matches_agrees_with_brute_force(spark, cutoff, names_per_tile):
    rng = random.Random(4)

    def make_random_row():
        name = "".join(
            rng.choices("aAbcdeÉé𠮷 ", k=rng.choice([0, 1, 3, 4, 5, 6, 8, 70]))
        )
        return rng.choice(["FR", "FR", "FR", "ES", None]), rng.choice(
            [name] * 15 + [None]
        )

    offers = [make_random_row() for _ in range(120)] * 2 + [("DE", "abc")]
    candidates = [
        (*make_random_row(), f"carrier {rng.randrange(60)}") for _ in range(150)
    ]

    def find_expected_match(country, name):
        block_rows = [
            row
            for row in candidates
            if country and name and row[0] == country and row[1]
        ]
        ranked = sorted(
            (-compute_reference_ratio(name.lower(), candidate.lower()), carrier)
            for _, candidate, carrier in block_rows
        )
        return (
            (ranked[0][1], -ranked[0][0])
            if ranked and -ranked[0][0] >= cutoff
            else (None, None)
        )

    result = run_best_matches(
        spark, offers, candidates, cutoff=cutoff, names_per_tile=names_per_tile
    )
    assert_same_rows(
        result, [(*offer, *find_expected_match(*offer)) for offer in offers]
    )


def test_cutoff_is_inclusive_and_ties_resolve_to_smallest_label(spark):
    candidates = [("FR", "ax", "b"), ("FR", "ay", "B"), ("FR", "Sitting", "s")]
    assert_same_rows(
        run_best_matches(
            spark,
            [("FR", "ab"), ("FR", "abc"), ("FR", "kitten")],
            candidates,
            cutoff=50,
        ),
        [
            ("FR", "ab", "B", 50.0),
            ("FR", "abc", None, None),
            ("FR", "kitten", "s", 800 / 13),
        ],
    )


def test_supports_custom_scorer(spark):
    token_sort_scorer = make_pairwise_scorer(
        lambda left, right: 100 * (sorted(left.split(" ")) == sorted(right.split(" ")))
    )
    candidates = [("FR", "free mobile", "Free"), ("FR", "mobile tree", "Tree")]
    result = run_best_matches(
        spark, [("FR", "mobile free")], candidates, cutoff=50, scorer=token_sort_scorer
    )
    assert_same_rows(result, [("FR", "mobile free", "Free", 100.0)])


@pytest.mark.parametrize("names_per_tile", [2, 4096])
def test_scorer_without_bounds_evaluates_all_candidates(spark, names_per_tile):
    substring_scorer = make_pairwise_scorer(
        lambda left, right: 100 * (left in right or right in left)
    )
    names = ["orange mobile networks", "groane", "free", "free mobile", "sfr"]
    candidates = [("FR", name, f"carrier {9 - i}") for i, name in enumerate(names)]
    options = {"scorer": substring_scorer, "names_per_tile": names_per_tile}
    result = run_best_matches(
        spark,
        [("FR", "orange"), ("FR", "free"), ("FR", "x")],
        candidates,
        cutoff=50,
        **options,
    )
    assert_same_rows(
        result,
        [
            ("FR", "orange", "carrier 9", 100.0),
            ("FR", "free", "carrier 6", 100.0),
            ("FR", "x", None, None),
        ],
    )


def test_length_bands_prune_most_pairs_without_changing_matches(spark):
    rng = random.Random(6)
    pair_count = spark.sparkContext.accumulator(0)
    names = sorted(
        {
            "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(6, 40)))
            for _ in range(300)
        }
    )
    offers = [("FR", name + "z") for name in names]
    candidates = [("FR", name, name) for name in names]

    def pair_bounds_spy(offer_batch, candidate_batch):
        pair_count.add(len(offer_batch) * len(candidate_batch))
        return subsequence_ratio.pair_bounds(offer_batch, candidate_batch)

    scorer = subsequence_ratio._replace(pair_bounds=pair_bounds_spy)
    result = run_best_matches(
        spark, offers, candidates, cutoff=50, scorer=scorer, names_per_tile=100
    )
    assert_same_rows(
        result.select("name", "matched_carrier"), [(name + "z", name) for name in names]
    )
    assert 0 < pair_count.value < len(names) ** 2 / 5
