import math
import random

import pytest

from roamledger.llm import queries
from roamledger.llm.topk import MAX_SCORE, SearchSettings, top_k
from tests.llm.corpus import assert_matches_sql, read_fixture_rows, write_table, table
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def compute_reference_top_k(query_rows, candidates, k):
    def rank_candidates(query_id, query):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return [row for query in query_rows for row in rank_candidates(*query)]


def test_nearest_vectors_match_reference_sql(spark, tmp_path):
    rows = read_fixture_rows("embeddings", "vec_id", "embedding")
    embedding = rows[0][1]
    rows += [
        (-50, None),
        (-100, [None, *embedding[1:]]),
        (-1, [math.nan, *embedding[1:]]),
        (-2, [math.inf, *embedding[1:]]),
    ]
    rows += [(-150 - i, embedding) for i in range(8)]
    data_dir = write_table(
        spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<float>"
    )
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir),
        "nearest_vectors",
        data_dir,
        "embeddings",
    )


@pytest.mark.parametrize(("scale", "bin_bits"), [(1, 2), (200_000_001, 13)])
def test_handles_ties_across_tiles_and_scores_beyond_float_precision(
    spark, scale, bin_bits
):
    rng = random.Random(4)
    rows = [
        (
            n,
            [
                scale * rng.randint(-2, 2) + n % 2
                for _ in range(rng.choice([0, 2, 4, 4]))
            ],
        )
        for n in range(150)
    ]
    rows += [(n, [2 * scale] * 4) for n in range(150, 220)] + rows[:5]
    invalid_rows = [(None, [9]), (-1, None), (-2, [9, None])]
    query_rows = rows[::11] + rows[:1]
    settings = SearchSettings(block_rows=16, bin_bits=bin_bits)
    result = top_k(
        table(spark, query_rows + invalid_rows, VECTORS_SCHEMA),
        table(spark, rows + invalid_rows, VECTORS_SCHEMA),
        7,
        settings=settings,
    )
    assert_same_rows(result, compute_reference_top_k(query_rows, rows, 7))


def test_handles_all_queries_with_top_match_in_same_block(spark):
    rng = random.Random(5)
    rows = [(n, [rng.randint(1, 9) for _ in range(3)]) for n in range(120)] + [
        (120, [30, 30, 30])
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    result = top_k(
        vectors, vectors, 2, settings=SearchSettings(block_rows=10, bin_bits=7)
    )
    assert_same_rows(result, compute_reference_top_k(rows, rows, 2))


def test_large_magnitude_vectors_are_ranked_with_saturating_scores(spark):
    vectors = table(
        spark, [(1, [2**40 + 1]), (2, [-(2**40)]), (3, [2**20 + 1])], VECTORS_SCHEMA
    )
    assert_same_rows(
        top_k(
            vectors.filter("vec_id = 1"),
            vectors,
            5,
            settings=SearchSettings(bin_bits=16),
        ),
        [(1, 1, 3, (2**40 + 1) * (2**20 + 1)), (1, 2, 2, -MAX_SCORE)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [3])], [(1, [0]), (2, [])], [(1, [3]), (2, [-3]), (3, [1])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(top_k(vectors, vectors, 5), compute_reference_top_k(rows, rows, 5))
