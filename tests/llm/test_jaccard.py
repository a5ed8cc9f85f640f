import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roamledger.llm import queries
from roamledger.llm.jaccard import (
    JaccardJoinSettings,
    drop_near_duplicates,
    jaccard_join,
)
from roamledger.llm.shingles import (
    FREQUENCY_CELLS,
    generate_blocking_keys,
    build_shingle_sets,
    find_similar_sets,
)
from tests.llm.corpus import (
    assert_matches_sql,
    read_fixture_rows,
    generate_text,
    write_table,
    table,
    split_words,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "One",
    "one\t",
    "É",
    "é",
    "a b",
    "a b\x00",
    "a b",
    "x" * 99,
    "x" * 98 + "y",
    "w " * 50,
]


def reference_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def reference_similar_pairs(texts, width, percent):
    sets = list(enumerate(reference_shingles(text, width) for text in texts))
    return {
        (i, j)
        for (i, a), (j, b) in combinations(sets, 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    }


def reference_components(n_texts, edges):
    component = list(range(n_texts))
    while unmerged_edges := [(i, j) for i, j in edges if component[i] != component[j]]:
        for i, j in unmerged_edges:
            component[i] = component[j] = min(component[i], component[j])
    return component


def generate_near_duplicates(seed):
    """Generate texts of varying lengths with variants at varying edit distances. About half share a common prefix."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for group_id, length in enumerate([2, 5, 9, 12, 17, 33, 36, 64, 70, 130, 260]):
        words = (generate_text(0, 10).split() if group_id % 2 else []) + generate_text(
            group_id + 1, length
        ).split()
        for _ in range(14):
            variant = words[
                : rng.choice([len(words), rng.randint(len(words) * 3 // 4, len(words))])
            ]
            for _ in range(rng.choice([0, 1, 1, 3])):
                variant[rng.randrange(len(variant))] = rng.choice("xyz")
            texts.append(" ".join(variant))
    return texts


@pytest.mark.parametrize(
    ("width", "percent"), [(1, 30), (2, 60), (5, 80), (3, 90), (3, 100)]
)
@pytest.mark.parametrize("seed", range(3))
def test_blocking_keys_and_bitmaps_find_all_similar_pairs(width, percent, seed):
    texts = generate_near_duplicates(seed)
    expected_pairs = reference_similar_pairs(texts, width, percent)
    sets = build_shingle_sets(pa.array(texts), width)
    assert sets.sizes().tolist() == [
        len(reference_shingles(text, width)) for text in texts
    ]

    keys = [set() for _ in texts]
    frequencies = np.random.default_rng(seed).integers(
        1, 256, FREQUENCY_CELLS, np.uint8
    )
    for set_indices, batch_keys in generate_blocking_keys(sets, percent, frequencies):
        for set_index, key in zip(set_indices, batch_keys):
            keys[set_index].add(key)
    assert expected_pairs and all(keys[i] & keys[j] for i, j in expected_pairs)

    nonempty_ids = np.flatnonzero(sets.sizes())
    matches = find_similar_sets(sets.take(nonempty_ids), len(nonempty_ids), percent)
    assert {
        (nonempty_ids[i], nonempty_ids[j])
        for i, neighbors in matches
        for j in neighbors
    } == expected_pairs


def test_join_with_small_tiles_matches_brute_force_on_dense_cluster_and_chain(spark):
    rng = random.Random(5)
    words = generate_text(50, 400).split()
    dense_cluster = [
        " ".join([*words[: 200 - rng.choice([0, 1, 3, 15, 30, 45])], f"own{i}"])
        for i in range(70)
    ]
    chain = [" ".join(words[start : start + 49]) for start in range(200, 350, 5)]
    texts = generate_near_duplicates(9) + dense_cluster + dense_cluster[:20] + chain
    edges = reference_similar_pairs(texts, 5, 80)
    component = reference_components(len(texts), edges)
    docs_df = table(spark, [*enumerate(texts), (None, dense_cluster[0])])
    sizes = [len(reference_shingles(text, 5)) for text in texts]
    expected = [
        (i, size, component[i], sum(i in edge for edge in edges))
        for i, size in enumerate(sizes)
    ]
    assert_same_rows(
        jaccard_join(
            docs_df, settings=JaccardJoinSettings(tile_sets=8, tile_shingles=1000)
        ),
        [*expected, (None, len(reference_shingles(dense_cluster[0], 5)), None, 0)],
    )
    assert len(set(component[-len(chain) :])) == 1


def test_deduplication_matches_brute_force_on_loosely_similar_variants(spark):
    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            str(rng.random()) if i in positions else word
            for i, word in enumerate(words)
        ]

    rng = random.Random(6)
    original = generate_text(7, 200).split()
    variants = [
        replace_random_words(original, rng.choice([3, 3, 4, 5, 7])) for _ in range(90)
    ]
    texts = [
        " ".join(words)
        for words in [
            *(replace_random_words(v, 3) for v in variants[:30]),
            *variants,
            original,
        ]
    ]
    expected_ids = sorted(
        set(reference_components(len(texts), reference_similar_pairs(texts, 5, 80)))
    )
    deduped_df = drop_near_duplicates(
        table(spark, list(enumerate(texts))), settings=JaccardJoinSettings(tile_sets=8)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == expected_ids
    assert 10 < len(expected_ids) < 45


def test_components_match_reference_sql_on_fixture_documents(spark, tmp_path):
    folder = write_table(
        spark, tmp_path, "documents", read_fixture_rows("documents", "doc_id", "text")
    )
    assert_matches_sql(
        queries.jaccard_components(spark, folder),
        "jaccard_components",
        folder,
        "documents",
    )


def test_keeps_one_row_per_component_and_compares_long_texts_in_full(spark):
    text = generate_text(1, 60_000)
    expected = [
        (1, text),
        (3, f"{text} {generate_text(2, 30_000)}"),
        (4, "same"),
        (6, None),
        (6, None),
        (7, ""),
        (None, "same"),
    ]
    duplicates = [(2, f"{text} end"), (4, "same"), (5, "SAME")]
    assert_same_rows(
        drop_near_duplicates(table(spark, duplicates + expected)),
        table(spark, expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).collect() == []
