"""Fuzzy name join with blocking (e.g. carriers within a country) that always finds the best-scoring match."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    equal_null,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roamledger.models.similarity import (
    BoundedScorer,
    Scorer,
    find_best_matches,
    subsequence_ratio,
    as_bounded_scorer,
)
from roamledger.operators.combine import skew_join, union_by_name
from roamledger.operators.tasks import Group, Result, apply_per_group
from roamledger.sources.schemas import BIGINT, DOUBLE, TEXT, schema_of
from roamledger.sources.scratch import materialize

NAMES_PER_TILE = 4096

# Name lengths within a band differ by less than this factor.
_BAND_RATIO = 1.06
# Bands are searched in rounds: those whose score bound reaches the first threshold, then the second, then the rest.
_WIDENING_BOUNDS = (96, 86)
_BAND_KEYS = ["block", "band"]
_TILE_MATCH_SCHEMA = schema_of(number=BIGINT, label=TEXT, score=DOUBLE)


def best_matches(
    offers: DataFrame,
    candidates: DataFrame,
    *,
    block: str,
    name: str,
    label: str,
    cutoff: float,
    scorer: Scorer = subsequence_ratio,
    barred: str | None = None,
    names_per_tile: int = NAMES_PER_TILE,
) -> DataFrame:
    """Add the `matched_<label>` and `score` of the best candidate in each offer's `block`.

    Both inputs need the `block` and `name` columns; candidates also need `label`. Names are compared
    in lowercase. The highest score at or above `cutoff` is selected, with ties broken by the smallest
    label. Null blocks and null or empty names never match. `barred` optionally names a column of
    `offers` holding a label to exclude for that offer.

    Name pairs are never materialized as rows. Distinct names are partitioned into tiles of about
    `names_per_tile`, and each task compares one offer tile with one candidate tile. Any guarantees
    the scorer provides (see `BoundedScorer`) are used to prune the search without losing matches:

    1. Offers with an exact name match skip the fuzzy search.
    2. Candidates in large blocks are banded by length. An offer first searches the bands near its
       own length, then only those whose length bound reaches its current best score.
    3. Within a tile, pairs ruled out by an upper bound are not scored.

    At cutoffs as low as 50, two names can match without sharing a single bigram, so the tiles
    can't be replaced with a join key.
    """
    scorer = as_bounded_scorer(scorer)
    name_keys = [col(block).alias("block"), F.lower(name).alias("name")]
    query_key = struct(
        *name_keys, (col(barred) if barred else lit(None).cast("string")).alias("label")
    )
    names = (
        offers.select(inline(array(query_key)), lit(False).alias("is_candidate"))
        .union(
            candidates.filter(col(label).isNotNull()).select(
                *name_keys, label, lit(True)
            )
        )
        .filter(col("block").isNotNull() & (col("name") != ""))
        .distinct()
    )
    names = materialize(
        names.withColumn("number", monotonically_increasing_id()), "distinct_names"
    )
    queries = names.filter(~col("is_candidate"))
    choices = names.filter("is_candidate")

    exact = _find_exact_matches(
        queries, choices.filter(lit(scorer.only_identical_is_perfect))
    )
    fuzzy = _find_fuzzy_matches(
        queries.join(exact, "number", "left_anti"),
        choices,
        cutoff,
        scorer,
        names_per_tile,
    )
    top_matches = (
        union_by_name(exact, fuzzy)
        .filter(col("score") >= cutoff)
        .groupBy("number")
        .agg(
            min_by("label", struct(-col("score"), "label")).alias("winner"),
            F.max("score").alias("score"),
        )
        .join(queries, "number")
        .select(struct("block", "name", "label"), "winner", "score")
        .toDF("question", f"matched_{label}", "score")
    )
    matched = skew_join(
        offers.withColumn("question", query_key), top_matches, ["question"], "left"
    )
    return matched.select(*offers.columns, f"matched_{label}", "score")


def _find_exact_matches(queries: DataFrame, choices: DataFrame) -> DataFrame:
    offers = queries.select("number", "block", "name", col("label").alias("barred"))
    matches = skew_join(
        offers, choices.select("block", "name", "label"), ["block", "name"]
    )
    return matches.filter(~equal_null("label", "barred")).select(
        "number", "label", lit(100.0).alias("score")
    )


def _find_fuzzy_matches(
    queries: DataFrame,
    choices: DataFrame,
    cutoff: float,
    scorer: BoundedScorer,
    names_per_tile: int,
) -> DataFrame:
    """Return (`number`, `label`, `score`) rows that include, but aren't limited to, each offer's best match."""

    def search(offers: DataFrame, candidates: DataFrame) -> DataFrame:
        return _search_tiles(
            union_by_name(offers.select(*candidates.columns), candidates),
            cutoff,
            scorer,
            names_per_tile,
        )

    large_blocks = (
        choices.groupBy("block").count().filter(col("count") > names_per_tile)
    )
    if scorer.length_bound is None or large_blocks.isEmpty():
        return search(
            queries.withColumn("band", lit(0)), choices.withColumn("band", lit(0))
        )

    length = F.length("name").cast("double")
    band = when(isnull("count"), 0).otherwise(floor(log(_BAND_RATIO, length)))
    banded_choices = skew_join(choices, large_blocks, ["block"], "left").select(
        *choices.columns, band.alias("band")
    )
    bands = banded_choices.groupBy(*_BAND_KEYS).agg(
        F.min(length).alias("shortest"), F.max(length).alias("longest")
    )
    nearest_length = least(greatest(length, "shortest"), "longest")
    bound = scorer.length_bound(
        least(length, nearest_length), greatest(length, nearest_length)
    )
    eligible_bands = (
        skew_join(queries, bands, ["block"])
        .withColumn("bound", bound)
        .filter(col("bound") >= cutoff)
    )
    eligible_bands = materialize(eligible_bands, "reachable_bands")

    round_results = []
    for upper, lower in pairwise([math.inf, *_WIDENING_BOUNDS, -math.inf]):
        offers = eligible_bands.filter((col("bound") < upper) & (col("bound") >= lower))
        if round_results:
            best_scores = (
                union_by_name(*round_results)
                .groupBy("number")
                .agg(F.max("score").alias("to_reach"))
            )
            offers = offers.join(best_scores, "number", "left").filter(
                "to_reach IS NULL OR bound >= to_reach"
            )
        round_results.append(
            materialize(search(offers, banded_choices), "band_winners")
        )
    return union_by_name(*round_results)


def _search_tiles(
    names: DataFrame, cutoff: float, scorer: BoundedScorer, names_per_tile: int
) -> DataFrame:
    """Find each offer's best match in every candidate tile of its band."""

    def search_tile_pair(tile_pair: Group) -> Result:
        is_candidate = tile_pair["is_candidate"]
        tile_names = tile_pair["name"]
        label_codes = {}
        labels = np.array(
            [
                label_codes.setdefault(label, len(label_codes))
                for label in tile_pair["label"]
            ]
        )
        barred = labels[~is_candidate], labels[is_candidate]
        matched, best_idx, scores = find_best_matches(
            tile_names[~is_candidate], tile_names[is_candidate], cutoff, scorer, barred
        )
        return {
            "number": tile_pair["number"][~is_candidate][matched],
            "label": tile_pair["label"][is_candidate][best_idx],
            "score": scores,
        }

    tiled = _replicate_across_tiles(names, names_per_tile)
    matches = apply_per_group(
        tiled,
        [*_BAND_KEYS, "offer_tile", "candidate_tile"],
        "label",
        search_tile_pair,
        _TILE_MATCH_SCHEMA,
    )
    return matches.select(*_TILE_MATCH_SCHEMA.names)


def _replicate_across_tiles(names: DataFrame, names_per_tile: int) -> DataFrame:
    """Hash each name to one tile on its own side and replicate it across the other side's tiles in its band."""
    is_candidate = col("is_candidate")
    tile_counts = names.groupBy(*_BAND_KEYS).agg(
        ceil(count_if(~is_candidate) / names_per_tile).alias("offer_tiles"),
        ceil(count_if(is_candidate) / names_per_tile).alias("candidate_tiles"),
    )

    def assign_tiles(is_own_side: Column, count_col: str) -> Column:
        hashed_tile = array(pmod(xxhash64("number"), col(count_col)))
        return explode(
            when(is_own_side, hashed_tile).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    return (
        skew_join(
            names,
            tile_counts.filter(least("offer_tiles", "candidate_tiles") > 0),
            _BAND_KEYS,
        )
        .withColumn("offer_tile", assign_tiles(~is_candidate, "offer_tiles"))
        .withColumn("candidate_tile", assign_tiles(is_candidate, "candidate_tiles"))
        .drop("offer_tiles", "candidate_tiles")
    )
