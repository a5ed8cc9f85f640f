"""Exact top-k inner product search using histogram selection.

Every query is scored against every candidate, in tiles. Each pass builds a score histogram per query.
Merging the histograms across tiles identifies the bin containing the k-th score, and the next pass
subdivides that bin. Once the bin is a single value, a final pass keeps all higher scores and as many
ties as needed. The score matrix is recomputed in each pass and never stored or shuffled. After the first
pass, a query only rescans candidate blocks with a score in or above its bin: about k, unless many scores tie.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from roamledger.functions.text import named
from roamledger.operators.combine import skew_join
from roamledger.operators.tasks import register_pickle_by_value, task_count
from roamledger.sources.scratch import materialize

# Scores are clipped to this magnitude so that their differences also fit in 64 bits.
MAX_SCORE = 1 << 61

_SELF_MATCH_SCORE = -(1 << 62)
_QUERY_BATCH_SIZE = 128

# Maps a query batch, a tile's candidate ids and their score matrix to the output columns of a pass.
_TileFunction = Callable[[pa.Table, np.ndarray, np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class SearchSettings:
    """A tile has about `block_rows` queries and as many candidates. A histogram has 2^`bin_bits` bins."""

    block_rows: int = 8192
    bin_bits: int = 10


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if the vector or any component is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `candidate_id` and `score`.

    Ids and components are integers. Ties are broken by the smaller id, and candidates with the query's id
    are excluded. Rows with a null id, vector or component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Scores are clipped to plus or minus `MAX_SCORE`.
    Duplicate rows are treated as separate queries or candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_vectors, _, max_query_norm = _prepare_vectors(queries, id_column, vector)
    candidate_vectors, n_candidates, max_candidate_norm = _prepare_vectors(
        candidates, id_column, vector
    )
    n_blocks = lit(max(1, math.ceil(n_candidates / settings.block_rows))).cast("long")
    candidate_blocks = candidate_vectors.select(
        "id", "vector", pmod(xxhash64("row"), n_blocks).alias("block")
    )
    run_pass = partial(
        _map_tiles, candidates=candidate_blocks, tile_queries=settings.block_rows
    )

    # A query's k-th score is in `[low, low + 2^bits)`. `visits` pairs it with each block that may score at least `low`.
    score_bound = min(
        math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9)), MAX_SCORE
    )
    bits = (2 * score_bound).bit_length()
    visits = query_vectors.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    visits = visits.withColumns(
        {"low": lit(-score_bound).cast("long"), "needed": lit(k)}
    )
    while bits:
        shift = max(0, bits - settings.bin_bits)
        compute_histograms = partial(
            _compute_score_histograms, k=k, shift=shift, n_bins=1 << (bits - shift)
        )
        counts = materialize(
            run_pass(visits, compute_histograms, ["row", "block", "low", "n"]),
            "score_counts",
        )
        visits = query_vectors.join(
            materialize(_narrow_score_ranges(counts, k), "block_visits"), "row"
        )
        bits = shift

    top_scores = run_pass(
        visits, _select_top_k_scores, ["row", "query_id", "candidate_id", "score"]
    )
    rank = row_number().over(
        Window.partitionBy("row").orderBy(desc("score"), "candidate_id")
    )
    return top_scores.select(
        "query_id", rank.alias("rank"), "candidate_id", "score"
    ).filter(col("rank") <= k)


def _prepare_vectors(
    df: DataFrame, id_column: str, vector: str
) -> tuple[DataFrame, int, float]:
    """Materialize the valid rows with a unique `row` id, and return them with their count and maximum L2 norm."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = (
        df.select(
            named(id_column).cast("long").alias("id"),
            named(vector).cast("array<long>").alias("vector"),
        )
        .withColumns({"squared": squared_norm, "row": monotonically_increasing_id()})
        .filter(col("id").isNotNull() & col("squared").isNotNull())
    )
    materialized_df = materialize(valid_df, "vectors")
    n_rows, max_squared_norm = materialized_df.agg(count("*"), F.max("squared")).first()
    return (
        materialized_df.select("row", "id", "vector"),
        n_rows,
        math.sqrt(max_squared_norm or 0),
    )


def _map_tiles(
    visits: DataFrame,
    step: _TileFunction,
    output: list[str],
    candidates: DataFrame,
    tile_queries: int,
) -> DataFrame:
    """Score each candidate block against the queries paired with it in `visits`, and apply `step` to the scores.

    A block is replicated once per `tile_queries` queries. Blocks with no queries are skipped.
    """
    schema = pa.schema(dict.fromkeys(output, pa.int64()))
    tile_counts = visits.groupBy("block").agg(
        ceil(count("*") / tile_queries).alias("tiles")
    )

    def group_by_tile(df: DataFrame, tile: Column):
        tiled_df = (
            skew_join(df, tile_counts, ["block"]).withColumn("tile", tile).drop("tiles")
        )
        return tiled_df.repartition(
            task_count(df.sparkSession), "block", "tile"
        ).groupBy("block", "tile")

    def process_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        scored_batches = _score_query_batches(
            query_table, candidate_table.sort_by("id")
        )
        return pa.Table.from_batches(
            [pa.record_batch(step(*batch), schema) for batch in scored_batches], schema
        )

    register_pickle_by_value()
    query_tile = pmod(F.hash("row"), "tiles")
    candidate_tiles = explode(sequence(lit(0), col("tiles") - 1))
    cogrouped = group_by_tile(visits, query_tile).cogroup(
        group_by_tile(candidates, candidate_tiles)
    )
    return cogrouped.applyInArrow(
        process_tile, ", ".join(f"{name} long" for name in output)
    )


def _score_query_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    if not (len(queries) and len(candidates)):
        return
    ids = candidates["id"].to_numpy()
    query_matrix = _to_matrix(queries)
    candidate_matrix = _to_matrix(candidates)
    n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        scores = _inner_products(
            query_matrix[start : start + _QUERY_BATCH_SIZE, :n_dims],
            candidate_matrix[:, :n_dims],
        )
        scores[_to_column_vector(batch, "id") == ids] = _SELF_MATCH_SCORE
        yield batch, ids, scores


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clipped to plus or minus `MAX_SCORE`.

    Floating point is fast, and exact while partial sums stay below 2^53. Rows that could reach
    that limit fall back to arbitrary-precision integers.
    """
    left_float = left.astype(float)
    right_float = right.astype(float)
    scores = (left_float @ right_float.T).clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
    for matrix, matrix_float, other, scores_view in (
        (left, left_float, right, scores),
        (right, right_float, left, scores.T),
    ):
        if (
            needs_bigint := np.einsum("ij,ij->i", matrix_float, matrix_float) >= 2**52
        ).any():
            scores_view[needs_bigint] = (
                matrix[needs_bigint].astype(object) @ other.T.astype(object)
            ).clip(-MAX_SCORE, MAX_SCORE)
    return scores


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _to_column_vector(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()[:, None]


def _compute_score_histograms(
    queries: pa.Table,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    shift: int,
    n_bins: int,
) -> list[np.ndarray]:
    """Build a score histogram per query, pruning bins that already have `k` higher scores in this tile.

    An extra overflow bin holds all scores above the query's range.
    """
    row, block, low = (
        _to_column_vector(queries, name) for name in ("row", "block", "low")
    )
    flat_bins = (
        ((scores - low) >> shift).clip(-1, n_bins)
        + 1
        + (n_bins + 2) * np.arange(len(queries))[:, None]
    )
    counts = np.bincount(
        flat_bins.ravel(), minlength=len(queries) * (n_bins + 2)
    ).reshape(len(queries), -1)[:, 1:]
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_indices, bins = np.nonzero((counts > 0) & (n_above < k))
    return [
        row[query_indices, 0],
        block[query_indices, 0],
        low[query_indices, 0] + (bins << shift),
        counts[query_indices, bins],
    ]


def _narrow_score_ranges(counts: DataFrame, k: int) -> DataFrame:
    """Merge the per-tile histograms and narrow each query's range to the lowest bin containing a top-k score.

    Each output row has the bin's lower bound `low`, the number of scores `needed` from that bin,
    and a `block` with a score in or above it.
    """
    histogram = counts.groupBy("row", "low").agg(F.sum("n").alias("n"))
    n_above = F.sum("n").over(Window.partitionBy("row").orderBy(desc("low"))) - col("n")
    top_k_bins = histogram.withColumn("needed", k - n_above).filter(col("needed") > 0)
    ranges = top_k_bins.groupBy("row").agg(
        F.min("low").alias("low"), F.min("needed").alias("needed")
    )
    block_bins = counts.select("row", "block", col("low").alias("reached")).join(
        ranges, "row"
    )
    return block_bins.filter(col("reached") >= col("low")).drop("reached").distinct()


def _select_top_k_scores(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select the scores above each query's k-th score, plus up to `needed` ties in candidate id order."""
    kth_score = _to_column_vector(queries, "low")
    is_tied = scores == kth_score
    query_indices, candidate_indices = np.nonzero(
        (scores > kth_score)
        | (is_tied & (is_tied.cumsum(axis=1) <= _to_column_vector(queries, "needed")))
    )
    return [
        _to_column_vector(queries, "row")[query_indices, 0],
        _to_column_vector(queries, "id")[query_indices, 0],
        ids[candidate_indices],
        scores[query_indices, candidate_indices],
    ]
