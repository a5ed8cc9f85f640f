"""Name similarity scoring and best-match search within one tile of a name match."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

# scorer(left, right, i, j) scores each pair of non-empty names (left[i[n]], right[j[n]]) from 0 to 100.
Scorer = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_WORD_BITS = 64
_PROFILE_WIDTH = 192
_OFFERS_PER_BATCH = 256
_BOUND_SLACK = 1e-3


class BoundedScorer(NamedTuple):
    """A scorer with optional upper bounds for pruning a search. Without bounds, every pair is scored.

    `pair_bounds(offers, candidates)` yields slices of the offers, each with a matrix of score upper bounds.
    `length_bound(shorter, longer)` is the maximum score for names of those lengths, and decreases as the
    lengths diverge. If `only_identical_is_perfect` is set, names score 100 if and only if they are identical.
    """

    score: Scorer
    pair_bounds: (
        Callable[[np.ndarray, np.ndarray], Iterator[tuple[slice, np.ndarray]]] | None
    ) = None
    length_bound: Callable[[Column, Column], Column] | None = None
    only_identical_is_perfect: bool = False

    def __call__(
        self, left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        return self.score(left, right, i, j)


def as_bounded_scorer(scorer: Scorer) -> BoundedScorer:
    return scorer if isinstance(scorer, BoundedScorer) else BoundedScorer(scorer)


def make_pairwise_scorer(score_fn: Callable[[str, str], float]) -> Scorer:
    """Build a scorer from a function that scores a single pair of names."""
    return lambda left, right, i, j: np.fromiter(
        map(score_fn, left[i], right[j]), float, len(i)
    )


def _subsequence_ratio(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Score pairs as 200 * longest common subsequence (LCS) length / combined length, in code points."""
    left_lengths = _name_lengths(left)[i]
    lcs_lengths = np.zeros(len(i))
    # Names too long for a machine word use the same algorithm with Python's arbitrary-precision integers.
    for mask, word_type in (
        (left_lengths <= _WORD_BITS, np.uint64),
        (left_lengths > _WORD_BITS, object),
    ):
        if mask.any():
            unique_idx, inverse_idx = np.unique(i[mask], return_inverse=True)
            lcs_lengths[mask] = _lcs_lengths(
                left[unique_idx], right, inverse_idx, j[mask], word_type
            )
    return 200 * lcs_lengths / (left_lengths + _name_lengths(right)[j])


def find_best_matches(
    offers: np.ndarray,
    candidates: np.ndarray,
    cutoff: float,
    scorer: Scorer,
    exclusion_ids: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offer indices, candidate indices and scores of best matches scoring at least `cutoff`.

    Ties go to the first candidate. `exclusion_ids` holds an ID for each offer and each candidate; pairs
    with equal IDs are excluded. The candidate with the highest upper bound is scored first, then
    candidates whose bound is below that score or the cutoff are pruned.
    """
    best_idx = np.zeros(len(offers), np.intp)
    best_scores = np.full(len(offers), -np.inf)
    pair_bounds = as_bounded_scorer(scorer).pair_bounds or _infinite_bounds
    for batch, bounds in (
        pair_bounds(offers, candidates) if len(candidates) and len(offers) else ()
    ):
        if exclusion_ids:
            bounds[exclusion_ids[0][batch, None] == exclusion_ids[1]] = -np.inf
        initial_scores = scorer(
            offers[batch], candidates, np.arange(len(bounds)), bounds.argmax(axis=1)
        )
        thresholds = (np.maximum(initial_scores, cutoff) - _BOUND_SLACK).astype(
            np.float32
        )
        rows, columns = np.divmod(
            np.flatnonzero(bounds >= thresholds[:, None]), len(candidates)
        )
        score_matrix = np.full(bounds.shape, -np.inf)
        score_matrix[rows, columns] = scorer(offers[batch], candidates, rows, columns)
        best_idx[batch], best_scores[batch] = score_matrix.argmax(
            axis=1
        ), score_matrix.max(axis=1)
    matched_idx = np.flatnonzero(best_scores >= cutoff)
    return matched_idx, best_idx[matched_idx], best_scores[matched_idx]


def _iter_batch_slices(offers: np.ndarray) -> Iterator[slice]:
    starts = range(0, len(offers), _OFFERS_PER_BATCH)
    return (
        slice(start, min(start + _OFFERS_PER_BATCH, len(offers))) for start in starts
    )


def _infinite_bounds(
    offers: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    return (
        (batch, np.full((len(offers[batch]), len(candidates)), np.inf))
        for batch in _iter_batch_slices(offers)
    )


def _name_lengths(names: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, names), np.intp, len(names))


def _flatten_code_points(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all names, and the name index of each code point."""
    code_points = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32)
    return code_points.astype(np.int64), np.arange(len(names)).repeat(
        _name_lengths(names)
    )


def _index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def shared_letter_bounds(
    offers: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield offer batches with per-candidate upper bounds on 200 * shared characters / combined length.

    This bounds the subsequence ratio and Levenshtein similarity, including their token-sorted variants.
    Each name is encoded as a set of (character, occurrence) tokens, so a matrix product counts shared
    characters. Only the most frequent tokens get a column; the rest are assumed to overlap as much as possible.
    """
    names = np.concatenate([offers, candidates])
    code_points, name_idx = _flatten_code_points(names)
    sorted_codes = np.sort(name_idx << 32 | code_points)
    tokens = _index_within_run(sorted_codes) << 32 | sorted_codes & 0xFFFFFFFF
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    columns = np.argsort(np.argsort(-counts))[token_ids]
    profiles = np.zeros((len(names), min(len(counts), _PROFILE_WIDTH)), np.float32)
    profiles[name_idx[columns < _PROFILE_WIDTH], columns[columns < _PROFILE_WIDTH]] = 1
    lengths = _name_lengths(names).astype(np.float32)
    rare_counts = lengths - profiles.sum(axis=1)
    candidate_rows = slice(len(offers), None)
    for batch in _iter_batch_slices(offers):
        shared = profiles[batch] @ profiles[candidate_rows].T + np.minimum.outer(
            rare_counts[batch], rare_counts[candidate_rows]
        )
        yield batch, 200 * shared / np.add.outer(
            lengths[batch], lengths[candidate_rows]
        )


def _lcs_lengths(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray, word_type: type
) -> np.ndarray:
    """Compute LCS lengths with the bit-parallel recurrence of Hyyrö (2004), vectorized over all pairs."""
    code_points, name_idx = _flatten_code_points(left)
    alphabet, symbols = np.unique(code_points, return_inverse=True)
    match_masks = np.zeros((len(left), len(alphabet) + 1), word_type)
    np.bitwise_or.at(
        match_masks,
        (name_idx, symbols),
        1 << _index_within_run(name_idx).astype(word_type),
    )
    code_points = _flatten_code_points(right)[0]
    lengths = _name_lengths(right)
    text = np.where(
        np.isin(code_points, alphabet),
        np.searchsorted(alphabet, code_points),
        len(alphabet),
    )

    # Sort by descending right name length so the active pairs always form a prefix.
    order = np.argsort(-lengths[j])
    row_offsets = i[order] * match_masks.shape[1]
    text_offsets = (lengths.cumsum() - lengths)[j[order]]
    active_counts = np.searchsorted(-lengths[j[order]], -np.arange(lengths[j].max()))
    full_masks = np.bitwise_or.reduce(match_masks, axis=1)[i[order]]
    unmatched = full_masks.copy()
    for step, count in enumerate(active_counts):
        state = unmatched[:count]
        matches = state & match_masks.take(
            row_offsets[:count] + text[step:].take(text_offsets[:count])
        )
        unmatched[:count] = (state + matches) | (state - matches)
    lcs_lengths = np.empty(len(i))
    lcs_lengths[order] = np.bitwise_count(full_masks & ~unmatched)
    return lcs_lengths


subsequence_ratio = BoundedScorer(
    _subsequence_ratio,
    pair_bounds=shared_letter_bounds,
    length_bound=lambda shorter, longer: 200 * shorter / (shorter + longer),
    only_identical_is_perfect=True,
)
