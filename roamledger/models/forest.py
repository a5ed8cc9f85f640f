"""Random forest regression for a single short time series.

Spark ML fits one large model across the cluster; here the cluster fits many small ones.
Trees from several folds are grown together, level by level. Nodes of similar size are batched as
the columns of a matrix, so splitting takes only a few large vectorized operations. No model is
stored: the rows to predict are routed through the trees during training.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

UNLIMITED_DEPTH = 0

# Each node's residuals are quantized to this many integer steps in total, so their sums are exact in any order.
_RESIDUAL_STEPS = 2**30
# Approximate batch sizes for splitting samples and scoring candidate splits, chosen to keep the arrays in cache.
_SAMPLES_PER_PASS = 24_000
_CUTS_PER_BLOCK = 48_000
# This many padding samples in a batch cost about as much as an extra pass.
_MAX_PADDING_PER_BATCH = 3_000
# Ranks a zero-gain split above no split, since the splits below it may still have positive gain.
_MIN_SCORE = np.float32(1e-20)
# Fraction of the gap between the two lowest importances that unsplit nodes may cover. The rest is rounding margin.
_GAP_SAFETY_FACTOR = 0.99
# Features whose importances differ by less than this are only ranked on fully grown trees.
_MIN_GAP = 1e-9


@dataclass(frozen=True)
class TreeParams:
    """Row and feature sampling parameters for the trees of a forest.

    Each tree trains on a bootstrap sample of the rows, or `row_share` of them without replacement, and
    on `feature_share` of the features. A node uses the best split across those features, and is a leaf
    only if its targets are all equal or no feature separates its rows.
    """

    row_share: float | None = None
    feature_share: float = 1.0

    def draw(
        self, rng: np.random.Generator, trees: int, shape: tuple[int, int]
    ) -> tuple[np.ndarray, ...]:
        """Return each tree's sample count per row and its sampled feature indices in random order."""
        n_rows, n_features = shape
        if self.row_share is None:
            sampled_indices = (
                rng.integers(n_rows, size=(trees, n_rows))
                + n_rows * np.arange(trees)[:, None]
            )
            weights = np.bincount(
                sampled_indices.ravel(), minlength=trees * n_rows
            ).reshape(trees, n_rows)
        else:
            # NumPy shuffles pointer-sized items fastest, and the permutation doesn't depend on the dtype.
            weights = np.tile(
                (np.arange(n_rows) < self.row_share * n_rows).astype(np.intp),
                (trees, 1),
            )
            rng.permuted(weights, axis=1, out=weights)
        columns = rng.permuted(np.tile(np.arange(n_features), (trees, 1)), axis=1)
        return (
            weights.astype(np.int32),
            columns[:, : max(1, int(self.feature_share * n_features))],
        )


class Fold(NamedTuple):
    """Train and test row indices for one forest, and its random number generator."""

    train: np.ndarray
    test: np.ndarray
    rng: np.random.Generator


class _ForestData(NamedTuple):
    """A series with per-tree copies of the sampled training rows (samples) and the rows to predict (queries).

    Both are stored contiguously by tree. A sample packs its row index into the high half of its bits and
    its sample count into the low half. Sample 0 is padding: it has zero weight and ranks last in every
    feature. For each feature, `values` holds the sorted values and `ranks` holds the first index of each
    row's value in them. Targets are relative to the tree's `floor`, the minimum training target of its fold.
    """

    x: np.ndarray
    y: np.ndarray
    folds: Sequence[Fold]
    values: np.ndarray
    ranks: np.ndarray
    floor: np.ndarray
    samples: np.ndarray
    query_rows: np.ndarray

    def unpacked(self, samples: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, ...]:
        """Unpack `samples` [..., node] into row indices, weights and targets."""
        rows = (samples >> _half_bits(samples)).astype(np.intp)
        targets = self.y.take(rows, mode="wrap")
        targets -= self.floor[tree]
        return (
            rows,
            (samples & 2 ** _half_bits(samples) - 1).astype(np.int32, copy=False),
            targets,
        )

    def by_fold(self, targets: np.ndarray) -> list[np.ndarray]:
        """Convert relative `targets` [..., query] into per-fold predictions [..., tree, row]."""
        trees = len(self.floor) // len(self.folds)
        parts = np.split(
            targets, np.cumsum([trees * len(fold.test) for fold in self.folds]), axis=-1
        )
        return [
            np.minimum(self.y[train].min() + part, self.y[train].max()).reshape(
                *part.shape[:-1], trees, len(test)
            )
            for (train, test, _), part in zip(self.folds, parts)
        ]


class _TreeFeatures(NamedTuple):
    """Each tree's `features`, their tie-breaking `precedence`, and its row offset into `ranks` [row, column]."""

    features: np.ndarray
    precedence: np.ndarray
    first_row: np.ndarray
    ranks: np.ndarray


class _Level(NamedTuple):
    """A set of nodes, each with a sample range, squared error and tree index, and the queries routed to them."""

    starts: np.ndarray
    sizes: np.ndarray
    error: np.ndarray
    tree: np.ndarray
    query: np.ndarray
    query_node: np.ndarray

    def only(self, node_mask: np.ndarray) -> "_Level":
        selected = np.flatnonzero(node_mask)
        queries = np.flatnonzero(node_mask.take(self.query_node, mode="wrap"))
        new_indices = np.empty(len(node_mask), np.intp)
        new_indices[selected] = np.arange(len(selected))
        node_fields = (
            values[selected]
            for values in (self.starts, self.sizes, self.error, self.tree)
        )
        return _Level(
            *node_fields, self.query[queries], new_indices[self.query_node[queries]]
        )

    def is_reached(self) -> np.ndarray:
        reached = np.zeros(len(self.sizes), bool)
        reached[self.query_node] = True
        return reached


class _Splits(NamedTuple):
    """Each node's best split and mean. Node i of n has children i and n + i; with zero gain the right one is empty."""

    gain: np.ndarray
    feature: np.ndarray
    mean: np.ndarray
    child_grows: np.ndarray


def fit_predict_trees(
    x: np.ndarray,
    y: np.ndarray,
    queries: np.ndarray,
    params: TreeParams,
    trees: int,
    depths: Sequence[int],
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit `trees` least-squares trees to (x, y), and predict `queries` as an array [depth, tree, query]."""
    return predict_folds(*_as_single_fold(x, y, queries, rng), params, trees, depths)[0]


def eliminate_features(
    x: np.ndarray,
    y: np.ndarray,
    queries: np.ndarray,
    trees: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, int]]:
    """Run recursive feature elimination with a fully grown bootstrap forest.

    Each step yields the predictions [tree, query] and the least important feature, which is then dropped.
    """
    return (
        fold_results[0]
        for fold_results in eliminate_in_folds(
            *_as_single_fold(x, y, queries, rng), trees
        )
    )


def predict_folds(
    x: np.ndarray,
    y: np.ndarray,
    folds: Sequence[Fold],
    params: TreeParams,
    trees: int,
    depths: Sequence[int],
) -> list[np.ndarray]:
    """Compute the `fit_predict_trees` result for each fold independently.

    Truncating a tree at a given depth is equivalent to growing it to that depth, and the first trees of
    a forest form a smaller forest, so one fit covers a whole hyperparameter grid. Branches that no query
    reaches can't affect a prediction and are skipped.
    """
    problem, level, features = _plant(x, y, folds, params, trees)
    max_depths = np.array(
        [math.inf if depth == UNLIMITED_DEPTH else depth for depth in depths]
    )
    columns, depth = _build_tree_features(problem, features), 0
    current_predictions = np.empty(len(level.query))
    predictions = np.empty((len(max_depths), len(level.query)))
    while len(level.sizes) and depth <= max_depths.max():
        splits, children = _split(problem, level, columns, with_errors=False)
        if depth in max_depths:
            current_predictions[level.query] = splits.mean[level.query_node]
            predictions[depth == max_depths] = current_predictions
        query, _, means = _find_leaf_assignments(problem, splits, children)
        current_predictions[query] = means
        level, depth = (
            children.only(splits.child_grows & children.is_reached()),
            depth + 1,
        )
    predictions[depth <= max_depths] = current_predictions
    return problem.by_fold(predictions)


def eliminate_in_folds(
    x: np.ndarray, y: np.ndarray, folds: Sequence[Fold], trees: int
) -> Iterator[list[tuple[np.ndarray, int]]]:
    """For each feature count, yield the `eliminate_features` result of every fold. Folds are independent.

    A feature's importance is its mean share of each tree's reduction in squared error. Every step reuses
    the same samples, so dropping a feature only changes the subtrees rooted at nodes that split on it,
    and only those are regrown. A branch that no query reaches is deferred as long as it can't change
    which feature is least important, so the results match those of fully grown trees.
    """
    problem, frontier, features = _plant(x, y, folds, TreeParams(), trees)
    state = _ForestState(problem, frontier)
    for n_remaining in range(x.shape[1], 0, -1):
        least_important, frontier = state.grow(
            frontier, _build_tree_features(problem, features)
        )
        yield list(zip(problem.by_fold(state.predictions), least_important.tolist()))
        if n_remaining > 1:
            dropped_features = least_important.repeat(trees)
            features = features[features != dropped_features[:, None]].reshape(
                len(features), -1
            )
            frontier = state.cut_back(frontier, dropped_features)


class _ForestState:
    """The splits made so far, their `gains` [fold, tree, feature], and each query's leaf assignment.

    Each split is stored at the sample offset where its right child starts.
    """

    def __init__(self, problem: _ForestData, roots: _Level) -> None:
        self.problem = problem
        self.tree = np.concatenate([[0], roots.tree.repeat(roots.sizes), [0]])
        self.gains = np.zeros(
            (
                len(problem.folds),
                len(roots.tree) // len(problem.folds),
                problem.x.shape[1],
            )
        )
        self.gain, self.error = np.zeros((2, len(self.tree)))
        self.feature, self.start, self.end = np.zeros((3, len(self.tree)), np.int32)
        self.predictions = np.empty(len(roots.query))
        self.leaf_start = np.empty(len(roots.query), np.intp)

    def grow(
        self, frontier: _Level, columns: _TreeFeatures
    ) -> tuple[np.ndarray, _Level]:
        """Expand `frontier` until each fold's least important feature is determined.

        Return those features and the remaining unsplit nodes.
        """
        n_folds, trees, _ = self.gains.shape
        must_split = frontier.is_reached()
        least_important = np.zeros(n_folds, int)
        is_active = np.ones(n_folds, bool)
        done = []
        while is_active.any():
            level = frontier.only(must_split)
            deferred = [frontier.only(~must_split)]
            while len(level.sizes):
                splits, children = _split(
                    self.problem, level, columns, with_errors=True
                )
                self._note(level, splits, children)
                is_reached = children.is_reached()
                level = children.only(splits.child_grows & is_reached)
                deferred.append(children.only(splits.child_grows & ~is_reached))
            frontier = _concat_levels(deferred)
            candidates, must_split = _find_least_important_features(
                self.gains, columns.features[::trees], frontier
            )
            least_important[is_active], node_fold = (
                candidates[is_active],
                frontier.tree // trees,
            )
            is_active = (
                np.bincount(node_fold.compress(must_split), minlength=n_folds) > 0
            )
            if not (in_active_fold := is_active[node_fold]).all():
                done.append(frontier.only(~in_active_fold))
                frontier = frontier.only(in_active_fold)
                must_split = must_split.compress(in_active_fold)
        return least_important, _concat_levels([frontier, *done])

    def cut_back(self, frontier: _Level, dropped_features: np.ndarray) -> _Level:
        """Prune the subtrees rooted at splits on each tree's dropped feature, and return the new frontier."""
        split_offsets = np.flatnonzero(self.gain > 0)
        pruned = split_offsets.compress(
            self.feature[split_offsets] == dropped_features[self.tree[split_offsets]]
        )
        starts = self.start[pruned].astype(np.intp)
        ends = self.end[pruned].astype(np.intp)
        is_topmost = np.ones(len(pruned), bool)
        is_topmost[1:] = np.maximum.accumulate(ends)[:-1] <= pruned[1:]
        is_topmost[:-1] &= np.minimum.accumulate(starts[::-1])[::-1][1:] >= pruned[:-1]
        pruned = pruned[is_topmost]
        starts = starts[is_topmost]
        ends = ends[is_topmost]

        range_ids = np.full(2 * len(pruned) + 1, -1, np.int32)
        range_ids[1::2] = np.arange(len(pruned))
        subtree = range_ids.repeat(
            np.diff(
                np.column_stack([starts, ends]).ravel(),
                prepend=0,
                append=len(self.tree),
            )
        )
        self.gain[1:] *= (subtree[1:] < 0) | (subtree[1:] != subtree[:-1])
        self.gains *= 0
        np.add.at(
            self.gains.ravel(),
            self.tree[split_offsets] * self.gains.shape[2]
            + self.feature[split_offsets],
            self.gain[split_offsets],
        )

        # Floating-point sums depend on order, so restore each pruned subtree's samples to row order.
        sample_offsets = np.flatnonzero(subtree >= 0)
        samples = self.problem.samples[sample_offsets]
        sort_keys = subtree[sample_offsets].astype(
            np.int64
        ) << 32 | samples >> _half_bits(samples)
        self.problem.samples[sample_offsets] = samples[sort_keys.argsort()]
        query = np.flatnonzero((query_subtree := subtree[self.leaf_start]) >= 0)
        pruned_roots = _Level(
            starts,
            ends - starts,
            self.error[pruned],
            self.tree[pruned],
            query,
            query_subtree[query],
        )
        return _concat_levels(
            [pruned_roots, frontier.only(subtree[frontier.starts] < 0)]
        )

    def _note(self, level: _Level, splits: _Splits, children: _Level) -> None:
        offsets = children.starts[len(level.sizes) :] * (splits.gain > 0)
        self.gain[offsets], self.feature[offsets], self.error[offsets] = (
            splits.gain,
            splits.feature,
            level.error,
        )
        self.start[offsets], self.end[offsets] = (
            level.starts,
            level.starts + level.sizes,
        )
        np.add.at(
            self.gains.ravel(),
            level.tree * self.gains.shape[2] + splits.feature,
            splits.gain,
        )
        query, starts, means = _find_leaf_assignments(self.problem, splits, children)
        self.leaf_start[query], self.predictions[query] = starts, means


def _find_least_important_features(
    gains: np.ndarray, features: np.ndarray, frontier: _Level
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fold's least important feature, and a mask of the frontier nodes to split to confirm it.

    The total gain below a node is bounded by its squared error. The lowest-error nodes can therefore be
    deferred as long as their combined error can't close the gap between the two least important features.
    """
    n_folds, trees, _ = gains.shape
    unsplit_error = np.bincount(frontier.tree, frontier.error, n_folds * trees).reshape(
        n_folds, trees
    )
    max_gain = (gains.sum(axis=2) + unsplit_error).clip(min=1e-300)
    importance = np.take_along_axis(
        (gains / max_gain[:, :, None]).sum(axis=1), features, axis=1
    )
    shares = frontier.error / max_gain.ravel()[frontier.tree]
    node_fold = frontier.tree // trees
    limits = np.empty(n_folds)
    for fold in np.flatnonzero(np.bincount(node_fold)):
        lowest, second_lowest = sorted([*importance[fold], np.inf])[:2]
        sorted_shares = np.sort(shares.compress(node_fold == fold))
        n_deferred = np.count_nonzero(
            sorted_shares.cumsum()
            < _GAP_SAFETY_FACTOR * (second_lowest - lowest) - _MIN_GAP
        )
        limits[fold] = (
            sorted_shares[n_deferred] if n_deferred < len(sorted_shares) else np.inf
        )
    return features[np.arange(n_folds), importance.argmin(axis=1)], ~(
        shares < limits[node_fold]
    )


def _as_single_fold(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, list[Fold]]:
    train, test = np.split(np.arange(len(x) + len(queries)), [len(x)])
    return (
        np.vstack([x, queries]),
        np.append(y, np.zeros(len(queries))),
        [Fold(train, test, rng)],
    )


def _plant(
    x: np.ndarray, y: np.ndarray, folds: Sequence[Fold], params: TreeParams, trees: int
) -> tuple[_ForestData, _Level, np.ndarray]:
    """Initialize all trees. Return the forest data, the root nodes and each tree's features in tie-breaking order."""
    dtype, half_bits = (np.int32, 16) if len(y) < 2**15 else (np.int64, 32)
    samples = [np.array([len(y) << half_bits], dtype)]
    sizes = []
    errors = []
    features = []
    for train, _, rng in folds:
        counts, columns = params.draw(rng, trees, (len(train), x.shape[1]))
        targets = y[train] - y[train].min()
        means = (counts * targets).sum(axis=1) / counts.sum(axis=1)
        samples.append(
            (train.astype(dtype) << half_bits | counts).compress(counts.ravel() > 0)
        )
        sizes.append(np.count_nonzero(counts, axis=1))
        errors.append((counts * np.square(targets - means[:, None])).sum(axis=1))
        features.append(columns)
    samples, sizes, errors, features = map(
        np.concatenate, (samples, sizes, errors, features)
    )

    values = np.sort(x.T, axis=1)
    ranks = np.full(
        (x.shape[1], len(y) + 1),
        len(y),
        np.promote_types(np.uint16, np.min_scalar_type(len(y))),
    )
    ranks[:, :-1] = list(map(np.searchsorted, values, x.T))
    y_min = np.repeat([y[fold.train].min() for fold in folds], trees)
    query_rows = np.concatenate([np.tile(fold.test, trees) for fold in folds])
    problem = _ForestData(
        np.ascontiguousarray(x),
        np.append(y, 0.0),
        folds,
        values,
        ranks,
        y_min,
        samples,
        query_rows,
    )
    tree = np.arange(len(sizes))
    n_queries = np.repeat([len(fold.test) for fold in folds], trees)
    roots = _Level(
        1 + sizes.cumsum() - sizes,
        sizes,
        errors,
        tree,
        np.arange(len(query_rows)),
        tree.repeat(n_queries),
    )
    return problem, roots, features


def _half_bits(samples: np.ndarray) -> int:
    return 4 * samples.itemsize


def _build_tree_features(problem: _ForestData, features: np.ndarray) -> _TreeFeatures:
    """Build the per-tree feature lookup. Trees with the same feature set share one copy of the ranks."""
    sorted_features = np.sort(features, axis=1)
    subsets = {}
    subset_ids = np.array(
        [
            subsets.setdefault(tuple(subset), len(subsets))
            for subset in sorted_features.tolist()
        ]
    )
    ranks = np.ascontiguousarray(
        problem.ranks[np.array(list(subsets))].swapaxes(1, 2)
    ).reshape(-1, features.shape[1])
    return _TreeFeatures(
        sorted_features, -features.argsort(axis=1), subset_ids * len(problem.y), ranks
    )


def _concat_levels(levels: Sequence[_Level]) -> _Level:
    offsets = np.cumsum([0, *(len(level.sizes) for level in levels)])
    shifted = [
        level._replace(query_node=level.query_node + offset)
        for level, offset in zip(levels, offsets)
    ]
    return _Level(*map(np.concatenate, zip(*shifted)))


def _find_leaf_assignments(
    problem: _ForestData, splits: _Splits, children: _Level
) -> tuple[np.ndarray, ...]:
    """Return the queries that reached a leaf, with each leaf's start offset and mean.

    A leaf is a node with a single sample or no valid split.
    """
    leaf_queries = np.flatnonzero(
        ~splits.child_grows.take(children.query_node, mode="wrap")
    )
    leaf = children.query_node[leaf_queries]
    starts = children.starts[leaf]
    _, weights, targets = problem.unpacked(problem.samples[starts], children.tree[leaf])
    means = np.where(
        children.sizes[leaf] == 1,
        weights * targets / weights,
        splits.mean.take(leaf, mode="clip"),
    )
    return children.query[leaf_queries], starts, means


def _split(
    problem: _ForestData, level: _Level, columns: _TreeFeatures, *, with_errors: bool
) -> tuple[_Splits, _Level]:
    """Split each node on the best of its tree's `columns`, and partition its samples in place, left child first."""
    n_nodes = len(level.sizes)
    largest_first = level.sizes.astype(problem.ranks.dtype).argsort(kind="stable")[::-1]
    starts, sizes, tree = (
        values[largest_first] for values in (level.starts, level.sizes, level.tree)
    )
    with np.errstate(invalid="ignore"):
        # Shrink the buffer, since NumPy copies rows shorter than it. The size is restored when this block exits.
        np.setbufsize(1024)
        results = [
            _split_node_batch(
                problem, columns, starts[batch], sizes[batch], tree[batch], with_errors
            )
            for batch in _batch_nodes_by_size(sizes)
        ]
    inverse_order = np.empty(n_nodes, np.intp)
    inverse_order[largest_first] = np.arange(n_nodes)
    results = (
        np.concatenate(parts, axis=-1).take(inverse_order, axis=-1, mode="wrap")
        for parts in zip(*results)
    )
    gain, column, split_ranks, left_size, mean, error = results

    is_split = gain > 0
    feature = columns.features.take(level.tree * columns.features.shape[1] + column)
    low, high = problem.values.take(
        feature * len(problem.x) + split_ranks.astype(np.intp), mode="clip"
    )
    threshold = np.where(is_split, (low + high) / 2, np.inf)
    values = problem.x.ravel()[
        problem.query_rows[level.query] * problem.x.shape[1] + feature[level.query_node]
    ]
    query_child = level.query_node + n_nodes * (values > threshold[level.query_node])
    starts, sizes = np.append(level.starts, level.starts + left_size), np.append(
        left_size, level.sizes - left_size
    )
    children = _Level(
        starts,
        sizes,
        error.ravel(),
        np.append(level.tree, level.tree),
        level.query,
        query_child,
    )
    return (
        _Splits(gain, feature, mean, np.append(is_split, is_split) & (sizes > 1)),
        children,
    )


def _batch_nodes_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices of the descending `sizes` that fit in cache and need little padding to match their largest node."""
    start = 0
    while start < len(sizes):
        candidate_sizes = sizes[start : start + 1 + _SAMPLES_PER_PASS // sizes[start]]
        end = start + (sizes[start] - candidate_sizes).cumsum().searchsorted(
            _MAX_PADDING_PER_BATCH, "right"
        )
        yield slice(start, end)
        start = end


def _split_node_batch(
    problem: _ForestData,
    columns: _TreeFeatures,
    starts: np.ndarray,
    sizes: np.ndarray,
    tree: np.ndarray,
    with_errors: bool,
) -> tuple[np.ndarray, ...]:
    """Split a batch of nodes, partitioning their samples in place.

    Return each node's gain, split column, ranks on either side of the threshold, left child size, mean and
    child errors. Nodes are padded to the size of the first, and all matrices are [position in node, node].
    """
    position = np.arange(max(2, sizes[0]), dtype=np.int32)[:, None]
    starts = starts.astype(np.int32)
    is_sample = (position < sizes.astype(np.int32)).astype(np.int32)
    samples = problem.samples.take((starts + position) * is_sample, mode="wrap")
    rows, counts, targets = problem.unpacked(samples, tree)
    weights = counts.astype(float)
    weight = np.add.reduce(counts, dtype=np.int32).astype(float)
    mean = _sum_columns(weights * targets) / weight
    targets -= targets[0].copy()
    targets -= _sum_columns(weights * targets) / weight
    residuals = np.multiply(weights, targets, out=weights)
    steps, step_size = _quantize_residuals(residuals)
    rows += columns.first_row[tree]
    ranks = columns.ranks.take(rows, axis=0, mode="wrap")
    precedence = columns.precedence.take(tree, axis=0)
    score, column, left_size, split_ranks = _find_best_thresholds(
        ranks, steps, counts, weight, precedence, len(problem.x)
    )
    gain = score * weight * step_size**2
    max_left_rank = np.where(gain > 0, split_ranks[0], len(problem.x))
    left_size = np.where(gain > 0, left_size, sizes)

    column_ranks = ranks.reshape(len(position), -1).take(
        np.arange(len(sizes)) * ranks.shape[2] + column, 1, mode="wrap"
    )
    goes_right = (column_ranks > max_left_rank).astype(np.int32)
    right_cumsum = _cumsum_in_place(goes_right.copy())
    new_offsets = position - right_cumsum
    new_offsets += (
        goes_right * (right_cumsum - new_offsets + (left_size - 1).astype(np.int32))
        + starts
    )
    problem.samples[(new_offsets * is_sample).astype(np.intp).ravel()] = samples.ravel()

    error = np.zeros((2, len(sizes)))
    if with_errors:
        right_weight = np.add.reduce(counts * goes_right, dtype=np.int32)
        right_residuals = residuals * goes_right
        residuals -= right_residuals
        error[:] = _sum_columns(residuals * targets), _sum_columns(
            right_residuals * targets
        )
        error -= np.minimum(
            _sum_columns(right_residuals) ** 2
            / np.maximum([weight - right_weight, right_weight], 1),
            error,
        )
    return gain, column, split_ranks, left_size, mean, error


def _quantize_residuals(residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals as integer steps summing to 0 per node, and each step size (0 for constant targets)."""
    scaled = np.abs(residuals)
    step_size = _sum_columns(scaled) / _RESIDUAL_STEPS
    np.divide(residuals, np.where(step_size > 0, step_size, 1), out=scaled)
    steps = np.rint(scaled, out=scaled).astype(np.int32)
    steps[0] -= np.add.reduce(steps, dtype=np.int32)
    return steps, step_size


def _find_best_thresholds(
    ranks: np.ndarray,
    steps: np.ndarray,
    counts: np.ndarray,
    weight: np.ndarray,
    precedence: np.ndarray,
    pad_rank: int,
) -> tuple[np.ndarray, ...]:
    """Score all thresholds of all columns. Return each node's best score, its column, left size and adjacent ranks.

    A split scores (sum of left residuals)^2 / (left weight * right weight), or 0 if it is invalid.
    Ties are broken by larger left size, then by higher `precedence`. Sorting packed (rank, position in
    node) integer keys orders `ranks` [position, node, column] while tracking their original positions.
    `pad_rank` is the rank of the padding sample.
    """
    width, n_nodes, n_columns = ranks.shape
    position_bits = (width - 1).bit_length()
    key_type = np.promote_types(
        np.uint16, np.min_scalar_type(max(pad_rank << position_bits, n_nodes * width))
    )
    keys = ranks.reshape(width, -1).astype(key_type, copy=False) << position_bits
    keys |= np.arange(width, dtype=key_type)[:, None]
    order = _sort_columns(keys)
    ranks = order >> position_bits
    order &= 2**position_bits - 1
    order += np.arange(0, n_nodes * width, width, dtype=key_type).repeat(n_columns)
    is_valid_split = ((ranks[1:] != ranks[:-1]) & (ranks[1:] != pad_rank)).view(
        np.uint8
    )

    sample_stats = np.empty((n_nodes, width, 2), np.int32)
    total_weight = weight.astype(np.float32).repeat(n_columns)
    sample_stats[:, :, 0], sample_stats[:, :, 1] = steps.T, counts.T
    scores = np.empty(is_valid_split.shape, np.float32)
    sums = [0]
    block_size = 1 + _CUTS_PER_BLOCK // len(total_weight)
    for start in range(0, width - 1, block_size):
        positions = slice(start, min(start + block_size, width - 1))
        carry = sums[-1]
        sums = sample_stats.reshape(-1, 2).take(order[positions], axis=0, mode="wrap")
        sums[0] += carry
        score = scores[positions]
        left_weight = _cumsum_in_place(sums)[:, :, 1].astype(np.float32)
        score[:] = sums[:, :, 0]
        score *= score
        score += _MIN_SCORE
        score *= is_valid_split[positions].astype(np.float32)
        left_weight *= total_weight - left_weight
        # Splits inside the padding evaluate to 0 / 0 (NaN), which fmax ignores.
        score /= left_weight

    best_score = np.fmax.reduce(
        np.fmax.reduce(scores).reshape(n_nodes, n_columns).T.copy(), initial=0
    )
    left_sizes = np.arange(1, width, dtype=np.min_scalar_type(width))[:, None]
    left_sizes = np.maximum.reduce(
        (scores == best_score.repeat(n_columns)).view(np.uint8) * left_sizes
    ).astype(np.intp)
    column = (left_sizes.reshape(n_nodes, n_columns) * n_columns + precedence).argmax(
        axis=1
    )
    best_index = np.arange(0, len(total_weight), n_columns) + column
    left_size = left_sizes[best_index]
    return (
        best_score,
        column,
        left_size,
        ranks.take(best_index + (left_size - [[1], [0]]) * len(total_weight)),
    )


def _sort_columns(keys: np.ndarray) -> np.ndarray:
    """Sort each column. 16-bit keys imply short columns, for which a bitonic sort on whole rows is faster."""
    (width, n_columns), n_stages = keys.shape, (len(keys) - 1).bit_length()
    if keys.dtype != np.uint16:
        keys.sort(axis=0)
        return keys
    source, target = np.empty((2, 2**n_stages, n_columns), keys.dtype)
    source[:width], source[width:], target[width:] = keys, 2**16 - 1, 2**16 - 1
    for stage in range(n_stages):
        padded_width = width + -width % 2 ** (stage + 1)
        for substage in range(stage, -1, -1):
            shape = -1, 2, 2**substage, n_columns
            pairs = source[:padded_width].reshape(shape)
            sorted_pairs = target[:padded_width].reshape(shape)
            left = pairs[:, 0]
            right = pairs[:, 1, :: -1 if substage == stage else 1]
            np.minimum(left, right, out=sorted_pairs[:, 0])
            np.maximum(left, right, out=sorted_pairs[:, 1])
            source, target = target, source
    return source[:width]


def _cumsum_in_place(values: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum along axis 0 in place. Adding whole rows in pairs is faster than `cumsum`."""
    if len(values) > 8:
        values[1::2] += values[:-1:2]
        _cumsum_in_place(values[1::2])
        values[2::2] += values[1:-1:2]
    else:
        for prev_row, row in pairwise(values):
            row += prev_row
    return values


def _sum_columns(values: np.ndarray) -> np.ndarray:
    """Sum each column in row order. NumPy uses pairwise summation for a single column, which rounds differently."""
    return np.add.reduce(values) if values.shape[1] > 1 else values.cumsum(axis=0)[-1]
