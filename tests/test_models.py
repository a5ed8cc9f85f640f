"""Test the numerical forecasting kernels without Spark."""

import numpy as np
import pytest

from roamledger.models import forest
from roamledger.models.forest import (
    UNLIMITED_DEPTH,
    TreeParams,
    eliminate_features,
    fit_predict_trees,
)
from roamledger.models.settings import DEFAULT_FORECAST, ForecastSettings

TREE_RULES = [grid.rules for grid in DEFAULT_FORECAST.grids.values()]


def sample(n_rows, seed=0):
    """Generate features with tied values and a constant column, and a target that depends only on the first two."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [
            rng.random(n_rows),
            rng.integers(4, size=n_rows),
            rng.random(n_rows),
            np.ones(n_rows),
        ]
    )
    return x, 10 * np.sin(4 * x[:, 0]) + 3 * x[:, 1] + rng.normal(size=n_rows)


def predict_with_reference_tree(x, y, query, depth):
    splits = [
        (feature, (low + high) / 2)
        for feature, values in enumerate(map(np.unique, x.T))
        for low, high in zip(values, values[1:])
    ]
    if depth == 0 or not splits:
        return y.mean()

    def squared_error(split):
        left = x[:, split[0]] <= split[1]
        return sum(child_y.var() * len(child_y) for child_y in (y[left], y[~left]))

    feature, threshold = min(splits, key=squared_error)
    branch_mask = (x[:, feature] <= threshold) == (query[feature] <= threshold)
    return predict_with_reference_tree(x[branch_mask], y[branch_mask], query, depth - 1)


@pytest.mark.parametrize("rules", TREE_RULES)
def test_default_trees_match_least_squares_reference(rules):
    x, y = sample(60)
    depths = [1, 3, UNLIMITED_DEPTH]
    preds = fit_predict_trees(x, y, x, rules, 6, depths, np.random.default_rng(1))
    for tree, (sample_counts, columns) in enumerate(
        zip(*rules.draw(np.random.default_rng(1), 6, x.shape))
    ):
        rows, x_subset = np.arange(len(y)).repeat(sample_counts), x[:, columns]
        for row in np.unique(rows)[:8]:
            expected = [
                predict_with_reference_tree(
                    x_subset[rows], y[rows], x_subset[row], depth or len(y)
                )
                for depth in depths
            ]
            assert preds[:, tree, row] == pytest.approx(expected)


@pytest.mark.parametrize("rules", TREE_RULES)
def test_constant_features_do_not_stop_tree_growth(rules):
    signal = np.random.default_rng(0).permutation(200)
    x = np.column_stack([np.full(200, 2024), np.ones(200), np.zeros(200), signal])
    (tree_preds,) = fit_predict_trees(
        x, 10.0 * signal, x, rules, 100, [UNLIMITED_DEPTH], np.random.default_rng(1)
    )
    for preds, sample_counts, columns in zip(
        tree_preds, *rules.draw(np.random.default_rng(1), 100, x.shape)
    ):
        assert 3 not in columns or preds[sample_counts > 0] == pytest.approx(
            10 * signal[sample_counts > 0]
        )


def test_tree_makes_zero_gain_split_to_fit_xor():
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], float)
    y = np.array([0.0, 1, 1, 0])
    preds = fit_predict_trees(
        x, y, x, TreeParams(row_share=1), 1, [UNLIMITED_DEPTH], np.random.default_rng(0)
    )
    assert preds.ravel().tolist() == y.tolist()


@pytest.mark.parametrize("rules", TREE_RULES)
def test_branch_skipping_and_depth_truncation_preserve_predictions(rules):
    (x, y), (x_test, _) = sample(300), sample(9, seed=1)

    def predict(rows, depths):
        return fit_predict_trees(
            x, y, rows, rules, 20, depths, np.random.default_rng(2)
        )

    full_preds = predict(np.vstack([x_test, x]), [3, UNLIMITED_DEPTH])
    assert np.array_equal(
        predict(x_test[:2], [3, UNLIMITED_DEPTH]), full_preds[:, :, :2]
    )
    assert np.array_equal(predict(x_test, [3]), full_preds[:1, :, :9])


@pytest.mark.parametrize("rules", TREE_RULES)
def test_forest_generalizes_to_unseen_data(rules):
    (x, y), (x_test, y_test) = sample(600), sample(200, seed=1)
    (tree_preds,) = fit_predict_trees(
        x, y, x_test, rules, 100, [UNLIMITED_DEPTH], np.random.default_rng(3)
    )
    assert np.square(tree_preds.mean(axis=0) - y_test).mean() < 0.5 * y_test.var()
    assert y.min() <= tree_preds.min() and tree_preds.max() <= y.max()


def test_feature_elimination_drops_least_important_first_and_matches_refit():
    (x, y), (x_test, _) = sample(300), sample(40, seed=1)
    n_trees = DEFAULT_FORECAST.selection_trees
    x_remaining = x.copy()
    dropped = []
    for tree_preds, weakest_feature in eliminate_features(
        x, y, x_test, n_trees, np.random.default_rng(3)
    ):
        refit_preds = fit_predict_trees(
            x_remaining, y, x_test, TreeParams(), 100, [0], np.random.default_rng(3)
        )
        assert np.array_equal(tree_preds, refit_preds[0])
        x_remaining[:, weakest_feature] = 0
        dropped.append(weakest_feature)
    assert dropped == [3, 2, 1, 0]


@pytest.mark.parametrize("seed", range(3))
def test_feature_elimination_skips_splits_that_cannot_affect_results(monkeypatch, seed):
    x, y = sample(200, seed)
    x, original_split = (
        np.column_stack([x[:, :3], np.random.default_rng(9).random(len(y))]),
        forest._split,
    )

    def run_elimination(x_test):
        node_counts = []

        def split_spy(problem, level, *args, **kwargs):
            node_counts.append(len(level.sizes))
            return original_split(problem, level, *args, **kwargs)

        monkeypatch.setattr(forest, "_split", split_spy)
        rounds = eliminate_features(x, y, x_test, 100, np.random.default_rng(3))
        return [
            (tree_preds[:, :2].tolist(), weakest_feature)
            for tree_preds, weakest_feature in rounds
        ], sum(node_counts)

    # The training rows reach every node, so predicting all of them requires fully grown trees.
    (results, n_splits), (full_results, n_full_splits) = run_elimination(
        x[:2]
    ), run_elimination(x)
    assert results == full_results
    assert n_splits < n_full_splits / 2


def make_cv_folds(n_rows):
    """Return one fold that trains on all rows and three cross-validation folds of unequal size."""
    fold_ids = np.arange(n_rows) ** 2 % 7 % 3
    return [
        forest.Fold(
            np.flatnonzero(fold_ids != fold_id),
            np.flatnonzero(fold_ids == fold_id),
            np.random.default_rng(fold_id + 1),
        )
        for fold_id in range(-1, 3)
    ]


def test_batched_feature_elimination_matches_per_fold_results():
    x, y = sample(150)
    batched_results = zip(*forest.eliminate_in_folds(x, y, make_cv_folds(150), 20))
    for (train, test, rng), rounds in zip(
        make_cv_folds(150), batched_results, strict=True
    ):
        expected_rounds = eliminate_features(x[train], y[train], x[test], 20, rng)
        for (tree_preds, weakest_feature), (expected_preds, expected_feature) in zip(
            rounds, expected_rounds, strict=True
        ):
            assert (
                np.array_equal(tree_preds, expected_preds)
                and weakest_feature == expected_feature
            )


@pytest.mark.parametrize("rules", TREE_RULES)
def test_batched_fitting_matches_per_fold_results(rules):
    (x, y), depths = sample(150), [2, UNLIMITED_DEPTH]
    batched_results = forest.predict_folds(x, y, make_cv_folds(150), rules, 20, depths)
    for (train, test, rng), tree_preds in zip(
        make_cv_folds(150), batched_results, strict=True
    ):
        assert np.array_equal(
            tree_preds,
            fit_predict_trees(x[train], y[train], x[test], rules, 20, depths, rng),
        )


@pytest.mark.parametrize("rules", TREE_RULES)
def test_node_splits_are_independent_of_batching_and_padding(monkeypatch, rules):
    (x, y), (x_test, _) = sample(400), sample(30, seed=1)

    def predict():
        return fit_predict_trees(
            x,
            y.round(1),
            x_test,
            rules,
            5,
            [1, 4, UNLIMITED_DEPTH],
            np.random.default_rng(2),
        )

    batched_preds = predict()
    monkeypatch.setattr(forest, "_SAMPLES_PER_PASS", 0)
    monkeypatch.setattr(forest, "_CUTS_PER_BLOCK", 50)
    assert np.array_equal(predict(), batched_preds)


@pytest.mark.parametrize("rules", TREE_RULES)
def test_long_series_splits_without_sort_key_overflow(rules):
    signal = np.random.default_rng(0).permutation(70_000)
    x = np.column_stack([signal, signal])
    x_test = np.array([[59_900, 59_900], [60_100, 60_100]])
    (tree_preds,) = fit_predict_trees(
        x, 1.0 * (signal > 60_000), x_test, rules, 2, [1], np.random.default_rng(1)
    )
    assert tree_preds.tolist() == [[0, 1], [0, 1]]


@pytest.mark.parametrize("rules", TREE_RULES)
def test_constant_target_is_predicted_exactly(rules):
    x, _ = sample(40)
    assert (
        fit_predict_trees(
            x, np.full(40, 0.1), x, rules, 5, [0], np.random.default_rng(0)
        )
        == 0.1
    ).all()


def test_settings_reject_holdout_that_leaves_too_few_training_rows():
    with pytest.raises(ValueError, match="min_rows"):
        ForecastSettings(holdout=80)
