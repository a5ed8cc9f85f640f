"""Demand forecast settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from roamledger.models.forest import UNLIMITED_DEPTH, TreeParams

FOREST = "forest"
SAMPLED_FOREST = "sampled_forest"
ARIMA = "arima"

REPORTED_FEATURES = (
    "active_devices",
    "new_orders",
    "price_index",
    "is_holiday",
    "signal_score",
)


class ForestGrid(NamedTuple):
    """A forest's sampling parameters and its hyperparameter grid of tree counts and maximum depths."""

    rules: TreeParams
    trees: tuple[int, ...] = (10, 50, 100)
    depths: tuple[int, ...] = (3, 5, 10, UNLIMITED_DEPTH)


def default_grids() -> dict[str, ForestGrid]:
    return {
        FOREST: ForestGrid(TreeParams()),
        SAMPLED_FOREST: ForestGrid(TreeParams(row_share=0.8, feature_share=0.8)),
    }


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for training and evaluating the forecast models.

    Each series with at least `min_rows` rows is forecast over its last `holdout` rows and `horizon` days.
    `features` lists the numeric columns of country_days that are candidates for feature selection; None
    means all of them. Models never train on holdout rows. With `strict_holdout`, those rows are also
    excluded from seasonal components and feature selection.
    """

    holdout: int = 30
    horizon: int = 60
    min_rows: int = 90
    grids: Mapping[str, ForestGrid] = field(default_factory=default_grids)
    tuning_folds: int = 10
    selection_folds: int = 5
    selection_trees: int = 100
    season_rows: int = 12
    seed: int = 0
    features: tuple[str, ...] | None = REPORTED_FEATURES
    strict_holdout: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.holdout, self.horizon) < 1
            or min(self.tuning_folds, self.selection_folds) < 2
        ):
            raise ValueError(
                "holdout and horizon must be at least 1, and fold counts at least 2"
            )
        min_training_rows = max(
            self.tuning_folds, self.selection_folds, 3 * self.season_rows
        )
        if self.min_rows < self.holdout + min_training_rows:
            raise ValueError(
                f"min_rows must leave {min_training_rows} training rows beside the holdout"
            )


DEFAULT_FORECAST = ForecastSettings()
