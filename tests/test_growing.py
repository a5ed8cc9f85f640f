"""Test that forests are trained in the JVM, where they should match the NumPy implementation."""

import numpy as np
import pytest

from roamledger.models import forest
from roamledger.models.forest import Fold
from roamledger.queries import forecasts
from tests.rows import days
from tests.support import write_tables


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    rows = days("FR", 100, lambda day: 300.5 + day * 37 % 11, active_devices=int)
    plans = [{"plan_id": 1, "country_code": "FR", "inflate_factor": 0.2}]
    return write_tables(
        tmp_path_factory.mktemp("market"), country_days=rows, purchase_plans=plans
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (forecasts.sampled_forest_forecast, 180),
        (forecasts.country_demand_forecast, 180),
        (forecasts.forest_forecast, 180),
        (forecasts.forest_grid_search, 48),
    ],
)
def test_trees_are_not_trained_in_python(spark, market, monkeypatch, query, rows):
    # The package's code is serialized with the tasks, so this patch also makes Python training fail on executors.
    monkeypatch.setattr(forest, "_plant", None)
    assert len(query(spark, market).collect()) == rows
