"""Fitted forecasts have no exact expected output, so these tests check invariants and holdout accuracy."""

import math
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from roamledger.models.forest import TreeParams
from roamledger.models.settings import (
    FOREST,
    SAMPLED_FOREST,
    ForecastSettings,
    ForestGrid,
)
from roamledger.operators.series import SERIES_KEYS
from roamledger.plans.forecasts import MODELS, DemandModels, forecast_demand
from roamledger.queries import forecasts
from roamledger.sources.tables import ParquetTables
from tests.rows import days
from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    configured,
    connect_duckdb,
    get_data_folder,
    write_tables,
)

STEP_KEYS = [*SERIES_KEYS, "step"]
SMALL_GRID = ForestGrid(TreeParams(), trees=(5, 20), depths=(2, 0))
SMALL_SETTINGS = ForecastSettings(
    holdout=7,
    horizon=10,
    min_rows=50,
    grids={FOREST: SMALL_GRID, SAMPLED_FOREST: SMALL_GRID},
)


def make_edge_case_markets():
    """Build two markets whose demand tracks active devices, with duplicates, gaps, nulls and unusable series."""
    rng = np.random.default_rng(0)

    def make_market(country, num_days):
        devices = (
            400
            + np.arange(num_days)
            + 60 * (np.arange(num_days) % 7 > 4)
            + rng.integers(30, size=num_days)
        )
        return days(
            country,
            num_days,
            lambda day: 2.5 * devices[day] + rng.normal(),
            peak=lambda day: devices[day] // 3,
            active_devices=lambda day: devices[day],
            signal_score=lambda day: None if day % 40 == 9 else rng.uniform(40, 90),
        )

    rows = [
        row
        for row in make_market("NA", 110) + make_market("FR", 150)
        if rng.random() > 0.03
    ]
    invalid_date_rows = [
        rows[0] | {"stat_day": 0},
        rows[1] | {"stat_month": 2, "stat_day": 30},
    ]
    unusable_rows = days("short", 89, float) + days(
        "blank", 120, float, price_index=lambda _: None
    )
    return [
        *rows,
        *rows[:40],
        *invalid_date_rows,
        *unusable_rows,
        *days("flat", 91, lambda _: 3.0),
    ]


@pytest.fixture(scope="module", params=["given", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "given":
        return get_data_folder("sf0.01")
    countries = ["NA", "NA", "FR", "fr", "short"]
    plans = [
        {"plan_id": i, "country_code": code, "inflate_factor": 0.2}
        for i, code in enumerate(countries)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        country_days=make_edge_case_markets(),
        purchase_plans=plans,
    )


@pytest.fixture(scope="module")
def history(folder):
    """Return the rows of each series with enough history to forecast, keyed by country and label."""
    with connect_duckdb(folder) as connection:
        features_pdf = (
            connection.sql(SQL_STATEMENTS["lag_features"])
            .df(date_as_object=True)
            .sort_values("ds")
        )
    return {
        key: series
        for key, series in features_pdf.groupby(SERIES_KEYS)
        if len(series) >= 90
    }


@pytest.fixture(scope="module")
def demand(spark, folder):
    return to_sorted_pandas(forecasts.country_demand_forecast(spark, folder))


def to_sorted_pandas(df, sort_cols=STEP_KEYS):
    return df.toPandas().sort_values(sort_cols, ignore_index=True)


def test_sampled_features_match_basis_mean_and_std(spark, folder):
    features = forecasts.future_feature_rows(spark, folder)
    assert_matches_sql(features.drop("drawn"), SQL_STATEMENTS["feature_bases"], folder)
    features = features.toPandas()
    constant = features[features.basis_std == 0]
    varying = features[features.basis_std > 0]
    assert len(constant) and (constant.drawn == constant.basis_mean).all()
    z_scores = (varying.drawn - varying.basis_mean) / varying.basis_std
    tolerance = 5 / math.sqrt(len(varying))
    assert abs(z_scores.mean()) < tolerance and abs(z_scores.std() - 1) < tolerance


def test_feature_elimination_ranks_features_and_prefers_informative_ones(
    spark, folder, history
):
    rankings_pdf = forecasts.feature_elimination(spark, folder).toPandas()
    assert rankings_pdf.groupby(
        SERIES_KEYS
    ).feature.nunique().to_dict() == dict.fromkeys(history, 10)
    for _, series in rankings_pdf.groupby(SERIES_KEYS):
        n_selected = series.selected.sum()
        assert n_selected >= 1 and sorted(series.feature_rank) == [
            1
        ] * n_selected + list(range(2, 12 - n_selected))
        assert series.cv_mae.nunique() == 1 and series.cv_mae.min() >= 0
    selection_counts = rankings_pdf.groupby("feature").selected.sum()
    assert selection_counts["active_devices"] > selection_counts["signal_score"]


def test_grid_search_selects_lowest_error_and_breaks_ties_by_simplicity(
    spark, folder, history
):
    scores_pdf = forecasts.forest_grid_search(spark, folder).toPandas()
    assert (
        len(scores_pdf) == 24 * len(history) and np.isfinite(scores_pdf.cv_mape).all()
    )
    for _, grid in scores_pdf.replace({"max_depth": {0: 99}}).groupby(
        [*SERIES_KEYS, "model"]
    ):
        grid = grid.sort_values(["cv_mape", "trees", "max_depth"])
        assert (
            grid.is_best.tolist()
            == grid.shifted_mape.notna().tolist()
            == [True] + [False] * 11
        )
        assert grid.grid_mean.to_numpy() == pytest.approx(
            grid.cv_mape.mean(), rel=1e-9, abs=5.1e-5
        )
        assert grid.grid_std.to_numpy() == pytest.approx(
            grid.cv_mape.std(ddof=0), rel=1e-9, abs=5.1e-5
        )


def test_forecast_steps_cover_holdout_and_horizon(demand, history):
    assert set(demand.groupby(SERIES_KEYS).groups) == set(history)
    for key, series in demand.groupby(SERIES_KEYS):
        holdout = history[key].tail(30)
        horizon = [holdout.ds.max() + timedelta(days=offset) for offset in range(1, 61)]
        assert series.ds.tolist() == [*holdout.ds, *horizon]
        assert series.actual.dropna().tolist() == holdout.value.tolist()


@pytest.mark.parametrize(
    ("model", "factor"), [("forest", 2), ("sampled_forest", 2), ("arima", 3)]
)
def test_holdout_error_is_within_factor_of_recent_mean_baseline(
    demand, history, model, factor
):
    def is_within_error_bound(key, holdout):
        recent_mean = history[key].value.iloc[-60:-30].mean()
        return (holdout.actual - holdout[model]).abs().sum() <= factor * (
            holdout.actual - recent_mean
        ).abs().sum()

    assert (demand[model] == demand[model].round()).all()
    assert (
        np.mean(
            [
                is_within_error_bound(*series)
                for series in demand[demand.step <= 30].groupby(SERIES_KEYS)
            ]
        )
        >= 0.5
    )


@pytest.mark.parametrize(
    ("query", "model"),
    [
        (forecasts.forest_forecast, "forest"),
        (forecasts.sampled_forest_forecast, "sampled_forest"),
    ],
)
def test_single_model_matches_full_job_under_different_partitioning(
    spark, folder, demand, query, model
):
    with configured(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            to_sorted_pandas(query(spark, folder)).forecast.tolist()
            == demand[model].tolist()
        )


def test_strict_holdout_prevents_data_leakage(tables_of):
    def predict_holdout(factor):
        def usage(day):
            return (300 + day + 40 * (day % 7 > 4) + day * 37 % 11) * (
                factor if day >= 73 else 1
            )

        tables = tables_of(
            country_days=days(
                "FR", 80, usage, peak=usage, active_devices=lambda day: usage(day) // 9
            )
        )
        predictions_df = DemandModels(
            tables, replace(SMALL_SETTINGS, strict_holdout=True)
        ).predictions()
        return to_sorted_pandas(predictions_df.where("actual IS NOT NULL"))

    baseline = predict_holdout(1)
    tripled = predict_holdout(3)
    assert len(baseline) == 14 and (tripled.actual == 3 * baseline.actual).all()
    assert tripled[MODELS].equals(baseline[MODELS])


def test_extra_numeric_column_is_audited_and_can_be_selected(
    spark, tables_of, tmp_path
):
    df = tables_of(country_days=days("FR", 100, lambda day: float(day * 37 % 101)))[
        "country_days"
    ]
    promotions_expr = (
        "if(stat_month = 12 AND stat_day <= 20, NULL, int(usage_gb) * -2) AS promotions"
    )
    df.selectExpr("*", promotions_expr, "'note' AS remark").write.parquet(
        str(tmp_path / "country_days.parquet")
    )
    tables = ParquetTables(spark, str(tmp_path))

    audit_df = forecasts.forecast_feature_audit(spark, str(tmp_path))
    assert audit_df.count() == 6
    assert_same_rows(
        audit_df.where("null_days > 0"),
        [("FR", "promotions", 100, 20, 20, -1.0, None, True)],
    )
    selection_df = DemandModels(
        tables, replace(SMALL_SETTINGS, features=None)
    ).selection
    assert "promotions" in [
        row.feature
        for row in selection_df.where("label = 'usage' AND selected").collect()
    ]
    with pytest.raises(ValueError, match="no numeric feature remark"):
        forecast_demand(tables, replace(SMALL_SETTINGS, features=("remark",)))


def test_forecast_with_custom_settings_is_unaffected_by_dirty_rows_and_other_countries(
    tables_of,
):
    trend = days("NA", 70, lambda offset: 100 + 3 * offset, active_devices=int)
    dirty_rows = [
        *trend[:9],
        trend[3] | {"stat_day": 0},
        trend[4] | {"stat_day": 31},
        trend[5] | {"stat_month": 13},
    ]
    other_countries = [*days("short", 20, float), *days("zero", 80, lambda _: 0)]
    baseline = to_sorted_pandas(
        forecast_demand(tables_of(country_days=trend), SMALL_SETTINGS)
    )
    combined = to_sorted_pandas(
        forecast_demand(
            tables_of(country_days=[*other_countries, *dirty_rows, *reversed(trend)]),
            SMALL_SETTINGS,
        )
    )

    assert combined[combined.country_code == "NA"].equals(baseline)
    assert set(combined.country_code) == {"NA", "zero"}
    assert (
        combined.query("country_code == 'zero' and label == 'usage'").forecast.tolist()
        == [0] * 17
    )
    assert (baseline[baseline.label == "peak"][[*MODELS, "forecast"]] == 7).all(
        axis=None
    )
    assert baseline[baseline.label == "usage"].arima.tolist() == [
        100 + 3 * offset for offset in range(63, 80)
    ]
    assert baseline[baseline.label == "usage"].forest.between(103, 100 + 3 * 62).all()
