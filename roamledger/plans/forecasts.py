"""The demand forecast job."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, rint, when

from roamledger.functions.statistics import ordered_unbounded_window, window_stddev
from roamledger.models.settings import (
    ARIMA,
    DEFAULT_FORECAST,
    FOREST,
    SAMPLED_FOREST,
    ForecastSettings,
)
from roamledger.operators import ensemble, fitting, series
from roamledger.operators.combine import union_by_name
from roamledger.operators.series import SERIES_KEYS
from roamledger.sources.scratch import materialize
from roamledger.sources.tables import SourceTables

MODELS = [FOREST, SAMPLED_FOREST, ARIMA]
SCORE_DECIMALS = 4
_STEP = [*SERIES_KEYS, "step"]
_WORKING_COLUMNS = {
    *_STEP,
    *fitting.COMPONENTS,
    *"ds value prev_value labels length age steps last_known".split(),
}


@dataclass(frozen=True)
class DemandModels:
    """The stages of the forecast pipeline. Stages reused downstream are materialized on first use."""

    tables: SourceTables
    settings: ForecastSettings = DEFAULT_FORECAST

    @cached_property
    def history(self) -> DataFrame:
        country_days = self.tables.with_further_columns("country_days")
        numeric_columns = series.numeric_features(country_days)
        features = (
            numeric_columns
            if self.settings.features is None
            else self.settings.features
        )
        for name in features:
            if name not in numeric_columns:
                raise ValueError(f"country_days has no numeric feature {name}")
            if not name.isidentifier() or name.lower() in _WORKING_COLUMNS:
                raise ValueError(
                    f"rename the column {name} of country_days to use it as a feature"
                )
        return series.filter_forecastable_series(
            series.lag_features(country_days, features), self.settings
        )

    @cached_property
    def decomposed(self) -> DataFrame:
        num_excluded_rows = self.settings.holdout if self.settings.strict_holdout else 0
        return materialize(
            fitting.with_components(self.history, num_excluded_rows),
            "decomposed_series",
        )

    @cached_property
    def selection(self) -> DataFrame:
        train_df = (
            self.decomposed.filter(col("step") <= 0)
            if self.settings.strict_holdout
            else self.decomposed
        )
        return fitting.select_features(train_df, self.settings)

    @cached_property
    def forest_inputs(self) -> DataFrame:
        inputs = fitting.forest_inputs(self.decomposed, self.selection, self.settings)
        return materialize(inputs, "forest_inputs")

    @cached_property
    def scores(self) -> DataFrame:
        return materialize(
            fitting.tune_forests(self.forest_inputs, self.settings), "forest_scores"
        )

    def forest_predictions(self, *, drawn: bool = True) -> DataFrame:
        """Predict all steps from sampled features if `drawn`, otherwise the holdout rows from actual features."""
        inputs = self.forest_inputs.filter(
            (col("step") <= 0) | (col("is_drawn") == drawn)
        )
        return fitting.predict_forests(inputs, self.scores, self.settings)

    def predictions(self) -> DataFrame:
        """Return each step's date and actual value, with the three models' predictions rounded to whole numbers."""
        if set(self.settings.grids) != {FOREST, SAMPLED_FOREST}:
            raise ValueError(f"the blends need grids for {FOREST} and {SAMPLED_FOREST}")
        arima = fitting.predict_arima(self.decomposed, self.settings).withColumn(
            "model", lit(ARIMA)
        )
        model_aggs = [
            F.max(when(col("model") == model, rint("prediction"))).alias(model)
            for model in MODELS
        ]
        pivoted = (
            union_by_name(self.forest_predictions(), arima)
            .groupBy(*_STEP)
            .agg(*model_aggs)
        )
        return series.with_step_dates(pivoted, self.decomposed, self.settings)


def tuning_report(
    tables: SourceTables, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Report each forest configuration's CV score, its grid's mean and stddev, and the best one's holdout error."""
    models = DemandModels(tables, settings)
    predictions = series.with_step_dates(
        models.forest_predictions(drawn=False), models.decomposed, settings
    )
    holdout_errors = ensemble.holdout_errors(predictions)
    grid_window = ordered_unbounded_window(fitting.SERIES_MODEL, fitting.SETTING)
    return models.scores.join(holdout_errors, fitting.SERIES_MODEL).select(
        *models.scores.columns,
        F.round(avg("cv_mape").over(grid_window), SCORE_DECIMALS).alias("grid_mean"),
        F.round(window_stddev("cv_mape", grid_window), SCORE_DECIMALS).alias(
            "grid_std"
        ),
        when(col("is_best"), col("shifted_mape")).alias("shifted_mape"),
    )


def forecast_demand(
    tables: SourceTables, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Forecast each country's usage and peak by blending three models.

    Returns one row per holdout row and forecast horizon day of each series, with the models'
    rounded forecasts, the selected blend, its error and the tolerance bounds.
    """
    forecasts = ensemble.with_choice(
        ensemble.with_blends(DemandModels(tables, settings).predictions(), MODELS)
    )
    return ensemble.with_tolerances(
        forecasts.select(*_STEP, "ds", "actual", *MODELS, "blend", "forecast")
    )


def holdout_skill(
    tables: SourceTables, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Compare each model's and blend's error with the best naive baseline on a strict, leakage-free holdout."""
    models = DemandModels(tables, replace(settings, strict_holdout=True))
    holdout = ensemble.with_blends(
        models.predictions().filter(col("step") <= settings.holdout), MODELS
    )
    prediction_cols = [*MODELS, *(f"blend_{name}" for name in ensemble.BLEND_PRIORS)]
    return ensemble.skill_over_baselines(
        holdout,
        prediction_cols,
        series.backtest_baselines(models.history, settings.holdout),
    )
