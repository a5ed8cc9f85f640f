"""Queries on daily demand series and their forecasts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rint

from roamledger.models.settings import DEFAULT_FORECAST, FOREST, SAMPLED_FOREST
from roamledger.operators import series
from roamledger.operators.series import SERIES_KEYS
from roamledger.plans import forecasts
from roamledger.plans.forecasts import DemandModels
from roamledger.sources.tables import ParquetTables

# Naive models that repeat the value from five, six and seven weeks earlier. They need no training, so
# they are a cheap way to check how the scoring and blending rules behave on real series.
NAIVE_LAGS = {"five_weeks": 35, "six_weeks": 42, "seven_weeks": 49}


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build usage and peak series per country with a lag-1 feature, excluding rows with missing data."""
    return series.lag_features(ParquetTables(spark, folder)["country_days"])


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Report each series' train/holdout split and whether it can be forecast."""
    return series.describe_split(lag_features(spark, folder), DEFAULT_FORECAST)


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest three naive forecasts on each series' history to get baseline errors for the models."""
    return series.backtest_baselines(
        lag_features(spark, folder), DEFAULT_FORECAST.holdout
    )


def future_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sample feature values for the forecast horizon using each feature's recent mean and spread."""
    return series.sample_future_features(
        _build_models(spark, folder).history, series.OBSERVED_FEATURES, DEFAULT_FORECAST
    )


def feature_elimination(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each series' features by recursive feature elimination and identify the best-scoring subset."""
    return _build_models(spark, folder).selection


def forest_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-validation scores per series for every hyperparameter combination of both forests."""
    return forecasts.tuning_report(ParquetTables(spark, folder))


def forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series with a tuned random forest trained on bootstrap samples."""
    return _single_forest_forecast(spark, folder, FOREST)


def sampled_forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series with a tuned random forest that subsamples rows and features."""
    return _single_forest_forecast(spark, folder, SAMPLED_FOREST)


def country_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the forecast job, blending three models per series and evaluating on the holdout set."""
    return forecasts.forecast_demand(ParquetTables(spark, folder))


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each model and blend beats the best naive baseline on holdout rows unseen by any stage."""
    return forecasts.holdout_skill(ParquetTables(spark, folder))


def forecast_feature_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each numeric column's correlation with demand and the days lost to its missing values, per country."""
    country_days = ParquetTables(spark, folder).with_further_columns("country_days")
    return series.audit_features(country_days, DEFAULT_FORECAST.min_rows)


def _build_models(spark: SparkSession, folder: str) -> DemandModels:
    return DemandModels(ParquetTables(spark, folder))


def _single_forest_forecast(spark: SparkSession, folder: str, model: str) -> DataFrame:
    settings = replace(DEFAULT_FORECAST, grids={model: DEFAULT_FORECAST.grids[model]})
    models = DemandModels(ParquetTables(spark, folder), settings)
    return _as_forecast(models.forest_predictions().drop("model"), models.decomposed)


def _as_forecast(predictions: DataFrame, history: DataFrame) -> DataFrame:
    dated_predictions = series.with_step_dates(predictions, history, DEFAULT_FORECAST)
    return dated_predictions.withColumn(
        "prediction", rint("prediction")
    ).withColumnRenamed("prediction", "forecast")
