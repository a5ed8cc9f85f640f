"""Daily demand time series, one per country and label.

After deduplication, a series has at most one row per calendar day. This bounds the size of every
window and per-series task in the forecast, regardless of the number of countries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    dayofmonth,
    dayofweek,
    explode,
    inline,
    lag,
    last_day,
    lit,
    make_date,
    max_by,
    row_number,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from roamledger.functions.statistics import (
    ordered_unbounded_window,
    correlation,
    deterministic_randn,
    window_stddev,
    zero_below_noise_floor,
)
from roamledger.functions.text import named
from roamledger.models.settings import REPORTED_FEATURES, ForecastSettings

SERIES_KEYS = ["country_code", "label"]

# Forecast labels and their source columns in country_days.
USAGE = "usage"
PEAK = "peak"
LABEL_COLUMNS = {USAGE: "usage_gb", PEAK: "peak"}

OBSERVED_FEATURES = ["prev_value", *REPORTED_FEATURES]
_DATE_PARTS = ["stat_year", "stat_month", "stat_day"]


def series_date_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("ds")


def full_series_window() -> WindowSpec:
    return ordered_unbounded_window(SERIES_KEYS, ["ds"])


def numeric_features(country_days: DataFrame) -> list[str]:
    """Return the names of all numeric columns except labels and date parts."""
    numeric_cols = [
        field.name
        for field in country_days.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in numeric_cols
        if name not in (*_DATE_PARTS, *LABEL_COLUMNS.values())
    ]


def lag_features(
    country_days: DataFrame, features: Sequence[str] = REPORTED_FEATURES
) -> DataFrame:
    """Build each series with `ds`, `value`, its one-row lag `prev_value` and `features`, dropping rows with nulls."""
    country_window = Window.partitionBy("country_code").orderBy("ds")

    def build_label_struct(label: str) -> Column:
        value = col(LABEL_COLUMNS[label]).cast("double")
        prev_value = lag(value).over(country_window)
        return struct(
            lit(label).alias("label"),
            value.alias("value"),
            prev_value.alias("prev_value"),
        )

    return (
        _parse_valid_dates(
            country_days.select(
                "country_code", *_DATE_PARTS, *LABEL_COLUMNS.values(), *features
            )
        )
        .withColumn("labels", array(*map(build_label_struct, LABEL_COLUMNS)))
        .select("*", inline("labels"))
        .dropna()
        .select(*SERIES_KEYS, "ds", "value", "prev_value", *features)
    )


def audit_features(country_days: DataFrame, min_rows: int) -> DataFrame:
    """Report null counts, their impact, and correlation with usage and peak per country and numeric feature.

    `lost_days` counts the days on which only this feature is null. `blocks_forecast` is true if the
    usage series has fewer than `min_rows` complete rows, but would reach that without the feature.
    """
    feature_structs = [
        struct(lit(name).alias("feature"), named(name).cast("double").alias("reading"))
        for name in numeric_features(country_days)
    ]
    null_count = size(
        array_remove(
            array(*(named(name).isNull() for name in country_days.columns)), False
        )
    )
    daily_features = country_days.select(
        "country_code",
        *_DATE_PARTS,
        "usage_gb",
        "peak",
        null_count.alias("nulls"),
        array(*feature_structs).alias("readings"),
    )
    previous_usage = lag("usage_gb").over(
        Window.partitionBy("country_code").orderBy("ds")
    )
    value = col("reading")
    has_previous = col("has_previous")
    is_only_null = value.isNull() & (col("nulls") == 1)
    complete_rows = count_if(has_previous & (col("nulls") == 0))
    recoverable_rows = count_if(has_previous & is_only_null)
    return (
        _parse_valid_dates(daily_features)
        .withColumn("has_previous", previous_usage.isNotNull())
        .select("*", inline("readings"))
        .groupBy("country_code", "feature")
        .agg(
            count("*").alias("days"),
            count_if(value.isNull()).alias("null_days"),
            count_if(is_only_null).alias("lost_days"),
            *(
                correlation(value, col(column)).alias(f"{label}_corr")
                for label, column in LABEL_COLUMNS.items()
            ),
            (
                (complete_rows < min_rows)
                & (complete_rows + recoverable_rows >= min_rows)
            ).alias("blocks_forecast"),
        )
    )


def with_length_and_age(series: DataFrame) -> DataFrame:
    """Add the series `length` and each row's `age`, a reverse row number where 1 is the latest row."""
    length = count("*").over(full_series_window())
    age = (length - row_number().over(series_date_window()) + 1).cast("int")
    return series.withColumns({"length": length, "age": age})


def filter_forecastable_series(
    series: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Keep series long enough to forecast and add `step`: training rows end at 0 and holdout rows start at 1."""
    return (
        with_length_and_age(series)
        .filter(col("length") >= settings.min_rows)
        .withColumn("step", settings.holdout + 1 - col("age"))
        .drop("length", "age")
    )


def describe_split(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Summarize each series' train/holdout split with row counts, boundary dates and value statistics."""
    is_holdout = col("age") <= settings.holdout
    train_ds, train_value = (when(~is_holdout, col(name)) for name in ("ds", "value"))
    holdout_ds, holdout_value = (
        when(is_holdout, col(name)) for name in ("ds", "value")
    )
    return (
        with_length_and_age(series)
        .groupBy(*SERIES_KEYS)
        .agg(
            count(train_ds).alias("train_rows"),
            count(holdout_ds).alias("holdout_rows"),
            F.max(train_ds).alias("train_end"),
            avg(train_value).alias("train_mean"),
            F.min(holdout_ds).alias("holdout_start"),
            F.max(holdout_ds).alias("holdout_end"),
            F.sum(holdout_value).alias("holdout_total"),
            F.max(holdout_value).alias("holdout_max"),
            (count("*") >= settings.min_rows).alias("can_forecast"),
        )
    )


def with_step_dates(
    predictions: DataFrame, history: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Add `ds` and `actual` to each predicted `step`. Steps past the holdout get future dates and a null `actual`."""
    days_ahead = sequence(
        lit(0), when(col("step") == settings.holdout, settings.horizon).otherwise(0)
    )
    return (
        history.filter(col("step") > 0)
        .withColumn("ahead", explode(days_ahead))
        .select(
            *SERIES_KEYS,
            (col("step") + col("ahead")).alias("step"),
            date_add("ds", "ahead").alias("ds"),
            when(col("ahead") == 0, col("value")).alias("actual"),
        )
        .join(predictions, [*SERIES_KEYS, "step"])
    )


def sample_future_features(
    history: DataFrame, features: Sequence[str], settings: ForecastSettings
) -> DataFrame:
    """Sample each feature for every forecast step using its recent mean and standard deviation.

    A segment of n steps uses the preceding n rows as its lookback window: the end of the training
    set for the holdout, and the end of the series for the horizon.
    """

    def build_segment(last_known: int, steps: int) -> Column:
        return struct(lit(last_known).alias("last_known"), lit(steps).alias("steps"))

    segments = array(
        build_segment(0, settings.holdout),
        build_segment(settings.holdout, settings.horizon),
    )
    lookback_window = ordered_unbounded_window([*SERIES_KEYS, "last_known"], ["ds"])
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            avg(name).over(lookback_window).alias("basis_mean"),
            window_stddev(name, lookback_window).alias("basis_std"),
        )
        for name in features
    ]
    noise = deterministic_randn(settings.seed, *SERIES_KEYS, "step", "feature")
    return (
        history.select("*", inline(segments))
        .filter((col("last_known") - col("step")).between(0, col("steps") - 1))
        .withColumn("statistics", array(*feature_stats))
        .filter(col("step") == col("last_known"))
        .select(
            *SERIES_KEYS,
            "last_known",
            "steps",
            col("ds").alias("basis_end"),
            inline("statistics"),
        )
        .withColumn("ahead", explode(sequence(lit(1), "steps")))
        .withColumns(
            {
                "step": col("last_known") + col("ahead"),
                "ds": date_add("basis_end", "ahead"),
            }
        )
        .withColumn("drawn", col("basis_mean") + col("basis_std") * noise)
        .select(
            *SERIES_KEYS, "step", "feature", "ds", "basis_mean", "basis_std", "drawn"
        )
    )


def backtest_baselines(series: DataFrame, block_size: int) -> DataFrame:
    """Backtest three naive baselines on every full block of rows preceded by another full block.

    Blocks are numbered backward from the end of the series. Each is forecast from the preceding
    block's last value, mean and day-of-week mean.
    """
    prev_block_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("block").rangeBetween(1, 1)
    )
    prev_block_weekday_window = (
        Window.partitionBy(*SERIES_KEYS, dayofweek("ds"))
        .orderBy("block")
        .rangeBetween(1, 1)
    )
    mean = avg("value").over(prev_block_window)
    baselines = {
        "last": max_by("value", "ds").over(prev_block_window),
        "mean": mean,
        "weekday": coalesce(avg("value").over(prev_block_weekday_window), mean),
    }
    return (
        with_length_and_age(series)
        .withColumn("block", ceil(col("age") / block_size).cast("int"))
        .withColumns(baselines)
        .filter((col("block") + 1) * block_size <= col("length"))
        .unpivot(
            [*SERIES_KEYS, "block", "ds", "value"],
            list(baselines),
            "method",
            "forecast",
        )
        .groupBy(*SERIES_KEYS, "block", "method")
        .agg(
            F.min("ds").alias("block_start"),
            F.sum("value").alias("actual_total"),
            F.sum("forecast").alias("forecast_total"),
            zero_below_noise_floor(avg(F.abs(col("value") - col("forecast")))).alias(
                "mae"
            ),
        )
    )


def _parse_valid_dates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, build `ds` from the date parts and drop rows with an invalid date."""
    first_of_month = make_date("stat_year", "stat_month", lit(1))
    is_valid_month = col("stat_year").between(1, 9999) & col("stat_month").between(
        1, 12
    )
    is_valid_date = when(
        is_valid_month, col("stat_day").between(1, dayofmonth(last_day(first_of_month)))
    )
    return (
        df.distinct()
        .withColumn("ds", when(is_valid_date, make_date(*_DATE_PARTS)))
        .filter(col("ds").isNotNull())
    )
