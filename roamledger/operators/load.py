"""Daily load metrics per country from raw usage records, the kind of time series used as forecast input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    timestamp_add,
    when,
)

from roamledger.functions.dates import cast_to_date, truncate_to_hour, start_of_day
from roamledger.functions.numbers import record_usage_gb
from roamledger.operators.usage import join_country_codes

COUNTRY_DAY = ["country_code", "ds"]


def daily_load(records: DataFrame, networks: DataFrame) -> DataFrame:
    """Aggregate sessions, active cards, usage and peak concurrency by country and session start date."""
    raw_sessions = records.select(
        "record_id",
        "imsi",
        "mcc",
        "start_time",
        "duration_s",
        record_usage_gb().alias("gb"),
    )
    sessions = join_country_codes(raw_sessions.distinct(), networks)
    daily_totals = sessions.groupBy(
        "country_code", cast_to_date("start_time").alias("ds")
    ).agg(
        count("*").alias("sessions"),
        count_distinct("imsi").alias("active_cards"),
        F.sum("gb").alias("usage_gb"),
    )
    # An inner join would push a null filter down to only one branch, so the records would be scanned twice.
    return daily_totals.join(peak_sessions(sessions), COUNTRY_DAY, "left")


def peak_sessions(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions per country for each day on which a session starts or ends.

    Uses a sweep line: each session emits +1 at its start and -1 at its end, so the running total is
    the number of open sessions. The total is first computed per hour, giving each hour's net change
    and maximum increase. Only these hourly aggregates go through the country-wide window.
    """
    # A session without a positive duration ends at its start time, so its two events cancel out.
    end_time = timestamp_add("SECOND", greatest("duration_s", lit(0)), "start_time")
    events = array(
        struct(col("start_time").alias("time"), lit(1).alias("change")),
        struct(end_time.alias("time"), lit(-1).alias("change")),
    )
    changes = (
        sessions.select("country_code", inline(events))
        .groupBy("country_code", "time")
        .agg(F.sum("change").alias("change"))
    )
    open_after = F.sum("change").over(
        Window.partitionBy("country_code", "hour").orderBy("time")
    )
    # Sessions open just before an event count toward the same day, unless the event is at midnight.
    open_before = when(
        col("time") > start_of_day(cast_to_date("time")), open_after - col("change")
    )
    country_window = Window.partitionBy("country_code").orderBy("hour")
    return (
        changes.withColumn("hour", truncate_to_hour("time"))
        .withColumn("rise", greatest(open_after, open_before))
        .groupBy("country_code", "hour")
        .agg(F.sum("change").alias("change"), F.max("rise").alias("rise"))
        .withColumn(
            "hour_peak",
            F.sum("change").over(country_window) - col("change") + col("rise"),
        )
        .groupBy("country_code", cast_to_date("hour").alias("ds"))
        .agg(F.max("hour_peak").alias("peak_sessions"))
    )
