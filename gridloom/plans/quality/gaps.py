"""Gap detection in time series, and interpolation of short gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.times import (
    clock_hours_between,
    hour_start,
    to_micros,
    micros_between,
    minutes_between,
)
from gridloom.functions.weather import nullify_extreme_temperature
from gridloom.operators.dedupe import first_per_key, last_per_key
from gridloom.operators.joins import join_aggregate
from gridloom.operators.ordered import with_preceding_aggregates, with_previous_row
from gridloom.plans.series import READING_KEY, SERIES_KEY
from gridloom.sources.inputs import Inputs

MAX_INTERPOLATED_SPAN = timedelta(hours=12)


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps in each series, using its most frequent step as the expected interval."""
    intervals = (
        with_preceding_aggregates(
            readings.filter(F.col("quantity").isNotNull())
            .select(*READING_KEY)
            .distinct(),
            SERIES_KEY,
            order=["ts"],
            block=F.to_date("ts"),
            last_before=(F.max, F.col("ts")),
        )
        .filter(F.col("last_before").isNotNull())
        .withColumnRenamed("ts", "first_after")
    )
    start_ts = F.col("last_before")
    end_ts = F.col("first_after")
    step_counts = intervals.groupBy(
        *SERIES_KEY, minutes_between(start_ts, end_ts).alias("minutes")
    ).count()
    expected_steps = first_per_key(
        step_counts, SERIES_KEY, F.struct(-F.col("count"), "minutes")
    ).select(*SERIES_KEY, F.greatest("minutes", F.lit(1)).alias("step_minutes"))
    elapsed_steps = micros_between(start_ts, end_ts) / (
        F.col("step_minutes") * to_micros(timedelta(minutes=1))
    )
    return (
        join_aggregate(intervals, expected_steps, SERIES_KEY)
        .filter(elapsed_steps > 1)
        .select(
            *SERIES_KEY,
            start_ts,
            end_ts,
            "step_minutes",
            (F.ceil(elapsed_steps) - 1).alias("missing_points"),
        )
    )


def fill_temperatures(weather: DataFrame) -> DataFrame:
    """Return an observed, interpolated or missing temperature for every hour in each site's time range."""
    key_columns = ["hour_start", "subzone_code"]
    one_hour = F.lit(timedelta(hours=1))
    observations = weather.withColumn("hour_start", hour_start("ts"))
    valid_observations = (
        last_per_key(observations, key_columns, "obs_id")
        .select(
            *key_columns,
            nullify_extreme_temperature(F.col("temperature_avg")).alias("temperature"),
        )
        .dropna()
    )
    # Explode each valid observation into its own hour plus the missing hours since the previous one,
    # provided the previous one is within MAX_INTERPOLATED_SPAN.
    span_hours = F.coalesce(
        clock_hours_between(F.col("previous.hour_start"), F.col("hour_start")), F.lit(1)
    )
    hours_back = F.col("hours_back")
    temperature = F.col("temperature")
    interpolated = (
        temperature
        + (F.col("previous.temperature") - temperature) * hours_back / span_hours
    )
    filled_temperatures = (
        with_previous_row(
            valid_observations,
            ["subzone_code"],
            "hour_start",
            MAX_INTERPOLATED_SPAN,
            ["temperature"],
        )
        .withColumn("hours_back", F.explode(F.sequence(F.lit(0), span_hours - 1)))
        .select(
            "subzone_code",
            (F.col("hour_start") - one_hour * hours_back).alias("hour_start"),
            F.when(hours_back == 0, temperature)
            .otherwise(interpolated)
            .alias("temperature_avg"),
            F.when(hours_back == 0, "observed")
            .otherwise("interpolated")
            .alias("method"),
        )
    )
    return (
        _build_hourly_spine(observations)
        .join(filled_temperatures, key_columns, "left")
        .fillna({"method": "missing"})
        .select("subzone_code", "hour_start", "temperature_avg", "method")
    )


def _build_hourly_spine(observations: DataFrame) -> DataFrame:
    """Generate every hour in each site's time range, exploding by day first to cap arrays at 24 elements."""
    day_start, last_hour = F.col("day"), F.col("last")
    day_end = F.least(day_start + F.lit(timedelta(hours=23)), last_hour)
    return (
        observations.groupBy("subzone_code")
        .agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
        .withColumn(
            "day", F.explode(F.sequence("first", last_hour, F.lit(timedelta(days=1))))
        )
        .withColumn(
            "hour_start",
            F.explode(F.sequence(day_start, day_end, F.lit(timedelta(hours=1)))),
        )
        .select("subzone_code", "hour_start")
    )


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in every energy series so they can be backfilled.

    The expected interval of a series is its most frequent step. Each gap is reported with the timestamps
    before and after it and the number of missing points.
    """
    return find_gaps(Inputs(spark, folder).read("energy_readings"))


def weather_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each site's hourly temperatures, interpolating between observations up to twelve hours apart.

    Every hour between a site's first and last row is marked 'observed', 'interpolated' or 'missing'.
    Out-of-range temperatures count as gaps. Values are never extrapolated or imputed from other sites.
    """
    return fill_temperatures(Inputs(spark, folder).read("weather_hourly"))
