"""Deduplicated views of the staged time series.

Staging keeps every delivery, so a reading may have duplicates and revisions. The latest delivery
takes precedence, and a null quantity acts as a tombstone that deletes the reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.energy import ACTUAL_LOAD, FORECAST, is_feed
from gridloom.functions.times import hour_start
from gridloom.functions.weather import nullify_extreme_temperature
from gridloom.operators.dedupe import last_per_key
from gridloom.operators.joins import join_aggregate

FEED_KEY = ("zone_code", "data_type")
SERIES_KEY = (*FEED_KEY, "generation_type")
READING_KEY = ("ts", *SERIES_KEY)
COUNTRY_HOUR_KEY = ["country_code", "hour_start"]


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per series and timestamp, excluding tombstones."""
    return last_per_key(readings, READING_KEY, "reading_id").filter(
        F.col("quantity").isNotNull()
    )


def get_latest_feed_readings(readings: DataFrame, *data_types: str) -> DataFrame:
    """Return the latest reading per zone, feed and timestamp, for feeds where generation type does not apply."""
    feed_readings = readings.filter(is_feed(*data_types)).drop("generation_type")
    latest = last_per_key(feed_readings, ["ts", "zone_code", "data_type"], "reading_id")
    return latest.filter(F.col("quantity").isNotNull())


def get_loads_and_forecasts(readings: DataFrame) -> DataFrame:
    """Pivot actual and forecast load into columns, for every zone and timestamp that has either.

    A single aggregation deduplicates and pivots, giving the result of a full outer join without
    an extra shuffle. ``country_code`` comes from the actual load.
    """

    def latest_value(column: str, data_type: str) -> Column:
        return F.max_by(column, F.when(is_feed(data_type), F.col("reading_id")))

    return (
        readings.filter(is_feed(ACTUAL_LOAD, FORECAST))
        .groupBy("ts", "zone_code")
        .agg(
            latest_value("country_code", ACTUAL_LOAD).alias("country_code"),
            latest_value("quantity", ACTUAL_LOAD).alias("actual_load"),
            latest_value("quantity", FORECAST).alias("forecasted_load"),
            F.bool_or(is_feed(ACTUAL_LOAD)).alias("has_actual"),
            F.bool_or(is_feed(FORECAST)).alias("has_forecast"),
        )
    )


def compute_hourly_means(latest_readings: DataFrame, *key_cols: str) -> DataFrame:
    """Average ``quantity`` per key and UTC hour. For power in MW, this equals the energy in MWh.

    ``key_cols`` must include the zone. Rows are partitioned by zone and ``day``, so downstream
    partial aggregation reduces them to a few rows per day before the next shuffle.
    """
    return (
        latest_readings.withColumn("day", F.to_date("ts"))
        .repartition("day", "zone_code")
        .groupBy(*key_cols, "day", hour_start("ts").alias("hour_start"))
        .agg(F.avg("quantity").alias("quantity"))
    )


def get_latest_weather(weather: DataFrame) -> DataFrame:
    """Return the most recently delivered observation per site and timestamp."""
    return last_per_key(weather, ["ts", "subzone_code"], "obs_id")


def get_latest_climate(climate: DataFrame) -> DataFrame:
    """Return the most recently delivered daily temperatures per site and date."""
    return last_per_key(climate, ["obs_date", "subzone_code"], "climate_id")


def country_weather(weather: DataFrame) -> DataFrame:
    """Aggregate site observations by country and hour, ignoring out-of-range temperatures."""
    return (
        get_latest_weather(weather)
        .groupBy("country_code", hour_start("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("weather_rows"),
            F.avg(nullify_extreme_temperature(F.col("temperature_avg"))).alias(
                "temperature_avg"
            ),
            F.avg("wind_speed").alias("wind_speed"),
            F.max("wind_speed").alias("max_wind_speed"),
            F.avg("cloud_cover").alias("cloud_cover"),
            F.avg("precipitation").alias("precipitation"),
        )
    )


def with_country_weather(
    df: DataFrame, weather: DataFrame, *measures: str
) -> DataFrame:
    """Join ``measures`` from :func:`country_weather` on country and hour; unmatched rows get nulls.

    Including the hour in the join key avoids skew by spreading a large country across all tasks.
    """
    hourly_weather = country_weather(weather).select(*COUNTRY_HOUR_KEY, *measures)
    return join_aggregate(
        df.withColumn("hour_start", hour_start("ts")), hourly_weather, COUNTRY_HOUR_KEY
    )


def get_loads_with_temperature(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the latest actual load readings that have a temperature for their country and hour."""
    return (
        with_country_weather(
            get_latest_feed_readings(readings, ACTUAL_LOAD), weather, "temperature_avg"
        )
        .filter(F.col("temperature_avg").isNotNull())
        .select("zone_code", "ts", "quantity", "temperature_avg")
    )
