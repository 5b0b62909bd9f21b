"""Weather enrichment for the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.weather import degree_days, matching_bands_mask, lowest_band
from gridloom.plans.ingest.weather import derive_weather_columns
from gridloom.plans.series import (
    get_latest_climate,
    current_readings,
    get_latest_weather,
    with_country_weather,
)
from gridloom.sources.inputs import Inputs

ENRICHED_COLUMNS = (
    "subzone_code",
    "ts",
    "country_code",
    "temperature_avg",
    "temperature_min",
    "temperature_max",
    "humidity",
    "precipitation",
    "wind_speed",
    "wind_direction",
    "air_pressure",
    "cloud_cover",
    "solar_radiation",
    "weather_condition",
    "heating_degree_days",
    "cooling_degree_days",
)


def enrich_weather(weather: DataFrame, climate: DataFrame) -> DataFrame:
    """Return one row per site and timestamp, with condition, radiation, daily range and degree days."""
    daily_temperatures = get_latest_climate(climate).select(
        "subzone_code", "obs_date", "temperature_mean"
    )
    return (
        get_latest_weather(weather)
        .withColumns(
            {**derive_weather_columns("subzone_code"), "obs_date": F.to_date("ts")}
        )
        .join(daily_temperatures, ["subzone_code", "obs_date"], "left")
        .withColumns(degree_days(F.col("temperature_mean")))
        .select(*ENRICHED_COLUMNS)
    )


def weather_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Add condition, radiation, daily temperature range and degree days to the latest hourly weather.

    Returns one row per site and timestamp with the latest delivered measures, including implausible values.
    Degree days come from the site's daily climate row, and are null if it is missing.
    """
    inputs = Inputs(spark, folder)
    return enrich_weather(inputs.read("weather_hourly"), inputs.read("climate_daily"))


def country_weather_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Join the latest delivery of each reading with its country's average hourly weather.

    Sites are averaged before the join to avoid fan-out, and 15-minute readings share their
    hour's weather. ``weather_rows`` is the number of observations that were averaged.
    """
    inputs = Inputs(spark, folder)
    reading_cols = (
        "reading_id",
        "zone_code",
        "country_code",
        "data_type",
        "generation_type",
        "ts",
        "quantity",
    )
    weather_cols = (
        "weather_rows",
        "temperature_avg",
        "wind_speed",
        "cloud_cover",
        "precipitation",
    )
    latest_readings = current_readings(inputs.read("energy_readings"))
    return (
        with_country_weather(
            latest_readings, inputs.read("weather_hourly"), *weather_cols
        )
        .select(*reading_cols, *weather_cols)
        .fillna({"weather_rows": 0})
    )


def weather_band_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each observation the first band whose four ranges all contain it.

    Bands are defined by temperature, humidity, precipitation and wind. They overlap at their boundaries
    and leave gaps, so ``matching_bands`` counts the matches. If none match, ``weather_key`` defaults to 1.
    """
    return (
        Inputs(spark, folder)
        .read("weather_hourly")
        .withColumn("bands", matching_bands_mask())
        .withColumns(
            {
                "weather_key": lowest_band(F.col("bands")),
                "matching_bands": F.bit_count("bands"),
            }
        )
        .select("obs_id", "subzone_code", "ts", "weather_key", "matching_bands")
    )
