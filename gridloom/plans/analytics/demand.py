"""Electricity demand reports: forecast accuracy, load profiles, peak loads and per-capita demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.calendar import day_type, is_peak_hour
from gridloom.functions.economy import profile_class
from gridloom.functions.energy import ACTUAL_LOAD, forecast_deviation
from gridloom.functions.times import local_time, month_start
from gridloom.operators.joins import asof_join, join_aggregate
from gridloom.operators.median import exact_median
from gridloom.plans.indicators.profiles import read_profiles
from gridloom.plans.series import (
    get_latest_feed_readings,
    get_loads_and_forecasts,
    with_country_weather,
)
from gridloom.sources.inputs import Inputs

WATTS_PER_MEGAWATT = 1_000_000


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-ahead load forecast error metrics per zone and month, for peak and off-peak hours.

    Each positive actual load is compared with the forecast for the same timestamp. ``mae`` and ``rmse``
    are in MW; ``bias_percentage`` and ``mape`` are percentages of the actual load. A positive bias
    indicates over-forecasting.
    """
    actual = F.col("actual_load")
    forecast = F.col("forecasted_load")
    error = forecast - actual
    pct_error = forecast_deviation(actual, forecast)
    return (
        get_loads_and_forecasts(Inputs(spark, folder).read("energy_readings"))
        .filter((actual > 0) & forecast.isNotNull())
        .groupBy(
            "zone_code",
            month_start("ts").alias("month_start"),
            is_peak_hour(F.hour("ts")).alias("is_peak_hour"),
        )
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(pct_error).alias("bias_percentage"),
            F.avg(F.abs(pct_error)).alias("mape"),
        )
    )


def load_profile_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Build each zone's typical load curve by local hour, for workdays, weekends and holidays.

    Demand follows local time, so timestamps are converted to the zone's time zone first. The exact
    median is reported alongside the mean, which faulty readings can distort.
    """
    inputs = Inputs(spark, folder)
    group_cols = ["zone_code", "day_type", "local_hour"]
    loads_df = (
        get_latest_feed_readings(inputs.read("energy_readings"), ACTUAL_LOAD)
        .join(
            inputs.read("bidding_zones").select("zone_code", "timezone"),
            "zone_code",
            "left",
        )
        .withColumn("local", local_time(F.col("ts"), F.col("timezone")))
        .withColumns({"day_type": day_type("local"), "local_hour": F.hour("local")})
    )
    stats_df = loads_df.groupBy(*group_cols).agg(
        F.count("*").alias("readings"),
        F.avg("quantity").alias("avg_load"),
        F.max("quantity").alias("max_load"),
    )
    return join_aggregate(
        stats_df, exact_median(loads_df, group_cols, "quantity"), group_cols
    ).select(
        *group_cols,
        "readings",
        "avg_load",
        F.col("median").alias("median_load"),
        "max_load",
    )


def country_peak_loads(spark: SparkSession, folder: str, peaks: int = 10) -> DataFrame:
    """Return the top ``peaks`` zone loads per country and month, with the temperature at the time.

    Ties are broken by earliest timestamp. Spark applies the rank limit in each task before the shuffle,
    so only the top rows of each partition are shuffled, even for a large country.
    """
    inputs = Inputs(spark, folder)
    month_window = Window.partitionBy("country_code", "month_start")
    peak_loads_df = (
        get_latest_feed_readings(inputs.read("energy_readings"), ACTUAL_LOAD)
        .withColumns({"month_start": month_start("ts"), "load_mw": F.col("quantity")})
        .withColumn(
            "peak_rank",
            F.row_number().over(
                month_window.orderBy(F.desc("load_mw"), "ts", "zone_code")
            ),
        )
        .filter(F.col("peak_rank") <= peaks)
    )
    return with_country_weather(
        peak_loads_df, inputs.read("weather_hourly"), "temperature_avg"
    ).select(
        "country_code",
        "month_start",
        "peak_rank",
        "zone_code",
        "ts",
        "load_mw",
        "temperature_avg",
    )


def demand_by_income_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compare per-capita load across the socio-economic classes of countries.

    A country's annual load is the sum of its zones' mean loads. Its class and population come from its
    latest profile with a positive population as of that year. Countries without one are 'Unknown'.
    """
    inputs = Inputs(spark, folder)
    country_loads_df = (
        get_latest_feed_readings(inputs.read("energy_readings"), ACTUAL_LOAD)
        .groupBy("country_code", F.year("ts").alias("load_year"), "zone_code")
        .agg(F.avg("quantity").alias("load_mw"))
        .groupBy("country_code", "load_year")
        .agg(F.sum("load_mw").alias("load_mw"))
    )
    profiles_df = (
        read_profiles(inputs)
        .filter(F.col("population") > 0)
        .select(
            "country_code",
            "data_year",
            "population",
            profile_class(F.col("gdp_per_capita"), F.col("unemployment_rate")).alias(
                "profile_name"
            ),
        )
    )
    return (
        asof_join(
            country_loads_df,
            profiles_df,
            ["country_code"],
            F.col("load_year"),
            "data_year",
        )
        .fillna({"profile_name": "Unknown"})
        .groupBy("load_year", "profile_name")
        .agg(
            F.count("*").alias("countries"),
            F.sum("load_mw").alias("total_load_mw"),
            F.sum("population").alias("population"),
        )
        .withColumn(
            "watts_per_capita",
            F.col("total_load_mw") * WATTS_PER_MEGAWATT / F.col("population"),
        )
    )
