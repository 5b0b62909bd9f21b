"""Reports on the weather sensitivity of electricity demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.energy import ACTUAL_LOAD, forecast_deviation
from gridloom.functions.times import hour_start
from gridloom.functions.weather import degree_days, heating_degrees, weather_condition
from gridloom.operators.huber import fit_huber_lines
from gridloom.operators.joins import join_aggregate
from gridloom.plans.series import (
    COUNTRY_HOUR_KEY,
    get_latest_climate,
    get_latest_feed_readings,
    get_latest_weather,
    get_loads_and_forecasts,
    get_loads_with_temperature,
)
from gridloom.sources.inputs import Inputs

HEATING_YEAR_FIRST_MONTH = 7
# Minimum range of heating degrees needed to estimate a meaningful slope.
MIN_HEATING_SPAN = 0.001

# Huber regression settings: minimum data per zone, loss threshold (delta) and convergence tolerance.
MIN_FIT_POINTS = 24
MIN_TEMPERATURE_SPAN = 1.0
DELTA_SHARE_OF_LOAD = 0.1
LOSS_TOLERANCE = 1e-4


def degree_day_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Join each zone's daily load to its country's degree days, with a running total per heating year.

    Degree days are computed per site and then averaged. ``heating_to_date`` resets on 1 July so that a
    winter is never split across heating years.
    """
    inputs = Inputs(spark, folder)
    degree_day_cols = degree_days(F.col("temperature_mean"))
    degree_days_df = (
        get_latest_climate(inputs.read("climate_daily"))
        .groupBy("country_code", F.col("obs_date").alias("load_date"))
        .agg(*(F.avg(expr).alias(name) for name, expr in degree_day_cols.items()))
    )
    heating_year = F.year(F.add_months("load_date", 1 - HEATING_YEAR_FIRST_MONTH))
    ytd_window = Window.partitionBy("country_code", "zone_code", heating_year).orderBy(
        "load_date"
    )
    daily_loads_df = (
        get_latest_feed_readings(inputs.read("energy_readings"), ACTUAL_LOAD)
        .groupBy("country_code", "zone_code", F.to_date("ts").alias("load_date"))
        .agg(F.avg("quantity").alias("avg_load"), F.max("quantity").alias("peak_load"))
    )
    return (
        daily_loads_df.join(degree_days_df, ["country_code", "load_date"], "left")
        .select(*daily_loads_df.columns, *degree_day_cols)
        .withColumn("heating_to_date", F.sum("heating_degree_days").over(ytd_window))
        .fillna({"heating_to_date": 0.0})
    )


def load_by_weather_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's average load and forecast error by weather condition.

    Each load reading uses the condition at the start of its hour from the country's reporting site with
    the lowest code, or 'Unknown' if no site reported.
    """
    inputs = Inputs(spark, folder)
    conditions_df = (
        get_latest_weather(inputs.read("weather_hourly"))
        .groupBy("country_code", F.col("ts").alias("hour_start"))
        .agg(F.min_by(weather_condition(), "subzone_code").alias("weather_condition"))
    )
    actual = F.col("actual_load")
    return (
        get_loads_and_forecasts(inputs.read("energy_readings"))
        .filter(actual.isNotNull())
        .withColumn("hour_start", hour_start("ts"))
        .join(conditions_df, COUNTRY_HOUR_KEY, "left")
        .fillna({"weather_condition": "Unknown"})
        .groupBy("zone_code", "weather_condition")
        .agg(
            F.count("*").alias("readings"),
            F.avg(actual).alias("avg_load"),
            F.avg(F.abs(forecast_deviation(actual, F.col("forecasted_load")))).alias(
                "mape"
            ),
        )
    )


def weather_normalised_load(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each zone's daily load to its average weather, so cold and mild days are comparable.

    ``mw_per_degree`` is the least-squares slope of the zone's load on heating degrees. Daily load is
    adjusted by that slope times the day's deviation from the zone's mean heating degrees.
    """
    inputs = Inputs(spark, folder)
    loads_df = get_loads_with_temperature(
        inputs.read("energy_readings"), inputs.read("weather_hourly")
    )
    heating = heating_degrees(F.col("temperature_avg"))
    has_variation = F.max(heating) - F.min(heating) >= MIN_HEATING_SPAN
    sensitivity_df = loads_df.groupBy("zone_code").agg(
        F.when(has_variation, F.regr_slope("quantity", heating))
        .otherwise(0.0)
        .alias("mw_per_degree"),
        F.avg(heating).alias("usual_degrees"),
    )
    weather_effect = F.col("mw_per_degree") * (
        F.col("avg_heating_degrees") - F.col("usual_degrees")
    )
    return (
        loads_df.groupBy("zone_code", F.to_date("ts").alias("load_date"))
        .agg(
            F.avg("quantity").alias("avg_load"),
            F.avg(heating).alias("avg_heating_degrees"),
        )
        .join(sensitivity_df, "zone_code")
        .withColumn("normalised_load", F.col("avg_load") - weather_effect)
        .drop("usual_degrees")
    )


def robust_temperature_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Huber regression of load on temperature per zone, limiting the influence of outliers.

    The loss switches from quadratic to linear at 10% of the zone's mean load. Zones with fewer than
    24 readings or too narrow a temperature range are excluded.
    """
    inputs = Inputs(spark, folder)
    loads_df = get_loads_with_temperature(
        inputs.read("energy_readings"), inputs.read("weather_hourly")
    )
    points_df = loads_df.select(
        "zone_code", F.col("temperature_avg").alias("x"), F.col("quantity").alias("y")
    )
    eligible_zones_df = (
        points_df.groupBy("zone_code")
        .agg(
            F.count("*").alias("points"),
            (F.avg(F.abs("y")) * DELTA_SHARE_OF_LOAD).alias("delta"),
            (F.max("x") - F.min("x")).alias("span"),
        )
        .filter(
            (F.col("points") >= MIN_FIT_POINTS) & (F.col("span") > MIN_TEMPERATURE_SPAN)
        )
        .filter(F.col("delta") > 0)
    )
    training_df = join_aggregate(points_df, eligible_zones_df, ["zone_code"], "inner")
    return fit_huber_lines(training_df, ["zone_code", "points"], LOSS_TOLERANCE)
