"""Generation reports: daily energy, generation mix, residual load and wind power curves."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridloom.functions.energy import (
    ACTUAL_LOAD,
    GENERATION,
    OTHER_TYPE,
    RENEWABLE_TYPES,
    SOLAR_TYPE,
    WIND_TYPES,
    feed_quantity,
    is_feed,
    is_generation_of,
)
from gridloom.functions.times import hour_start, local_time, to_micros, month_start
from gridloom.functions.values import or_else, percentage, ratio, sum_of
from gridloom.operators.dedupe import last_per_key
from gridloom.operators.ordered import with_lookback_columns
from gridloom.plans.dimensions.keys import members
from gridloom.plans.series import (
    SERIES_KEY,
    current_readings,
    compute_hourly_means,
    with_country_weather,
)
from gridloom.sources.inputs import Inputs

WIND_BIN_WIDTH = 5


def daily_zone_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings of any resolution to MWh per zone and local calendar day.

    Power is averaged per hour before it is summed, so quarter-hourly and hourly zones are comparable.
    Missing hours are not filled; ``load_hours`` indicates how complete each day is.
    """
    inputs = Inputs(spark, folder)
    readings_df = inputs.read("energy_readings").filter(
        is_feed(ACTUAL_LOAD, GENERATION)
    )
    local_date = F.to_date(local_time(F.col("hour_start"), F.col("timezone")))

    def sum_energy(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("quantity")).otherwise(0.0))

    return (
        compute_hourly_means(current_readings(readings_df), *SERIES_KEY)
        .join(
            inputs.read("bidding_zones").select("zone_code", "timezone"),
            "zone_code",
            "left",
        )
        .groupBy("zone_code", local_date.alias("local_date"))
        .agg(
            F.count_distinct(F.when(is_feed(ACTUAL_LOAD), F.col("hour_start"))).alias(
                "load_hours"
            ),
            sum_energy(is_feed(ACTUAL_LOAD)).alias("consumption_mwh"),
            sum_energy(is_feed(GENERATION)).alias("generation_mwh"),
            sum_energy(is_generation_of(*RENEWABLE_TYPES)).alias("renewable_mwh"),
        )
        .withColumn(
            "renewable_percentage",
            percentage(F.col("renewable_mwh"), F.col("generation_mwh")),
        )
    )


def generation_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Report each country's monthly generation by category, with its share and month-over-month change.

    Categories come from the generation type dimension; unmatched types are labelled 'Unknown'.
    ``share_change`` is in percentage points relative to the previous calendar month.
    """
    inputs = Inputs(spark, folder)
    latest_df = current_readings(
        inputs.read("energy_readings").filter(is_feed(GENERATION))
    )
    types_df = members(inputs.read("dimension_keys"), "generation_type")
    categories_df = last_per_key(types_df, ["natural_key"], "member_id").select(
        "natural_key", "category"
    )
    month_window = Window.partitionBy("country_code", "month_start")
    category_window = Window.partitionBy("country_code", "category").orderBy(
        "month_start"
    )
    energy = F.col("generation_mwh")
    share = F.col("share_percentage")
    has_previous_month = F.lag("month_start").over(category_window) == F.add_months(
        "month_start", -1
    )
    return (
        compute_hourly_means(latest_df, "country_code", "zone_code", "generation_type")
        .withColumn("natural_key", or_else("generation_type", OTHER_TYPE))
        .join(categories_df, "natural_key", "left")
        .fillna({"category": "Unknown"})
        .groupBy(
            "country_code", month_start("hour_start").alias("month_start"), "category"
        )
        .agg(F.sum("quantity").alias("generation_mwh"))
        .withColumn(
            "share_percentage", percentage(energy, F.sum(energy).over(month_window))
        )
        .withColumn(
            "share_change",
            F.when(has_previous_month, share - F.lag(share).over(category_window)),
        )
    )


def residual_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly residual load (load minus wind and solar), its ramp and its 24-hour rolling mean.

    Residual load is the demand that other plants must cover, and is negative during a surplus. The ramp
    is its hour-over-hour change, which shows how quickly those plants must adjust.
    """
    is_wind_or_solar = is_generation_of(SOLAR_TYPE, *WIND_TYPES)
    readings_df = (
        Inputs(spark, folder)
        .read("energy_readings")
        .filter(is_feed(ACTUAL_LOAD) | is_wind_or_solar)
    )

    def mean_output(type_code: str) -> Column:
        return or_else(
            F.avg(F.when(is_generation_of(type_code), F.col("quantity"))), 0.0
        )

    residual = F.col("residual_mw")
    one_hour = timedelta(hours=1)
    lookback = timedelta(hours=23)

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        previous_hour_window = window.rangeBetween(
            -to_micros(one_hour), -to_micros(one_hour)
        )
        return {
            "ramp_mw": residual - F.max(residual).over(previous_hour_window),
            "residual_24h_avg": F.avg(residual).over(
                window.rangeBetween(-to_micros(lookback), 0)
            ),
        }

    hourly_df = (
        current_readings(readings_df)
        .groupBy("zone_code", hour_start("ts").alias("hour_start"))
        .agg(
            F.avg(feed_quantity(ACTUAL_LOAD)).alias("load_mw"),
            sum_of(map(mean_output, (SOLAR_TYPE, *WIND_TYPES))).alias("wind_solar_mw"),
        )
        .filter(F.col("load_mw").isNotNull())
        .withColumn("residual_mw", F.col("load_mw") - F.col("wind_solar_mw"))
    )
    return with_lookback_columns(
        hourly_df, ["zone_code"], "hour_start", lookback, build_trend_columns
    )


def wind_power_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each zone's wind generation by its country's maximum wind speed, in 5 km/h bins.

    The capacity factor is a bin's mean output divided by the highest output observed for that zone and
    generation type, which makes fleets of different sizes comparable.
    """
    inputs = Inputs(spark, folder)
    fleet_key = ["zone_code", "generation_type"]
    latest_df = current_readings(
        inputs.read("energy_readings").filter(is_generation_of(*WIND_TYPES))
    )
    wind_bin = F.floor(F.col("max_wind_speed") / WIND_BIN_WIDTH) * WIND_BIN_WIDTH
    # Readings with no wind speed still count towards capacity, so their null bin is dropped afterwards.
    capacity = F.max("peak").over(Window.partitionBy(*fleet_key))
    return (
        with_country_weather(latest_df, inputs.read("weather_hourly"), "max_wind_speed")
        .groupBy(*fleet_key, wind_bin.alias("wind_bin"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("quantity").alias("avg_generation"),
            F.max("quantity").alias("peak"),
        )
        .withColumn("avg_capacity_factor", ratio(F.col("avg_generation"), capacity))
        .filter(F.col("wind_bin").isNotNull())
        .drop("peak")
    )
