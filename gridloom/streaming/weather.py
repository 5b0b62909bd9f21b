"""Streaming aggregation of weather observations into daily temperatures and weather episodes.

Late data is detected from each row's arrival time instead of a watermark, so results are independent
of micro-batch boundaries and the most recent days are complete without waiting for later events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.times import epoch_micros, to_micros
from gridloom.functions.weather import (
    degree_days,
    nullify_extreme_temperature,
    weather_condition,
)
from gridloom.operators.dedupe import last_per_key
from gridloom.operators.joins import join_aggregate
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import cached
from gridloom.sources.warehouse import Output, Table, Warehouse
from gridloom.streaming.deltas import DeltaTable
from gridloom.streaming.runner import AVAILABLE_NOW, Pace, run_batches

MAX_DELAY = timedelta(hours=48)
EPISODE_CONDITIONS = ("Snow", "Rain", "Windy")
EPISODE_GAP = timedelta(minutes=150)
EPISODE_GROUP_COLUMNS = ["country_code", "weather_condition"]
EPISODE_KEY = (*EPISODE_GROUP_COLUMNS, "start_ts", "end_ts")
EPISODE_MAX_COLUMNS = ("max_precipitation", "max_wind_speed")
SITE_DAY_KEY = ("obs_date", "subzone_code")

LATEST_TEMPERATURES = DeltaTable(
    Table(
        "stream_latest_temperatures",
        "subzone_code string, ts timestamp_ntz, obs_id bigint, temperature_avg double",
        key=("ts", "subzone_code"),
        time_column="ts",
    ),
    precedence="obs_id",
)
DAILY_WEATHER = DeltaTable(
    Table(
        "stream_daily_weather",
        """
        subzone_code string, obs_date date, observations bigint, temperature_min double,
        temperature_max double, temperature_mean double, heating_degree_days double,
        cooling_degree_days double
        """,
        key=SITE_DAY_KEY,
        time_column="obs_date",
    )
)
# One row per micro-batch.
LATE_OBSERVATIONS = Table(
    "stream_late_observations",
    "last_arrival timestamp_ntz, observations bigint, too_late bigint",
)
EPISODES = DeltaTable(
    Table(
        "stream_weather_episodes",
        """
        country_code string, weather_condition string, start_ts timestamp_ntz, end_ts timestamp_ntz,
        sites bigint, max_precipitation double, max_wind_speed double
        """,
        key=EPISODE_KEY,
        time_column="end_ts",
    )
)
# One row per episode and site, to avoid double-counting a site when two episodes are merged.
EPISODE_SITES = DeltaTable(
    Table(
        "stream_weather_episode_sites",
        """
        country_code string, weather_condition string, start_ts timestamp_ntz, end_ts timestamp_ntz,
        subzone_code string, max_precipitation double, max_wind_speed double
        """,
        key=(*EPISODE_KEY, "subzone_code"),
        time_column="end_ts",
    )
)


def is_too_late() -> Column:
    return F.col("created_at") > F.col("ts") + F.lit(MAX_DELAY)


def aggregate_daily_temperatures(latest_temperatures: DataFrame) -> DataFrame:
    temperature = nullify_extreme_temperature(F.col("temperature_avg"))
    return (
        latest_temperatures.filter(temperature.isNotNull())
        .groupBy("subzone_code", F.to_date("ts").alias("obs_date"))
        .agg(
            F.count("*").alias("observations"),
            F.min(temperature).alias("temperature_min"),
            F.max(temperature).alias("temperature_max"),
            F.avg(temperature).alias("temperature_mean"),
        )
        .withColumns(degree_days(F.col("temperature_mean")))
    )


def store_daily_weather(warehouse: Warehouse, observations: DataFrame) -> None:
    """Upsert the latest observations and recompute aggregates for only the affected sites and days.

    A correction can lower a maximum or invalidate a whole day, so aggregates can't be updated incrementally.
    """
    on_time = observations.filter(~is_too_late())
    LATEST_TEMPERATURES.upsert(
        warehouse, last_per_key(on_time, LATEST_TEMPERATURES.table.key, "obs_id")
    )
    with cached(
        on_time.select(F.to_date("ts").alias("obs_date"), "subzone_code").distinct()
    ) as affected_keys:
        days = warehouse.periods_of(DAILY_WEATHER.stored, affected_keys)
        temperatures = LATEST_TEMPERATURES.read(warehouse, days).withColumn(
            "obs_date", F.to_date("ts")
        )
        existing = DAILY_WEATHER.read(warehouse, days).join(
            affected_keys, list(SITE_DAY_KEY), "left_semi"
        )
        updated = aggregate_daily_temperatures(
            temperatures.join(affected_keys, list(SITE_DAY_KEY), "left_semi")
        )
        DAILY_WEATHER.restate(warehouse, existing, updated)
    lateness_metrics = observations.agg(
        F.max("created_at").alias("last_arrival"),
        F.count("*").alias("observations"),
        F.count_if(is_too_late()).alias("too_late"),
    )
    warehouse.append(LATE_OBSERVATIONS, lateness_metrics)


def build_partial_episodes(observations: DataFrame) -> DataFrame:
    """Aggregate rain, snow and wind observations into one partial episode per condition, site and time bucket."""
    return (
        observations.withColumn("weather_condition", weather_condition())
        .filter(~is_too_late() & F.col("weather_condition").isin(*EPISODE_CONDITIONS))
        .groupBy(
            *EPISODE_GROUP_COLUMNS, "subzone_code", _time_bucket("ts").alias("slot")
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.max("precipitation").alias("max_precipitation"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        .drop("slot")
    )


def merge_episodes(partial_episodes: DataFrame) -> DataFrame:
    """Merge partial episodes that overlap or are less than EPISODE_GAP apart into one row per episode and site.

    The window sorts only time buckets. A country has at most about ten per day and condition, regardless
    of its number of sites and rows.
    """
    bucketed = partial_episodes.withColumn("slot", _time_bucket("start_ts"))
    bucket_window = Window.partitionBy(*EPISODE_GROUP_COLUMNS).orderBy("slot")
    previous_end = F.max("last").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = previous_end.isNull() | (
        F.col("first") >= previous_end + F.lit(EPISODE_GAP)
    )
    episode_bounds = (
        bucketed.groupBy(*EPISODE_GROUP_COLUMNS, "slot")
        .agg(F.min("start_ts").alias("first"), F.max("end_ts").alias("last"))
        .withColumn("opening", F.when(is_episode_start, F.col("first")))
        .withColumn("start_ts", F.max("opening").over(bucket_window))
        .withColumn(
            "end_ts",
            F.max("last").over(Window.partitionBy(*EPISODE_GROUP_COLUMNS, "start_ts")),
        )
    )
    return (
        bucketed.drop("start_ts", "end_ts")
        .join(episode_bounds, [*EPISODE_GROUP_COLUMNS, "slot"])
        .groupBy(*EPISODE_KEY, "subzone_code")
        .agg(*_max_aggregations())
    )


def store_episodes(warehouse: Warehouse, observations: DataFrame) -> None:
    """Merge a micro-batch with the stored episodes recent enough to be affected, and write the changes."""

    def aggregate_episodes(episode_sites: DataFrame) -> DataFrame:
        return episode_sites.groupBy(*EPISODE_KEY).agg(
            F.count("*").alias("sites"), *_max_aggregations()
        )

    with cached(build_partial_episodes(observations)) as partials:
        cutoffs = partials.groupBy(*EPISODE_GROUP_COLUMNS).agg(
            (F.min("start_ts") - F.lit(EPISODE_GAP)).alias("reach")
        )
        cutoff_days = warehouse.periods_of(
            EPISODES.stored, cutoffs.withColumnRenamed("reach", "end_ts")
        )
        if not cutoff_days:
            return
        days = {
            day
            for day in warehouse.partitions(EPISODE_SITES.stored)
            if day >= cutoff_days[0]
        }
        recent = join_aggregate(
            EPISODE_SITES.read(warehouse, days), cutoffs, EPISODE_GROUP_COLUMNS, "inner"
        )
        with (
            cached(recent.filter("end_ts > reach").drop("reach")) as existing,
            cached(merge_episodes(existing.unionByName(partials))) as updated,
        ):
            EPISODE_SITES.restate(warehouse, existing, updated)
            EPISODES.restate(
                warehouse, aggregate_episodes(existing), aggregate_episodes(updated)
            )


def stream_daily_weather(
    spark: SparkSession, folder: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each site's daily temperature range and degree days from the observation stream.

    The latest version of each observation is used. Rows that arrive more than two days late are
    counted and dropped. Out-of-range temperatures are excluded.
    """
    warehouse = Warehouse.at(spark, output)
    observations = Inputs(spark, folder).stream("weather_hourly", pace.files_per_batch)
    run_batches(
        warehouse, DAILY_WEATHER.table.name, observations, store_daily_weather, pace
    )
    return DAILY_WEATHER.read(warehouse)


def stream_weather_episodes(
    spark: SparkSession, folder: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Sessionize streaming rain, snow and wind observations into episodes per country.

    An episode continues while its observations are less than 150 minutes apart, so a late observation may
    merge two episodes. Rows that arrive more than two days late are dropped.
    """
    warehouse = Warehouse.at(spark, output)
    observations = Inputs(spark, folder).stream("weather_hourly", pace.files_per_batch)
    run_batches(warehouse, EPISODES.table.name, observations, store_episodes, pace)
    return EPISODES.read(warehouse)


def _time_bucket(time_column: str) -> Column:
    """Return the index of the EPISODE_GAP-wide time bucket. A group's rows in one bucket always share an episode."""
    return F.floor(epoch_micros(F.col(time_column)) / to_micros(EPISODE_GAP))


def _max_aggregations() -> list[Column]:
    return [F.max(name).alias(name) for name in EPISODE_MAX_COLUMNS]
