"""Stage hourly weather and daily temperatures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.functions.weather import (
    STANDARD_PRESSURE,
    degree_days,
    estimated_radiation,
    weather_condition,
)
from gridloom.sources.inputs import Inputs, repartition_for_parsing
from gridloom.sources.scratch import cached
from gridloom.sources.warehouse import Output, Table, Warehouse
from gridloom.sources.weather_json import (
    explode_daily,
    explode_hourly,
    parse_responses,
    read_hours,
    get_rejected_responses,
)

STAGED_WEATHER = Table(
    "staging_weather",
    """
    response_id bigint, entry_no int, subzone_code string, country_code string, ts timestamp_ntz,
    temperature_avg double, temperature_min double, temperature_max double, humidity double,
    precipitation double, wind_speed double, wind_direction int, air_pressure double,
    cloud_cover double, solar_radiation double, weather_condition string
    """,
)
STAGED_CLIMATE = Table(
    "staging_climate",
    """
    response_id bigint, entry_no int, subzone_code string, subzone_name string,
    country_code string, obs_date date, temperature_max double, temperature_min double,
    temperature_mean double, heating_degree_days double, cooling_degree_days double
    """,
)
WEATHER_BACKUP = Table("backup_weather", STAGED_WEATHER.schema, file_format="csv")
CLIMATE_BACKUP = Table("backup_climate", STAGED_CLIMATE.schema, file_format="csv")
REJECTED_RESPONSES = Table(
    "rejected_weather_responses",
    "response_id bigint, subzone_code string, reason string, detail string, body string",
)

# Two schema versions of the same table. The added column reads as null in files with the older schema.
HOURS_WITHOUT_RADIATION = Table(
    "weather_hours",
    """
    response_id bigint, subzone_code string, ts timestamp_ntz, layout int, temperature_avg double,
    humidity double, cloud_cover double, air_pressure double
    """,
)
HOURS_WITH_RADIATION = Table(
    "weather_hours", f"{HOURS_WITHOUT_RADIATION.schema}, solar_radiation double"
)

# Default for each measure when its entire array is missing from a response.
MISSING_ARRAY_DEFAULTS = {
    "temperature_avg": 0.0,
    "humidity": 0.0,
    "cloud_cover": 0.0,
    "air_pressure": STANDARD_PRESSURE,
}


def derive_weather_columns(*partition_cols: str) -> dict[str, Column]:
    """Derive the condition, radiation, and temperature range per ``partition_cols`` and UTC date."""
    daily_window = Window.partitionBy(*partition_cols, F.to_date("ts"))
    return {
        "temperature_min": F.min("temperature_avg").over(daily_window),
        "temperature_max": F.max("temperature_avg").over(daily_window),
        "solar_radiation": estimated_radiation(F.col("cloud_cover")),
        "weather_condition": weather_condition(),
    }


def read_parsed_responses(inputs: Inputs, *sections: str) -> DataFrame:
    """Read and parse the weather responses.

    For the daily temperature window, shuffling responses is cheaper than shuffling exploded hourly rows.
    """
    responses = inputs.read("weather_responses")
    return parse_responses(
        repartition_for_parsing(responses, "response_id", always="hourly" in sections),
        *sections,
    )


def stage_weather(
    inputs: Inputs, warehouse: Warehouse, parsed: DataFrame | None = None
) -> None:
    """Back up the hourly rows as CSV, then overwrite the weather staging table."""
    with warehouse.log.run("WEATHER_EXTRACTION") as run:
        hourly = explode_hourly(
            read_parsed_responses(inputs, "hourly") if parsed is None else parsed
        )
        enriched = _with_site_attributes(
            hourly.withColumns(derive_weather_columns("response_id")),
            inputs.read("weather_sites"),
        )
        run.records = _back_up_and_stage(
            warehouse, WEATHER_BACKUP, STAGED_WEATHER, enriched
        )


def stage_climate(
    inputs: Inputs, warehouse: Warehouse, parsed: DataFrame | None = None
) -> None:
    """Back up the daily rows as CSV, then overwrite the climate staging table."""
    with warehouse.log.run("CLIMATE_EXTRACTION") as run:
        daily = explode_daily(
            read_parsed_responses(inputs, "daily") if parsed is None else parsed
        )
        enriched = _with_site_attributes(
            daily.withColumns(degree_days(F.col("temperature_mean"))),
            inputs.read("weather_sites"),
        )
        run.records = _back_up_and_stage(
            warehouse, CLIMATE_BACKUP, STAGED_CLIMATE, enriched
        )


def stage_responses(inputs: Inputs, warehouse: Warehouse) -> None:
    """Stage weather and climate data and quarantine unusable responses, parsing each body only once."""
    with cached(read_parsed_responses(inputs, "hourly", "daily")) as parsed:
        staging_tasks = [
            partial(stage, inputs, warehouse, parsed)
            for stage in (stage_weather, stage_climate)
        ]
        quarantine_task = partial(
            warehouse.replace, REJECTED_RESPONSES, get_rejected_responses(parsed)
        )
        run_together(warehouse.spark, [*staging_tasks, quarantine_task])


def weather_ingest(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Stage raw hourly weather with its condition, daily temperature range and estimated radiation.

    Returns one row per response and parseable timestamp, including duplicates. The daily range is
    computed per response. Malformed responses produce no rows, and short or missing arrays produce nulls.
    """
    warehouse = Warehouse.at(spark, output)
    stage_weather(Inputs(spark, folder), warehouse)
    return warehouse.read(STAGED_WEATHER).drop("entry_no")


def climate_ingest(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Stage raw daily temperatures with their heating and cooling degree days.

    Returns one row per response and parseable date, including duplicates. Degree days measure how far
    the daily mean is below or above 18 °C, as a proxy for heating or cooling demand.
    """
    warehouse = Warehouse.at(spark, output)
    stage_climate(Inputs(spark, folder), warehouse)
    return warehouse.read(STAGED_CLIMATE).drop("entry_no")


def weather_response_rejects(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Quarantine weather responses that produce no rows, so that their sites can be fetched again.

    ``reason`` is 'empty', 'malformed', 'error' or 'no_times'. ``detail`` is the provider's error
    message, if any. The stored table also keeps the response bodies.
    """
    warehouse = Warehouse.at(spark, output)
    warehouse.replace(
        REJECTED_RESPONSES,
        get_rejected_responses(read_parsed_responses(Inputs(spark, folder))),
    )
    return warehouse.read(REJECTED_RESPONSES).drop("body")


def weather_schema_evolution(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Load responses with and without measured radiation into one table using schema evolution.

    Files with the older schema are not rewritten; their radiation is estimated at read time. A measure's
    default applies only if its entire array is missing, so null elements within an array stay null.
    """
    warehouse = Warehouse.at(spark, output)
    defaults = {
        name: F.when(F.col(f"has_{name}"), F.col(name)).otherwise(default)
        for name, default in MISSING_ARRAY_DEFAULTS.items()
    }
    parsed = (
        read_hours(
            repartition_for_parsing(
                Inputs(spark, folder).read("weather_responses"), "response_id"
            )
        )
        .withColumns(
            {
                **defaults,
                "layout": F.when(F.col("has_measured_radiation"), 2).otherwise(1),
            }
        )
        .withColumnRenamed("measured_radiation", "solar_radiation")
    )
    has_measured_radiation = F.col("layout") == 2
    with cached(HOURS_WITH_RADIATION.conform(parsed)) as hourly, warehouse.atomic():
        warehouse.replace(
            HOURS_WITHOUT_RADIATION, hourly.filter(~has_measured_radiation)
        )
        warehouse.append(HOURS_WITH_RADIATION, hourly.filter(has_measured_radiation))
    radiation_estimate = estimated_radiation(F.col("cloud_cover"))
    return warehouse.read(HOURS_WITH_RADIATION).withColumn(
        "solar_radiation",
        F.when(has_measured_radiation, F.col("solar_radiation")).otherwise(
            radiation_estimate
        ),
    )


def _back_up_and_stage(
    warehouse: Warehouse, backup_table: Table, staging_table: Table, df: DataFrame
) -> int:
    with cached(staging_table.conform(df)) as conformed:
        warehouse.replace(backup_table, conformed)
        return warehouse.replace(staging_table, conformed)


def _with_site_attributes(df: DataFrame, sites: DataFrame) -> DataFrame:
    site_attributes = sites.select("subzone_code", "subzone_name", "country_code")
    return df.join(site_attributes, "subzone_code", "left")
