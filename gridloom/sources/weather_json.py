"""Reader for weather responses: JSON in which each section is a set of parallel arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.parsing import (
    evaluate_once,
    parse_date,
    parse_instant,
    parse_json,
    parse_number,
)
from gridloom.functions.values import first_match

# Accepted JSON array names for each measure, in order of preference.
HOURLY_ARRAYS = {
    "temperature_avg": ("temperature_2m",),
    "humidity": ("relativehumidity_2m", "relative_humidity_2m"),
    "precipitation": ("precipitation",),
    "wind_speed": ("windspeed_10m", "wind_speed_10m"),
    "wind_direction": ("winddirection_10m", "wind_direction_10m"),
    "air_pressure": ("pressure_msl",),
    "cloud_cover": ("cloudcover", "cloud_cover"),
    "measured_radiation": ("shortwave_radiation",),
}
DAILY_ARRAYS = {
    "temperature_max": ("temperature_2m_max",),
    "temperature_min": ("temperature_2m_min",),
    "temperature_mean": ("temperature_2m_mean",),
}
SECTIONS = {"hourly": HOURLY_ARRAYS, "daily": DAILY_ARRAYS}


def parse_responses(responses: DataFrame, *sections: str) -> DataFrame:
    """Parse ``body`` into a ``json`` column with the error fields, times, and measures of ``sections``."""

    def build_section_schema(section: str) -> str:
        alias_groups = SECTIONS[section].values() if section in sections else ()
        names = ["time", *(name for aliases in alias_groups for name in aliases)]
        return (
            f"{section} struct<{', '.join(f'{name}: array<string>' for name in names)}>"
        )

    schema = ", ".join(
        ["error string, reason string", *map(build_section_schema, SECTIONS)]
    )
    return responses.withColumn(
        "json", evaluate_once(parse_json(F.col("body"), schema))
    )


def read_hours(responses: DataFrame) -> DataFrame:
    """Parse responses and apply :func:`explode_hourly`, for callers that only need hourly data."""
    return explode_hourly(parse_responses(responses, "hourly"))


def explode_hourly(parsed: DataFrame) -> DataFrame:
    """Return one row per response and hourly entry with a parseable timestamp, stored as ``ts``."""
    return (
        _explode_section(parsed, "hourly")
        .withColumn("wind_direction", F.col("wind_direction").try_cast("int"))
        .withColumn("ts", evaluate_once(parse_instant(F.col("time"))))
        .filter(F.col("ts").isNotNull())
        .drop("time")
    )


def explode_daily(parsed: DataFrame) -> DataFrame:
    """Return one row per response and daily entry with a parseable date, stored as ``obs_date``."""
    return (
        _explode_section(parsed, "daily")
        .withColumn("obs_date", parse_date(F.col("time")))
        .filter(F.col("obs_date").isNotNull())
        .drop("time")
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return responses with no parseable hourly or daily time, adding ``reason`` and ``detail``."""
    has_valid_hour = F.exists(
        "json.hourly.time", lambda time: parse_instant(time).isNotNull()
    )
    has_valid_day = F.exists(
        "json.daily.time", lambda time: parse_date(time).isNotNull()
    )
    reason = first_match(
        [
            (F.col("body").isNull() | ~F.col("body").rlike(r"\S"), "empty"),
            (F.col("json").isNull(), "malformed"),
            (~F.col("json.error").isin("false", "0", ""), "error"),
        ],
        "no_times",
    )
    return (
        parsed.filter(~F.coalesce(has_valid_hour | has_valid_day, F.lit(False)))
        .withColumns({"reason": reason, "detail": F.col("json.reason")})
        .drop("json")
    )


def _explode_section(parsed: DataFrame, section: str) -> DataFrame:
    """Zip a section's arrays and explode them into rows, indexed by ``entry_no``.

    A measure is null if its array is missing or too short, or its value is unparseable.
    ``has_<measure>`` indicates whether the response contains an array for that measure.
    """
    measures = SECTIONS[section]

    def get_measure_array(measure: str) -> Column:
        return F.coalesce(*(F.col("arrays")[name] for name in measures[measure]))

    # arrays_zip returns null if any input is null, so default missing measures to empty arrays.
    entries = F.arrays_zip(
        F.col("arrays.time").alias("time"),
        *(
            F.coalesce(get_measure_array(name), F.array()).alias(name)
            for name in measures
        ),
    )
    return (
        parsed.withColumn("arrays", F.col("json")[section])
        .withColumns(
            {f"has_{name}": get_measure_array(name).isNotNull() for name in measures}
        )
        .select("*", F.posexplode(entries).alias("entry_no", "entry"))
        .withColumns({name: parse_number(F.col("entry")[name]) for name in measures})
        .withColumn("time", F.col("entry.time"))
        .drop("body", "json", "arrays", "entry")
    )
