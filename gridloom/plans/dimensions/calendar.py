"""Date and time dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.calendar import (
    format_minute_of_day,
    date_id,
    day_period,
    holiday_name,
    is_holiday,
    is_peak_hour,
    is_weekend,
    season,
    time_id,
)
from gridloom.functions.times import DateRange
from gridloom.functions.values import or_else, yes_no
from gridloom.operators.joins import union_all
from gridloom.operators.merge import append_missing
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse

DIM_INSTANT = Table(
    "dim_instant",
    """
    ts timestamp_ntz, date_id int, time_id int, year int, quarter int, month int, day_of_week int,
    hour int, minute int, is_weekend boolean, day_period string, is_peak_hour boolean
    """,
    key=("ts",),
)


def get_default_calendar_range(run_date: date) -> DateRange:
    """Return the date range covering the previous, current and next year relative to ``run_date``."""
    return DateRange(date(run_date.year - 1, 1, 1), date(run_date.year + 1, 12, 31))


def generate_dates(spark: SparkSession, dates: DateRange) -> DataFrame:
    """Generate one ``full_date`` row for each day in the range."""
    date_sequence = F.sequence(F.lit(dates.first), F.lit(dates.last))
    return spark.range(1, numPartitions=1).select(
        F.explode(date_sequence).alias("full_date")
    )


def generate_hours(spark: SparkSession) -> DataFrame:
    """Generate one ``minute_of_day`` row for the start of each hour."""
    return spark.range(0, 24 * 60, 60, numPartitions=1).select(
        F.col("id").alias("minute_of_day")
    )


def get_distinct_dates(df: DataFrame) -> DataFrame:
    """Return the distinct dates in ``ts`` as ``full_date``."""
    return df.select(F.to_date("ts").alias("full_date")).distinct()


def get_distinct_times(df: DataFrame) -> DataFrame:
    """Return the distinct times of day in ``ts`` as ``minute_of_day``."""
    return df.select(time_id("ts").alias("minute_of_day")).distinct()


def describe_dates(dates: DataFrame) -> DataFrame:
    """Build a date dimension row for each ``full_date``, with ``date_id`` in yyyymmdd format."""
    full_date = F.col("full_date")
    return dates.withColumns(
        {
            "date_id": date_id(full_date),
            "natural_key": full_date.cast("string"),
            **_date_attributes(full_date),
        }
    )


def describe_times(times: DataFrame, first_id: int = 0) -> DataFrame:
    """Build a time dimension row for each ``minute_of_day``. IDs start at ``first_id`` for midnight."""
    minute_of_day = F.col("minute_of_day")
    hour = F.floor(minute_of_day / 60)
    return times.select(
        (minute_of_day + first_id).alias("time_id"),
        format_minute_of_day(minute_of_day).alias("natural_key"),
        hour.alias("hour"),
        (minute_of_day % 60).alias("minute"),
        day_period(hour).alias("day_period"),
        yes_no(is_peak_hour(hour)).alias("is_peak_hour"),
    )


def add_instants(warehouse: Warehouse, *tables: DataFrame) -> int:
    """Insert the distinct ``ts`` values from ``tables`` that are not yet in ``dim_instant``."""
    timestamps_df = union_all(df.select("ts") for df in tables).distinct()
    instants_df = timestamps_df.withColumns(
        {
            "date_id": date_id("ts"),
            "time_id": time_id("ts"),
            "year": F.year("ts"),
            "quarter": F.quarter("ts"),
            "month": F.month("ts"),
            "day_of_week": F.weekday("ts"),
            "hour": F.hour("ts"),
            "minute": F.minute("ts"),
            "is_weekend": is_weekend("ts"),
            "day_period": day_period(F.hour("ts")),
            "is_peak_hour": is_peak_hour(F.hour("ts")),
        }
    )
    return append_missing(warehouse, DIM_INSTANT, instants_df)


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, with season, holiday and school day attributes.

    Returns one row per date in the latest reading's year and the years before and after, covering both
    historical and forecast dates. A school day is neither a weekend nor a holiday.
    """
    latest_year = F.col("latest_year")
    date_sequence = F.sequence(
        F.make_date(latest_year - 1, F.lit(1), F.lit(1)),
        F.make_date(latest_year + 1, F.lit(12), F.lit(31)),
    )
    return (
        Inputs(spark, folder)
        .read("energy_readings")
        .agg(F.year(F.max("ts")).alias("latest_year"))
        .select(F.explode(date_sequence).alias("full_date"))
        .withColumns(_date_attributes(F.col("full_date")))
    )


def observed_time_dimension(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Incrementally load a dimension of all timestamps in the staged energy and weather data.

    Each timestamp gets date and time keys, calendar attributes, a day period and a peak flag, all in UTC.
    Only timestamps missing from the existing table are inserted.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    add_instants(
        warehouse, inputs.read("energy_readings"), inputs.read("weather_hourly")
    )
    return warehouse.read(DIM_INSTANT)


def _date_attributes(full_date: Column) -> dict[str, Column]:
    return {
        "day_of_week": F.date_format(full_date, "EEEE"),
        "day_of_month": F.dayofmonth(full_date),
        "month": F.month(full_date),
        "month_name": F.date_format(full_date, "MMMM"),
        "quarter": F.quarter(full_date),
        "year": F.year(full_date),
        "season": season(full_date),
        "is_holiday": yes_no(is_holiday(full_date)),
        "holiday_name": or_else(holiday_name(full_date), ""),
        "holiday_type": F.when(is_holiday(full_date), "National").otherwise(""),
        "is_school_day": yes_no(~is_holiday(full_date) & ~is_weekend(full_date)),
        "is_weekend": yes_no(is_weekend(full_date)),
    }
