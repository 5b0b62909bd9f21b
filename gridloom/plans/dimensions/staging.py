"""Build and stage all seven dimensions in one run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.times import DateRange
from gridloom.operators.joins import union_all
from gridloom.operators.numbering import hashed_id
from gridloom.operators.versions import is_current
from gridloom.plans.dimensions import calendar
from gridloom.plans.dimensions.code_lists import (
    build_generation_types,
    build_weather_conditions,
)
from gridloom.plans.dimensions.keys import build_key_table
from gridloom.plans.dimensions.zones import (
    build_profile_versions,
    build_weather_zones,
    zone_versions,
)
from gridloom.plans.indicators.profiles import read_profiles
from gridloom.plans.star import DIMENSIONS, id_column
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Warehouse

STAGED_DIMENSIONS = {
    name: replace(table, name=f"staging_{table.name}")
    for name, table in DIMENSIONS.items()
}


def build_dimensions(
    zones: DataFrame,
    profiles: DataFrame,
    run_date: date,
    dates: DateRange | None = None,
    observed: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build all dimensions, with ids that are stable across rebuilds.

    The date dimension covers ``dates``, by default three years around the run date, and the time
    dimension covers each full hour. Both are extended to include every ``ts`` in ``observed``.
    """
    dimensions = {
        **build_unversioned_dimensions(
            zones.sparkSession,
            dates or calendar.get_default_calendar_range(run_date),
            observed,
        ),
        **build_versioned_dimensions(zones, profiles, run_date),
    }
    return {name: dimensions[name] for name in DIMENSIONS}


def build_unversioned_dimensions(
    spark: SparkSession, dates: DateRange, observed: DataFrame | None
) -> dict[str, DataFrame]:
    """Build the date, time, generation type and weather condition dimensions."""
    days = calendar.generate_dates(spark, dates)
    times = calendar.generate_hours(spark)
    if observed is not None:
        days = days.union(calendar.get_distinct_dates(observed)).distinct()
        times = times.union(calendar.get_distinct_times(observed)).distinct()
    return {
        "date": calendar.describe_dates(days),
        "time": calendar.describe_times(times, first_id=1),
        "generation_type": build_generation_types(spark),
        "weather_condition": build_weather_conditions(spark),
    }


def build_versioned_dimensions(
    zones: DataFrame, profiles: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Build the three dimensions that have a business key, a row hash and a validity interval."""

    def with_surrogate_key(df: DataFrame, dimension: str) -> DataFrame:
        return df.withColumn(id_column(dimension), hashed_id("business_key"))

    bidding_zones = with_surrogate_key(zone_versions(zones, profiles), "bidding_zone")
    current_ids = bidding_zones.filter(is_current()).select(
        "zone_code", "bidding_zone_id"
    )
    return {
        "bidding_zone": bidding_zones,
        "weather_zone": with_surrogate_key(
            build_weather_zones(zones, current_ids, run_date), "weather_zone"
        ),
        "socioeconomic_profile": with_surrogate_key(
            build_profile_versions(profiles, zones), "socioeconomic_profile"
        ),
    }


def count_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, current rows and distinct ids in each dimension table."""

    def count_dimension(name: str, df: DataFrame) -> DataFrame:
        current_count = (
            F.count_if(is_current()) if "is_current" in df.columns else F.lit(None)
        )
        return df.agg(
            F.lit(DIMENSIONS[name].name).alias("table_name"),
            F.count("*").alias("row_count"),
            current_count.cast("long").alias("current_rows"),
            F.count_distinct(id_column(name)).alias("distinct_ids"),
        )

    return union_all(count_dimension(name, df) for name, df in dimensions.items())


def read_staged_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the seven staging tables, keyed by dimension name."""
    return {name: warehouse.read(table) for name, table in STAGED_DIMENSIONS.items()}


def stage_dimensions(warehouse: Warehouse, dimensions: Mapping[str, DataFrame]) -> int:
    """Atomically replace the seven staging tables and return the total number of rows written.

    Raises ``ValueError`` without committing if a dimension has duplicate ids.
    """
    with warehouse.atomic():
        row_counts = warehouse.replace_all(
            {STAGED_DIMENSIONS[name]: df for name, df in dimensions.items()}
        )
        ids = build_key_table(read_staged_dimensions(warehouse)).select(
            "dimension_name", "member_id"
        )
        if ids.distinct().count() != sum(row_counts.values()):
            raise ValueError("two members of a dimension have the same id")
    return sum(row_counts.values())


def dimension_staging_run(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    run_date: date = date(2024, 1, 1),
    dates: DateRange | None = None,
) -> DataFrame:
    """Build and stage all seven dimensions, and report what was written.

    Returns the number of rows, current rows and distinct ids in each table. The date dimension covers
    ``dates``, by default three years around the run date.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    with warehouse.log.run("DIMENSION_PROCESSING") as run:
        profiles = materialize(read_profiles(inputs))
        dimensions = build_dimensions(
            inputs.read("bidding_zones"), profiles, run_date, dates
        )
        run.records = stage_dimensions(warehouse, dimensions)
    return count_members(read_staged_dimensions(warehouse))
