"""Build dimensions from the key registry, deriving each member's attributes from its natural key.

Attributes that are missing from the sources are left null.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.calendar import parse_minute_of_day
from gridloom.functions.parsing import parse_date
from gridloom.functions.values import business_key, row_hash
from gridloom.operators.joins import null_safe_join
from gridloom.operators.versions import open_ended_validity, with_yearly_validity
from gridloom.plans.dimensions import calendar
from gridloom.plans.dimensions.code_lists import (
    build_generation_types,
    build_weather_conditions,
)
from gridloom.plans.dimensions.keys import get_latest_zone_ids, members
from gridloom.plans.dimensions.zones import (
    LANDSCAPE_DEFAULTS,
    PROFILE_MEASURES,
    SECTOR_SHARES,
    ZONE_MEASURES,
)
from gridloom.plans.star import id_column


def build_registered_dimensions(
    keys: DataFrame, zones: DataFrame, profiles: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Build all seven dimensions with one row per registered member, preserving the registered ids."""
    spark = keys.sparkSession
    natural_key = F.col("natural_key")
    builders = {
        "date": lambda df: _join_calendar_attributes(
            df, parse_date(natural_key).alias("full_date"), calendar.describe_dates
        ),
        "time": lambda df: _join_calendar_attributes(
            df,
            parse_minute_of_day(natural_key).alias("minute_of_day"),
            calendar.describe_times,
        ),
        "bidding_zone": lambda df: _build_zone_rows(
            _with_yearly_attributes(df, zones, profiles)
        ),
        "weather_zone": lambda df: _build_weather_zone_rows(
            _join_zone_catalogue(df, zones), keys, run_date
        ),
        "generation_type": lambda df: _join_code_list(
            df, build_generation_types(spark)
        ),
        "weather_condition": lambda df: _join_code_list(
            df, build_weather_conditions(spark)
        ),
        "socioeconomic_profile": lambda df: _build_profile_rows(
            _with_yearly_attributes(df, zones, profiles)
        ),
    }
    return {
        name: builder(members(keys, name)).withColumn(
            id_column(name), F.col("member_id")
        )
        for name, builder in builders.items()
    }


def _join_calendar_attributes(
    df: DataFrame, parsed_key: Column, add_attributes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return df.join(
        add_attributes(df.select(parsed_key).dropna().distinct()), "natural_key", "left"
    )


def _join_code_list(df: DataFrame, code_list: DataFrame) -> DataFrame:
    """Join the code list attributes. The registry's category takes precedence over the code list's."""
    joined = df.join(
        code_list.withColumnRenamed("category", "usual_category"), "natural_key", "left"
    )
    return joined.withColumn("category", F.coalesce("category", "usual_category"))


def _join_zone_catalogue(df: DataFrame, zones: DataFrame) -> DataFrame:
    return df.withColumn("zone_code", F.col("natural_key")).join(
        zones, "zone_code", "left"
    )


def _with_yearly_attributes(
    df: DataFrame, zones: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add zone attributes, country-year indicators and validity intervals based on the registered years."""
    version_key = ["natural_key", "data_year"]
    validity = with_yearly_validity(
        df.select(*version_key).dropna().distinct(), ["natural_key"]
    )
    enriched = _join_zone_catalogue(
        null_safe_join(df, validity, version_key, "left"), zones
    )
    return enriched.join(profiles, ["country_code", "data_year"], "left")


def _build_zone_rows(df: DataFrame) -> DataFrame:
    version_key = ["zone_code", "data_year"]
    return df.withColumns(
        {
            "business_key": business_key(*version_key),
            "row_hash": row_hash([*version_key, *ZONE_MEASURES]),
        }
    )


def _build_profile_rows(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "business_key": business_key(
                F.coalesce("country_code", "zone_code"), "data_year"
            ),
            **{name: F.col(source) for name, source in PROFILE_MEASURES.items()},
            **{name: F.lit(share) for name, share in SECTOR_SHARES.items()},
        }
    ).withColumn(
        "row_hash",
        row_hash(["business_key", *PROFILE_MEASURES, "primary_heating_type"]),
    )


def _build_weather_zone_rows(
    df: DataFrame, keys: DataFrame, valid_from: date
) -> DataFrame:
    derived_columns = {
        "business_key": business_key("zone_code", F.lit("weather")),
        "weather_zone_name": F.concat("zone_name", F.lit(" Weather Zone")),
    }
    return (
        df.join(get_latest_zone_ids(keys), "zone_code", "left")
        .withColumns({**derived_columns, **open_ended_validity(valid_from)})
        .withColumn(
            "row_hash",
            row_hash(["weather_zone_name", "bidding_zone_id", *LANDSCAPE_DEFAULTS]),
        )
    )
