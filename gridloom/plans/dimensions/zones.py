"""The three versioned dimensions: bidding zones, weather zones and socio-economic profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.economy import DEFAULT_HEATING
from gridloom.functions.values import business_key, or_else, row_hash
from gridloom.operators.numbering import add_sequential_ids
from gridloom.operators.versions import open_ended_validity, with_yearly_validity
from gridloom.plans.dimensions.keys import get_latest_zone_ids
from gridloom.plans.dimensions.unknown import with_unknown_member
from gridloom.plans.indicators.profiles import read_profiles
from gridloom.sources.inputs import Inputs

# Members without yearly indicators are valid from the warehouse start date.
FIRST_VALID_DATE = date(2020, 1, 1)

ZONE_MEASURES = (
    "population",
    "gdp_per_capita",
    "energy_intensity",
    "electricity_price_avg",
)

# Maps each profile measure to its source column in the integrated indicators.
PROFILE_MEASURES = {
    "population": "population",
    "avg_income_level": "gdp_per_capita",
    "unemployment_rate": "unemployment_rate",
    "urbanization_rate": "poverty_by_degree_of_urbanization",
    "service_sector": "service_sector",
    "industry_sector": "industry_sector",
    "energy_poverty": "energy_poverty",
    "household_size": "household_size",
}

# Assumed split of consumption by sector; no indicator provides it.
SECTOR_SHARES = {
    "residential_percentage": 30.0,
    "commercial_percentage": 25.0,
    "industrial_percentage": 45.0,
}

# Landscape attributes of a weather zone, with defaults for values missing from the zone catalogue.
LANDSCAPE_DEFAULTS = {
    "climate_zone": "Unknown",
    "elevation_avg": 0.0,
    "coastal_proximity": "Unknown",
    "urbanization_level": "Unknown",
}

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def zone_versions(zones: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one version per zone and profile year, or a single version if its country has no profiles.

    Validity intervals are computed per country, before the join to zones fans out the rows.
    """
    measures = profiles.select("country_code", "data_year", *ZONE_MEASURES)
    validity = {
        name: F.coalesce(name, default)
        for name, default in open_ended_validity(FIRST_VALID_DATE).items()
    }
    return (
        zones.select(
            "zone_code", "zone_name", "country_code", "control_area", "timezone"
        )
        .join(with_yearly_validity(measures, ["country_code"]), "country_code", "left")
        .withColumns(
            {**{name: _normalise_measure(name) for name in ZONE_MEASURES}, **validity}
        )
        .withColumns(
            {
                "natural_key": F.col("zone_code"),
                "business_key": business_key("zone_code", "data_year"),
                "row_hash": row_hash(["zone_code", "data_year", *ZONE_MEASURES]),
            }
        )
    )


def build_profile_versions(profiles: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one version per profile, linked to its country's highest zone code.

    Countries without zones are excluded.
    """
    max_zone_codes = zones.groupBy("country_code").agg(
        F.max("zone_code").alias("zone_code")
    )
    heating_type = or_else(F.nullif("primary_heating_type", F.lit("")), DEFAULT_HEATING)
    versions = profiles.join(max_zone_codes, "country_code").select(
        business_key("country_code", "data_year").alias("business_key"),
        "country_code",
        "zone_code",
        "data_year",
        *(
            _normalise_measure(source).alias(name)
            for name, source in PROFILE_MEASURES.items()
        ),
        *(F.lit(share).alias(name) for name, share in SECTOR_SHARES.items()),
        heating_type.alias("primary_heating_type"),
    )
    return with_yearly_validity(versions, ["country_code"]).withColumns(
        {
            "natural_key": F.col("zone_code"),
            "row_hash": row_hash(
                ["business_key", *PROFILE_MEASURES, "primary_heating_type"]
            ),
        }
    )


def build_weather_zones(
    zones: DataFrame, zone_ids: DataFrame, valid_from: date
) -> DataFrame:
    """Build one current weather zone per bidding zone, looking up ``bidding_zone_id`` in ``zone_ids``."""
    return (
        zones.join(zone_ids, "zone_code", "left")
        .select(
            F.col("zone_code").alias("natural_key"),
            business_key("zone_code", F.lit("weather")).alias("business_key"),
            F.concat("zone_name", F.lit(" Weather Zone")).alias("weather_zone_name"),
            or_else("bidding_zone_id", 0).alias("bidding_zone_id"),
            *(
                or_else(name, default).alias(name)
                for name, default in LANDSCAPE_DEFAULTS.items()
            ),
        )
        .withColumn(
            "row_hash",
            row_hash(["weather_zone_name", "bidding_zone_id", *LANDSCAPE_DEFAULTS]),
        )
        .withColumns(open_ended_validity(valid_from))
    )


def dim_zone_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the zone dimension, with one version per indicator year and contiguous validity intervals.

    Each version holds its country's measures for that year and is valid from the following January,
    when they become available. Missing measures default to 0. A zone without indicators gets a single
    version valid from 2020.
    """
    inputs = Inputs(spark, folder)
    return zone_versions(inputs.read("bidding_zones"), read_profiles(inputs)).select(
        "business_key",
        "zone_code",
        "zone_name",
        "country_code",
        "timezone",
        "data_year",
        *ZONE_MEASURES,
        *VALIDITY_COLUMNS,
        "row_hash",
    )


def dim_profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the profile dimension, with each year's measures valid from the following January.

    There is one version per country and year, linked to a single zone to avoid fan-out in countries
    with several zones. Countries without zones are excluded, and missing measures default to 0.
    """
    inputs = Inputs(spark, folder)
    versions = build_profile_versions(
        read_profiles(inputs), inputs.read("bidding_zones")
    )
    return versions.drop("natural_key", "row_hash")


def dim_weather_zone_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weather zone dimension, linked to the latest version of each bidding zone.

    Returns one row per zone, with sequential ids from 1 in zone code order, plus the unknown member
    (id 0). A zone without a registered version references the unknown bidding zone.
    """
    inputs = Inputs(spark, folder)
    zone_ids = get_latest_zone_ids(inputs.read("dimension_keys"))
    weather_zones = build_weather_zones(
        inputs.read("bidding_zones"), zone_ids, FIRST_VALID_DATE
    )
    zones_with_ids = add_sequential_ids(
        weather_zones, ["natural_key"], "weather_zone_id"
    )
    return with_unknown_member(zones_with_ids, "weather_zone").select(
        "weather_zone_id",
        "business_key",
        "weather_zone_name",
        "bidding_zone_id",
        *LANDSCAPE_DEFAULTS,
    )


def _normalise_measure(name: str) -> Column:
    """Replace null with 0. Adding 0.0 also converts -0.0 to 0.0, as the sign would change the row hash."""
    return or_else(name, 0.0) + 0.0
