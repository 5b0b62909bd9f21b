"""Load repaired and classified profiles as a dimension, along with the facts that reference it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.defaults import type_default
from gridloom.functions.values import business_key, or_else
from gridloom.operators.joins import asof_join, join_aggregate, union_all
from gridloom.operators.numbering import hashed_id
from gridloom.plans.dimensions.keys import build_date_lookup, build_zone_lookup
from gridloom.plans.dimensions.zones import PROFILE_MEASURES
from gridloom.plans.indicators.profiles import (
    FALLBACKS,
    get_country_defaults,
    build_profiles,
    repair_profiles,
)
from gridloom.plans.quality.integrity import UnresolvedKeys
from gridloom.plans.star import UNKNOWN_ID
from gridloom.sources.inputs import SCHEMAS, Inputs
from gridloom.sources.literals import literal_table, struct_type
from gridloom.sources.warehouse import Output, Table, Warehouse

PROFILE_ID = "socioeconomic_profile_id"
CLASSIFIED_PROFILES = Table(
    "dim_classified_profile",
    f"""
    {PROFILE_ID} bigint, country_code string, data_year int, profile_name string, avg_income_level double,
    unemployment_rate double, urbanization_rate double, service_sector double, industry_sector double,
    energy_poverty double, household_size double, primary_heating_type string
    """,
)
PROFILED_FACTS = Table("fact_profiled", SCHEMAS["staged_facts"])

# Class and defaults for countries with no indicators. Their default household size is lower than
# the one used to impute a missing value.
STANDARD_CLASS = "Standard"
STANDARD_FALLBACKS = {**FALLBACKS, "household_size": ("default_household", 2.0)}


def build_classified_profiles(
    indicators: DataFrame, zones: DataFrame, run_date: date
) -> DataFrame:
    """Build repaired profiles for the countries in the zone catalogue.

    Countries with no indicators get a standard profile for the run year. Null measures default to 0.
    """
    repaired_profiles = repair_profiles(build_profiles(indicators, zones), zones).join(
        zones, "country_code", "left_semi"
    )
    standard_profiles = (
        get_country_defaults(zones)
        .join(repaired_profiles, "country_code", "left_anti")
        .select(
            "country_code",
            F.lit(run_date.year).alias("data_year"),
            F.lit(STANDARD_CLASS).alias("profile_name"),
            *(
                or_else(column, default).alias(name)
                for name, (column, default) in STANDARD_FALLBACKS.items()
            ),
        )
    )
    measures = {name: or_else(source, 0.0) for name, source in PROFILE_MEASURES.items()}
    surrogate_key = hashed_id(business_key("country_code", "data_year"))
    return union_all([repaired_profiles, standard_profiles]).withColumns(
        {**measures, PROFILE_ID: surrogate_key}
    )


def with_profiles(
    facts: DataFrame, dimension_keys: DataFrame, zones: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Assign each fact its country's latest profile ID as of the fact's year, or the unknown member (0)."""
    country_lookup = (
        build_zone_lookup(dimension_keys)
        .join(zones, "zone_code")
        .select("bidding_zone_id", "country_code")
    )
    enriched_facts = join_aggregate(
        join_aggregate(facts.drop(PROFILE_ID), country_lookup, ["bidding_zone_id"]),
        build_date_lookup(dimension_keys),
        ["date_id"],
    )
    profile_versions = profiles.select("country_code", "data_year", PROFILE_ID)
    profiled_facts = asof_join(
        enriched_facts,
        profile_versions,
        ["country_code"],
        F.year("fact_date"),
        "data_year",
    )
    return profiled_facts.fillna(UNKNOWN_ID, [PROFILE_ID])


def profile_star_load(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    run_date: date = date(2024, 8, 1),
) -> DataFrame:
    """Publish the profile dimension, assign profile IDs to the staged facts, and count facts per profile.

    All zones in a country share its profiles. A catalogue country with no indicators gets a standard profile
    built from its defaults, valid from the run year. Other fact columns are unchanged. Neither table is
    published unless the dimension's IDs are unique and every fact's profile ID resolves.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    schema = CLASSIFIED_PROFILES.schema
    with warehouse.log.run("PROFILE_STAR_LOAD") as run, warehouse.atomic():
        zones = inputs.read("bidding_zones")
        classified = build_classified_profiles(
            inputs.read_or_empty("indicator_values"), zones, run_date
        )
        unknown_member = literal_table(
            spark, schema, [list(map(type_default, struct_type(schema)))]
        )
        row_count = warehouse.replace(
            CLASSIFIED_PROFILES,
            CLASSIFIED_PROFILES.conform(classified).union(unknown_member),
        )
        profile_dim = warehouse.read(CLASSIFIED_PROFILES)
        if profile_dim.select(PROFILE_ID).distinct().count() != row_count:
            raise ValueError("two profiles have the same id")

        profiles = profile_dim.filter(F.col(PROFILE_ID) != UNKNOWN_ID)
        facts = with_profiles(
            inputs.read("staged_facts"), inputs.read("dimension_keys"), zones, profiles
        )
        run.records = warehouse.replace(PROFILED_FACTS, facts)
        fact_counts = (
            warehouse.read(PROFILED_FACTS)
            .groupBy(PROFILE_ID)
            .agg(F.count("*").alias("fact_rows"))
        )
        if orphan := fact_counts.join(profile_dim, PROFILE_ID, "left_anti").first():
            raise UnresolvedKeys(f"no member has the {PROFILE_ID} {orphan[PROFILE_ID]}")
    return profiles.join(fact_counts, PROFILE_ID, "left").fillna(0, ["fact_rows"])
