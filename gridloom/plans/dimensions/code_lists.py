"""Static dimensions for generation types and weather conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.plans.star import DIM_GENERATION_TYPE, DIM_WEATHER_CONDITION
from gridloom.sources.literals import literal_table
from gridloom.sources.warehouse import Table

# Market production types: code, name, category, intermittent flag, fuel.
GENERATION_TYPES = (
    ("B01", "Biomass", "Renewable", "No", "Biomass"),
    ("B02", "Fossil Brown coal/Lignite", "Conventional", "No", "Coal"),
    ("B03", "Fossil Coal-derived gas", "Conventional", "No", "Gas"),
    ("B04", "Fossil Gas", "Conventional", "No", "Natural Gas"),
    ("B05", "Fossil Hard coal", "Conventional", "No", "Coal"),
    ("B06", "Fossil Oil", "Conventional", "No", "Oil"),
    ("B09", "Geothermal", "Renewable", "No", "Geothermal"),
    ("B10", "Hydro Pumped Storage", "Renewable", "No", "Hydro"),
    ("B11", "Hydro Run-of-river", "Renewable", "Yes", "Hydro"),
    ("B12", "Hydro Water Reservoir", "Renewable", "No", "Hydro"),
    ("B13", "Marine", "Renewable", "Yes", "Marine"),
    ("B14", "Nuclear", "Nuclear", "No", "Nuclear"),
    ("B15", "Other renewable", "Renewable", "Yes", "Other"),
    ("B16", "Solar", "Renewable", "Yes", "Solar"),
    ("B17", "Waste", "Other", "No", "Waste"),
    ("B18", "Wind Offshore", "Renewable", "Yes", "Wind"),
    ("B19", "Wind Onshore", "Renewable", "Yes", "Wind"),
    ("B20", "Other", "Other", "No", "Other"),
)

# Weather conditions: label, severity, extreme weather flag, extreme weather type.
WEATHER_CONDITIONS = (
    ("Clear", "Mild", "No", "None"),
    ("Partly Cloudy", "Mild", "No", "None"),
    ("Cloudy", "Mild", "No", "None"),
    ("Overcast", "Mild", "No", "None"),
    ("Rain", "Moderate", "No", "None"),
    ("Heavy Rain", "Severe", "Yes", "Precipitation"),
    ("Snow", "Moderate", "No", "None"),
    ("Heavy Snow", "Severe", "Yes", "Precipitation"),
    ("Windy", "Moderate", "No", "None"),
    ("Storm", "Severe", "Yes", "Wind"),
    ("Fog", "Mild", "No", "None"),
    ("Heatwave", "Severe", "Yes", "Temperature"),
    ("Frost", "Moderate", "No", "None"),
    ("Extreme Cold", "Severe", "Yes", "Temperature"),
)


def build_generation_types(spark: SparkSession) -> DataFrame:
    return _build_code_dimension(spark, DIM_GENERATION_TYPE, GENERATION_TYPES)


def build_weather_conditions(spark: SparkSession) -> DataFrame:
    return _build_code_dimension(spark, DIM_WEATHER_CONDITION, WEATHER_CONDITIONS)


def _build_code_dimension(
    spark: SparkSession, table: Table, members: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Build a dimension with list positions as surrogate keys. Append new members to keep keys stable."""
    rows = [(member_id, *member) for member_id, member in enumerate(members, start=1)]
    return literal_table(spark, table.schema, rows)
