"""Electricity market codes and formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.values import percentage

# Feed names as stored in the data_type column.
ACTUAL_LOAD = "actual_load"
FORECAST = "forecast"
GENERATION = "generation"
PRICE = "price"

# Production type codes. Pumped storage (B10) only releases stored energy, so it isn't counted as renewable.
RENEWABLE_TYPES = ("B01", "B09", "B11", "B12", "B13", "B15", "B16", "B18", "B19")
SOLAR_TYPE = "B16"
WIND_TYPES = ("B18", "B19")
OTHER_TYPE = "B20"


def is_feed(*data_types: str) -> Column:
    return F.col("data_type").isin(*data_types)


def is_generation_of(*generation_types: str) -> Column:
    return is_feed(GENERATION) & F.col("generation_type").isin(*generation_types)


def generation_type_or_null() -> Column:
    """Return ``generation_type`` for generation rows and null for other feeds, where it does not apply."""
    return F.when(is_feed(GENERATION), F.col("generation_type"))


def feed_quantity(data_type: str) -> Column:
    """Return ``quantity`` for rows of the given feed and null otherwise."""
    return F.when(is_feed(data_type), F.col("quantity"))


def forecast_deviation(actual: Column, forecast: Column) -> Column:
    """Return the forecast error as a percentage of actual load, or null unless the load is positive."""
    return percentage(forecast - actual, actual)


def extract_country_code(zone_code: Column) -> Column:
    """Extract the two-letter country code from an area code like '10YPL-AREA-----S'; otherwise null."""
    has_country_code = zone_code.rlike(r"\A10Y[A-Za-z]{2}") & zone_code.contains("-")
    return F.when(has_country_code, F.substring(zone_code, 4, 2))


def short_zone_code(zone_code: Column, catalog_short_code: Column) -> Column:
    """Return the catalog's short code, falling back to the country code and then the full zone code."""
    return F.coalesce(catalog_short_code, extract_country_code(zone_code), zone_code)
