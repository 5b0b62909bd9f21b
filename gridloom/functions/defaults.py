"""Default values that replace nulls in published tables, for tools that cannot handle nulls.

Where zero is a plausible measurement, the default is an out-of-range sentinel. Always aggregate
before filling nulls.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

MISSING_VALUE_SENTINEL = -99.99
EARLIEST_DATE = date(1900, 1, 1)

# Per-column overrides of the string type default.
STRING_DEFAULTS = {
    "zone_code": "UNKNOWN",
    "zone_name": "Unknown Zone",
    "weather_zone_name": "Unknown Zone",
    "subzone_name": "Unknown Subzone",
    "weather_condition": "Normal",
    "extreme_weather_type": "None",
    "timezone": "UTC",
    "holiday_name": "",
    "holiday_type": "",
}

# Sentinel values by measure. They also apply to fractional-type columns whose name contains the key.
NUMERIC_DEFAULTS = {
    "temperature": MISSING_VALUE_SENTINEL,
    "humidity": MISSING_VALUE_SENTINEL,
    "precipitation": MISSING_VALUE_SENTINEL,
    "wind_speed": MISSING_VALUE_SENTINEL,
    "wind_direction": -999,
    "cloud_cover": MISSING_VALUE_SENTINEL,
    "solar_radiation": MISSING_VALUE_SENTINEL,
    "air_pressure": MISSING_VALUE_SENTINEL,
    "latitude": -999.99,
    "longitude": -999.99,
    "capacity_factor": MISSING_VALUE_SENTINEL,
    "renewable_percentage": MISSING_VALUE_SENTINEL,
    "per_capita_consumption": MISSING_VALUE_SENTINEL,
    "gdp_per_capita": MISSING_VALUE_SENTINEL,
    "energy_intensity": MISSING_VALUE_SENTINEL,
    "electricity_price_avg": MISSING_VALUE_SENTINEL,
    "avg_income_level": MISSING_VALUE_SENTINEL,
    "unemployment_rate": MISSING_VALUE_SENTINEL,
    "urbanization_rate": MISSING_VALUE_SENTINEL,
    "poverty_by_degree_of_urbanization": MISSING_VALUE_SENTINEL,
    "service_sector": MISSING_VALUE_SENTINEL,
    "industry_sector": MISSING_VALUE_SENTINEL,
    "energy_poverty": MISSING_VALUE_SENTINEL,
    "residential_percentage": MISSING_VALUE_SENTINEL,
    "commercial_percentage": MISSING_VALUE_SENTINEL,
    "industrial_percentage": MISSING_VALUE_SENTINEL,
}


def type_default(field: StructField) -> object:
    """Return the default for a column's data type, with special cases for codes and Yes/No flags."""
    if isinstance(field.dataType, StringType):
        if field.name.startswith("is_"):
            return "No"
        return "UNK" if "code" in field.name else "Unknown"
    if isinstance(field.dataType, NumericType):
        return 0
    if isinstance(field.dataType, BooleanType):
        return False
    if isinstance(field.dataType, DateType | TimestampNTZType | TimestampType):
        return EARLIEST_DATE
    raise TypeError(
        f"{field.name} has no default: its type is {field.dataType.simpleString()}"
    )


def null_default(field: StructField) -> object:
    """Look up a column's fill value by name, falling back to the default for its type."""
    if isinstance(field.dataType, StringType) and field.name in STRING_DEFAULTS:
        return STRING_DEFAULTS[field.name]
    if isinstance(field.dataType, NumericType):
        is_fractional = isinstance(field.dataType, FractionalType)
        for measure, sentinel in NUMERIC_DEFAULTS.items():
            if measure == field.name or (is_fractional and measure in field.name):
                return sentinel
    return type_default(field)


def or_default(field: StructField) -> Column:
    """Return the column with nulls replaced by its default."""
    return F.coalesce(
        field.name, F.lit(null_default(field)).cast(field.dataType)
    ).alias(field.name)
