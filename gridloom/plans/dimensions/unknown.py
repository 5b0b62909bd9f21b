"""The unknown member (id 0), referenced by facts that have no matching dimension row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gridloom.functions.defaults import type_default
from gridloom.operators.versions import END_OF_TIME
from gridloom.plans.star import DIMENSIONS, UNKNOWN_ID, UNKNOWN_KEY, id_column
from gridloom.sources.literals import literal_table, struct_type

# Attribute values for the unknown member that override the data type defaults.
UNKNOWN_ATTRIBUTES = {
    "natural_key": UNKNOWN_KEY,
    "business_key": UNKNOWN_KEY,
    "zone_code": UNKNOWN_KEY,
    "timezone": "UTC",
    "holiday_name": "None",
    "holiday_type": "None",
    "extreme_weather_type": "None",
    "valid_to": END_OF_TIME,
    "is_current": "Yes",
}


def with_unknown_member(df: DataFrame, dimension: str) -> DataFrame:
    """Add the unknown member to a dimension if it is not already present."""
    table = DIMENSIONS[dimension]
    id_col = id_column(dimension)
    attributes = [_get_unknown_attribute(field) for field in struct_type(table.schema)]
    unknown_member = literal_table(df.sparkSession, table.schema, [attributes])
    existing_unknown = df.filter(F.col(id_col) == UNKNOWN_ID).select(id_col)
    return table.conform(df).unionByName(
        unknown_member.join(existing_unknown, id_col, "left_anti")
    )


def _get_unknown_attribute(field: StructField) -> object:
    return UNKNOWN_ATTRIBUTES.get(field.name, type_default(field))
