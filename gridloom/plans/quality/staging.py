"""Profiling of staging tables: row counts, null counts and value ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from gridloom.functions.values import first_match, or_else, percentage
from gridloom.operators.joins import union_all
from gridloom.operators.profiling import count_nulls, profile_columns
from gridloom.sources.inputs import SCHEMAS, Inputs

STAGED_SERIES = (
    "energy_readings",
    "weather_hourly",
    "climate_daily",
    "indicator_values",
)

# SQL type mappings: integers by exclusive upper bound, other types by Spark type name.
INTEGER_TYPES = ((2**7, "TINYINT"), (2**15, "SMALLINT"), (2**31, "INT"))
FIXED_TYPES = {
    "double": "DECIMAL(15,2)",
    "timestamp_ntz": "DATETIME2",
    "timestamp": "DATETIME2",
    "date": "DATE",
    "boolean": "BIT",
}
MIN_TEXT_WIDTH = 50
MIN_TEXT_WIDTHS = {"country_name": 100}
MAX_TEXT_WIDTH = 500


def suggest_type(field: StructField) -> dict[str, Column]:
    """Build aggregate expressions for a column's maximum value or length and its suggested SQL type."""
    max_value, max_length = F.lit(None), F.lit(None)
    if isinstance(field.dataType, IntegralType):
        max_value = F.max(field.name)
        suggested_type = first_match(
            ((max_value < bound, name) for bound, name in INTEGER_TYPES), "BIGINT"
        )
    elif isinstance(field.dataType, StringType):
        max_length = F.max(F.length(field.name))
        width = F.greatest(
            max_length, F.lit(MIN_TEXT_WIDTHS.get(field.name, MIN_TEXT_WIDTH))
        )
        suggested_type = F.format_string(
            "NVARCHAR(%d)", F.least(width, F.lit(MAX_TEXT_WIDTH))
        )
    else:
        type_name = field.dataType.simpleString()
        suggested_type = F.lit(FIXED_TYPES.get(type_name, type_name.upper()))
    return {
        "max_value": max_value.cast("long"),
        "max_length": max_length.cast("int"),
        "suggested_type": suggested_type,
    }


def staging_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each input table's row count and whether it exists, as a pre-load check.

    A missing table has a count of 0 and doesn't fail the job.
    """
    inputs = Inputs(spark, folder)
    return union_all(
        inputs.read_or_empty(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(inputs.has(name)).alias("is_present"),
            F.count("*").alias("row_count"),
        )
        for name in SCHEMAS
    )


def column_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the narrowest suitable SQL type for every staged column.

    Integers are sized by their maximum value and strings by their maximum length. Intended for
    exporting the tables to a relational database.
    """
    inputs = Inputs(spark, folder)
    tables = {name: inputs.read(name) for name in (*STAGED_SERIES, "process_events")}
    return profile_columns(tables, suggest_type)


def staging_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in every column of every staging table.

    Each table is scanned once. Empty strings, zeros and sentinel values don't count as nulls.
    """
    inputs = Inputs(spark, folder)
    null_counts = count_nulls(
        {name: inputs.read(name) for name in (*STAGED_SERIES, "staged_facts")}
    )
    return null_counts.withColumns(
        {
            "null_percentage": or_else(
                percentage(F.col("null_count"), F.col("row_count")), 0.0
            ),
            "is_complete": F.col("null_count") == 0,
        }
    )


def staging_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise staged row counts, source counts and time ranges per table, country and series type.

    Row counts include duplicates. A source is a zone or a weather site, so the source count reveals
    countries that are missing one.
    """
    inputs = Inputs(spark, folder)

    def read_feed(
        table: str,
        source_column: str,
        time_column: str,
        value_column: str,
        *type_columns: str,
    ) -> DataFrame:
        return inputs.read(table).select(
            F.lit(table).alias("table_name"),
            "country_code",
            *type_columns,
            F.col(source_column).alias("source"),
            F.col(time_column).cast("timestamp_ntz").alias("ts"),
            F.col(value_column).alias("value"),
        )

    feeds = [
        read_feed(
            "energy_readings",
            "zone_code",
            "ts",
            "quantity",
            "data_type",
            "generation_type",
        ),
        read_feed("weather_hourly", "subzone_code", "ts", "temperature_avg"),
        read_feed("climate_daily", "subzone_code", "obs_date", "temperature_mean"),
    ]
    return (
        union_all(feeds)
        .groupBy("table_name", "country_code", "data_type", "generation_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("rows_with_value"),
            F.count_distinct("source").alias("sources"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
