"""Surrogate key lookups and registration of new dimension members.

``keys`` has the same columns as the ``dimension_keys`` input: ``dimension_name``, ``member_id``,
``natural_key`` and ``data_year``. Duplicate keys resolve to the highest id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.calendar import (
    format_minute_of_day,
    parse_minute_of_day,
    time_id,
)
from gridloom.functions.energy import ACTUAL_LOAD, is_feed
from gridloom.functions.parsing import parse_date
from gridloom.functions.values import or_else
from gridloom.operators.dedupe import last_per_key
from gridloom.operators.joins import asof_join, interval_join, join_aggregate, union_all
from gridloom.operators.merge import missing_rows
from gridloom.operators.numbering import get_max_id, add_sequential_ids
from gridloom.operators.versions import with_yearly_validity
from gridloom.plans.star import UNKNOWN_ID, UNKNOWN_KEY, YEARLY_DIMENSIONS, id_column
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse

KEY_REGISTRY = Table(
    "dimension_keys",
    """
    dimension_name string, member_id bigint, natural_key string, data_year int, category string,
    origin string
    """,
)

NATURAL_KEY = ["dimension_name", "natural_key"]


def members(keys: DataFrame, dimension: str) -> DataFrame:
    """Filter ``keys`` to a single dimension."""
    return keys.filter(F.col("dimension_name") == dimension)


def build_date_lookup(keys: DataFrame) -> DataFrame:
    """Map each ``date_id`` to its ``fact_date``, or to null if its natural key is not a valid date."""
    fact_date = parse_date(F.col("natural_key"))
    return members(keys, "date").select(
        F.col("member_id").alias("date_id"), fact_date.alias("fact_date")
    )


def build_zone_lookup(keys: DataFrame) -> DataFrame:
    """Map each ``bidding_zone_id`` to its ``zone_code``."""
    return members(keys, "bidding_zone").selectExpr(
        "member_id AS bidding_zone_id", "natural_key AS zone_code"
    )


def build_fact_lookup_keys(
    dimensions: Mapping[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Build the key table for fact lookups.

    Like :func:`build_key_table`, but maps each country's profile to all of its zones instead of one.
    """
    country_zones = zones.select(
        "country_code", F.col("zone_code").alias("natural_key")
    )
    profiles = (
        dimensions["socioeconomic_profile"]
        .drop("natural_key")
        .join(country_zones, "country_code")
    )
    return build_key_table({**dimensions, "socioeconomic_profile": profiles})


def build_key_table(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ids and natural keys of the given dimensions into one key table."""
    return union_all(
        df.select(
            F.lit(name).alias("dimension_name"),
            F.col(id_column(name)).alias("member_id"),
            "natural_key",
            *(["data_year"] if name in YEARLY_DIMENSIONS else []),
        )
        for name, df in dimensions.items()
    )


def with_member_ids(df: DataFrame, keys: DataFrame, *dimensions: str) -> DataFrame:
    """Add the surrogate key column of each dimension, using 0 for unmatched rows.

    Yearly dimensions resolve to the latest version in or before the year of ``ts``. No rows are added
    or dropped, and ``df`` may be a streaming DataFrame.
    """
    for dimension in dimensions:
        id_col = id_column(dimension)
        row_key, member_key = _get_join_keys(dimension)
        lookup = (
            members(keys, dimension)
            .withColumn("_key", member_key)
            .dropna(subset="_key")
        )
        df = df.withColumn("_key", row_key)
        if dimension in YEARLY_DIMENSIONS:
            versions = (
                lookup.filter(F.col("data_year").isNotNull())
                .groupBy("_key", F.col("data_year").alias("_since"))
                .agg(F.max("member_id").alias(id_col))
            )
            df = asof_join(df, versions, ["_key"], F.year("ts"), "_since")
        else:
            df = join_aggregate(
                df,
                lookup.groupBy("_key").agg(F.max("member_id").alias(id_col)),
                ["_key"],
            )
        df = df.withColumn(id_col, or_else(id_col, UNKNOWN_ID)).drop("_key", "_since")
    return df


def _get_join_keys(dimension: str) -> tuple[Column, Column]:
    """Return the join key expressions for the input rows and the dimension members.

    Parsing the keys of the small date and time dimensions avoids formatting a timestamp per input row.
    """
    natural_key = F.col("natural_key")
    if dimension == "date":
        return F.to_date("ts"), parse_date(natural_key)
    if dimension == "time":
        return time_id("ts"), parse_minute_of_day(natural_key)
    if dimension in ("generation_type", "weather_condition"):
        return F.col(dimension), natural_key
    return F.col("zone_code"), natural_key


def get_latest_zone_ids(keys: DataFrame) -> DataFrame:
    """Return the ``bidding_zone_id`` of each zone's latest version, treating a null year as the oldest."""
    sort_key = F.struct("data_year", "member_id")
    return last_per_key(
        members(keys, "bidding_zone"), ["natural_key"], sort_key
    ).select(
        F.col("natural_key").alias("zone_code"),
        F.col("member_id").alias("bidding_zone_id"),
    )


def extract_natural_keys(readings: DataFrame) -> DataFrame:
    """Return the distinct natural keys in the readings, deduplicating before formatting them."""
    times = (
        readings.select("ts")
        .distinct()
        .select(
            F.to_date("ts").cast("string").alias("date"),
            format_minute_of_day(time_id("ts")).alias("time"),
        )
    )
    codes = readings.select(
        F.col("zone_code").alias("bidding_zone"), "generation_type"
    ).distinct()
    natural_keys = union_all(
        df.unpivot([], None, *NATURAL_KEY) for df in (times, codes)
    )
    return natural_keys.dropna().distinct()


def register_new_keys(keys: DataFrame, readings: DataFrame) -> DataFrame:
    """Extend ``keys`` with a member per new natural key and, if missing, each dimension's unknown member."""
    missing_keys = missing_rows(extract_natural_keys(readings), keys, NATURAL_KEY)
    new_keys = add_sequential_ids(
        missing_keys, NATURAL_KEY, "member_id", after=get_max_id(keys, "member_id")
    )
    registered_keys = union_all(
        [
            keys.withColumn("origin", F.lit("existing")),
            new_keys.withColumn("origin", F.lit("new")),
        ]
    )
    unknown_members = (
        registered_keys.groupBy("dimension_name")
        .agg(F.bool_or(F.col("member_id") == UNKNOWN_ID).alias("has_unknown"))
        .filter(~F.col("has_unknown"))
        .select(
            "dimension_name",
            F.lit(UNKNOWN_ID).alias("member_id"),
            F.lit(UNKNOWN_KEY).alias("natural_key"),
            F.lit("unknown").alias("origin"),
        )
    )
    return union_all([registered_keys, unknown_members])


def dimension_key_extension(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Register the dates, times, zones and types that appear in the readings but not in the dimensions.

    The first run seeds the registry from the input keys. Later runs extend it, so ids stay stable.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    is_seeded = warehouse.exists(KEY_REGISTRY)
    keys = warehouse.read(KEY_REGISTRY) if is_seeded else inputs.read("dimension_keys")
    warehouse.replace(
        KEY_REGISTRY, register_new_keys(keys, inputs.read("energy_readings"))
    )
    return warehouse.read(KEY_REGISTRY).drop("category")


def zone_version_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each load reading's zone version by data year and by validity interval, and compare the two.

    A year's values only become valid the following January, so the lookup by year can return a version
    that is not valid yet.
    """
    inputs = Inputs(spark, folder)
    keys = inputs.read("dimension_keys")
    versions = (
        members(keys, "bidding_zone")
        .filter(F.col("data_year").isNotNull())
        .groupBy(F.col("natural_key").alias("zone_code"), "data_year")
        .agg(F.max("member_id").alias("member_id"))
    )
    load_readings = inputs.read("energy_readings").filter(is_feed(ACTUAL_LOAD))
    valid_id = or_else("member_id", UNKNOWN_ID)
    return interval_join(
        with_member_ids(load_readings, keys, "bidding_zone"),
        with_yearly_validity(versions, ["zone_code"]),
        ["zone_code"],
        F.to_date("ts").between(F.col("valid_from"), F.col("valid_to")),
    ).select(
        "reading_id",
        "zone_code",
        "ts",
        F.col("bidding_zone_id").alias("asof_member_id"),
        valid_id.alias("valid_member_id"),
        "valid_from",
        "valid_to",
        (F.col("bidding_zone_id") == valid_id).alias("rules_agree"),
    )
