"""Full rebuild of the warehouse tables from staging."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import is_feed
from gridloom.functions.times import timestamp_literal, utc_now
from gridloom.functions.values import any_of
from gridloom.operators.joins import join_aggregate, union_all
from gridloom.operators.numbering import generate_unique_id
from gridloom.operators.reshape import align_to_schema, find_uncastable_columns
from gridloom.plans.dimensions.keys import build_date_lookup, members
from gridloom.plans.dimensions.unknown import with_unknown_member
from gridloom.plans.facts.energy import ENERGY_FEEDS
from gridloom.plans.star import (
    DIMENSIONS,
    FACT_IDS,
    FACT_SCHEMA,
    ID_SCHEMA,
    UNKNOWN_ID,
    id_column,
)
from gridloom.sources.inputs import SCHEMAS, Inputs
from gridloom.sources.literals import literal_table
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

_AUDIT_SCHEMA = "row_id bigint, loaded_at timestamp_ntz"

SRC_FEEDS = {
    feed: Table(
        f"src_{feed}",
        f"""
        {_AUDIT_SCHEMA}, ts timestamp_ntz, zone_code string, bidding_zone string, country_code string,
        data_type string, generation_type string, quantity double
        """,
    )
    for feed in ENERGY_FEEDS
}
SRC_WEATHER = Table(
    "src_weather",
    f"""
    {_AUDIT_SCHEMA}, ts timestamp_ntz, subzone_code string, country_code string, temperature_avg double,
    temperature_min double, temperature_max double, humidity double, precipitation double,
    wind_speed double, wind_direction int, air_pressure double, cloud_cover double,
    solar_radiation double, weather_condition string
    """,
)
SRC_CLIMATE = Table(
    "src_climate",
    f"""
    {_AUDIT_SCHEMA}, obs_date date, subzone_code string, subzone_name string, country_code string,
    temperature_max double, temperature_min double, temperature_mean double,
    heating_degree_days double, cooling_degree_days double
    """,
)
SRC_INDICATORS = Table(
    "src_indicators",
    f"""
    {_AUDIT_SCHEMA}, dataset_name string, country_code string, country_name string, time_period string,
    value double
    """,
)
# Facts from a legacy loader have no ``ts``, so the partition date comes from the date dimension.
FACTS = Table(
    "fact_energy_weather",
    f"{_AUDIT_SCHEMA}, fact_date date, {FACT_SCHEMA}",
    time_column="fact_date",
)

TYPED_FACTS = Table(
    "fact_energy_weather_typed",
    f"""
    fact_id bigint, {ID_SCHEMA}, actual_consumption decimal(18,2),
    forecasted_consumption decimal(18,2), generation_amount decimal(18,2),
    capacity_factor decimal(5,2), temperature_avg decimal(5,2), humidity decimal(5,2),
    precipitation decimal(8,2), wind_speed decimal(5,2), wind_direction int,
    cloud_cover decimal(5,2), solar_radiation decimal(8,2), air_pressure decimal(8,2)
    """,
)
OVERFLOWING_FACTS = Table(
    "rejected_facts", f"{SCHEMAS['staged_facts']}, overflowing_columns string"
)


def build_source_tables(
    readings: DataFrame, weather: DataFrame, climate: DataFrame, indicators: DataFrame
) -> dict[Table, DataFrame]:
    """Map each of the six source tables to its staged rows."""
    feeds = {table: readings.filter(is_feed(feed)) for feed, table in SRC_FEEDS.items()}
    return {
        **feeds,
        SRC_WEATHER: weather,
        SRC_CLIMATE: climate,
        SRC_INDICATORS: indicators,
    }


def build_dimension_tables(
    dimensions: Mapping[str, DataFrame],
) -> dict[Table, DataFrame]:
    """Align each staged dimension to its table schema and add the unknown member."""
    return {
        DIMENSIONS[name]: with_unknown_member(
            align_to_schema(df, DIMENSIONS[name].schema), name
        )
        for name, df in dimensions.items()
    }


def loaded_rows(table: Table, staged: DataFrame, load_time: datetime) -> DataFrame:
    """Add a unique row ID and the load timestamp, then align to the table schema."""
    audited = staged.withColumns(
        {"row_id": generate_unique_id(), "loaded_at": timestamp_literal(load_time)}
    )
    return align_to_schema(audited, table.schema)


def rebuild(
    warehouse: Warehouse,
    dimensions: Mapping[str, DataFrame],
    sources: Mapping[Table, DataFrame],
    facts: DataFrame,
    load_time: datetime,
) -> None:
    """Overwrite all fourteen tables atomically, writing facts last. A failure leaves them all unchanged."""
    audited_sources = {
        table: loaded_rows(table, df, load_time) for table, df in sources.items()
    }
    with warehouse.log.run("WAREHOUSE_LOAD") as run, warehouse.atomic():
        row_counts = warehouse.replace_all(
            {**audited_sources, **build_dimension_tables(dimensions)}
        )
        keyed_facts = facts.fillna(UNKNOWN_ID, FACT_IDS)
        row_counts[FACTS] = warehouse.replace(
            FACTS, loaded_rows(FACTS, keyed_facts, load_time)
        )
        run.records = sum(row_counts.values())


def reconcile(warehouse: Warehouse, staged: Mapping[Table, DataFrame]) -> DataFrame:
    """Count staged rows, loaded rows and rows that are or reference the unknown member, per table."""
    id_columns = {table: [id_column(name)] for name, table in DIMENSIONS.items()} | {
        FACTS: FACT_IDS
    }

    def tag_rows(
        table: Table, df: DataFrame, is_loaded: bool, is_unknown: Column
    ) -> DataFrame:
        return df.select(
            F.lit(table.name).alias("table_name"),
            F.lit(is_loaded).alias("is_loaded"),
            is_unknown.alias("is_unknown"),
        )

    # Seed the union with the table names so that empty tables still appear in the result.
    dfs = [
        literal_table(
            warehouse.spark, "table_name string", [[table.name] for table in staged]
        )
    ]
    for table, df in staged.items():
        is_unknown = any_of(
            F.col(name) == UNKNOWN_ID for name in id_columns.get(table, ())
        )
        dfs.append(tag_rows(table, df, False, F.lit(False)))
        dfs.append(tag_rows(table, warehouse.read(table), True, is_unknown))
    return (
        union_all(dfs)
        .groupBy("table_name")
        .agg(
            F.count_if(~F.col("is_loaded")).alias("staged_rows"),
            F.count_if("is_loaded").alias("loaded_rows"),
            F.count_if("is_unknown").alias("unknown_rows"),
        )
    )


def warehouse_rebuild(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Rebuild the dimension, source and fact tables from staging and reconcile their row counts.

    Columns are matched by name. Every dimension gets an unknown member (ID 0), and null foreign keys
    in the facts default to it. A missing staging table is treated as empty. Returns the staged, loaded
    and unknown-member row counts for each of the fourteen tables.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    keys = inputs.read_or_empty("dimension_keys")
    facts = inputs.read_or_empty("staged_facts")
    dimensions = {
        name: members(keys, name).withColumnRenamed("member_id", id_column(name))
        for name in DIMENSIONS
    }
    staging_tables = (
        "energy_readings",
        "weather_hourly",
        "climate_daily",
        "indicator_values",
    )
    sources = build_source_tables(*map(inputs.read_or_empty, staging_tables))
    rebuild(
        warehouse,
        dimensions,
        sources,
        join_aggregate(facts, build_date_lookup(keys), ["date_id"]),
        utc_now(),
    )
    staged_dimensions = {DIMENSIONS[name]: df for name, df in dimensions.items()}
    return reconcile(warehouse, {**staged_dimensions, **sources, FACTS: facts})


def fact_typed_load(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Load staged facts into the decimal-typed table and quarantine rows that overflow.

    Columns are matched by name, and values are rounded half away from zero. If a value overflows its
    target type, the whole row is rejected with the names of the offending columns instead of being
    loaded with a null.
    """
    warehouse = Warehouse.at(spark, output)
    facts = Inputs(spark, folder).read("staged_facts")
    checked = facts.withColumn(
        "overflowing_columns", find_uncastable_columns(facts, TYPED_FACTS.schema)
    )
    is_valid = F.col("overflowing_columns") == ""
    typed = align_to_schema(
        checked.filter(is_valid).fillna(UNKNOWN_ID, FACT_IDS), TYPED_FACTS.schema
    )
    with warehouse.log.run("TYPED_FACT_LOAD") as run:
        row_counts = warehouse.replace_all(
            {TYPED_FACTS: typed, OVERFLOWING_FACTS: checked.filter(~is_valid)}
        )
        run.records = row_counts[TYPED_FACTS]
    logger.info(
        "loaded %d facts and rejected %d", run.records, row_counts[OVERFLOWING_FACTS]
    )
    return warehouse.read(TYPED_FACTS)
