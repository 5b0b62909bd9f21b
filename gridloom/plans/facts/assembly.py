"""Assemble the energy and weather fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.operators.joins import materialize_lookup, join_aggregate
from gridloom.plans.dimensions.keys import with_member_ids
from gridloom.plans.facts.energy import (
    PLANT_KEY,
    derived_metrics,
    per_capita_metrics,
    get_latest_populations,
    roll_up_deliveries,
    with_capacity,
    with_population,
    with_zone_generation,
)
from gridloom.plans.facts.weather import enrich_weather
from gridloom.plans.star import (
    DIMENSIONS,
    FACT_IDS,
    FACT_KEY,
    FACT_MEASURES,
    FACT_SCHEMA,
)
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Table, Warehouse, period_start

STAGED_FACTS = Table(
    "staging_fact_energy_weather", FACT_SCHEMA, time_column="ts", codec="zstd"
)

ROWS_PER_SORT_PARTITION = 1_000_000
PLANT_YEAR_KEY = (*PLANT_KEY, "country_code", "year")
CALENDAR_DIMENSIONS = ("date", "time")
PLANT_DIMENSIONS = [
    name
    for name in DIMENSIONS
    if name not in (*CALENDAR_DIMENSIONS, "weather_condition")
]


def assemble_facts(
    rolled_up: DataFrame, weather: DataFrame, indicators: DataFrame, keys: DataFrame
) -> DataFrame:
    """Build one fact per energy row and weather site in its country, or a single fact if none matches.

    ``rolled_up`` has one row per timestamp, zone and type, and ``weather`` has one enriched row per
    site and timestamp. Measures and keys are added to each side before the join fans out the rows.
    This is cheaper and keeps shares independent of the number of sites. Missing measures and ids
    default to 0.

    The energy rows are repartitioned on the join key before the lookup columns are added, to keep the
    shuffle small. The output is already ordered by month, so writing it needs no extra sort.
    """
    energy, populations, key_lookup = run_together(
        rolled_up.sparkSession,
        [
            lambda: materialize(with_zone_generation(rolled_up), codec="zstd"),
            lambda: materialize_lookup(get_latest_populations(indicators)),
            lambda: materialize_lookup(keys),
        ],
    )
    energy_key = _weather_join_key("ts", "country_code")
    weather_key = _weather_join_key("observed_at", "observed_in")
    partitioned = energy.repartition(
        _estimate_sort_partitions(energy), *energy_key
    ).withColumn("year", F.year("ts"))
    enriched = join_aggregate(
        partitioned,
        materialize_lookup(_build_plant_year_lookup(energy, populations, key_lookup)),
        PLANT_YEAR_KEY,
    )
    observations = with_member_ids(
        weather, key_lookup, "weather_condition"
    ).withColumnsRenamed({"ts": "observed_at", "country_code": "observed_in"})
    return (
        with_member_ids(enriched, key_lookup, *CALENDAR_DIMENSIONS)
        .withColumns({**derived_metrics(), **per_capita_metrics()})
        .join(
            observations,
            [left == right for left, right in zip(energy_key, weather_key)],
            "left",
        )
        .select(*FACT_KEY, *FACT_IDS, *FACT_MEASURES)
        .fillna(0)
    )


def build_facts_from_staging(
    inputs: Inputs, readings: DataFrame, weather: DataFrame, climate: DataFrame
) -> DataFrame:
    """Build facts from staged data, using the indicators and dimension keys from ``inputs``."""
    return assemble_facts(
        roll_up_deliveries(readings, _estimate_sort_partitions(readings)),
        enrich_weather(weather, climate),
        inputs.read("indicator_values"),
        inputs.read("dimension_keys"),
    )


def read_staged_series(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the energy readings, hourly weather and daily climate. The last two are empty if missing."""
    return inputs.read("energy_readings"), *map(
        inputs.read_or_empty, ("weather_hourly", "climate_daily")
    )


def fact_build(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Build the fact table from staging: energy, weather per site, measures and seven dimension keys.

    The grain is one row per timestamp, zone, generation type and weather site in the zone's country.
    Energy rows without matching weather appear once, so the job also runs without the weather tables.
    Consumption is repeated across types and sites, so it must not be summed across them. Missing
    measures and ids default to 0.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    with warehouse.log.run("FACT_PROCESSING") as run:
        run.records = warehouse.replace(
            STAGED_FACTS, build_facts_from_staging(inputs, *read_staged_series(inputs))
        )
    return warehouse.read(STAGED_FACTS)


def _build_plant_year_lookup(
    energy: DataFrame, populations: DataFrame, keys: DataFrame
) -> DataFrame:
    """Look up capacity, population and dimension ids once per plant and year instead of once per row."""
    plant_years = energy.groupBy(
        *PLANT_KEY, "country_code", F.year("ts").alias("year")
    ).agg(
        F.min("ts").alias("ts"), F.max("generation_amount").alias("generation_amount")
    )
    enriched = with_member_ids(
        with_population(with_capacity(plant_years), populations),
        keys,
        *PLANT_DIMENSIONS,
    )
    return enriched.drop("ts", "generation_amount", "population_year")


def _estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions needed to sort ``df`` in memory.

    Uses the row count, because Spark would size the partitions by the much smaller compressed size.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() // ROWS_PER_SORT_PARTITION + 1,
    )


def _weather_join_key(ts_col: str, country_col: str) -> list[Column]:
    """Return the energy-to-weather join key. The month is included only to order the output."""
    return [period_start(ts_col, "month"), F.col(ts_col), F.col(country_col)]
