"""Market facts: load, generation and price per zone and timestamp, maintained by incremental merges.

Unlike the star schema's fact table, this one is never rebuilt. Its date and time keys are derived from
the timestamp, so they need no dimension lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.functions.calendar import date_id, time_id
from gridloom.functions.energy import (
    ACTUAL_LOAD,
    FORECAST,
    GENERATION,
    PRICE,
    feed_quantity,
    is_feed,
    generation_type_or_null,
)
from gridloom.functions.times import DateRange, hour_start
from gridloom.operators.dedupe import first_per_key
from gridloom.operators.merge import (
    append_missing,
    append_numbered,
    merge_fill_nulls,
    merge,
    rewrite_touched,
)
from gridloom.plans.dimensions import calendar
from gridloom.plans.dimensions.keys import members
from gridloom.plans.series import READING_KEY
from gridloom.plans.star import DIM_DATE, DIM_TIME
from gridloom.sources.inputs import Inputs, filter_with_id_pruning
from gridloom.sources.warehouse import Output, Table, Warehouse

MARKET_FACTS = Table(
    "fact_market",
    """
    zone_code string, ts timestamp_ntz, generation_type string, date_id int, time_id int,
    actual_consumption double, forecasted_consumption double, temperature_avg double,
    generation_amount double, electricity_price double
    """,
    key=("ts", "zone_code", "generation_type"),
    time_column="ts",
)
MARKET_DATES = Table("dim_market_date", DIM_DATE.schema, key=("date_id",))
MARKET_TIMES = Table("dim_market_time", DIM_TIME.schema, key=("time_id",))
MARKET_ZONES = Table(
    "dim_market_zone",
    "zone_id bigint, zone_code string, zone_name string, country_code string, timezone string",
    key=("zone_code",),
)

DAILY_LOOKBACK_DAYS = 7
LOAD_MEASURES = ("actual_consumption", "forecasted_consumption", "temperature_avg")


@dataclass(frozen=True)
class Catalogues:
    """Reference tables used to filter readings and to choose the site that supplies their temperature."""

    zones: DataFrame
    sites: DataFrame
    keys: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> Catalogues:
        return cls(
            *map(inputs.read, ("bidding_zones", "weather_sites", "dimension_keys"))
        )


def deduplicate_readings(deliveries: DataFrame, order: Column | str) -> DataFrame:
    """Keep the first delivery of each reading. ``generation_type`` is ignored for non-generation feeds."""
    return first_per_key(
        deliveries.withColumn("generation_type", generation_type_or_null()),
        READING_KEY,
        order,
    )


def deduplicate_hourly_observations(
    observations: DataFrame, order: Column | str
) -> DataFrame:
    """Keep the first observation per site and ``hour_start``."""
    hourly_observations = observations.withColumn("hour_start", hour_start("ts"))
    return first_per_key(hourly_observations, ["hour_start", "subzone_code"], order)


def build_fact_changes(
    readings: DataFrame, hours: DataFrame, catalogues: Catalogues
) -> DataFrame:
    """Filter readings to known zones and generation types, and join the temperature to each load row.

    Each country uses the temperature of the site with the lowest ``subzone_code``.
    """
    zones = catalogues.zones.select("zone_code", "country_code")
    known_zone_readings = readings.select(*READING_KEY, "quantity").join(
        zones, "zone_code"
    )
    representative_sites = catalogues.sites.groupBy("country_code").agg(
        F.min("subzone_code").alias("subzone_code")
    )
    temperatures = hours.select("subzone_code", "hour_start", "temperature_avg").join(
        representative_sites, "subzone_code"
    )
    loads = (
        known_zone_readings.filter(is_feed(ACTUAL_LOAD, FORECAST))
        .groupBy("ts", "zone_code", "country_code")
        .agg(
            F.max(feed_quantity(ACTUAL_LOAD)).alias("actual_consumption"),
            F.max(feed_quantity(FORECAST)).alias("forecasted_consumption"),
        )
        .withColumns({"data_type": F.lit(ACTUAL_LOAD), "hour_start": hour_start("ts")})
        .join(temperatures, ["country_code", "hour_start"], "left")
    )
    known_types = members(catalogues.keys, "generation_type").select(
        F.col("natural_key").alias("generation_type")
    )
    generation = known_zone_readings.filter(is_feed(GENERATION)).join(
        known_types, "generation_type", "left_semi"
    )
    return (
        generation.unionByName(known_zone_readings.filter(is_feed(PRICE)))
        .unionByName(loads, allowMissingColumns=True)
        .select(*READING_KEY, "quantity", *LOAD_MEASURES)
    )


def apply_fact_changes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Fill in missing load measures, upsert generation, and then upsert prices.

    A price updates all rows of its zone and timestamp, or is inserted if none exist. Prices and forecasts
    are published a day ahead, so their row must still accept the actual load and temperature later.
    """
    merge_key = ["ts", "zone_code"]
    has_type = F.col("generation_type").isNotNull()
    loads = changes.filter(is_feed(ACTUAL_LOAD)).select(*merge_key, *LOAD_MEASURES)
    generation = changes.filter(is_feed(GENERATION)).select(
        *MARKET_FACTS.key, F.col("quantity").alias("generation_amount")
    )
    prices = changes.filter(is_feed(PRICE)).select(
        *merge_key, F.col("quantity").alias("electricity_price")
    )
    merged_facts = merge_fill_nulls(
        facts.filter(~has_type), loads, merge_key
    ).unionByName(
        merge(facts.filter(has_type), generation, MARKET_FACTS.key).drop("action")
    )
    return merge(merged_facts, prices, merge_key).withColumns(
        {"date_id": date_id("ts"), "time_id": time_id("ts")}
    )


def merge_market_facts(
    warehouse: Warehouse, readings: DataFrame, hours: DataFrame, catalogues: Catalogues
) -> None:
    """Atomically merge deduplicated readings into the fact table and its dimensions."""
    with warehouse.log.run("FACT_MERGE") as run, warehouse.atomic():
        changes = build_fact_changes(readings, hours, catalogues)
        dates = calendar.describe_dates(calendar.get_distinct_dates(readings))
        times = calendar.describe_times(calendar.get_distinct_times(readings))
        run.records, *_ = run_together(
            warehouse.spark,
            [
                partial(
                    rewrite_touched,
                    warehouse,
                    MARKET_FACTS,
                    changes,
                    apply_fact_changes,
                ),
                partial(append_missing, warehouse, MARKET_DATES, dates),
                partial(append_missing, warehouse, MARKET_TIMES, times),
                partial(
                    append_numbered,
                    warehouse,
                    MARKET_ZONES,
                    catalogues.zones,
                    "zone_id",
                ),
            ],
        )


def fact_merge_run(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    dates: DateRange | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Merge staged load, generation and prices into the market facts.

    Uses the first delivery of each reading, for known zones and generation types. Loads are inserted
    with their country's temperature, or fill null measures in the existing row. Generation is
    upserted, and a price is set on all rows of its zone and timestamp. New dates, times and zones are
    appended to their dimensions. If anything fails, no table changes.

    Processes ``dates`` if given. With only a ``run_date``, runs the daily load for the week up to that date.
    With neither, processes the full history.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    readings = inputs.read("energy_readings")
    weather = inputs.read("weather_hourly")
    if dates or run_date:
        in_range = (dates or DateRange.up_to(run_date, DAILY_LOOKBACK_DAYS)).contains(
            F.col("ts")
        )
        readings = filter_with_id_pruning(readings, in_range, "reading_id")
        weather = filter_with_id_pruning(weather, in_range, "obs_id")
    merge_market_facts(
        warehouse,
        deduplicate_readings(readings, "reading_id"),
        deduplicate_hourly_observations(weather, "obs_id"),
        Catalogues.read(inputs),
    )
    return warehouse.read(MARKET_FACTS)
