"""Location facts: national load and price joined with each site's weather."""

from __future__ import annotations

import logging
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.functions.energy import ACTUAL_LOAD, PRICE, feed_quantity, is_feed
from gridloom.functions.weather import (
    BAND_LABELS,
    BAND_MEASURES,
    WEATHER_BANDS,
    band_labels,
    matching_bands_mask,
    lowest_band,
)
from gridloom.operators.joins import union_all
from gridloom.operators.merge import append_missing, append_numbered
from gridloom.plans.dimensions.calendar import add_instants
from gridloom.plans.series import get_latest_weather
from gridloom.sources.inputs import SCHEMAS, Inputs
from gridloom.sources.literals import literal_table
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

LOCATION_FACTS = Table(
    "fact_location",
    """
    subzone_code string, ts timestamp_ntz, country_code string, weather_key int, load_avg double,
    price_avg double, temperature_avg double, humidity double, precipitation double,
    wind_speed double, cloud_cover double
    """,
    key=("ts", "subzone_code"),
    time_column="ts",
)
DIM_LOCATION = Table(
    "dim_location",
    f"location_id bigint, {SCHEMAS['weather_sites']}",
    key=("subzone_code",),
)
DIM_WEATHER_BAND = Table(
    "dim_weather_band",
    f"""
    weather_key int, {", ".join(f"{name} string" for name in BAND_LABELS)},
    {", ".join(f"{name}_min double, {name}_max double" for name in BAND_MEASURES)}
    """,
    key=("weather_key",),
)


def build_location_facts(
    market_readings: DataFrame, weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """Build one row per site and timestamp at which its country has load, price or weather data.

    Unioning the weather timestamps with the readings yields all timestamps and averages in one aggregation.
    """
    country_averages = (
        union_all([market_readings, weather.select("country_code", "ts")])
        .groupBy("ts", "country_code")
        .agg(
            F.avg(feed_quantity(ACTUAL_LOAD)).alias("load_avg"),
            F.avg(feed_quantity(PRICE)).alias("price_avg"),
        )
    )
    return (
        country_averages.join(
            sites.select("country_code", "subzone_code"), "country_code"
        )
        .join(
            get_latest_weather(weather.drop("country_code")),
            ["ts", "subzone_code"],
            "left",
        )
        .withColumn("bands", matching_bands_mask())
        .withColumn("weather_key", lowest_band(F.col("bands")))
    )


def build_weather_bands(spark: SparkSession) -> DataFrame:
    """Build the weather band dimension: each measure's label, minimum and maximum per ``weather_key``."""
    rows = [
        (key, *band_labels(key), *chain.from_iterable(ranges))
        for key, ranges in WEATHER_BANDS.items()
    ]
    return literal_table(spark, DIM_WEATHER_BAND.schema, rows)


def location_fact_load(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Load one fact per weather site and timestamp, combining national load and price with local weather.

    A site gets a row for every timestamp at which its country has load, price or weather data. Load and
    price are averaged over all of the country's deliveries. Only new facts, timestamps and sites are
    appended. The dimension of thirteen labelled weather bands is overwritten.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    market_readings = inputs.read("energy_readings").filter(is_feed(ACTUAL_LOAD, PRICE))
    weather = inputs.read("weather_hourly")
    sites = inputs.read("weather_sites")
    with warehouse.log.run("LOCATION_FACT_LOAD") as run, warehouse.atomic():
        run.records, *_ = run_together(
            spark,
            [
                partial(
                    append_missing,
                    warehouse,
                    LOCATION_FACTS,
                    build_location_facts(market_readings, weather, sites),
                ),
                partial(add_instants, warehouse, market_readings, weather),
                partial(append_numbered, warehouse, DIM_LOCATION, sites, "location_id"),
                partial(
                    warehouse.replace, DIM_WEATHER_BAND, build_weather_bands(spark)
                ),
            ],
        )
    logger.info("added %d rows to %s", run.records, LOCATION_FACTS.name)
    return warehouse.read(LOCATION_FACTS)


def weather_band_report(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Load the location facts, and report each country's average load and price per labelled weather band.

    Band 1 is also the fallback for facts that match no band or have no weather. These are reported in a
    separate row with ``fitted`` set to false, so they aren't mistaken for cold, dry and calm hours.
    """
    warehouse = Warehouse.at(spark, output)
    aggregations = {
        "fact_rows": F.count("*"),
        "avg_load": F.avg("load_avg"),
        "avg_price": F.avg("price_avg"),
    }
    return (
        location_fact_load(spark, folder, warehouse)
        .groupBy(
            "country_code", "weather_key", (matching_bands_mask() != 0).alias("fitted")
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(warehouse.read(DIM_WEATHER_BAND), "weather_key")
        .select("country_code", "weather_key", "fitted", *BAND_LABELS, *aggregations)
    )
