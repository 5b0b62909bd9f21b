"""Energy facts: readings rolled up by timestamp, zone and generation type, with derived metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.economy import is_year, period_year
from gridloom.functions.energy import (
    ACTUAL_LOAD,
    FORECAST,
    GENERATION,
    OTHER_TYPE,
    RENEWABLE_TYPES,
    feed_quantity,
    forecast_deviation,
    is_feed,
)
from gridloom.functions.values import first_match, or_else, percentage, ratio
from gridloom.operators.dedupe import last_per_key, deduplicate_within_batches
from gridloom.operators.joins import asof_join, join_aggregate
from gridloom.plans.series import (
    READING_KEY,
    get_latest_feed_readings,
    current_readings,
    get_loads_and_forecasts,
)
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse

ENERGY_FEEDS = (ACTUAL_LOAD, FORECAST, GENERATION)
ENERGY_KEY = ("ts", "country_code", "zone_code", "generation_type")
PLANT_KEY = ("zone_code", "generation_type")

SAMPLE_ROWS = 100
ENERGY_SAMPLE = Table(
    "sample_energy",
    """
    ts timestamp_ntz, country_code string, zone_code string, generation_type string,
    actual_consumption double, forecasted_consumption double, generation_amount double
    """,
    file_format="csv",
)

# Maps each fuel to its production type codes. Unlisted types map to 'other'.
FUELS = {
    "biomass": ("B01",),
    "coal": ("B02", "B05"),
    "gas": ("B03", "B04"),
    "oil": ("B06",),
    "geothermal": ("B09",),
    "hydro": ("B10", "B11", "B12"),
    "marine": ("B13",),
    "nuclear": ("B14",),
    "solar": ("B16",),
    "waste": ("B17",),
    "wind": ("B18", "B19"),
}
FUEL_EXPORT = Table(
    "export_generation_by_fuel",
    f"zone_code string, ts timestamp_ntz, {', '.join(f'{fuel} double' for fuel in FUELS)}, other double",
    file_format="csv",
)


def roll_up(latest_readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings to one row per timestamp, zone and generation type.

    Actual and forecast consumption are repeated on every row of a zone and timestamp. Generation without
    a type counts as 'other'. A zone and timestamp without generation gets a single row with a null type.
    """
    # A zone has at most one row per type. The aggregation and all windows reuse this single shuffle.
    return _roll_up_by_timestamp(
        latest_readings.filter(is_feed(*ENERGY_FEEDS)).repartition("ts", "zone_code")
    )


def roll_up_deliveries(
    readings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Keep the latest delivery of each reading and aggregate as in :func:`roll_up`.

    Deduplication reuses the roll-up's partitioning, so the largest table is shuffled only once.
    ``num_partitions`` sets the partition count of that shuffle; if omitted, Spark chooses it.
    """
    deliveries = readings.filter(is_feed(*ENERGY_FEEDS)).select(
        *READING_KEY, "country_code", "quantity", "reading_id"
    )
    is_latest = (
        F.row_number().over(
            Window.partitionBy(*READING_KEY).orderBy(F.desc("reading_id"))
        )
        == 1
    )
    batch_deduped = deduplicate_within_batches(deliveries, READING_KEY, "reading_id")
    partition_cols = ("ts", "zone_code")
    return _roll_up_by_timestamp(
        (
            batch_deduped.repartition(num_partitions, *partition_cols)
            if num_partitions
            else batch_deduped.repartition(*partition_cols)
        )
        .withColumn("quantity", F.when(is_latest, F.col("quantity")))
        .filter(F.col("quantity").isNotNull())
    )


def _roll_up_by_timestamp(latest_readings: DataFrame) -> DataFrame:
    generation_type = F.when(
        is_feed(GENERATION), or_else("generation_type", OTHER_TYPE)
    )
    zone_window = Window.partitionBy("ts", "zone_code", "country_code")
    consumption_feeds = {
        "actual_consumption": ACTUAL_LOAD,
        "forecasted_consumption": FORECAST,
    }
    measure_feeds = {**consumption_feeds, "generation_amount": GENERATION}
    return (
        latest_readings.groupBy(
            "ts", "country_code", "zone_code", generation_type.alias("generation_type")
        )
        .agg(
            *(
                F.sum(feed_quantity(feed)).alias(name)
                for name, feed in measure_feeds.items()
            )
        )
        .withColumns(
            {name: F.max(name).over(zone_window) for name in consumption_feeds}
        )
        .withColumn("types", F.count("generation_type").over(zone_window))
        .filter(F.col("generation_type").isNotNull() | (F.col("types") == 0))
        .drop("types")
    )


def with_derived_metrics(energy: DataFrame) -> DataFrame:
    """Add forecast deviation, renewable share and capacity factor to rolled-up rows."""
    enriched = with_capacity(with_zone_generation(energy)).withColumns(
        derived_metrics()
    )
    return enriched.drop("zone_generation", "capacity")


def with_zone_generation(energy: DataFrame) -> DataFrame:
    """Add ``zone_generation``, the total generation of all types per zone and timestamp."""
    total = F.sum("generation_amount").over(Window.partitionBy("ts", "zone_code"))
    return energy.withColumn("zone_generation", total)


def with_capacity(energy: DataFrame) -> DataFrame:
    """Add ``capacity``, approximated by the all-time peak output per zone and generation type.

    The peak is aggregated and joined back, since a window would process a whole series in one task.
    """
    return join_aggregate(
        energy,
        energy.groupBy(*PLANT_KEY).agg(F.max("generation_amount").alias("capacity")),
        PLANT_KEY,
    )


def derived_metrics() -> dict[str, Column]:
    """Return the metric expressions for rolled-up rows. Requires ``zone_generation`` and ``capacity``."""
    amount = F.col("generation_amount")
    share = percentage(amount, F.col("zone_generation"))
    is_renewable = F.col("generation_type").isin(*RENEWABLE_TYPES)
    deviation = forecast_deviation(
        F.col("actual_consumption"), F.col("forecasted_consumption")
    )
    return {
        "consumption_deviation": deviation,
        "renewable_percentage": or_else(F.when(is_renewable, share), 0.0),
        "capacity_factor": ratio(amount, F.col("capacity")),
    }


def get_latest_populations(indicator_values: DataFrame) -> DataFrame:
    """Return the latest extracted ``population`` per country and ``population_year``, if positive."""
    period = F.col("time_period")
    annual_populations = indicator_values.filter(
        (F.col("dataset_name") == "population") & is_year(period)
    ).select(
        "country_code",
        period_year(period).alias("population_year"),
        F.col("value").alias("population"),
        "value_id",
    )
    latest = last_per_key(
        annual_populations, ["country_code", "population_year"], "value_id"
    )
    return latest.filter(F.col("population") > 0).drop("value_id")


def with_per_capita(df: DataFrame, indicator_values: DataFrame) -> DataFrame:
    """Divide ``actual_consumption`` by the latest population as of each row's year."""
    return with_population(df, get_latest_populations(indicator_values)).withColumns(
        per_capita_metrics()
    )


def with_population(df: DataFrame, populations: DataFrame) -> DataFrame:
    """As-of join the output of :func:`get_latest_populations` on each row's country and year."""
    return asof_join(df, populations, ["country_code"], F.year("ts"), "population_year")


def per_capita_metrics() -> dict[str, Column]:
    """Return the per-capita consumption expression. Requires a ``population`` column."""
    return {"per_capita_consumption": F.col("actual_consumption") / F.col("population")}


def write_energy_sample(warehouse: Warehouse, readings: DataFrame) -> None:
    """Write the first ``SAMPLE_ROWS`` rolled-up rows in key order.

    The key starts with the timestamp, and each timestamp yields a row unless all its readings were
    withdrawn. The earliest timestamps therefore nearly always suffice; a full roll-up is only a fallback.
    """

    def write_sample(df: DataFrame) -> int:
        sample = roll_up_deliveries(df).orderBy(*ENERGY_KEY).limit(SAMPLE_ROWS)
        return warehouse.replace(ENERGY_SAMPLE, sample)

    timestamps = (
        readings.filter(is_feed(*ENERGY_FEEDS))
        .groupBy("ts")
        .agg(F.max("reading_id").alias("last_id"))
    )
    earliest_timestamps = timestamps.orderBy("ts").limit(SAMPLE_ROWS)
    max_ts, max_id = earliest_timestamps.agg(
        F.max("ts").cast("string"), F.max("last_id")
    ).first()
    # The ID filter is pushed down to Parquet, so later files are skipped.
    earliest_readings = readings.filter(F.col("reading_id") <= F.lit(max_id)).filter(
        F.col("ts") <= F.lit(max_ts).cast("timestamp_ntz")
    )
    with warehouse.atomic():
        if write_sample(earliest_readings) < SAMPLE_ROWS:
            write_sample(readings)


def energy_rollup(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Roll up load, forecast and generation to one row per timestamp, zone and generation type.

    Only the latest delivery of each reading is used, so duplicates don't affect the result. The first
    100 rows are also written as a CSV preview.
    """
    readings = Inputs(spark, folder).read("energy_readings")
    write_energy_sample(Warehouse.at(spark, output), readings)
    return roll_up_deliveries(readings)


def energy_derived_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Add forecast deviation, renewable share and capacity factor to the rolled-up energy rows.

    The deviation is a percentage of the actual load. The share is a renewable type's percentage of its
    zone's generation at that timestamp, and 0 for other types. The capacity factor is the output divided
    by the all-time peak for the zone and generation type.
    """
    readings = Inputs(spark, folder).read("energy_readings")
    return with_derived_metrics(roll_up_deliveries(readings))


def load_forecast_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align actual and forecast load on the union of their timestamps.

    ``sides`` indicates which feeds delivered a reading, even one with a null quantity. Nothing is
    interpolated, so gaps in either feed remain visible.
    """
    sides = first_match(
        [
            (~F.col("has_forecast"), "actual_only"),
            (~F.col("has_actual"), "forecast_only"),
        ],
        "both",
    )
    return get_loads_and_forecasts(
        Inputs(spark, folder).read("energy_readings")
    ).select("zone_code", "ts", "actual_load", "forecasted_load", sides.alias("sides"))


def per_capita_load(spark: SparkSession, folder: str) -> DataFrame:
    """Divide each load by the population of its country, so that countries can be compared.

    Uses the latest population as of the reading's year, never a later one. Readings without a matching
    population are retained with nulls.
    """
    inputs = Inputs(spark, folder)
    loads = get_latest_feed_readings(
        inputs.read("energy_readings"), ACTUAL_LOAD
    ).select(
        "zone_code", "ts", "country_code", F.col("quantity").alias("actual_consumption")
    )
    return with_per_capita(loads, inputs.read("indicator_values"))


def generation_wide_export(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Export generation as CSV, pivoted to one row per zone and timestamp and one column per fuel.

    Unknown and missing types count as 'other', so the fuel columns sum to the zone's total
    generation. A fuel without readings is null.
    """
    warehouse = Warehouse.at(spark, output)
    readings = Inputs(spark, folder).read("energy_readings").filter(is_feed(GENERATION))
    fuel_cases = (
        (F.col("generation_type").isin(*types), fuel) for fuel, types in FUELS.items()
    )

    def sum_generation(fuel: str) -> Column:
        return F.sum(F.when(F.col("fuel") == fuel, F.col("quantity"))).alias(fuel)

    pivoted = (
        current_readings(readings)
        .withColumn("fuel", first_match(fuel_cases, "other"))
        .groupBy("zone_code", "ts")
        .agg(*map(sum_generation, [*FUELS, "other"]))
    )
    warehouse.replace(FUEL_EXPORT, pivoted)
    return warehouse.read(FUEL_EXPORT)
