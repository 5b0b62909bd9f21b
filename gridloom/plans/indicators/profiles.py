"""Build one socio-economic profile per country and year from long-format indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.economy import (
    DEFAULT_HEATING,
    HALF_YEARS,
    HEATING_DATASET,
    PRICE_DATASET,
    YEARLY_DATASETS,
    estimated_energy_poverty,
    is_year_or_half,
    period_year,
    profile_class,
)
from gridloom.functions.values import count_true, or_else, ratio, sum_of
from gridloom.operators.dedupe import first_per_key
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse

PROFILES = Table(
    "staging_profiles",
    """
    country_code string, data_year int, population double, gdp_per_capita double,
    electricity_price_avg double, energy_intensity double, unemployment_rate double,
    poverty_by_degree_of_urbanization double, service_sector double, industry_sector double,
    household_size double, energy_poverty double, primary_heating_type string,
    data_quality_score int
    """,
)
PROFILE_EXPORT = Table("export_profiles", PROFILES.schema, file_format="csv")

INDICATOR_COLUMNS = (*YEARLY_DATASETS, "electricity_price_avg")

# Maximum plausible value per indicator.
PLAUSIBLE_MAXIMA = {"household_size": 10, "service_sector": 100, "industry_sector": 100}

# Maps each indicator to (zone catalogue column with the country default, global default).
FALLBACKS = {
    "poverty_by_degree_of_urbanization": ("default_urban_poverty", 65.0),
    "service_sector": ("default_service", 68.0),
    "industry_sector": ("default_industry", 30.0),
    "household_size": ("default_household", 2.5),
    "primary_heating_type": ("heating_type", DEFAULT_HEATING),
}


def filter_valid_values(indicators: DataFrame) -> DataFrame:
    """Keep rows that have a dataset name, a country code and a yearly or half-yearly period."""
    return indicators.filter(
        F.col("dataset_name").isNotNull()
        & F.col("country_code").isNotNull()
        & is_year_or_half(F.col("time_period"))
    )


def get_country_defaults(zones: DataFrame) -> DataFrame:
    """Return each country's defaults. The catalogue repeats them per zone, so use the lowest zone code."""
    columns = [column for column, _ in FALLBACKS.values()]
    zone_defaults = zones.select("country_code", "zone_code", *columns)
    return first_per_key(zone_defaults, ["country_code"], "zone_code").drop("zone_code")


def build_profiles(indicators: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a profile for every combination of observed country and year, scored by completeness.

    Duplicate cells resolve to the highest ``value_id``. Four-digit years have low cardinality,
    so each country's years are collected into a map and missing years are added from that row.
    """
    cells = filter_valid_values(indicators).withColumn(
        "data_year", period_year(F.col("time_period"))
    )
    all_years = cells.agg(F.collect_set("data_year")).scalar()
    heating_year = F.when(F.col("has_heating").isNotNull(), F.col("data_year"))
    countries = (
        _pivot_yearly_indicators(cells)
        .groupBy("country_code")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("data_year", F.struct(*INDICATOR_COLUMNS)))
            ).alias("years"),
            F.max_by("has_heating", heating_year).alias("has_heating"),
        )
        .join(
            get_country_defaults(zones).select("country_code", "heating_type"),
            "country_code",
            "left",
        )
    )
    heating_type = F.when(
        F.col("has_heating"), or_else("heating_type", DEFAULT_HEATING)
    )
    quality_score = count_true(
        F.col(name).isNotNull() for name in (*INDICATOR_COLUMNS, "primary_heating_type")
    )
    return (
        countries.withColumn("data_year", F.explode(all_years))
        .withColumn("figures", F.try_element_at("years", F.col("data_year")))
        .select(
            "country_code",
            "data_year",
            "figures.*",
            heating_type.alias("primary_heating_type"),
        )
        .withColumn("data_quality_score", quality_score)
        .select(*PROFILES.columns)
    )


def _pivot_yearly_indicators(cells: DataFrame) -> DataFrame:
    """Select the latest value of each cell and pivot the datasets in a single aggregation.

    ``has_heating`` indicates whether the year's latest heating period has a value. It is null
    if the year has no heating rows.
    """
    suffixes = ("", *HALF_YEARS)

    def get_latest_value(value: Column, dataset: str, suffix: str = "") -> Column:
        is_target_cell = (F.col("dataset_name") == dataset) & (
            F.substring("time_period", 5, 3) == suffix
        )
        return F.max_by(value, F.when(is_target_cell, F.col("value_id")))

    value = F.col("value")
    # Sum the prices in a fixed order to keep the mean, and therefore the row hashes, deterministic.
    prices = [get_latest_value(value, PRICE_DATASET, suffix) for suffix in suffixes]
    mean_price = ratio(
        sum_of(or_else(price, 0.0) for price in prices),
        count_true(price.isNotNull() for price in prices),
    )
    heating_flags = [
        get_latest_value(value.isNotNull(), HEATING_DATASET, suffix)
        for suffix in reversed(suffixes)
    ]
    return cells.groupBy("country_code", "data_year").agg(
        *(
            get_latest_value(value, dataset).alias(dataset)
            for dataset in YEARLY_DATASETS
        ),
        mean_price.alias("electricity_price_avg"),
        F.coalesce(*heating_flags).alias("has_heating"),
    )


def repair_profiles(profiles: DataFrame, zones: DataFrame) -> DataFrame:
    """Null out implausible values, impute missing ones, and add ``filled_count`` and ``profile_name``."""
    plausible_values = {
        name: F.when(F.col(name) <= maximum, F.col(name))
        for name, maximum in PLAUSIBLE_MAXIMA.items()
    }
    fallbacks = {
        name: or_else(column, default) for name, (column, default) in FALLBACKS.items()
    }
    fallbacks["energy_poverty"] = estimated_energy_poverty(F.col("gdp_per_capita"))
    filled_count = count_true(
        F.col(name).isNull() & value.isNotNull() for name, value in fallbacks.items()
    )
    return (
        profiles.withColumns(plausible_values)
        .join(get_country_defaults(zones), "country_code", "left")
        .withColumn("filled_count", filled_count)
        .withColumns(
            {name: F.coalesce(name, value) for name, value in fallbacks.items()}
        )
        .withColumn(
            "profile_name",
            profile_class(F.col("gdp_per_capita"), F.col("unemployment_rate")),
        )
        .select(*profiles.columns, "filled_count", "profile_name")
    )


def read_profiles(inputs: Inputs) -> DataFrame:
    """Build the integrated profiles from the input tables."""
    return build_profiles(inputs.read("indicator_values"), inputs.read("bidding_zones"))


def stage_profiles(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Overwrite the staged profiles and their CSV export, which is sorted by country and year."""
    with warehouse.log.run("INDICATOR_INTEGRATION") as run, warehouse.atomic():
        run.records = warehouse.replace(PROFILES, profiles)
        warehouse.replace(
            PROFILE_EXPORT,
            warehouse.read(PROFILES).orderBy("country_code", "data_year"),
        )


def indicator_integration(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Integrate the eleven indicator datasets into one scored profile per country and year.

    The latest extraction of each cell is used, and half-year prices are averaged. A country has a
    heating type if its latest heating statistic is non-null. ``data_quality_score`` is the number of
    non-null indicators. The profiles are staged and exported as CSV.
    """
    warehouse = Warehouse.at(spark, output)
    stage_profiles(warehouse, read_profiles(Inputs(spark, folder)))
    return warehouse.read(PROFILES)


def profile_repair_and_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing profile values and classify the profiles by income.

    Implausible household sizes and sector shares are set to null first. Nulls are then filled with the
    country's default from the zone catalogue, and missing energy poverty is estimated from income.
    ``filled_count`` is the number of imputed values in a profile.
    """
    inputs = Inputs(spark, folder)
    return repair_profiles(read_profiles(inputs), inputs.read("bidding_zones")).select(
        "country_code",
        "data_year",
        "poverty_by_degree_of_urbanization",
        "service_sector",
        "industry_sector",
        "household_size",
        "energy_poverty",
        "primary_heating_type",
        "filled_count",
        "profile_name",
    )
