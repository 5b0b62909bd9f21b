"""Star schema definition: the energy and weather fact table and its seven dimensions.

Every dimension has a surrogate key, a ``natural_key`` used for fact lookups, and an unknown member
with id 0.
"""

from __future__ import annotations

from gridloom.sources.warehouse import Table

UNKNOWN_ID = 0
UNKNOWN_KEY = "UNKNOWN"

_SCD2_SCHEMA = "business_key string, row_hash string, valid_from date, valid_to date, is_current string"

DIM_DATE = Table(
    "dim_date",
    """
    date_id bigint, natural_key string, full_date date, day_of_week string, day_of_month int,
    month int, month_name string, quarter int, year int, season string, is_holiday string,
    holiday_name string, holiday_type string, is_school_day string, is_weekend string
    """,
)
DIM_TIME = Table(
    "dim_time",
    "time_id bigint, natural_key string, hour int, minute int, day_period string, is_peak_hour string",
)
DIM_BIDDING_ZONE = Table(
    "dim_bidding_zone",
    f"""
    bidding_zone_id bigint, natural_key string, data_year int, zone_code string, zone_name string,
    country_code string, control_area string, timezone string, population double,
    gdp_per_capita double, energy_intensity double, electricity_price_avg double, {_SCD2_SCHEMA}
    """,
)
DIM_WEATHER_ZONE = Table(
    "dim_weather_zone",
    f"""
    weather_zone_id bigint, natural_key string, weather_zone_name string, bidding_zone_id bigint,
    climate_zone string, elevation_avg double, coastal_proximity string,
    urbanization_level string, {_SCD2_SCHEMA}
    """,
)
DIM_GENERATION_TYPE = Table(
    "dim_generation_type",
    """
    generation_type_id bigint, natural_key string, type_name string, category string,
    is_intermittent string, fuel_source string
    """,
)
DIM_WEATHER_CONDITION = Table(
    "dim_weather_condition",
    """
    weather_condition_id bigint, natural_key string, category string, is_extreme_weather string,
    extreme_weather_type string
    """,
)
DIM_PROFILE = Table(
    "dim_socioeconomic_profile",
    f"""
    socioeconomic_profile_id bigint, natural_key string, data_year int, zone_code string,
    country_code string, population double, avg_income_level double, unemployment_rate double,
    urbanization_rate double, service_sector double, industry_sector double,
    energy_poverty double, household_size double, residential_percentage double,
    commercial_percentage double, industrial_percentage double, primary_heating_type string,
    {_SCD2_SCHEMA}
    """,
)

DIMENSIONS = {
    "date": DIM_DATE,
    "time": DIM_TIME,
    "bidding_zone": DIM_BIDDING_ZONE,
    "weather_zone": DIM_WEATHER_ZONE,
    "generation_type": DIM_GENERATION_TYPE,
    "weather_condition": DIM_WEATHER_CONDITION,
    "socioeconomic_profile": DIM_PROFILE,
}
# Dimensions with one member per natural key and year.
YEARLY_DIMENSIONS = ("bidding_zone", "socioeconomic_profile")


def id_column(dimension: str) -> str:
    return f"{dimension}_id"


FACT_IDS = tuple(id_column(dimension) for dimension in DIMENSIONS)
REQUIRED_IDS = ("date_id", "time_id", "bidding_zone_id", "weather_zone_id")

FACT_KEY = ("ts", "country_code", "zone_code", "generation_type", "subzone_code")
FACT_MEASURES = {
    "actual_consumption": "double",
    "forecasted_consumption": "double",
    "consumption_deviation": "double",
    "generation_amount": "double",
    "capacity_factor": "double",
    "renewable_percentage": "double",
    "per_capita_consumption": "double",
    "temperature_avg": "double",
    "temperature_min": "double",
    "temperature_max": "double",
    "humidity": "double",
    "precipitation": "double",
    "wind_speed": "double",
    "wind_direction": "int",
    "cloud_cover": "double",
    "solar_radiation": "double",
    "air_pressure": "double",
    "heating_degree_days": "double",
    "cooling_degree_days": "double",
}

ID_SCHEMA = ", ".join(f"{name} bigint" for name in FACT_IDS)
MEASURE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FACT_MEASURES.items()
)
FACT_SCHEMA = f"""
    ts timestamp_ntz, country_code string, zone_code string, generation_type string,
    subzone_code string, {ID_SCHEMA}, {MEASURE_SCHEMA}
"""
