"""Period parsing, estimation and classification for socio-economic indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.values import first_match, or_else

# Indicator datasets: nine yearly metrics, half-yearly prices and heating statistics.
YEARLY_DATASETS = (
    "population",
    "gdp_per_capita",
    "energy_intensity",
    "unemployment_rate",
    "poverty_by_degree_of_urbanization",
    "service_sector",
    "industry_sector",
    "household_size",
    "energy_poverty",
)
PRICE_DATASET = "electricity_prices"
HEATING_DATASET = "heating_systems"
DATASETS = (*YEARLY_DATASETS, PRICE_DATASET, HEATING_DATASET)

HALF_YEARS = ("-S1", "-S2")
DEFAULT_HEATING = "Natural Gas"

# Estimated percentage of households in energy poverty above each per-capita income threshold.
ENERGY_POVERTY_BRACKETS = ((40_000, 3.0), (25_000, 8.0), (15_000, 15.0))
ENERGY_POVERTY_LOWEST_BRACKET = 25.0


def is_year(period: Column) -> Column:
    return period.rlike(r"\A\d{4}\z")


def is_year_or_half(period: Column) -> Column:
    return period.rlike(r"\A\d{4}(-S[12])?\z")


def period_year(period: Column) -> Column:
    """Extract the year from a period such as '2020' or '2020-S1'."""
    return F.substring(period, 1, 4).try_cast("int")


def estimated_energy_poverty(income: Column) -> Column:
    rules = [(income > threshold, rate) for threshold, rate in ENERGY_POVERTY_BRACKETS]
    return first_match([*rules, (income.isNotNull(), ENERGY_POVERTY_LOWEST_BRACKET)])


def profile_class(income: Column, unemployment: Column) -> Column:
    """Assign one of five classes by per-capita income and unemployment, treating nulls as 0."""
    income = or_else(income, 0.0)
    unemployment = or_else(unemployment, 0.0)
    return first_match(
        [
            ((income > 40_000) & (unemployment < 5), "High Income - Low Unemployment"),
            (income > 40_000, "High Income - Moderate Unemployment"),
            (
                (income > 25_000) & (unemployment < 8),
                "Middle Income - Low Unemployment",
            ),
            (income > 25_000, "Middle Income - High Unemployment"),
        ],
        "Lower Middle Income",
    )
