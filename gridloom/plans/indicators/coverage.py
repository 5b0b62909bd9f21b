"""Completeness and freshness reports for the indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.economy import DATASETS, HALF_YEARS, PRICE_DATASET
from gridloom.functions.values import first_match, or_else, percentage
from gridloom.operators.dedupe import last_per_key
from gridloom.operators.joins import cross_join_labels, union_all
from gridloom.plans.indicators.profiles import read_profiles, filter_valid_values
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Table, Warehouse

QUALITY_SUMMARY = Table(
    "profile_quality_summary",
    """
    level string, group_value string, profiles bigint, countries bigint, years bigint,
    avg_score double, complete_profiles bigint
    """,
    file_format="json",
)

CELL_KEY = ["dataset_name", "country_code", "time_period"]
COMPLETE_SCORE = 10
GOOD_COVERAGE = 50
# Minimum percentage of datasets with non-null values required for each overall grade.
OVERALL_GRADES = ((80, "EXCELLENT"), (60, "GOOD"), (40, "FAIR"))


def indicator_period_grid(
    spark: SparkSession, folder: str, first_year: int = 2020, last_year: int = 2024
) -> DataFrame:
    """Densify the indicators to a full grid of datasets, countries and periods to expose gaps.

    Prices are semi-annual and all other datasets are annual. Each cell holds its latest extracted value.
    ``is_skeleton`` flags cells that were never extracted, as opposed to those extracted as null.
    """
    indicator_values = Inputs(spark, folder).read("indicator_values")
    years = [str(year) for year in range(first_year, last_year + 1)]
    half_years = [year + half for year in years for half in HALF_YEARS]
    periods = F.when(
        F.col("dataset_name") == PRICE_DATASET, F.lit(half_years)
    ).otherwise(F.lit(years))
    countries = indicator_values.select("country_code").dropna().distinct()
    datasets = indicator_values.select("dataset_name").dropna().distinct()
    grid = cross_join_labels(countries, datasets).withColumn(
        "time_period", F.explode(periods)
    )
    return grid.join(
        last_per_key(indicator_values, CELL_KEY, "value_id"), CELL_KEY, "left"
    ).select(*CELL_KEY, "value", F.col("value_id").isNull().alias("is_skeleton"))


def latest_indicator_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most recent period and value of every indicator for each country.

    A null value doesn't fall back to an older period, which would hide that a series has gone stale.
    ``periods`` is the number of periods in the series.
    """
    deduped_values = last_per_key(
        filter_valid_values(Inputs(spark, folder).read("indicator_values")),
        CELL_KEY,
        "value_id",
    )
    latest_cols = ("time_period", "value", "country_name", "value_id")
    return deduped_values.groupBy("dataset_name", "country_code").agg(
        *(F.max_by(name, "time_period").alias(name) for name in latest_cols),
        F.count("*").alias("periods"),
    )


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Grade non-null coverage per dataset and country, and give each country an overall grade.

    A dataset is GOOD if at least half of its rows have a value, POOR if some do, NO_DATA if none do
    and EMPTY if it has no rows. The overall grade is based on the share of datasets with any value. Output
    rows with a null ``country_code`` cover the whole table.
    """
    indicator_values = Inputs(spark, folder).read("indicator_values")

    def count_records(dataset: str) -> Column:
        in_dataset = F.col("dataset_name") == dataset
        return F.struct(
            F.lit(dataset).alias("dataset_name"),
            F.count_if(in_dataset).alias("total_records"),
            F.count_if(in_dataset & F.col("value").isNotNull()).alias("valid_records"),
        )

    dataset_counts = F.array(*map(count_records, DATASETS)).alias("tallies")
    country_counts = (
        indicator_values.filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(dataset_counts)
    )
    total = F.col("total_records")
    valid = F.col("valid_records")
    coverage = F.col("coverage")
    status = first_match(
        [
            (total == 0, "EMPTY"),
            (coverage >= GOOD_COVERAGE, "GOOD"),
            (coverage > 0, "POOR"),
        ],
        "NO_DATA",
    )
    populated_pct = (
        F.count_if(valid > 0).over(Window.partitionBy("country_code"))
        * 100
        / len(DATASETS)
    )
    overall_status = first_match(
        ((populated_pct >= threshold, grade) for threshold, grade in OVERALL_GRADES),
        "POOR",
    )
    return (
        union_all([country_counts, indicator_values.agg(dataset_counts)])
        .select("country_code", F.inline("tallies"))
        .withColumn("coverage", or_else(percentage(valid, total), 0.0))
        .withColumns({"status": status, "overall_status": overall_status})
    )


def summarise_quality(profiles: DataFrame) -> DataFrame:
    """Aggregate profile completeness at the 'all', 'country' and 'score' levels."""
    score = F.col("data_quality_score")

    def summarise_level(level: str, *group_cols: Column) -> DataFrame:
        return profiles.groupBy(
            *(column.alias("group_value") for column in group_cols)
        ).agg(
            F.lit(level).alias("level"),
            F.count("*").alias("profiles"),
            F.count_distinct("country_code").alias("countries"),
            F.count_distinct("data_year").alias("years"),
            F.avg(score).alias("avg_score"),
            F.count_if(score >= COMPLETE_SCORE).alias("complete_profiles"),
        )

    return union_all(
        [
            summarise_level("all"),
            summarise_level("country", F.col("country_code")),
            summarise_level("score", score.cast("string")),
        ]
    )


def profile_quality_summary(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Summarise profile completeness overall, per country and per score, and write the result as JSON.

    A profile is complete if at least ten of its eleven metrics are populated. Each level covers all
    profiles, so counts can be reconciled across levels.
    """
    warehouse = Warehouse.at(spark, output)
    profiles = read_profiles(Inputs(spark, folder))
    scores = materialize(
        profiles.select("country_code", "data_year", "data_quality_score")
    )
    warehouse.replace(QUALITY_SUMMARY, summarise_quality(scores))
    return warehouse.read(QUALITY_SUMMARY)
