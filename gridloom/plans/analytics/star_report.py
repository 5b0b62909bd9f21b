"""Cube report over the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.values import or_else
from gridloom.functions.weather import nullify_extreme_temperature
from gridloom.operators.reshape import aggregate_with_totals
from gridloom.plans.dimensions.keys import members
from gridloom.plans.star import id_column
from gridloom.sources.inputs import Inputs

LABELS = ["month", "category", "severity"]


def star_rollup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report generation and temperature by month, category and weather severity, with all subtotals.

    Labels are 'Unknown' for unmatched foreign keys and 'ALL' for rolled-up dimensions. Facts are
    pre-aggregated by label and zone, so the cube expands only the aggregated rows.
    """
    inputs = Inputs(spark, folder)
    keys_df = inputs.read("dimension_keys")

    def join_dimension_label(
        facts_df: DataFrame, dimension: str, label: Column
    ) -> DataFrame:
        join_key = id_column(dimension)
        labels_df = members(keys_df, dimension).select(
            F.col("member_id").alias(join_key), label
        )
        return facts_df.join(labels_df, join_key, "left")

    measures = {
        "generation": F.col("generation_amount"),
        "temperature": nullify_extreme_temperature(F.col("temperature_avg")),
    }
    preaggregated_df = (
        inputs.read("staged_facts")
        .transform(
            join_dimension_label,
            "date",
            F.substring("natural_key", 1, 7).alias("month"),
        )
        .transform(join_dimension_label, "generation_type", F.col("category"))
        .transform(
            join_dimension_label,
            "weather_condition",
            F.col("category").alias("severity"),
        )
        .transform(
            join_dimension_label,
            "bidding_zone",
            F.col("member_id").alias("zone_version"),
        )
        .fillna("Unknown", LABELS)
        .groupBy(*LABELS, "zone_version")
        .agg(
            F.count("*").alias("fact_rows"),
            *(F.sum(expr).alias(f"{name}_sum") for name, expr in measures.items()),
            *(F.count(expr).alias(f"{name}_count") for name, expr in measures.items()),
        )
    )
    avg_exprs = (
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")
        for name in measures
    )
    return aggregate_with_totals(
        preaggregated_df,
        "cube",
        LABELS,
        or_else(F.sum("fact_rows"), 0).alias("fact_rows"),
        *avg_exprs,
        F.count_distinct("zone_version").alias("zone_versions"),
    ).fillna("ALL", LABELS)
