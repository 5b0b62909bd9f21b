"""Stage socio-economic indicators from statistical cubes.

Each dataset request tries alternative sources in priority order. All responses are landed, and the
first one that contains values is used.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.parsing import evaluate_once
from gridloom.functions.times import timestamp_literal
from gridloom.functions.values import first_match, or_else
from gridloom.operators.dedupe import first_per_key
from gridloom.operators.joins import join_aggregate
from gridloom.sources.inputs import SCHEMAS, Inputs
from gridloom.sources.scratch import cached
from gridloom.sources.stat_cubes import GEO, TIME, entry_count, read_cells
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

STAGED_INDICATORS = Table(
    "staging_indicators",
    """
    request_id bigint, cube_id bigint, cell_key string, dataset_name string, country_code string,
    country_name string, time_period string, value double
    """,
)
FAILED_REQUESTS = Table(
    "failed_indicator_requests", "request_id bigint, dataset_name string"
)
REJECTED_CUBES = Table("rejected_indicator_cubes", SCHEMAS["indicator_cubes"])


def validate_cubes(cubes: DataFrame) -> DataFrame:
    """Add ``entry_count`` and ``is_usable``, which is true for valid JSON with at least one entry."""
    cubes_with_counts = cubes.withColumn(
        "entry_count", evaluate_once(entry_count(F.col("body")))
    )
    return cubes_with_counts.withColumn(
        "is_usable", or_else(F.col("entry_count") > 0, False)
    )


def select_best_sources(validated_cubes: DataFrame) -> DataFrame:
    """Select one cube per request, preferring usable cubes and then ranking by source priority."""
    return first_per_key(
        validated_cubes,
        ["request_id"],
        F.struct(~F.col("is_usable"), _source_priority()),
    )


def extract_indicator_rows(cubes: DataFrame, zones: DataFrame) -> DataFrame:
    """Extract the cells that have a time period and belong to a country with a bidding zone."""
    # An explicit null represents a known missing value only in a positional cube.
    is_reported = F.col("cell_index").isNotNull() | F.col("value").isNotNull()
    return (
        read_cells(cubes)
        .filter(is_reported & F.col("time_period").isNotNull())
        .withColumns(
            {
                "country_code": F.col("geo"),
                "country_name": F.coalesce("geo_label", "geo"),
            }
        )
        .join(zones.select("country_code"), "country_code", "left_semi")
    )


def stage_indicators(
    inputs: Inputs, warehouse: Warehouse, fetched_before: date | None = None
) -> None:
    """Overwrite the staged indicators, the rejected cubes and the requests where every source failed.

    Cubes are validated once and selected by ID, which keeps response bodies out of source selection.
    """
    with warehouse.log.run("INDICATOR_EXTRACTION") as run:
        cubes, zones = inputs.read("indicator_cubes"), inputs.read("bidding_zones")
        if fetched_before:
            cubes = cubes.filter(
                F.col("fetched_at") < timestamp_literal(fetched_before)
            )

        def get_raw_cubes(selected_cubes: DataFrame) -> DataFrame:
            return cubes.join(selected_cubes, "cube_id", "left_semi")

        with cached(validate_cubes(cubes).drop("body")) as validated_cubes:
            best_sources = select_best_sources(validated_cubes)
            row_counts = warehouse.replace_all(
                {
                    STAGED_INDICATORS: extract_indicator_rows(
                        get_raw_cubes(best_sources.filter("is_usable")), zones
                    ),
                    FAILED_REQUESTS: best_sources.filter(~F.col("is_usable")),
                    REJECTED_CUBES: get_raw_cubes(
                        validated_cubes.filter(~F.col("is_usable"))
                    ),
                }
            )
        run.records = row_counts[STAGED_INDICATORS]
    if failed_count := row_counts[FAILED_REQUESTS]:
        logger.warning(
            "no source had values for %d requests; see %s",
            failed_count,
            FAILED_REQUESTS.name,
        )


def indicator_ingest(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Stage country, period and value from the first non-empty cube of every request.

    Only countries with a bidding zone are kept, which also drops country unions and other aggregates.
    Cells that differ only in another dimension, such as the unit, are all retained. Requests for which
    no source had values are written to a separate table.
    """
    warehouse = Warehouse.at(spark, output)
    stage_indicators(Inputs(spark, folder), warehouse)
    return warehouse.read(STAGED_INDICATORS)


def indicator_source_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Report which source served each request and how many sources failed before it.

    Returns one row per request, with an ``outcome`` of 'primary', 'fallback' or 'failed'. A high
    fallback rate is an early sign that a preferred source has changed.
    """
    cubes = Inputs(spark, folder).read("indicator_cubes")
    best_sources = (
        select_best_sources(validate_cubes(cubes))
        .filter("is_usable")
        .select(
            "request_id",
            _source_priority().alias("chosen"),
            F.col("entry_count").cast("long"),
        )
    )
    has_failed = F.col("chosen").isNull() | (_source_priority() < F.col("chosen"))
    outcome = first_match(
        [
            (F.col("chosen_cube_id").isNull(), "failed"),
            (F.col("failed_before") == 0, "primary"),
        ],
        "fallback",
    )
    return (
        join_aggregate(cubes, best_sources, ["request_id"])
        .groupBy("request_id")
        .agg(
            F.count("*").alias("alternatives"),
            F.max("chosen.cube_id").alias("chosen_cube_id"),
            F.max("chosen.source_rank").alias("chosen_rank"),
            F.max("entry_count").alias("entry_count"),
            F.count_if(has_failed).alias("failed_before"),
        )
        .withColumn("outcome", outcome)
    )


def cube_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every positional cell of every cube with all its dimensions, such as unit and age.

    Staging keeps only the country and period dimensions, so use this to investigate apparent duplicates.
    ``other_codes`` lists the remaining dimensions sorted by name, e.g. 'age=TOTAL;unit=PC'.
    """
    other_dimensions = F.filter("coordinates", lambda dim: ~dim["name"].isin(GEO, TIME))
    formatted_codes = F.transform(
        F.sort_array(other_dimensions),
        lambda dim: F.concat(dim["name"], F.lit("="), dim["code"]),
    )
    return (
        read_cells(Inputs(spark, folder).read("indicator_cubes"))
        .filter(F.col("cell_index").isNotNull())
        .withColumn("other_codes", F.array_join(formatted_codes, ";"))
        .select(
            "cube_id",
            "cell_index",
            "dataset_name",
            "geo",
            "time_period",
            "other_codes",
            "value",
            "status",
        )
    )


def _source_priority() -> Column:
    return F.struct("source_rank", "cube_id")
