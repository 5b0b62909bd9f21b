"""Streaming ingestion of readings and documents.

Duplicates can arrive at any time, so no watermark could bound the deduplication state. The stored table
acts as the state instead: each batch is deduplicated and appended, and duplicates across batches are
resolved on read.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import GENERATION, OTHER_TYPE, is_feed
from gridloom.operators.dedupe import first_per_key, last_per_key
from gridloom.operators.joins import broadcast_if_small
from gridloom.plans.dimensions.keys import with_member_ids
from gridloom.plans.ingest.market import REJECTED_DOCUMENTS, split_documents
from gridloom.plans.series import READING_KEY
from gridloom.plans.star import id_column
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse
from gridloom.streaming.deltas import DeltaTable
from gridloom.streaming.runner import AVAILABLE_NOW, Pace, run_batches

FIRST_READINGS = DeltaTable(
    Table(
        "stream_first_readings",
        """
        zone_code string, data_type string, generation_type string, ts timestamp_ntz,
        reading_id bigint, country_code string, quantity double, created_at timestamp_ntz
        """,
        key=READING_KEY,
        time_column="ts",
    ),
    precedence="-reading_id",
)
LATEST_POINTS = DeltaTable(
    Table(
        "stream_latest_points",
        """
        zone_code string, data_type string, generation_type string, ts timestamp_ntz, doc_id bigint,
        quantity double, fetched_at timestamp_ntz
        """,
        key=READING_KEY,
        time_column="ts",
    ),
    precedence="struct(fetched_at, doc_id)",
)
STREAM_REJECTS = replace(REJECTED_DOCUMENTS, name="stream_rejected_documents")

READING_DIMENSIONS = ("date", "time", "bidding_zone", "weather_zone", "generation_type")
READING_FACTS = Table(
    "stream_reading_facts",
    f"""
    reading_id bigint, {", ".join(f"{id_column(name)} bigint" for name in READING_DIMENSIONS)},
    data_type string, quantity double
    """,
)


def store_first_readings(warehouse: Warehouse, readings: DataFrame) -> None:
    """Upsert the first delivery of each reading in a batch; an earlier stored delivery takes precedence."""
    FIRST_READINGS.upsert(warehouse, first_per_key(readings, READING_KEY, "reading_id"))


def store_latest_points(warehouse: Warehouse, documents: DataFrame) -> None:
    """Upsert a batch's points; the most recently fetched version of each point takes precedence."""
    with split_documents(documents) as (points, rejects):
        latest_points = last_per_key(
            points, READING_KEY, F.struct("fetched_at", "doc_id", "point_no")
        )
        LATEST_POINTS.upsert(warehouse, latest_points)
        warehouse.append(STREAM_REJECTS, rejects)


def stream_reading_ingest(
    spark: SparkSession, folder: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest the first delivery of every reading, however late it or its duplicates arrive.

    The lowest ``reading_id`` is kept regardless of file order, so revisions are dropped like duplicates.
    """
    warehouse = Warehouse.at(spark, output)
    readings = Inputs(spark, folder).stream("energy_readings", pace.files_per_batch)
    run_batches(
        warehouse, FIRST_READINGS.table.name, readings, store_first_readings, pace
    )
    return FIRST_READINGS.read(warehouse)


def stream_document_ingest(
    spark: SparkSession, folder: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Parse incoming market documents, and keep each point's most recently fetched value.

    Versions are ordered by fetch time, not arrival time, so a late document never overwrites newer data.
    Documents without points are quarantined and never fail the stream.
    """
    warehouse = Warehouse.at(spark, output)
    documents = Inputs(spark, folder).stream("market_documents", pace.files_per_batch)
    run_batches(
        warehouse, LATEST_POINTS.table.name, documents, store_latest_points, pace
    )
    return LATEST_POINTS.read(warehouse).drop("fetched_at")


def stream_fact_keys(
    spark: SparkSession, folder: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Look up the dimension keys for each incoming reading, and append it to a fact table.

    Every delivery produces one row, including duplicates and nulls. Unmatched dimension keys default
    to 0, and a missing generation type defaults to 'other' for generation readings.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    dimension_keys = inputs.read("dimension_keys")
    dimension_keys = broadcast_if_small(dimension_keys, dimension_keys.count())

    # Most rows in a batch share one date. Unlike a streaming join, batch lookups can split that skewed key.
    def store_facts(warehouse: Warehouse, readings: DataFrame) -> None:
        warehouse.append(
            READING_FACTS,
            with_member_ids(readings, dimension_keys, *READING_DIMENSIONS),
        )

    readings_stream = inputs.stream("energy_readings", pace.files_per_batch).withColumn(
        "generation_type",
        F.coalesce("generation_type", F.when(is_feed(GENERATION), OTHER_TYPE)),
    )
    run_batches(warehouse, READING_FACTS.name, readings_stream, store_facts, pace)
    return warehouse.read(READING_FACTS)
