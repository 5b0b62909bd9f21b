"""Stage the load, forecast, generation and price documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.sources.inputs import Inputs
from gridloom.sources.market_xml import (
    element_counts,
    parse_documents,
    read_points_and_rejects,
    rejection_columns,
)
from gridloom.sources.scratch import cached
from gridloom.sources.warehouse import Output, Table, Warehouse

# Partitioned by feed, so ``warehouse.read(STAGED_MARKET, [feed])`` scans only that feed's directory.
STAGED_MARKET = Table(
    "staging_market",
    """
    doc_id bigint, zone_code string, zone_name string, country_code string, data_type string,
    bidding_zone string, generation_type string, ts timestamp_ntz, quantity double
    """,
    split_by="data_type",
)
MARKET_BACKUP = Table("backup_market", STAGED_MARKET.schema, file_format="csv")
REJECTED_DOCUMENTS = Table(
    "rejected_market_documents",
    """
    doc_id bigint, zone_code string, data_type string, reason string, reason_count int,
    reason_code string, reason_text string, body string
    """,
)


@contextmanager
def split_documents(documents: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the documents once and yield ``(points, rejects)``. Rejects are documents with no points."""
    with cached(read_points_and_rejects(documents)) as parsed:
        rejects = parsed.filter(F.col("ts").isNull()).select(
            "doc_id", "zone_code", "data_type", "rejection.*"
        )
        yield parsed.filter(F.col("ts").isNotNull()).drop("rejection"), rejects


def with_zone_lineage(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the requested zone's name and country, or nulls if the zone is not in the catalogue."""
    return points.join(
        zones.select("zone_code", "zone_name", "country_code"), "zone_code", "left"
    )


def stage_market(inputs: Inputs, warehouse: Warehouse) -> None:
    """Overwrite the staged points, their CSV backup and the rejected documents table."""
    with (
        warehouse.log.run("ENERGY_EXTRACTION") as run,
        split_documents(inputs.read("market_documents")) as (points, rejects),
    ):
        enriched_points = with_zone_lineage(points, inputs.read("bidding_zones"))
        tables = {
            STAGED_MARKET: enriched_points,
            MARKET_BACKUP: enriched_points,
            REJECTED_DOCUMENTS: rejects,
        }
        run.records = warehouse.replace_all(tables)[STAGED_MARKET]


def market_ingest(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Stage every point in the raw market documents, along with the zone it was fetched for.

    A point's timestamp is derived from the start and resolution of its period. Points with an unparseable
    position or value are skipped, and documents with no valid points are quarantined. Duplicate points
    and documents are retained because each downstream load applies its own deduplication rule.
    """
    warehouse = Warehouse.at(spark, output)
    stage_market(Inputs(spark, folder), warehouse)
    return warehouse.read(STAGED_MARKET)


def market_document_rejects(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Quarantine documents that contain no series: empty, malformed, refused or without content.

    The stored table keeps their bodies for inspection. For a refused request, the result also includes
    the number of reasons the provider returned, and the code and text of the first.
    """
    warehouse = Warehouse.at(spark, output)
    parsed = parse_documents(Inputs(spark, folder).read("market_documents"))
    warehouse.replace(
        REJECTED_DOCUMENTS,
        parsed.filter(F.size("series") == 0).withColumns(rejection_columns()),
    )
    return warehouse.read(REJECTED_DOCUMENTS).drop("body")


def market_document_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count series, periods and points per feed and root element to detect schema drift.

    Both valid and invalid elements are counted. Bodies that aren't well-formed XML are grouped under
    a null root.
    """
    count_columns = element_counts()
    return (
        parse_documents(Inputs(spark, folder).read("market_documents"))
        .withColumns(count_columns)
        .groupBy("data_type", "root_name")
        .agg(
            F.count("*").alias("documents"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("point_count").cast("long").alias("max_points"),
        )
    )
