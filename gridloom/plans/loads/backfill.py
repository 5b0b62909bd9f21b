"""Backfill historical market documents in resumable batches."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import extract_country_code, is_feed, short_zone_code
from gridloom.functions.times import DateRange
from gridloom.functions.values import first_match
from gridloom.operators.dedupe import first_per_key
from gridloom.operators.merge import missing_rows
from gridloom.plans.series import READING_KEY
from gridloom.sources.inputs import Inputs
from gridloom.sources.market_xml import read_points
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

MARKET_HISTORY = Table(
    "staging_market_history",
    """
    data_type string, short_code string, generation_type string, ts timestamp_ntz, doc_id bigint,
    quantity double
    """,
    key=("ts", "short_code", "data_type", "generation_type"),
    time_column="ts",
)

BATCH_DAYS = 30
HISTORY_YEARS = 5
RUN_DATE = date(2024, 8, 1)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load: inserted, skipped, and outside the date range."""

    inserted: int
    skipped: int
    outside: int = 0


def get_backfill_range(run_date: date) -> DateRange:
    """Return the five-year date range ending the day before ``run_date``."""
    start_date = date(run_date.year - HISTORY_YEARS, run_date.month, 1) + timedelta(
        run_date.day - 1
    )
    return DateRange(start_date, run_date - timedelta(1))


def point_deduplication_order() -> Column:
    """Return the sort key for deduplicating points: lowest ``doc_id``, then highest ``point_no``."""
    return F.struct("doc_id", -F.col("point_no"))


def with_short_code(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the resolved ``short_code``, and the catalogue's code as ``listed_code`` (null if unmatched)."""
    code_lookup = zones.select("zone_code", F.col("short_code").alias("listed_code"))
    return df.join(code_lookup, "zone_code", "left").withColumn(
        "short_code", short_zone_code(F.col("zone_code"), F.col("listed_code"))
    )


def backfill(
    warehouse: Warehouse,
    documents: DataFrame,
    zones: DataFrame,
    dates: DateRange,
    batch_days: int = BATCH_DAYS,
) -> LoadCounts:
    """Append the points within ``dates`` that have new keys, committing one batch at a time.

    The documents are parsed once, and each batch then reads only its own partition. Empty batches
    are skipped.
    """
    batch_ranges = dates.batches(batch_days)
    batch_no_col = F.floor(F.datediff(F.to_date("ts"), F.lit(dates.first)) / batch_days)
    with warehouse.log.run("HISTORICAL_BACKFILL") as run:
        is_in_range = dates.contains(F.col("ts"))
        observation = Observation()
        parsed = read_points(documents).observe(
            observation, F.count_if(~is_in_range).alias("outside")
        )
        points_in_range = parsed.filter(is_in_range).withColumn(
            "batch_no", batch_no_col
        )
        points = materialize(
            points_in_range.select(
                *READING_KEY, "doc_id", "quantity", "point_no", "batch_no"
            ),
            split_by="batch_no",
        )
        batch_sizes = dict(points.groupBy("batch_no").count().collect())
        for batch_no in sorted(batch_sizes):
            batch = with_short_code(points.filter(F.col("batch_no") == batch_no), zones)
            deduplicated = first_per_key(
                batch, MARKET_HISTORY.key, point_deduplication_order()
            )
            existing = warehouse.read_dates(MARKET_HISTORY, batch_ranges[batch_no])
            run.records += warehouse.append(
                MARKET_HISTORY, missing_rows(deduplicated, existing, MARKET_HISTORY.key)
            )
    counts = LoadCounts(
        run.records,
        sum(batch_sizes.values()) - run.records,
        observation.get.get("outside", 0),
    )
    logger.info("%s: %s", MARKET_HISTORY.name, counts)
    return counts


def historical_backfill(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    data_type: str | None = None,
    zone_code: str | None = None,
    dates: DateRange | None = None,
    batch_days: int = BATCH_DAYS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill the market history from raw documents, optionally filtered by feed and zone.

    Points are stored under their zone's short code. Duplicate keys resolve to the first document, and
    existing keys are skipped. Each batch is committed separately, so completed batches survive a
    restart. The batch size doesn't affect the result.

    ``dates`` defaults to the five years before the run date.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    documents = inputs.read("market_documents")
    if data_type:
        documents = documents.filter(is_feed(data_type))
    if zone_code:
        documents = documents.filter(F.col("zone_code") == zone_code)
    backfill(
        warehouse,
        documents,
        inputs.read("bidding_zones"),
        dates or get_backfill_range(run_date),
        batch_days,
    )
    return warehouse.read(MARKET_HISTORY)


def short_zone_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each staged zone's short code and report collisions.

    The code is looked up in the catalogue, falling back to the letters of the area code and then to the
    zone code itself. Zones that share a short code would be indistinguishable in the market history.
    """
    inputs = Inputs(spark, folder)
    reading_counts = (
        inputs.read("energy_readings")
        .groupBy("zone_code")
        .agg(F.count("*").alias("readings"))
    )
    resolved_zones = with_short_code(reading_counts, inputs.read("bidding_zones"))
    zones_per_code = resolved_zones.groupBy("short_code").agg(
        F.count_if(F.col("readings") > 0).alias("zones_sharing")
    )
    method = first_match(
        [
            (F.col("listed_code").isNotNull(), "lookup"),
            (extract_country_code(F.col("zone_code")).isNotNull(), "pattern"),
        ],
        "unchanged",
    )
    return resolved_zones.join(zones_per_code, "short_code").select(
        "zone_code", "short_code", method.alias("method"), "readings", "zones_sharing"
    )
