"""Stage wide-format generation feeds, which have one column per production type."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.dedupe import first_per_key
from gridloom.operators.merge import append_missing
from gridloom.operators.reshape import wide_to_long
from gridloom.plans.loads.backfill import LoadCounts, with_short_code
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

DEFAULT_FEED = "generation_feed"
STAGED_GENERATION = Table(
    "staging_generation",
    """
    short_code string, ts timestamp_ntz, production_type string, generation double, zone_code string,
    feed_no int
    """,
    key=("ts", "short_code", "production_type"),
    time_column="ts",
)


def unpivot_generation(
    feed: DataFrame, id_cols: Sequence[str] = ("zone_code", "ts")
) -> DataFrame:
    """Unpivot all type columns into one ``production_type`` and ``generation`` row per non-empty cell."""
    return wide_to_long(feed, id_cols, "production_type", "generation")


def stage_wide_feed(
    warehouse: Warehouse, feed: DataFrame, zones: DataFrame, feed_no: int
) -> LoadCounts:
    """Append unpivoted rows with new keys. If zones share a short code, prefer the lowest zone code."""
    with warehouse.log.run("WIDE_FEED_STAGING") as run:
        unpivoted = unpivot_generation(feed)
        deduplicated = first_per_key(
            with_short_code(unpivoted, zones),
            STAGED_GENERATION.key,
            F.struct("zone_code", "generation"),
        )
        run.records = append_missing(
            warehouse,
            STAGED_GENERATION,
            deduplicated.withColumn("feed_no", F.lit(feed_no)),
        )
    counts = LoadCounts(run.records, unpivoted.count() - run.records)
    logger.info("feed %d: %s", feed_no, counts)
    return counts


def wide_feed_load(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    feed: str | None = None,
    feed_no: int = 1,
) -> DataFrame:
    """Stage a wide-format generation feed using short zone codes.

    ``feed`` is the path to a Parquet table with ``zone_code``, ``ts`` and one column per production type.
    It defaults to the folder's ``generation_feed.parquet``, if present. Empty cells and existing keys are
    skipped, so a later feed inserts missing rows but never updates. Each row records its ``feed_no``.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    if feed or inputs.has(DEFAULT_FEED):
        wide_feed = spark.read.parquet(feed or inputs.path(DEFAULT_FEED))
        stage_wide_feed(warehouse, wide_feed, inputs.read("bidding_zones"), feed_no)
    return warehouse.read(STAGED_GENERATION)
