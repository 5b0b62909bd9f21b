"""Plan and run incremental loads using high-water marks."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import ACTUAL_LOAD, GENERATION, PRICE, is_feed
from gridloom.functions.times import DateRange, timestamp_literal
from gridloom.functions.values import or_else
from gridloom.operators.dedupe import first_per_key
from gridloom.operators.joins import join_aggregate, union_all
from gridloom.operators.numbering import get_max_id
from gridloom.plans.dimensions.keys import build_date_lookup, build_zone_lookup
from gridloom.plans.loads.backfill import BATCH_DAYS, LoadCounts
from gridloom.plans.series import FEED_KEY, READING_KEY
from gridloom.sources.inputs import Inputs, filter_with_id_pruning
from gridloom.sources.scratch import cached
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

LOADED_READINGS = Table(
    "staging_readings_incremental",
    """
    zone_code string, data_type string, generation_type string, ts timestamp_ntz,
    reading_id bigint, quantity double, load_no int
    """,
    key=READING_KEY,
    time_column="ts",
)

FETCHED_FEEDS = (ACTUAL_LOAD, GENERATION, PRICE)
# Start time for a feed with no rows, and the maximum lookback for any incremental load.
INITIAL_FETCH_START = datetime(2020, 1, 1)
MAX_LOOKBACK = timedelta(days=365)
# Lookback in days when there are no existing facts to resume from.
FIRST_RUN_DAYS = 30


def get_high_water_marks(readings: DataFrame) -> DataFrame:
    """Return the latest ``ts`` for each zone and feed."""
    return readings.groupBy(*FEED_KEY).agg(F.max("ts").alias("high_water_mark"))


def append_new_readings(
    warehouse: Warehouse,
    incoming: DataFrame,
    load_no: int,
    min_ts: datetime = datetime.min,
) -> LoadCounts:
    """Append readings newer than their feed's high-water mark, keeping the lowest ``reading_id`` per key."""
    high_water_mark = F.col("high_water_mark")
    # Prune older partitions: a high-water mark before ``min_ts`` would not filter out any rows.
    existing = warehouse.read_dates(LOADED_READINGS, DateRange(min_ts.date(), date.max))
    with warehouse.log.run("INCREMENTAL_LOAD") as run, cached(
        get_high_water_marks(existing)
    ) as high_water_marks:
        recent = incoming.filter(F.col("ts") >= timestamp_literal(min_ts))
        new_readings = join_aggregate(recent, high_water_marks, FEED_KEY).filter(
            high_water_mark.isNull() | (F.col("ts") > high_water_mark)
        )
        deduplicated = first_per_key(
            new_readings, READING_KEY, "reading_id"
        ).withColumn("load_no", F.lit(load_no))
        run.records = warehouse.append(LOADED_READINGS, deduplicated)
    counts = LoadCounts(run.records, incoming.count() - run.records)
    logger.info("%s, load %d: %s", LOADED_READINGS.name, load_no, counts)
    return counts


def incremental_load(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    since: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Append readings that arrived at or after ``since`` and are newer than their high-water mark.

    If the table doesn't exist, it is first initialized with all earlier arrivals. Late-arriving rows
    and revisions are skipped, and existing rows are never updated.
    """
    warehouse = Warehouse.at(spark, output)
    readings = Inputs(spark, folder).read("energy_readings")
    is_before_cutoff = F.col("created_at") < timestamp_literal(since)
    if not warehouse.exists(LOADED_READINGS):
        append_new_readings(warehouse, readings.filter(is_before_cutoff), load_no=1)
    load_no = max(get_max_id(warehouse.read(LOADED_READINGS), "load_no"), 1) + 1
    incoming = filter_with_id_pruning(readings, ~is_before_cutoff, "reading_id")
    append_new_readings(warehouse, incoming, load_no, since - MAX_LOOKBACK)
    return warehouse.read(LOADED_READINGS)


def fetch_plan(
    spark: SparkSession, folder: str, run_time: datetime = datetime(2024, 8, 1)
) -> DataFrame:
    """Plan the batches to fetch for each zone and feed, from its high-water mark up to the run time.

    Fetching resumes an hour after the feed's latest reading, with a maximum lookback of one year.
    Batches span up to thirty days, with an inclusive start and an exclusive end.
    """
    inputs = Inputs(spark, folder)
    high_water_marks = [
        F.struct(
            F.lit(feed).alias("data_type"),
            F.max(F.when(is_feed(feed), F.col("ts"))).alias("high_water_mark"),
        )
        for feed in FETCHED_FEEDS
    ]
    end_ts = timestamp_literal(run_time)
    batch_interval = F.lit(timedelta(days=BATCH_DAYS))
    resume_ts = F.coalesce(
        F.col("high_water_mark") + F.lit(timedelta(hours=1)),
        timestamp_literal(INITIAL_FETCH_START),
    )
    start_ts = F.greatest(resume_ts, timestamp_literal(run_time - MAX_LOOKBACK))
    return (
        union_all(
            [
                inputs.read("energy_readings"),
                inputs.read("bidding_zones").select("zone_code"),
            ]
        )
        .groupBy("zone_code")
        .agg(F.array(*high_water_marks).alias("marks"))
        .select("zone_code", F.inline("marks"))
        .filter(start_ts < end_ts)
        .select(
            "*",
            F.posexplode(F.sequence(start_ts, end_ts, batch_interval)).alias(
                "place", "batch_start"
            ),
        )
        .filter(F.col("batch_start") < end_ts)
        .select(
            "zone_code",
            "data_type",
            (F.col("place") + 1).alias("batch_no"),
            "high_water_mark",
            "batch_start",
            F.least(F.col("batch_start") + batch_interval, end_ts).alias("batch_end"),
        )
    )


def get_last_fact_dates(facts: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Return each zone's ``last_fact_date`` across all of its dimension versions."""
    return (
        facts.select("bidding_zone_id", "date_id")
        .distinct()
        .join(build_zone_lookup(dimension_keys), "bidding_zone_id")
        .join(build_date_lookup(dimension_keys), "date_id")
        .groupBy("zone_code")
        .agg(F.max("fact_date").alias("last_fact_date"))
    )


def pending_run_window(
    spark: SparkSession, folder: str, run_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Compute each zone's next run window and count the staged readings pending in it.

    The window runs from the zone's last fact date through the run date. For a zone without facts, it
    starts thirty days before the run date.
    """
    inputs = Inputs(spark, folder)
    last_fact_dates = get_last_fact_dates(
        inputs.read("staged_facts"), inputs.read("dimension_keys")
    )
    window_bounds = {
        "start_date": or_else(
            "last_fact_date", run_date - timedelta(days=FIRST_RUN_DAYS)
        ),
        "end_date": F.lit(run_date),
    }
    is_pending = F.col("day").between(F.col("start_date"), F.col("end_date"))
    return (
        inputs.read("energy_readings")
        .groupBy("zone_code", F.to_date("ts").alias("day"))
        .count()
        .join(last_fact_dates, "zone_code", "left")
        .withColumns(window_bounds)
        .groupBy("zone_code", "last_fact_date", *window_bounds)
        .agg(
            F.sum(F.when(is_pending, F.col("count")).otherwise(0)).alias(
                "pending_readings"
            )
        )
    )
