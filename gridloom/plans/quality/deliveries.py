"""Delivery audits: duplicates, revisions, late arrivals and reconciliation against landed documents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.times import to_micros, micros_between, month_start
from gridloom.functions.values import or_else
from gridloom.operators.joins import union_all
from gridloom.operators.reshape import aggregate_with_totals
from gridloom.plans.series import READING_KEY
from gridloom.sources.inputs import Inputs
from gridloom.sources.market_xml import read_points

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
# Quantities that differ by less than this are treated as equal, to allow for rounding to two decimals.
TOLERANCE = 0.005
# IDs are unique, so this bounds the number of rows per key that a task has to sort.
IDS_PER_BLOCK = 2**18
# 2^16 HyperLogLog registers give a distinct count with a standard error of 0.4%.
SKETCH_BITS = 16


def audit_deliveries(
    readings: DataFrame, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Compute duplicate, revision and arrival delay metrics per zone and feed.

    To handle key skew, each delivery is compared with the previous one in two stages: within ID blocks,
    then across block boundaries. This avoids sending every version of a reading to a single task.
    """
    within_block_window = Window.partitionBy(*READING_KEY, "block").orderBy(
        "reading_id"
    )
    cross_block_window = Window.partitionBy(*READING_KEY).orderBy("block")

    def compare_to_previous(
        quantity_column: str, previous: Column
    ) -> dict[str, Column]:
        is_revision = previous.isNotNull() & ~F.col(quantity_column).eqNullSafe(
            previous["quantity"]
        )
        return {
            "is_first": previous.isNull(),
            "is_revision": is_revision,
            "change": F.when(
                is_revision, F.abs(F.col(quantity_column) - previous["quantity"])
            ),
        }

    block_stats = (
        readings.withColumn("block", F.floor(F.col("reading_id") / ids_per_block))
        .withColumns(
            compare_to_previous(
                "quantity", F.lag(F.struct("quantity")).over(within_block_window)
            )
        )
        .groupBy(*READING_KEY, "block")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if("is_revision").alias("inner_revisions"),
            F.max("change").alias("inner_change"),
            F.min_by("created_at", "reading_id").alias("first_arrival"),
            F.min_by("quantity", "reading_id").alias("first_quantity"),
            F.max_by("quantity", "reading_id").alias("quantity"),
        )
        .withColumns(
            compare_to_previous(
                "first_quantity", F.lag(F.struct("quantity")).over(cross_block_window)
            )
        )
    )
    delivery_count = F.sum("deliveries")
    key_count = F.count_if("is_first")
    revision_count = F.sum("inner_revisions") + F.count_if("is_revision")
    delay = F.when(
        F.col("is_first"), micros_between(F.col("ts"), F.col("first_arrival"))
    )
    return block_stats.groupBy("zone_code", "data_type").agg(
        delivery_count.alias("deliveries"),
        key_count.alias("reading_keys"),
        (delivery_count - key_count - revision_count).alias("repeats"),
        revision_count.alias("revisions"),
        F.max(F.greatest("inner_change", "change")).alias("max_revision"),
        F.count_if(delay > to_micros(LATE_ARRIVAL_THRESHOLD)).alias("late_keys"),
        (F.avg(delay) / to_micros(timedelta(hours=1))).alias("avg_delay_hours"),
    )


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, revised and late-arriving readings per zone and feed.

    A redelivered reading is a duplicate (``repeats``) if its quantity equals the previous one, and a
    revision otherwise. A reading is late if it first arrived more than a day after its event time. These
    metrics show how long a feed takes to stabilise.
    """
    return audit_deliveries(Inputs(spark, folder).read("energy_readings"))


def document_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the latest landed points with the latest staged readings, per zone, feed and day.

    Each reading is counted once as equal, changed, landed-only or staged-only. The two sides are unioned
    so that a single aggregation both deduplicates them and matches them by key.
    """
    inputs = Inputs(spark, folder)
    points = read_points(inputs.read("market_documents")).withColumn(
        "place", F.struct("doc_id", "point_no")
    )
    landed, staged = F.col("landed"), F.col("staged")
    difference = F.abs(landed - staged)
    return (
        union_all([points, inputs.read("energy_readings")])
        .groupBy(*READING_KEY)
        .agg(
            F.max_by("quantity", "place").alias("landed"),
            F.max_by("quantity", "reading_id").alias("staged"),
        )
        .filter(landed.isNotNull() | staged.isNotNull())
        .groupBy("zone_code", "data_type", F.to_date("ts").alias("reading_date"))
        .agg(
            F.count_if(difference < TOLERANCE).alias("equal_keys"),
            F.count_if(difference >= TOLERANCE).alias("changed_keys"),
            F.count_if(staged.isNull()).alias("landed_only"),
            F.count_if(landed.isNull()).alias("staged_only"),
            F.max(F.when(difference >= TOLERANCE, difference)).alias("max_difference"),
        )
    )


def distinct_reading_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct reading counts per country and arrival month, per country, and overall.

    Only HyperLogLog sketches are shuffled. Rollup totals merge the sketches, so duplicates count once.
    """
    monthly_sketches = (
        Inputs(spark, folder)
        .read("energy_readings")
        .groupBy("country_code", month_start("created_at").alias("arrival_month"))
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg(F.xxhash64(*READING_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    # An unmerged sketch's estimate depends on input order. Union it with itself so that the
    # estimate depends only on the set of keys.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    totals = aggregate_with_totals(
        monthly_sketches,
        "rollup",
        ["country_code", "arrival_month"],
        or_else(F.sum("deliveries"), 0).alias("deliveries"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return totals.withColumn("distinct_keys", estimate).drop("sketch")
