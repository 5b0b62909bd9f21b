"""Per-feed high-water marks and counts of late readings that an incremental load would miss."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.times import minutes_between
from gridloom.operators.joins import join_aggregate, union_all
from gridloom.operators.ordered import with_preceding_aggregates
from gridloom.plans.series import FEED_KEY
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse
from gridloom.streaming.runner import AVAILABLE_NOW, Pace, run_batches

# ``earlier_mark`` is the high-water mark just before ``last_arrival``. It is needed when a later batch
# contains more rows with that same arrival time.
HIGH_WATER_MARKS = Table(
    "stream_high_water_marks",
    """
    zone_code string, data_type string, readings bigint, high_water_mark timestamp_ntz,
    last_arrival timestamp_ntz, behind_mark bigint, max_minutes_behind bigint,
    earlier_mark timestamp_ntz
    """,
)


def update_high_water_marks(marks: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge a batch into the high-water marks. No arrival may precede its feed's ``last_arrival``."""
    stored_arrival = F.max(
        F.when(F.col("first_arrival").isNull(), F.col("last_arrival"))
    )
    order_error = F.raise_error(
        F.format_string("readings of %s, %s are not in arrival order", *FEED_KEY)
    )
    reading_count = F.when(
        F.min("first_arrival") < stored_arrival, order_error
    ).otherwise(F.sum("readings"))
    max_columns = (
        "high_water_mark",
        "last_arrival",
        "max_minutes_behind",
        "earlier_mark",
    )
    return (
        union_all([marks, _compute_batch_stats(marks, readings)])
        .groupBy(*FEED_KEY)
        .agg(
            reading_count.alias("readings"),
            F.sum("behind_mark").alias("behind_mark"),
            *(F.max(name).alias(name) for name in max_columns),
        )
    )


def _compute_batch_stats(marks: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate a batch per feed. A reading is late if its ``ts`` is at or before the mark on arrival."""
    ts, mark = F.col("ts"), F.col("mark")
    return (
        join_aggregate(
            readings,
            _high_water_marks_at_arrival(marks, readings),
            [*FEED_KEY, "created_at"],
        )
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.max(ts).alias("high_water_mark"),
            F.min("created_at").alias("first_arrival"),
            F.max("created_at").alias("last_arrival"),
            F.count_if(ts <= mark).alias("behind_mark"),
            F.max(F.when(ts <= mark, minutes_between(ts, mark))).alias(
                "max_minutes_behind"
            ),
            F.max(mark).alias("earlier_mark"),
        )
    )


def _high_water_marks_at_arrival(marks: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each feed's high-water mark just before each ``created_at``, as ``mark``.

    The stored marks are added as two synthetic arrivals per feed that summarize all previous batches.
    """
    last_arrival = F.col("last_arrival")
    arrival_by_mark = {
        "earlier_mark": last_arrival - F.lit(timedelta.resolution),
        "high_water_mark": last_arrival,
    }
    history = [
        marks.select(
            *FEED_KEY, arrival.alias("created_at"), F.col(mark_column).alias("ts")
        )
        for mark_column, arrival in arrival_by_mark.items()
    ]
    arrivals = (
        union_all([readings, *history])
        .groupBy(*FEED_KEY, "created_at")
        .agg(F.max("ts").alias("ts"))
    )
    day = F.to_date("created_at")
    return with_preceding_aggregates(
        arrivals, FEED_KEY, ["created_at"], day, mark=(F.max, F.col("ts"))
    ).drop("ts")


def store_marks(warehouse: Warehouse, readings: DataFrame) -> None:
    """Update the stored high-water marks with a batch of readings."""
    warehouse.replace(
        HIGH_WATER_MARKS,
        update_high_water_marks(warehouse.read(HIGH_WATER_MARKS), readings),
    )


def stream_high_water_marks(
    spark: SparkSession, folder: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Track the high-water mark of every zone and feed, and count late readings at or before it.

    An incremental load would miss these readings. Files must be ordered by their rows' arrival time;
    otherwise the job fails rather than produce incorrect counts.
    """
    warehouse = Warehouse.at(spark, output)
    readings = Inputs(spark, folder).stream("energy_readings", pace.files_per_batch)
    run_batches(warehouse, HIGH_WATER_MARKS.name, readings, store_marks, pace)
    return warehouse.read(HIGH_WATER_MARKS).drop("earlier_mark")
