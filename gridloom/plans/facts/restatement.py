"""Restate stored facts by date to account for late-arriving and revised data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import is_feed
from gridloom.functions.times import timestamp_literal
from gridloom.functions.values import any_of, first_match
from gridloom.operators.joins import materialize_lookup, join_aggregate, union_all
from gridloom.plans.facts.assembly import (
    STAGED_FACTS,
    build_facts_from_staging,
    read_staged_series,
)
from gridloom.plans.facts.energy import ENERGY_FEEDS, PLANT_KEY
from gridloom.plans.star import FACT_KEY, FACT_MEASURES
from gridloom.sources.inputs import Inputs, filter_with_id_pruning
from gridloom.sources.literals import literal_table
from gridloom.sources.warehouse import Output, Warehouse

# (ID column, time column) for the readings, weather and climate tables, in that order.
SERIES_COLUMNS = (("reading_id", "ts"), ("obs_id", "ts"), ("climate_id", "obs_date"))
OUTCOMES = ("inserted", "deleted", "revised", "kept")
REVISION_TOLERANCE = 1e-6


def find_affected_dates(inputs: Inputs, since: datetime) -> list[date]:
    """Return the dates affected by rows created at or after ``since``; one row per day is safe to collect."""
    readings, weather, climate = read_staged_series(inputs)
    dates = union_all(
        df.filter(F.col("created_at") >= timestamp_literal(since)).select(
            F.to_date(time_column).alias("day")
        )
        for df, (_, time_column) in zip(
            (readings.filter(is_feed(*ENERGY_FEEDS)), weather, climate), SERIES_COLUMNS
        )
    )
    return sorted(day for (day,) in dates.distinct().collect())


def restate_dates(inputs: Inputs, warehouse: Warehouse, dates: list[date]) -> int:
    """Rebuild the facts for ``dates`` from all their deliveries, reading only the affected partitions."""
    if not dates:
        return 0
    series = [
        filter_with_id_pruning(df, _is_in_dates(dates, time_column), id_column)
        for df, (id_column, time_column) in zip(
            read_staged_series(inputs), SERIES_COLUMNS
        )
    ]
    periods = warehouse.periods_of(
        STAGED_FACTS, literal_table(inputs.spark, "ts date", zip(dates))
    )
    stored_facts = warehouse.read(STAGED_FACTS, periods)
    rebuilt_facts = _with_stored_capacity(
        build_facts_from_staging(inputs, *series), stored_facts
    )
    # Write separately, since a union would lose the rebuilt facts' sort order and force another full sort.
    with warehouse.atomic():
        rows_written = warehouse.replace_partitions(
            STAGED_FACTS, rebuilt_facts, periods
        )
        return rows_written + warehouse.append(
            STAGED_FACTS, stored_facts.filter(~_is_in_dates(dates))
        )


def compare_facts(before: DataFrame, after: DataFrame, dates: list[date]) -> DataFrame:
    """Count facts by change outcome per zone and day, assuming that only those on ``dates`` can differ.

    All facts on a previously empty date are inserts, so only the remaining dates need a row-level diff.
    """
    stored_dates = before.filter(_is_in_dates(dates)).select(F.to_date("ts")).distinct()
    is_restated = _is_in_dates([day for (day,) in stored_dates.collect()])
    new_or_unchanged = after.filter(~is_restated).select(
        "zone_code", "ts", F.when(_is_in_dates(dates), "inserted").otherwise("kept")
    )
    return (
        _classify_fact_changes(before.filter(is_restated), after.filter(is_restated))
        .union(new_or_unchanged)
        .groupBy("zone_code", F.to_date("ts").alias("fact_date"))
        .agg(
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
            F.count_if(F.col("outcome") != "deleted").alias("fact_rows"),
        )
    )


def fact_restatement_run(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    since: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Restate the stored facts for deliveries at or after ``since``, and count the changes per zone and day.

    Only the dates affected by those readings and weather rows are rebuilt. A missing fact table is first
    bootstrapped from earlier deliveries. A fact is deleted when its reading is withdrawn, or when it had no
    site and weather has now arrived. A new peak does not update the capacity factors of other dates.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    with warehouse.log.run("FACT_RESTATEMENT") as run:
        if not warehouse.exists(STAGED_FACTS):
            baseline_series = (
                df.filter(F.col("created_at") < timestamp_literal(since))
                for df in read_staged_series(inputs)
            )
            warehouse.replace(
                STAGED_FACTS, build_facts_from_staging(inputs, *baseline_series)
            )
        before = warehouse.read(STAGED_FACTS)
        dates = find_affected_dates(inputs, since)
        run.records = restate_dates(inputs, warehouse, dates)
    return compare_facts(before, warehouse.read(STAGED_FACTS), dates)


def _is_in_dates(dates: list[date], time_column: str = "ts") -> Column:
    return F.to_date(time_column).isin(dates)


def _classify_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Assign each fact an ``outcome``. Keys are unique per snapshot, so signed measures sum to the delta.

    Facts of the same zone and timestamp share most values, so colocating them improves shuffle compression.
    """
    measures = [name for name in FACT_MEASURES if name != "capacity_factor"]
    sign = F.col("sign")
    has_changed = any_of(
        F.abs(F.sum(sign * F.col(name))) > REVISION_TOLERANCE for name in measures
    )
    outcome = first_match(
        [
            (F.min(sign) > 0, "inserted"),
            (F.max(sign) < 0, "deleted"),
            (has_changed, "revised"),
        ],
        "kept",
    )
    return (
        union_all(
            facts.withColumn("sign", F.lit(sign_value))
            for facts, sign_value in ((before, -1.0), (after, 1.0))
        )
        .repartition("ts", "zone_code")
        .groupBy(*FACT_KEY)
        .agg(outcome.alias("outcome"))
        .select("zone_code", "ts", "outcome")
    )


def _with_stored_capacity(
    rebuilt_facts: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Recompute ``capacity_factor`` using the greater of the stored and rebuilt capacities.

    A few dates rarely include a plant's peak. Deriving it from the stored factors avoids a full history scan.
    """
    amount = F.col("generation_amount")
    factor = F.col("capacity_factor")
    capacities = (
        stored_facts.filter(factor != 0)
        .groupBy(*PLANT_KEY)
        .agg(F.max(amount / factor).alias("capacity"))
    )
    capacity = F.greatest("capacity", F.try_divide(amount, factor))
    return (
        join_aggregate(rebuilt_facts, materialize_lookup(capacities), PLANT_KEY)
        .withColumn("capacity_factor", F.coalesce(amount / capacity, factor))
        .drop("capacity")
    )
