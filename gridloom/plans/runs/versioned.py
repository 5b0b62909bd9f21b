"""Warehouse load with SCD Type 2 dimensions. Each fact references the versions current at load time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.functions.times import ALL_DATES, DateRange, timestamp_literal
from gridloom.operators.merge import missing_rows
from gridloom.operators.numbering import get_max_id
from gridloom.operators.versions import is_current
from gridloom.plans.dimensions.calendar import get_default_calendar_range
from gridloom.plans.dimensions.history import HISTORIES, RUN_DATES, merge_histories
from gridloom.plans.dimensions.keys import build_fact_lookup_keys
from gridloom.plans.dimensions.staging import (
    build_unversioned_dimensions,
    read_staged_dimensions,
    stage_dimensions,
)
from gridloom.plans.indicators.profiles import PROFILES, build_profiles, stage_profiles
from gridloom.plans.ingest.cubes import stage_indicators
from gridloom.plans.ingest.market import STAGED_MARKET, stage_market
from gridloom.plans.ingest.weather import stage_responses
from gridloom.plans.loads.rebuild import FACTS
from gridloom.plans.runs.full import (
    compute_daily_totals,
    read_catalogued_rows,
    publish_star,
    read_latest_indicators,
    build_star_facts,
)
from gridloom.plans.star import DIMENSIONS, UNKNOWN_ID, id_column
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Warehouse


@dataclass(frozen=True)
class VersionedLoad:
    """The load for one run date. With ``catches_up``, only cubes and timestamps before that date are read."""

    inputs: Inputs
    warehouse: Warehouse
    run_date: date
    dates: DateRange
    catches_up: bool

    def run(self) -> None:
        """Run the stages that have not been published for this run date."""
        stage_prefix = f"versioned-{self.run_date}"
        self.warehouse.once(f"{stage_prefix}-dimensions", self.merge_dimensions)
        self.warehouse.once(
            f"{stage_prefix}-facts-{self.dates.first}-{self.dates.last}", self.add_facts
        )

    def merge_dimensions(self) -> None:
        """Merge the three SCD2 history tables and stage them with the insert-only unversioned dimensions."""
        warehouse = self.warehouse
        _, unversioned_dimensions = run_together(
            warehouse.spark, [self._stage_profiles, self._plain_dimensions]
        )
        with warehouse.log.run("DIMENSION_PROCESSING") as run:
            zones = self.inputs.read("bidding_zones")
            merge_histories(warehouse, zones, warehouse.read(PROFILES), self.run_date)
            histories = {
                name: warehouse.read(table) for name, table in HISTORIES.items()
            }
            run.records = stage_dimensions(
                warehouse, {**histories, **unversioned_dimensions}
            )

    def add_facts(self) -> None:
        """Append facts for new zone and timestamp pairs, referencing the current dimension versions."""
        warehouse = self.warehouse
        dimensions = read_staged_dimensions(self.warehouse)
        current_dimensions = {
            name: df.filter(is_current()) if name in HISTORIES else df
            for name, df in dimensions.items()
        }
        points = read_catalogued_rows(warehouse, STAGED_MARKET).filter(
            self.dates.contains(F.col("ts"))
        )
        if self.catches_up:
            points = points.filter(F.col("ts") < timestamp_literal(self.run_date))
        facts = build_star_facts(
            warehouse,
            find_unloaded_points(points, warehouse.read_dates(FACTS, self.dates)),
            build_fact_lookup_keys(
                current_dimensions, self.inputs.read("bidding_zones")
            ),
            datetime.combine(self.run_date, time()),
        )
        numbered_facts = facts.withColumn(
            "row_id", F.col("row_id") + get_max_id(warehouse.read(FACTS), "row_id")
        )
        publish_star(warehouse, dimensions, numbered_facts, add=True)

    def _stage_profiles(self) -> None:
        stage_indicators(
            self.inputs, self.warehouse, self.run_date if self.catches_up else None
        )
        profiles = build_profiles(
            read_latest_indicators(self.warehouse), self.inputs.read("bidding_zones")
        )
        stage_profiles(self.warehouse, profiles)

    def _plain_dimensions(self) -> dict[str, DataFrame]:
        """Return existing and new members of the unversioned dimensions, which do not depend on indicators."""
        warehouse, dimensions = self.warehouse, {}
        timestamps = materialize(
            read_catalogued_rows(warehouse, STAGED_MARKET).select("ts").distinct()
        )
        for name, candidates in build_unversioned_dimensions(
            warehouse.spark, get_default_calendar_range(self.run_date), timestamps
        ).items():
            existing_members = warehouse.read(DIMENSIONS[name]).filter(
                F.col(id_column(name)) != UNKNOWN_ID
            )
            new_members = missing_rows(
                DIMENSIONS[name].conform(candidates),
                existing_members,
                [id_column(name)],
            )
            dimensions[name] = existing_members.unionByName(new_members)
        return dimensions


def find_unloaded_points(points: DataFrame, facts: DataFrame) -> DataFrame:
    """Return points with no fact for their zone and timestamp. Dates after the last loaded one skip the anti join."""
    join_key = ["ts", "zone_code"]
    (last_loaded_date,) = facts.agg(F.max(F.to_date("ts"))).first()
    if last_loaded_date is None:
        return points
    is_later = F.to_date("ts") > last_loaded_date
    backfill_points = missing_rows(
        points.filter(~is_later), facts.select(*join_key).distinct(), join_key
    )
    return backfill_points.unionByName(points.filter(is_later))


def summarise_daily_versions(warehouse: Warehouse) -> DataFrame:
    """Aggregate stored facts by zone and day, and join the zone and profile versions they reference."""

    def read_versions(dimension: str, *attributes: str) -> DataFrame:
        id_col = id_column(dimension)
        members = warehouse.read(DIMENSIONS[dimension]).filter(
            F.col(id_col) != UNKNOWN_ID
        )
        return members.selectExpr(id_col, *attributes)

    facts = warehouse.read(FACTS)
    daily_key = ["zone_code", "fact_date"]
    zone_id, profile_id = id_cols = id_column("bidding_zone"), id_column(
        "socioeconomic_profile"
    )
    zones = read_versions(
        "bidding_zone", "data_year", "population", "valid_from", "is_current"
    )
    profiles = read_versions(
        "socioeconomic_profile", "unemployment_rate", "valid_from AS profile_valid_from"
    )
    # If a day's facts came from several loads, report the latest version they reference.
    latest_ids = facts.groupBy(*daily_key).agg(
        *(F.max(name).alias(name) for name in id_cols)
    )
    daily_versions = (
        latest_ids.join(zones, zone_id, "left")
        .join(profiles, profile_id, "left")
        .drop(*id_cols)
    )
    return (
        compute_daily_totals(facts)
        .select(*daily_key, "fact_rows", "generation_total")
        .join(daily_versions, daily_key)
    )


def versioned_warehouse_run(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    run_dates: Sequence[date] = RUN_DATES,
    dates: DateRange | None = None,
) -> DataFrame:
    """Load the star schema with SCD2 dimensions and return the versions its facts reference per zone and day.

    Each run date merges zones, weather zones and profiles into their history tables, then appends the facts
    within ``dates`` whose zone and timestamp are not yet loaded. Stored facts are immutable, so they keep
    their original values when an indicator is revised. The last run date reads all landed data; earlier
    run dates read only cubes fetched before them and points timestamped before them.

    A load is published only after it passes the null and referential integrity checks. A rerun skips
    stages that are already published, so late-arriving responses need a new run date.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    stages = [
        partial(stage, inputs, warehouse) for stage in (stage_market, stage_responses)
    ]
    with warehouse.log.run("VERSIONED_LOAD") as run:
        warehouse.once(
            f"versioned-{max(run_dates)}-ingest", partial(run_together, spark, stages)
        )
        for run_date in sorted(run_dates):
            VersionedLoad(
                inputs,
                warehouse,
                run_date,
                dates or ALL_DATES,
                run_date < max(run_dates),
            ).run()
        run.records = warehouse.read(FACTS).count()
    return summarise_daily_versions(warehouse)
