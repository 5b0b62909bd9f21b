"""Full load of landed responses into a star schema without nulls."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.functions.times import timestamp_literal
from gridloom.operators.dedupe import first_per_key, last_per_key
from gridloom.operators.joins import union_all
from gridloom.plans.dimensions.keys import build_key_table, build_fact_lookup_keys
from gridloom.plans.dimensions.staging import (
    build_dimensions,
    read_staged_dimensions,
    stage_dimensions,
)
from gridloom.plans.facts.assembly import assemble_facts
from gridloom.plans.facts.energy import roll_up
from gridloom.plans.facts.weather import enrich_weather
from gridloom.plans.indicators.profiles import PROFILES, build_profiles, stage_profiles
from gridloom.plans.ingest.cubes import STAGED_INDICATORS, stage_indicators
from gridloom.plans.ingest.market import STAGED_MARKET, stage_market
from gridloom.plans.ingest.weather import (
    STAGED_CLIMATE,
    STAGED_WEATHER,
    stage_responses,
)
from gridloom.plans.loads.rebuild import (
    FACTS,
    build_dimension_tables,
    loaded_rows,
    build_source_tables,
)
from gridloom.plans.quality.integrity import UnresolvedKeys, find_orphan_keys
from gridloom.plans.quality.nulls import publish_without_nulls
from gridloom.plans.runs.process_log import FULL_LOAD, require_no_active_load
from gridloom.plans.series import READING_KEY
from gridloom.plans.star import DIMENSIONS, FACT_IDS, UNKNOWN_ID
from gridloom.sources.inputs import Inputs
from gridloom.sources.run_log import RUNNING
from gridloom.sources.warehouse import Output, Table, Warehouse, period_start


def read_catalogued_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the staged rows whose zone or site is in the catalogue. Unmatched rows stay in staging."""
    return warehouse.read(table).filter(F.col("country_code").isNotNull())


def read_latest_indicators(warehouse: Warehouse) -> DataFrame:
    """Read the latest cube's value per dataset, country and period, breaking ties by lowest ``cell_key``."""
    key_columns = ["dataset_name", "country_code", "time_period"]
    sort_key = F.struct(-F.col("cube_id"), "cell_key")
    return first_per_key(
        warehouse.read(STAGED_INDICATORS), key_columns, sort_key
    ).withColumn("value_id", F.col("cube_id"))


def build_star_facts(
    warehouse: Warehouse, points: DataFrame, lookup_keys: DataFrame, load_time: datetime
) -> DataFrame:
    """Build fact table rows, including audit columns, from staged market points.

    Where fetches overlap, the latest document is kept and its points are summed per series and timestamp.
    """
    arrival_order = F.struct("response_id", "entry_no")
    key_columns = [*READING_KEY, "country_code"]
    weather = enrich_weather(
        read_catalogued_rows(warehouse, STAGED_WEATHER).withColumn(
            "obs_id", arrival_order
        ),
        read_catalogued_rows(warehouse, STAGED_CLIMATE).withColumn(
            "climate_id", arrival_order
        ),
    )
    # Repartition for the roll-up first, so the sum, deduplication and roll-up share one shuffle.
    totals = (
        points.repartition("ts", "zone_code")
        .groupBy(*key_columns, "doc_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    facts = assemble_facts(
        roll_up(last_per_key(totals, key_columns, "doc_id")),
        weather,
        read_latest_indicators(warehouse),
        lookup_keys,
    )
    return loaded_rows(
        FACTS, facts.withColumn("fact_date", period_start("ts", "day")), load_time
    )


def publish_star(
    warehouse: Warehouse,
    dimensions: Mapping[str, DataFrame],
    facts: DataFrame,
    add: bool = False,
) -> int:
    """Write dimensions and facts without nulls. Facts are overwritten, or appended if ``add`` is set.

    Nothing is published unless all foreign keys in the facts and the weather zone dimension resolve.
    """
    with warehouse.log.run("FACT_PROCESSING") as run, warehouse.atomic():
        star_tables = {**build_dimension_tables(dimensions), FACTS: facts}
        run.records = publish_without_nulls(
            warehouse, star_tables, [FACTS] if add else []
        )[FACTS]
        with warehouse.log.run("KEY_VALIDATION"):
            written_dimensions = {
                name: warehouse.read(table) for name, table in DIMENSIONS.items()
            }
            bidding_zone_ids = written_dimensions["weather_zone"].select(
                "bidding_zone_id"
            )
            # Deduplicate each low-cardinality key column first, to avoid unpivoting every fact into seven rows.
            written_facts = warehouse.read(FACTS)
            distinct_keys = [written_facts.select(name).distinct() for name in FACT_IDS]
            foreign_keys = union_all([*distinct_keys, bidding_zone_ids]).withColumn(
                "fact_id", F.lit(None).cast("long")
            )
            if orphan := find_orphan_keys(
                foreign_keys, build_key_table(written_dimensions)
            ).first():
                raise UnresolvedKeys(
                    f"no member has the {orphan['key_column']} {orphan['key_value']}"
                )
    return run.records


@dataclass(frozen=True)
class FullLoad:
    """One run of the full load, identified by its run time."""

    inputs: Inputs
    warehouse: Warehouse
    run_time: datetime

    def run(self, take_over: bool = False) -> None:
        """Run the stages in order, committing each one separately.

        A rerun with the same run time skips committed stages. If the previous attempt is still marked
        as running, the overlap guard allows the rerun only with ``take_over``.
        """
        require_no_active_load(self._guarded_events(take_over), self.run_time)
        with self.warehouse.log.run(FULL_LOAD, start=self.run_time) as run:
            for stage in (self.ingest, self.build_dimensions, self.publish):
                self.warehouse.once(
                    f"full-{self.run_time:%Y%m%dT%H%M%S}-{stage.__name__}", stage
                )
            run.records = self.warehouse.read(FACTS).count()

    def ingest(self) -> None:
        """Stage the indicator, market and weather responses concurrently, as they are independent."""
        steps = (stage_market, stage_responses)
        self._together(
            self._stage_profiles,
            *(partial(step, self.inputs, self.warehouse) for step in steps),
        )

    def build_dimensions(self) -> None:
        """Stage the dimensions, with date and time dimensions that cover every catalogued market point."""
        with self.warehouse.log.run("DIMENSION_PROCESSING") as run:
            dimensions = build_dimensions(
                self.inputs.read("bidding_zones"),
                self.warehouse.read(PROFILES),
                self.run_time.date(),
                observed=read_catalogued_rows(self.warehouse, STAGED_MARKET),
            )
            run.records = stage_dimensions(self.warehouse, dimensions)

    def publish(self) -> None:
        """Write the source copies and the star schema. Readers see neither unless every check passes."""
        warehouse = self.warehouse
        dimensions = read_staged_dimensions(self.warehouse)
        lookup_keys = build_fact_lookup_keys(
            dimensions, self.inputs.read("bidding_zones")
        )
        facts = build_star_facts(
            warehouse,
            read_catalogued_rows(warehouse, STAGED_MARKET),
            lookup_keys,
            self.run_time,
        )
        self._together(
            lambda: publish_star(warehouse, dimensions, facts), self._copy_sources
        )

    def _stage_profiles(self) -> None:
        stage_indicators(self.inputs, self.warehouse)
        profiles = build_profiles(
            read_latest_indicators(self.warehouse), self.inputs.read("bidding_zones")
        )
        stage_profiles(self.warehouse, profiles)

    def _copy_sources(self) -> None:
        staged = (
            read_catalogued_rows(self.warehouse, table)
            for table in (STAGED_MARKET, STAGED_WEATHER, STAGED_CLIMATE)
        )
        source_tables = build_source_tables(
            *staged, self.warehouse.read(STAGED_INDICATORS)
        )
        with self.warehouse.log.run("SOURCE_COPY") as run:
            row_counts = self.warehouse.replace_all(
                {
                    table: loaded_rows(table, df, self.run_time)
                    for table, df in source_tables.items()
                }
            )
            run.records = sum(row_counts.values())

    def _guarded_events(self, take_over: bool) -> DataFrame:
        """Return the log events from other systems and from the latest attempt in this warehouse.

        All attempts of a run log the same start time, so they can only be ordered by event id.
        """
        load_events = self.warehouse.log.events().filter(
            F.col("process_name") == FULL_LOAD
        )
        last_start_id = (
            load_events.filter(F.col("status") == RUNNING)
            .agg(F.max("event_id"))
            .scalar()
        )
        attempt_events = load_events.filter(F.col("event_id") >= last_start_id)
        if take_over:
            attempt_events = attempt_events.filter(
                F.col("logged_at") != timestamp_literal(self.run_time)
            )
        return self.inputs.read_or_empty("process_events").unionByName(attempt_events)

    def _together(self, *jobs: Callable[[], object]) -> None:
        run_together(self.warehouse.spark, jobs)


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Aggregate fact counts, consumption and generation per zone and day.

    Consumption is repeated across generation types, and both measures are repeated across weather
    sites, so each is deduplicated before summing to avoid double counting.
    """
    has_weather = F.col("weather_condition_id") != UNKNOWN_ID
    daily_key = ["zone_code", "fact_date"]
    generation = facts.groupBy("ts", "zone_code", "generation_type").agg(
        F.count("*").alias("fact_rows"),
        F.count_if(has_weather).alias("weather_rows"),
        F.max("generation_amount").alias("generation_total"),
    )
    consumption = facts.groupBy("ts", "zone_code").agg(
        F.max("actual_consumption").alias("consumption_total")
    )

    def sum_by_day(df: DataFrame, *columns: str) -> DataFrame:
        with_date = df.withColumn("fact_date", F.to_date("ts"))
        return with_date.groupBy(*daily_key).agg(
            *(F.sum(name).alias(name) for name in columns)
        )

    return (
        sum_by_day(generation, "fact_rows", "weather_rows", "generation_total")
        .join(sum_by_day(consumption, "consumption_total"), daily_key, "left")
        .select(
            *daily_key,
            "fact_rows",
            "weather_rows",
            "consumption_total",
            "generation_total",
        )
    )


def full_warehouse_run(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    run_time: datetime = datetime(2024, 8, 1),
    take_over: bool = False,
) -> DataFrame:
    """Load the whole star schema from landed responses, and summarise its facts per zone and day.

    Stages all responses, builds the seven dimensions and the facts, and publishes them with the source
    copies once the null and foreign key checks pass. Rows for zones and sites missing from the
    catalogues stay in staging.

    The load refuses to start while another one is running. A rerun with the same ``run_time`` resumes
    after the last completed stage; a new load needs a new run time. An attempt that was killed before
    logging its end event still appears to be running; use ``take_over`` to resume it.
    """
    warehouse = Warehouse.at(spark, output)
    FullLoad(Inputs(spark, folder), warehouse, run_time).run(take_over)
    return compute_daily_totals(warehouse.read(FACTS))
