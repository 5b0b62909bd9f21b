"""SCD Type 2 history: a change to a member closes its current version and inserts a new one."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.functions.economy import is_year
from gridloom.functions.times import timestamp_literal
from gridloom.functions.values import business_key, or_else
from gridloom.operators.dedupe import last_per_key
from gridloom.operators.joins import union_all
from gridloom.operators.merge import MergeCounts
from gridloom.operators.numbering import get_max_id, add_sequential_ids
from gridloom.operators.versions import (
    INSERT,
    UPDATE,
    apply_changes,
    change_counts,
    close_validity_intervals,
    detect_changes,
    is_current,
)
from gridloom.plans.dimensions.zones import (
    VALIDITY_COLUMNS,
    ZONE_MEASURES,
    build_profile_versions,
    build_weather_zones,
    zone_versions,
)
from gridloom.plans.indicators.profiles import build_profiles
from gridloom.plans.star import DIMENSIONS, id_column
from gridloom.sources.inputs import Inputs
from gridloom.sources.literals import literal_table
from gridloom.sources.scratch import cached, materialize
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

HISTORIES = {
    name: Table(f"history_{name}", DIMENSIONS[name].schema)
    for name in ("bidding_zone", "weather_zone", "socioeconomic_profile")
}
CHANGE_LOG = Table(
    "dimension_change_log",
    """
    dimension_name string, business_key string, change_type string, change_date date,
    old_hash string, new_hash string
    """,
)
PROFILE_CHANGE_LOG = Table("profile_change_log", CHANGE_LOG.schema)
HISTORY_RUNS = Table(
    "dimension_history_runs",
    "dimension_name string, change_date date, inserts bigint, updates bigint",
)
REPLAYED_HISTORY = Table(
    "history_profile_extractions",
    """
    business_key string, valid_from date, valid_to date, is_current string, change_type string,
    population double, gdp_per_capita double, unemployment_rate double, energy_poverty double
    """,
)
REPLAYED_RUNS = Table(
    "history_profile_runs", "run_date date, inserts bigint, updates bigint"
)

REPLAYED_DATASETS = (
    "population",
    "gdp_per_capita",
    "unemployment_rate",
    "energy_poverty",
)
RUN_DATES = (date(2024, 1, 1), date(2024, 8, 1))


def log_changes(
    warehouse: Warehouse,
    dimension: str,
    changes: DataFrame,
    run_date: date,
    log_table: Table = CHANGE_LOG,
) -> MergeCounts:
    """Append detected changes to a change log and return the counts observed during the write."""
    observation = Observation()
    entries = changes.observe(observation, *change_counts()).withColumns(
        {
            "dimension_name": F.lit(dimension),
            "change_date": F.lit(run_date),
            "new_hash": F.col("row_hash"),
        }
    )
    warehouse.append(log_table, entries)
    return MergeCounts(observation.get["inserts"], observation.get["updates"])


def get_last_change_date(history: DataFrame) -> date:
    """Return the latest ``valid_from`` date, or ``date.min`` if the history is empty."""
    return history.agg(F.max("valid_from")).first()[0] or date.min


def merge_dimension(
    warehouse: Warehouse, dimension: str, staged: DataFrame, run_date: date
) -> MergeCounts:
    """Merge staged rows into the history table of a versioned dimension.

    Ids for new versions continue from the highest existing id. The history and its change log are
    committed atomically. The merge is idempotent: rerunning it with the same rows changes neither.
    """
    table = HISTORIES[dimension]
    id_col = id_column(dimension)
    with warehouse.log.run("DIMENSION_HISTORY") as run, warehouse.atomic():
        history = warehouse.read(table)
        if run_date < get_last_change_date(history):
            raise ValueError(f"{table.name} already has versions from after {run_date}")
        changes = detect_changes(history.filter(is_current()), staged.drop(id_col))
        changes = add_sequential_ids(
            changes, ["business_key"], id_col, get_max_id(history, id_col)
        )
        counts = log_changes(warehouse, dimension, changes, run_date)
        warehouse.replace(table, apply_changes(history, changes, run_date))
        run.records = counts.inserted + counts.updated
    logger.info("%s on %s: %s", table.name, run_date, counts)
    return counts


def merge_histories(
    warehouse: Warehouse, zones: DataFrame, profiles: DataFrame, run_date: date
) -> None:
    """Merge bidding zones, weather zones and profiles, and commit them atomically with the run's counts.

    Bidding zones are merged before weather zones, because a weather zone references the stored version
    for its bidding zone's latest year.
    """
    counts_by_dimension = {}

    def merge(dimension: str, staged: DataFrame) -> None:
        counts_by_dimension[dimension] = merge_dimension(
            warehouse, dimension, staged, run_date
        )

    def merge_zones() -> None:
        staged = zone_versions(zones, profiles)
        merge("bidding_zone", staged)
        current = warehouse.read(HISTORIES["bidding_zone"]).filter(is_current())
        latest = current.join(staged.filter(is_current()), "business_key", "left_semi")
        merge(
            "weather_zone",
            build_weather_zones(
                zones, latest.select("zone_code", "bidding_zone_id"), run_date
            ),
        )

    with cached(profiles), warehouse.atomic():
        merge_profiles = partial(
            merge, "socioeconomic_profile", build_profile_versions(profiles, zones)
        )
        run_together(warehouse.spark, [merge_zones, merge_profiles])
        report = [
            (name, run_date, counts.inserted, counts.updated)
            for name, counts in counts_by_dimension.items()
        ]
        warehouse.append(
            HISTORY_RUNS, literal_table(warehouse.spark, HISTORY_RUNS.schema, report)
        )


def replay_extractions(indicators: DataFrame) -> DataFrame:
    """Build, in a single pass, the history that merging each daily extraction would have produced.

    Rows are first aggregated to one per profile and day, so the number of days bounds the size of each
    window partition.
    """
    key_window = Window.partitionBy("business_key").orderBy("valid_from")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def get_latest_value(dataset: str) -> Column:
        value_id = F.when(F.col("dataset_name") == dataset, F.col("value_id"))
        return F.struct(
            F.max(value_id).alias("id"), F.max_by("value", value_id).alias("value")
        )

    tracked_values = F.struct(*REPLAYED_DATASETS)
    versions = (
        indicators.filter(F.col("dataset_name").isin(*REPLAYED_DATASETS))
        .filter(F.col("country_code").isNotNull() & is_year(F.col("time_period")))
        .groupBy(
            business_key("country_code", "time_period").alias("business_key"),
            F.to_date("extracted_at").alias("valid_from"),
        )
        .agg(*(get_latest_value(name).alias(name) for name in REPLAYED_DATASETS))
        .withColumns(
            {
                name: or_else(F.max(name).over(cumulative_window)["value"], 0.0)
                for name in REPLAYED_DATASETS
            }
        )
        .withColumn("before", F.lag(tracked_values).over(key_window))
        .filter(~tracked_values.eqNullSafe(F.col("before")))
        .withColumn(
            "change_type", F.when(F.col("before").isNull(), INSERT).otherwise(UPDATE)
        )
    )
    return close_validity_intervals(
        versions, ["business_key"], days_before_next=0
    ).drop("before")


def get_profiles_as_of(inputs: Inputs, day: date | None) -> DataFrame:
    """Build profiles from the indicators extracted before ``day``, or from all indicators if it is None."""
    indicators = inputs.read("indicator_values")
    if day:
        indicators = indicators.filter(F.col("extracted_at") < timestamp_literal(day))
    return build_profiles(indicators, inputs.read("bidding_zones"))


def iter_pending_runs(
    inputs: Inputs, history: DataFrame, run_dates: Sequence[date]
) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(run_date, profiles)`` for each run date on or after the history's last change.

    The last run uses all indicators. Earlier runs are backfills and use only the indicators extracted
    before their run date.
    """
    last_change_date = get_last_change_date(history)
    for run_date in sorted(day for day in run_dates if day >= last_change_date):
        yield run_date, get_profiles_as_of(
            inputs, run_date if run_date < max(run_dates) else None
        )


def dimension_history_run(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Merge all three versioned dimensions into their history tables and count the changes per run.

    The bidding zones, weather zones and profiles for a run date are committed atomically. Returns the
    insert and update counts per dimension and run date, which are 0 if a run changed nothing.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    change_dates = union_all(
        warehouse.read(table).select("valid_from") for table in HISTORIES.values()
    )
    for run_date, profiles in iter_pending_runs(inputs, change_dates, run_dates):
        merge_histories(warehouse, inputs.read("bidding_zones"), profiles, run_date)
    totals = [F.sum(name).alias(name) for name in ("inserts", "updates")]
    return (
        warehouse.read(HISTORY_RUNS)
        .groupBy("dimension_name", "change_date")
        .agg(*totals)
    )


def scd2_zone_merge(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Merge the staged zones for each run date into the zone history and return all versions.

    A new business key gets a version valid from the run date. A changed measure closes the current
    version on that date and inserts a new one. Keys that are unchanged or no longer staged are left
    as is, and version ids never change. Every change is logged with its old and new hashes.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    for run_date, profiles in iter_pending_runs(
        inputs, warehouse.read(HISTORIES["bidding_zone"]), run_dates
    ):
        staged = zone_versions(inputs.read("bidding_zones"), profiles)
        merge_dimension(warehouse, "bidding_zone", staged, run_date)
    return warehouse.read(HISTORIES["bidding_zone"]).select(
        F.col("bidding_zone_id").alias("version_id"),
        "business_key",
        "zone_code",
        "data_year",
        *ZONE_MEASURES,
        *VALIDITY_COLUMNS,
    )


def scd2_change_log(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    last_run_date: date = RUN_DATES[0],
    run_date: date = RUN_DATES[1],
) -> DataFrame:
    """Log the profiles that are new or changed since the last run, with their old and new hashes.

    Profiles built from all indicators are compared with their latest log entries, falling back to a
    baseline of the indicators extracted before ``last_run_date``. Each change is therefore logged once,
    even on reruns. Change detection covers the measures and heating type, but not the validity columns.
    Each returned row also includes the run's insert and update totals.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    zones = inputs.read("bidding_zones")
    baseline = build_profile_versions(get_profiles_as_of(inputs, last_run_date), zones)
    log_entries = warehouse.read(PROFILE_CHANGE_LOG).filter(
        F.col("change_date") < run_date
    )
    previous_hashes = baseline.join(
        last_per_key(log_entries, ["business_key"], "change_date"),
        "business_key",
        "full",
    ).select("business_key", F.coalesce("new_hash", "row_hash").alias("row_hash"))
    staged = build_profile_versions(get_profiles_as_of(inputs, None), zones)
    changes = materialize(
        detect_changes(previous_hashes, staged).select(
            "business_key", "change_type", "old_hash", "row_hash"
        )
    )
    warehouse.once(
        f"profile-changes-{run_date}",
        lambda: log_changes(
            warehouse, "socioeconomic_profile", changes, run_date, PROFILE_CHANGE_LOG
        ),
    )
    totals = changes.agg(F.struct(*change_counts())).scalar()
    return changes.withColumnRenamed("row_hash", "new_hash").withColumns(
        {"inserts": totals["inserts"], "updates": totals["updates"]}
    )


def scd2_profile_history(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Replay all daily extractions into a history that shows when each indicator was revised.

    A country-year gets a new version on each date its population, income, unemployment or energy
    poverty changed. Missing values default to 0. The insert and update counts per date are written to
    a separate table.
    """
    warehouse = Warehouse.at(spark, output)
    indicators = Inputs(spark, folder).read("indicator_values")
    with warehouse.atomic():
        warehouse.replace(REPLAYED_HISTORY, replay_extractions(indicators))
        history = warehouse.read(REPLAYED_HISTORY)
        run_counts = history.groupBy(F.col("valid_from").alias("run_date")).agg(
            *change_counts()
        )
        warehouse.replace(REPLAYED_RUNS, run_counts)
    return history
