"""Run history built from log events, and the guard against overlapping full loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.times import (
    clock_hours_between,
    timestamp_literal,
    seconds_between,
)
from gridloom.functions.values import or_else
from gridloom.operators.ordered import with_preceding_aggregates, with_range_blocks
from gridloom.sources.inputs import Inputs
from gridloom.sources.run_log import RUNNING
from gridloom.sources.warehouse import Output, Table, Warehouse

FULL_LOAD = "FULL_ETL_PROCESS"
# An open run is considered stale once it is this many clock hours old.
GUARD_HOURS = 2

PROCESS_LOG = Table(
    "process_log",
    """
    run_id bigint, process_name string, country_code string, start_time timestamp_ntz,
    end_time timestamp_ntz, status string, records_processed bigint, error_message string,
    duration_seconds bigint
    """,
)

_EVENT_ORDER = ("logged_at", "event_id")


class LoadAlreadyRunningError(Exception):
    """Raised when a full load is started while another one may still be running."""


def pair_events(events: DataFrame) -> DataFrame:
    """Pair start and end events into one row per run.

    An end event closes the latest open run for its process and country. This is bracket matching with
    a running sum instead of a stack: each start increments the nesting depth and each end decrements
    it. An end event then matches the latest preceding start at the same nesting level.
    """
    job_key = ["process_name", "country_code"]
    block = F.col("block")
    with_blocks = with_range_blocks(events, [*job_key, *_EVENT_ORDER], "block")
    delta = F.when(_is_start(), 1).otherwise(-1)
    with_levels = with_preceding_aggregates(
        with_blocks, job_key, _EVENT_ORDER, block, depth=(F.sum, delta)
    ).withColumn("level", or_else("depth", 0) + _is_start().cast("int"))
    start_key = F.when(_is_start(), _event_sort_key())
    matched = with_preceding_aggregates(
        with_levels, [*job_key, "level"], _EVENT_ORDER, block, start=(F.max, start_key)
    )
    outcome = F.struct("status", "records_processed", "error_message")
    return (
        matched.withColumn("start", F.coalesce(start_key, "start"))
        .filter(F.col("start").isNotNull())
        .groupBy(
            F.col("start.event_id").alias("run_id"),
            *job_key,
            F.col("start.logged_at").alias("start_time"),
        )
        .agg(
            F.max(F.when(~_is_start(), F.col("logged_at"))).alias("end_time"),
            F.max_by(outcome, _event_sort_key()).alias("outcome"),
        )
        .select("run_id", *job_key, "start_time", "end_time", "outcome.*")
        .withColumn(
            "duration_seconds", seconds_between(F.col("start_time"), F.col("end_time"))
        )
    )


def require_no_active_load(events: DataFrame, run_time: datetime) -> None:
    """Raise ``LoadAlreadyRunningError`` if the latest full load in ``events`` is open and not yet stale."""
    latest_run = (
        events.filter(F.col("process_name") == FULL_LOAD)
        .groupBy("country_code")
        .agg(
            *(
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in _last_event_aggregates().items()
            )
        )
        .orderBy(F.desc("last_start"))
        .limit(1)
        .withColumns(_overlap_guard_columns(timestamp_literal(run_time)))
        .first()
    )
    if latest_run and latest_run["refused"]:
        raise LoadAlreadyRunningError(
            f"the full load that started at {latest_run['previous_start']} is still open"
        )


def process_runs(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Build the process log, with each run's outcome and duration, from the jobs' log events.

    Events have no run id, so an end event is matched to the latest open run for its process and
    country. Unmatched end events are ignored, and a run with no end event stays RUNNING with a null
    ``end_time``.
    """
    warehouse = Warehouse.at(spark, output)
    warehouse.replace(
        PROCESS_LOG, pair_events(Inputs(spark, folder).read("process_events"))
    )
    return warehouse.read(PROCESS_LOG)


def overlap_guard_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the overlap guard should have refused each logged start of the full load.

    A start is refused if the country's previous run is still open and started fewer than two clock
    hours earlier. Refused starts indicate concurrent loads that may have overwritten each other's data.
    """
    events = (
        Inputs(spark, folder)
        .read("process_events")
        .filter(F.col("process_name") == FULL_LOAD)
    )
    sort_columns = ["country_code", *_EVENT_ORDER]
    with_blocks = with_range_blocks(
        events.select(*sort_columns, "status"), sort_columns, "block"
    )
    guard_columns = _overlap_guard_columns(F.col("logged_at"))
    return (
        with_preceding_aggregates(
            with_blocks,
            ["country_code"],
            _EVENT_ORDER,
            F.col("block"),
            **_last_event_aggregates(),
        )
        .filter(_is_start())
        .withColumns(guard_columns)
        .select(
            "event_id",
            "country_code",
            F.col("logged_at").alias("start_time"),
            *guard_columns,
        )
    )


def _is_start() -> Column:
    return F.col("status") == RUNNING


def _event_sort_key() -> Column:
    return F.struct(*_EVENT_ORDER)


def _last_event_aggregates() -> dict[str, tuple]:
    """Return the (aggregate function, expression) pairs for ``last_start`` and ``last_close``."""
    return {
        "last_start": (F.max, F.when(_is_start(), _event_sort_key())),
        "last_close": (F.max, F.when(~_is_start(), _event_sort_key())),
    }


def _overlap_guard_columns(start_time: Column) -> dict[str, Column]:
    """Build the overlap guard columns for a start from the preceding ``last_start`` and ``last_close``."""
    last_start = F.col("last_start")
    last_close = F.col("last_close")
    is_open = last_start.isNotNull() & (last_close.isNull() | (last_close < last_start))
    hours_since_start = clock_hours_between(last_start["logged_at"], start_time)
    return {
        "previous_start": last_start["logged_at"],
        "previous_open": is_open,
        "hours_since": hours_since_start,
        "refused": is_open & (hours_since_start < GUARD_HOURS),
    }
