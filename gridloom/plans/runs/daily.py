"""Daily incremental load of landed responses into keyed staging tables and the market facts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.times import ALL_DATES, DateRange, timestamp_literal
from gridloom.functions.values import or_else
from gridloom.operators.joins import broadcast_if_small
from gridloom.operators.merge import append_missing
from gridloom.plans.facts.market import (
    MARKET_FACTS,
    Catalogues,
    deduplicate_hourly_observations,
    deduplicate_readings,
    merge_market_facts,
)
from gridloom.plans.loads.backfill import point_deduplication_order
from gridloom.plans.loads.incremental import FIRST_RUN_DAYS
from gridloom.plans.series import READING_KEY
from gridloom.sources.inputs import (
    Inputs,
    filter_with_id_pruning,
    repartition_for_parsing,
)
from gridloom.sources.market_xml import read_points
from gridloom.sources.scratch import cached
from gridloom.sources.warehouse import Output, Table, Warehouse
from gridloom.sources.weather_json import read_hours

logger = logging.getLogger(__name__)

KEYED_POINTS = Table(
    "staging_market_keyed",
    """
    zone_code string, data_type string, generation_type string, ts timestamp_ntz, doc_id bigint,
    quantity double
    """,
    key=READING_KEY,
    time_column="ts",
)
KEYED_HOURS = Table(
    "staging_weather_keyed",
    """
    subzone_code string, hour_start timestamp_ntz, response_id bigint, temperature_avg double,
    humidity double, precipitation double, wind_speed double, cloud_cover double
    """,
    key=("hour_start", "subzone_code"),
    time_column="hour_start",
)


def get_run_window(warehouse: Warehouse, run_date: date) -> DateRange:
    """Return the range from the latest fact date through ``run_date``.

    Uses a thirty-day lookback if there are no facts.
    """
    latest_partition = warehouse.read(
        MARKET_FACTS, warehouse.partitions(MARKET_FACTS)[-1:]
    )
    (latest_date,) = latest_partition.agg(F.to_date(F.max("ts"))).first()
    if latest_date is None:
        return DateRange.up_to(run_date, FIRST_RUN_DAYS)
    return DateRange(min(latest_date, run_date), run_date)


@contextmanager
def rows_within(
    warehouse: Warehouse,
    landed: DataFrame,
    id_column: str,
    parse: Callable[[DataFrame], DataFrame],
    dates: DateRange,
) -> Iterator[DataFrame]:
    """Yield the rows within ``dates``, parsing only responses that are new or known to overlap that range.

    A response's time range is only known after parsing its body. Its minimum and maximum timestamps are
    therefore stored on first parse, and committed atomically with any writes in the ``with`` block.
    """
    spans_table = Table(
        f"spans_by_{id_column}",
        f"{id_column} bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
    )
    known_spans = warehouse.read(spans_table).withColumn("is_known", F.lit(True))
    overlaps = dates.overlaps(F.col("first_ts"), F.col("last_ts"))
    is_new = F.col("is_known").isNull()
    to_parse = (
        landed.select(id_column)
        .join(known_spans, id_column, "left")
        .filter(is_new | overlaps)
    )
    with cached(to_parse.select(id_column, "is_known")) as ids, warehouse.atomic():
        id_count, min_id = ids.agg(F.count("*"), F.min(id_column)).first()
        # Ids increase in arrival order, so predicate pushdown skips the older Parquet files.
        recent_responses = landed.filter(F.col(id_column) >= F.lit(min_id))
        with cached(
            parse(
                recent_responses.join(
                    broadcast_if_small(ids, id_count), id_column, "left_semi"
                )
            )
        ) as parsed:
            spans = parsed.groupBy(id_column).agg(
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
            )
            observation = Observation()
            is_late = F.col("first_ts") < timestamp_literal(dates.first)
            new_spans = ids.filter(is_new).join(spans, id_column, "left")
            warehouse.append(
                spans_table,
                new_spans.observe(observation, F.count_if(is_late).alias("late")),
            )
            if late_count := observation.get["late"]:
                logger.warning(
                    "%d new responses reach back before %s; load those dates by range",
                    late_count,
                    dates.first,
                )
            yield parsed.filter(dates.contains(F.col("ts")))


def update_market_facts(
    inputs: Inputs,
    warehouse: Warehouse,
    dates: DateRange,
    fetched_since: datetime | None = None,
) -> None:
    """Stage new rows within ``dates`` and merge them into the market facts. Every stage is idempotent."""

    def read_landed(table: str, id_column: str) -> DataFrame:
        if not fetched_since:
            return inputs.read(table)
        return filter_with_id_pruning(
            inputs.read(table),
            F.col("fetched_at") >= timestamp_literal(fetched_since),
            id_column,
        )

    def parse_hourly_weather(responses: DataFrame) -> DataFrame:
        return read_hours(repartition_for_parsing(responses, "response_id"))

    with warehouse.log.run("DAILY_UPDATE") as update_run:
        with warehouse.log.run("ENERGY_EXTRACTION") as energy_run:
            documents = read_landed("market_documents", "doc_id")
            with rows_within(
                warehouse, documents, "doc_id", read_points, dates
            ) as points:
                deduplicated = deduplicate_readings(points, point_deduplication_order())
                energy_run.records = append_missing(
                    warehouse, KEYED_POINTS, deduplicated
                )
        with warehouse.log.run("WEATHER_EXTRACTION") as weather_run:
            responses = read_landed("weather_responses", "response_id")
            with rows_within(
                warehouse, responses, "response_id", parse_hourly_weather, dates
            ) as hourly_weather:
                deduplicated = deduplicate_hourly_observations(
                    hourly_weather, F.struct("response_id", "entry_no")
                )
                weather_run.records = append_missing(
                    warehouse, KEYED_HOURS, deduplicated
                )
        merge_market_facts(
            warehouse,
            warehouse.read_dates(KEYED_POINTS, dates),
            warehouse.read_dates(KEYED_HOURS, dates),
            Catalogues.read(inputs),
        )
        update_run.records = energy_run.records + weather_run.records


def daily_update_run(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    run_date: date | None = None,
    dates: DateRange | None = None,
    fetched_since: datetime | None = None,
) -> DataFrame:
    """Update the market facts from landed responses, and summarise them per zone and day.

    Market points and hourly weather are deduplicated by key and staged, keeping the row from the
    earliest response. The staged rows are then merged into the facts as in ``fact_merge_run``. A failed
    stage stops the later ones, and a rerun neither loses nor duplicates rows.

    Processes ``dates`` if given. With a ``run_date`` instead, it resumes from the latest fact date, or
    looks back thirty days if there are no facts. With neither, it processes all dates.

    A previously parsed response is parsed again only if it overlaps the date range. Responses fetched
    before ``fetched_since``, if given, are ignored.
    """
    warehouse = Warehouse.at(spark, output)
    dates = dates or (get_run_window(warehouse, run_date) if run_date else ALL_DATES)
    update_market_facts(Inputs(spark, folder), warehouse, dates, fetched_since)
    return (
        warehouse.read(MARKET_FACTS)
        .groupBy("zone_code", "date_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count("generation_type").alias("generation_rows"),
            F.count("electricity_price").alias("priced_rows"),
            F.count("temperature_avg").alias("temperature_rows"),
            or_else(F.sum("actual_consumption"), 0.0).alias("consumption_total"),
            or_else(F.sum("generation_amount"), 0.0).alias("generation_total"),
        )
    )
