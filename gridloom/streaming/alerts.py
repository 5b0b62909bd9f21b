"""Alerts for actual loads that deviate from their forecast.

A stream-stream join would need a watermark, which would silently drop late-arriving files. Instead,
deliveries are stored in daily partitions, and each batch is joined to the partitions for its dates.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import ACTUAL_LOAD, FORECAST, forecast_deviation, is_feed
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import cached
from gridloom.sources.warehouse import Output, Table, Warehouse
from gridloom.streaming.deltas import compact_partitions
from gridloom.streaming.runner import AVAILABLE_NOW, Pace, run_batches

ALERT_PERCENTAGE = 5
# Deliveries whose arrival time differs from their event time by more than this are ignored.
MAX_DELIVERY_OFFSET = timedelta(hours=48)

DELIVERIES = Table(
    "stream_load_deliveries",
    "reading_id bigint, zone_code string, ts timestamp_ntz, data_type string, quantity double",
    time_column="ts",
    period="day",
)
ALERTS = Table(
    "stream_forecast_alerts",
    """
    actual_id bigint, forecast_id bigint, zone_code string, ts timestamp_ntz, actual_load double,
    forecasted_load double, deviation double
    """,
    time_column="ts",
    period="day",
)


def filter_valid_deliveries(readings: DataFrame) -> DataFrame:
    """Keep non-null forecasts and positive loads delivered within ``MAX_DELIVERY_OFFSET`` of ``ts``."""
    offset = F.lit(MAX_DELIVERY_OFFSET)
    quantity = F.col("quantity")
    is_timely = F.col("created_at").between(F.col("ts") - offset, F.col("ts") + offset)
    has_valid_quantity = is_feed(FORECAST) & quantity.isNotNull() | is_feed(
        ACTUAL_LOAD
    ) & (quantity > 0)
    return DELIVERIES.conform(readings.filter(is_timely & has_valid_quantity))


def detect_forecast_alerts(loads: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join actual loads to forecasts on zone and timestamp, and return pairs that deviate by over 5%."""

    def select_feed(
        deliveries: DataFrame, feed: str, id_alias: str, quantity_alias: str
    ) -> DataFrame:
        renames = {"reading_id": id_alias, "quantity": quantity_alias}
        return (
            deliveries.filter(is_feed(feed))
            .drop("data_type")
            .withColumnsRenamed(renames)
        )

    return (
        select_feed(loads, ACTUAL_LOAD, "actual_id", "actual_load")
        .join(
            select_feed(forecasts, FORECAST, "forecast_id", "forecasted_load"),
            ["zone_code", "ts"],
        )
        .withColumn(
            "deviation",
            forecast_deviation(F.col("actual_load"), F.col("forecasted_load")),
        )
        # Round to six decimals so that floating-point error doesn't trigger an alert at exactly 5%.
        .filter(F.round(F.abs("deviation"), 6) > ALERT_PERCENTAGE)
    )


def store_alerts(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append a batch's alerts. Each load/forecast pair is evaluated when its second record arrives."""
    with cached(deliveries) as batch:
        stored = warehouse.read(DELIVERIES, warehouse.periods_of(DELIVERIES, batch))
        warehouse.append(
            ALERTS,
            detect_forecast_alerts(stored, batch).union(
                detect_forecast_alerts(batch, stored.union(batch))
            ),
        )
        warehouse.append(DELIVERIES, batch)
    for table in (ALERTS, DELIVERIES):
        compact_partitions(warehouse, table, partial(warehouse.read, table))


def stream_forecast_alerts(
    spark: SparkSession, folder: str, output: Output = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Join incoming loads to their forecasts, and store an alert for each deviation above 5%.

    Either side may arrive first and files may be out of order. Every delivery of a load is joined to every
    delivery of its forecast. Deliveries arriving more than two days from their event time are ignored.
    """
    warehouse = Warehouse.at(spark, output)
    readings = Inputs(spark, folder).stream("energy_readings", pace.files_per_batch)
    run_batches(
        warehouse, ALERTS.name, filter_valid_deliveries(readings), store_alerts, pace
    )
    return warehouse.read(ALERTS)
