"""Upsert loads, in which revisions overwrite existing values.

Each row records the ID and action of the merge that last wrote it, so the effect of a batch can
be audited afterwards.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import GENERATION, PRICE, is_feed
from gridloom.operators.dedupe import last_per_key
from gridloom.operators.merge import (
    KEPT,
    MergeCounts,
    UpdateRule,
    count_actions,
    merge,
    rewrite_touched,
)
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

GENERATION_AMOUNTS = Table(
    "generation_amounts",
    """
    zone_code string, generation_type string, ts timestamp_ntz, reading_id bigint,
    generation_amount double, electricity_price double, previous_price double,
    price_reading_id bigint, last_action string, merge_id string
    """,
    key=("ts", "zone_code", "generation_type"),
    time_column="ts",
)


@dataclass(frozen=True)
class UpsertResult:
    """Merge counts and the resulting table, with the merge ``action`` on each row."""

    counts: MergeCounts
    rows: DataFrame


def upsert_generation(
    warehouse: Warehouse, readings: DataFrame, update_rule: UpdateRule | None = None
) -> UpsertResult:
    """Upsert the latest version of each generation reading in a batch, even if its quantity is null."""
    latest = last_per_key(
        readings.filter(is_feed(GENERATION)), GENERATION_AMOUNTS.key, "reading_id"
    )
    amount = F.col("quantity").alias("generation_amount")
    source = latest.select(*GENERATION_AMOUNTS.key, "reading_id", amount)
    return _upsert_with_audit(
        warehouse, "GENERATION_UPSERT", source, GENERATION_AMOUNTS.key, update_rule
    )


def upsert_prices(
    warehouse: Warehouse, readings: DataFrame, update_rule: UpdateRule | None = None
) -> UpsertResult:
    """Update all rows for a zone and timestamp with the latest price, or insert a row if none match."""
    merge_key = ["ts", "zone_code"]
    latest = last_per_key(readings.filter(is_feed(PRICE)), merge_key, "reading_id")
    source = latest.selectExpr(
        *merge_key, "quantity AS electricity_price", "reading_id AS price_reading_id"
    )
    return _upsert_with_audit(warehouse, "PRICE_UPSERT", source, merge_key, update_rule)


def revision_load(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Upsert generation readings, then prices, from ``folder`` into the generation amounts table.

    The latest version of a reading overwrites the existing value, even with null, unless a newer one is
    already stored. Use this load for corrections, which the append-only loads skip. Both merges are
    committed atomically.
    """
    warehouse = Warehouse.at(spark, output)
    readings = Inputs(spark, folder).read("energy_readings")
    with warehouse.atomic():
        upsert_generation(warehouse, readings, _update_unless_older("reading_id"))
        upsert_prices(warehouse, readings, _update_unless_older("price_reading_id"))
    return warehouse.read(GENERATION_AMOUNTS).select(
        "zone_code", "ts", "generation_type", "generation_amount", "electricity_price"
    )


def _update_unless_older(id_column: str) -> UpdateRule:
    def is_not_older(target: Column, source: Column) -> Column:
        return target[id_column].isNull() | (source[id_column] >= target[id_column])

    return is_not_older


def _upsert_with_audit(
    warehouse: Warehouse,
    process: str,
    source: DataFrame,
    merge_key: Sequence[str],
    update_rule: UpdateRule | None,
) -> UpsertResult:
    merge_id = uuid.uuid4().hex
    observation = Observation()

    def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
        audit = {
            "previous_price": F.col("electricity_price"),
            "merge_id": F.lit(merge_id),
        }
        merged = merge(
            target.withColumns(audit),
            changes.withColumn("merge_id", F.lit(merge_id)),
            merge_key,
            update_rule,
        )
        return count_actions(merged, observation).withColumn(
            "last_action", F.col("action")
        )

    with warehouse.log.run(process) as run:
        rewrite_touched(warehouse, GENERATION_AMOUNTS, source, merge_changes)
        counts = MergeCounts(**observation.get)
        run.records = counts.inserted + counts.updated
    logger.info("%s: %s", process, counts)
    # Partitions that were not rewritten still hold audit values from an earlier merge.
    is_rewritten = F.col("merge_id") == merge_id
    result_columns = {
        "action": F.when(is_rewritten, F.col("last_action")).otherwise(KEPT),
        "previous_price": F.when(is_rewritten, F.col("previous_price")).otherwise(
            F.col("electricity_price")
        ),
    }
    return UpsertResult(
        counts, warehouse.read(GENERATION_AMOUNTS).withColumns(result_columns)
    )
