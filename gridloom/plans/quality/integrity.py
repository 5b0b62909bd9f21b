"""Referential integrity checks and repairs for the fact table.

A foreign key is an orphan if it is not null, not 0, and missing from the dimension it references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.values import count_true, or_else
from gridloom.functions.weather import (
    is_extreme_temperature,
    nullify_extreme_temperature,
)
from gridloom.plans.star import (
    DIMENSIONS,
    FACT_IDS,
    REQUIRED_IDS,
    UNKNOWN_ID,
    id_column,
)
from gridloom.sources.inputs import SCHEMAS, Inputs
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Table, Warehouse

REPAIRED_FACTS = Table("fact_repaired", f"{SCHEMAS['staged_facts']}, repairs int")


class UnresolvedKeys(Exception):
    """Raised when rows about to be published reference dimension members that don't exist."""


def with_orphan_flags(facts: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Add an ``orphan_<id column>`` flag for each of the seven foreign keys.

    All joins use the same lookup table, so Spark builds it once and reuses the exchange.
    """
    key_lookup = dimension_keys.groupBy("member_id").agg(
        F.collect_set("dimension_name").alias("_owners")
    )
    for dimension in DIMENSIONS:
        name = id_column(dimension)
        is_member = or_else(F.array_contains("_owners", dimension), False)
        facts = (
            facts.join(key_lookup.withColumnRenamed("member_id", name), name, "left")
            .withColumn(f"orphan_{name}", ~is_member & ~_is_unknown(name))
            .drop("_owners")
        )
    return facts


def validate(facts: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Count the ``offending_rows`` for each ``check_name`` in a single pass over the facts."""
    checks = {
        **{f"orphan_{name}": F.col(f"orphan_{name}") for name in FACT_IDS},
        **{f"missing_{name}": _is_unknown(name) for name in REQUIRED_IDS},
        "extreme_temperature": is_extreme_temperature(F.col("temperature_avg")),
    }
    return (
        with_orphan_flags(facts, dimension_keys)
        .agg(
            *(
                F.count_if(is_violation).alias(name)
                for name, is_violation in checks.items()
            )
        )
        .unpivot([], None, "check_name", "offending_rows")
    )


def repair(facts: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Map orphan keys and null required keys to the unknown member (0), and nullify extreme temperatures.

    ``repairs`` counts the values changed in each row.
    """

    def repair_key(name: str) -> Column:
        key_value = or_else(name, UNKNOWN_ID) if name in REQUIRED_IDS else F.col(name)
        return F.when(F.col(f"orphan_{name}"), UNKNOWN_ID).otherwise(key_value)

    repair_exprs = {name: repair_key(name) for name in FACT_IDS}
    repair_exprs["temperature_avg"] = nullify_extreme_temperature(
        F.col("temperature_avg")
    )
    return (
        with_orphan_flags(facts, dimension_keys)
        .withColumn(
            "repairs",
            count_true(
                ~expr.eqNullSafe(F.col(name)) for name, expr in repair_exprs.items()
            ),
        )
        .withColumns(repair_exprs)
        .select(*facts.columns, "repairs")
    )


def find_orphan_keys(facts: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Return each orphan key with its fact count and another dimension containing that id, if any.

    The facts are aggregated to distinct keys before the join.
    """
    key_lookup = dimension_keys.groupBy(F.col("member_id").alias("key_value")).agg(
        F.collect_set(F.concat("dimension_name", F.lit("_id"))).alias("own_columns"),
        F.min("dimension_name").alias("found_in"),
    )
    return (
        facts.unpivot("fact_id", list(FACT_IDS), "key_column", "key_value")
        .filter(F.col("key_value") != UNKNOWN_ID)
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("fact_rows"), F.min("fact_id").alias("first_fact_id"))
        .join(key_lookup, "key_value", "left")
        .filter(~or_else(F.array_contains("own_columns", F.col("key_column")), False))
        .select("key_column", "key_value", "fact_rows", "first_fact_id", "found_in")
    )


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List every orphan key in the staged facts with the number of affected rows.

    ``found_in`` names another dimension that contains the id, which suggests that a loader mixed up
    its columns.
    """
    inputs = Inputs(spark, folder)
    return find_orphan_keys(inputs.read("staged_facts"), inputs.read("dimension_keys"))


def fact_repair(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Write the repaired facts, and return their ids, temperature and number of repairs.

    Orphan keys, and nulls in the four required keys, are mapped to the unknown member. Temperatures
    outside -80 to 80 degrees Celsius become null. No row is dropped, and no other column changes.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    warehouse.replace(
        REPAIRED_FACTS,
        repair(inputs.read("staged_facts"), inputs.read("dimension_keys")),
    )
    return warehouse.read(REPAIRED_FACTS).select(
        "fact_id", *FACT_IDS, "temperature_avg", "repairs"
    )


def fact_validate_repair(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Validate the staged facts, repair them if any check fails, and validate the written table.

    Returns violation counts before and after the repair for twelve checks: orphans in the seven foreign
    keys, unknown members in the four required keys, and extreme temperatures. Repaired orphans map to
    the unknown member, so the ``missing_*`` counts can increase.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    with warehouse.log.run("DATA_CLEANING") as run:
        facts = inputs.read("staged_facts")
        dimension_keys = inputs.read("dimension_keys")
        counts_before = materialize(validate(facts, dimension_keys))
        is_valid = counts_before.filter(F.col("offending_rows") > 0).isEmpty()
        repaired_facts = (
            facts.withColumn("repairs", F.lit(0))
            if is_valid
            else repair(facts, dimension_keys)
        )
        run.records = warehouse.replace(REPAIRED_FACTS, repaired_facts)
    counts_after = validate(warehouse.read(REPAIRED_FACTS), dimension_keys)
    return counts_before.withColumnRenamed("offending_rows", "before_count").join(
        counts_after.withColumnRenamed("offending_rows", "after_count"), "check_name"
    )


def _is_unknown(name: str) -> Column:
    return or_else(name, UNKNOWN_ID) == UNKNOWN_ID
