"""Insert-if-absent and upsert for DataFrames and warehouse tables. Key matching is null-safe."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridloom.functions.values import first_match
from gridloom.operators.joins import null_safe_join
from gridloom.operators.numbering import get_max_id, add_sequential_ids
from gridloom.sources.scratch import cached
from gridloom.sources.warehouse import Table, Warehouse

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Predicate on the target row and the source row, both as structs, that decides whether to update a match.
UpdateRule = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int


def missing_rows(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return null_safe_join(source, target.select(*key), key, "left_anti")


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    when: UpdateRule | None = None,
) -> DataFrame:
    """Merge the source into the target, adding an ``action`` column with each row's outcome.

    The source must be unique by ``on`` and may have any of the target's other columns. A source row
    overwrites those columns on all matching rows, even with null. An unmatched source row is inserted
    with nulls in its missing columns.
    """
    target_columns = [name for name in target.columns if name not in on]
    source_columns = [name for name in target_columns if name in source.columns]
    old, new = F.col("_old"), F.col("_new")
    joined_df = null_safe_join(
        target.select(*on, F.struct(*target_columns).alias("_old")),
        source.select(*on, F.struct(*source_columns).alias("_new")),
        on,
        "full",
    )
    should_update = new.isNotNull() & when(old, new) if when else new.isNotNull()
    action = first_match([(old.isNull(), INSERTED), (should_update, UPDATED)], KEPT)

    def merge_column(name: str) -> Column:
        if name in on:
            return F.col(name)
        if name not in source_columns:
            return old[name]
        return F.when(F.col("action") == KEPT, old[name]).otherwise(new[name])

    return joined_df.withColumn("action", action).select(
        *(merge_column(name).alias(name) for name in target.columns), "action"
    )


def merge_fill_nulls(
    target: DataFrame, source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Like :func:`merge`, but the source only fills nulls in matching rows and never overwrites a value."""
    source_aliases = {
        name: f"_offered_{name}" for name in source.columns if name not in on
    }
    joined_df = null_safe_join(
        target, source.withColumnsRenamed(source_aliases), on, "full"
    )
    filled_df = joined_df.withColumns(
        {name: F.coalesce(name, alias) for name, alias in source_aliases.items()}
    )
    return filled_df.select(*target.columns)


def append_missing(warehouse: Warehouse, table: Table, rows: DataFrame) -> int:
    """Append the rows whose key is not in the table and return their count. ``rows`` must be unique by key.

    Only the key columns of the affected time partitions are read.
    """
    if not (table.time_column and warehouse.exists(table)):
        return warehouse.append(
            table, missing_rows(rows, warehouse.read(table), table.key)
        )
    with cached(table.conform(rows)) as source:
        target = warehouse.read(table, warehouse.periods_of(table, source))
        return warehouse.append(table, missing_rows(source, target, table.key))


def append_numbered(
    warehouse: Warehouse, table: Table, rows: DataFrame, id_column: str
) -> int:
    """Like :func:`append_missing`, but give new dimension rows surrogate keys after the current maximum."""
    target = warehouse.read(table)
    new_df = missing_rows(
        rows.select(*target.drop(id_column).columns), target, table.key
    )
    return warehouse.append(
        table,
        add_sequential_ids(new_df, table.key, id_column, get_max_id(target, id_column)),
    )


def rewrite_touched(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    apply: Callable[[DataFrame, DataFrame], DataFrame],
) -> int:
    """Overwrite the time partitions affected by ``changes`` with ``apply(existing rows, changes)``.

    Other partitions are neither read nor written. Returns the number of rows written.
    """
    if not (table.time_column and warehouse.exists(table)):
        return warehouse.replace(table, apply(warehouse.read(table), changes))
    with cached(changes):
        periods = warehouse.periods_of(table, changes)
        return warehouse.replace_partitions(
            table, apply(warehouse.read(table, periods), changes), periods
        )


def upsert(
    warehouse: Warehouse,
    table: Table,
    source: DataFrame,
    on: Sequence[str] | None = None,
    when: UpdateRule | None = None,
) -> MergeCounts:
    """Upsert the source into a warehouse table using :func:`merge`, by default on the table's key."""
    observation = Observation()

    def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
        return count_actions(merge(target, changes, on or table.key, when), observation)

    rewrite_touched(warehouse, table, source, apply_changes)
    return MergeCounts(**observation.get)


def count_actions(merged_df: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation that counts inserts and updates when the merge result is written."""
    metrics = (
        F.count_if(F.col("action") == action).alias(action)
        for action in (INSERTED, UPDATED)
    )
    return merged_df.observe(observation, *metrics)
