"""Slowly changing dimensions (SCD Type 2): validity intervals, change detection and versioning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.values import or_else, yes_no

END_OF_TIME = date(9999, 12, 31)
INSERT = "INSERT"
UPDATE = "UPDATE"


def is_current() -> Column:
    return F.col("is_current") == "Yes"


def open_ended_validity(valid_from: date) -> dict[str, Column]:
    """Return the validity columns for a current, open-ended version."""
    return {
        "valid_from": F.lit(valid_from),
        "valid_to": F.lit(END_OF_TIME),
        "is_current": F.lit("Yes"),
    }


def close_validity_intervals(
    versions_df: DataFrame, key: Sequence[str], days_before_next: int
) -> DataFrame:
    """End each version ``days_before_next`` days before the next ``valid_from`` for the same key.

    A key has at most one version per date, so window partition size is bounded by the number of dates.
    """
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*key).orderBy("valid_from")
    )
    return versions_df.withColumns(
        {
            "valid_to": or_else(
                F.date_sub(next_valid_from, days_before_next), END_OF_TIME
            ),
            "is_current": yes_no(next_valid_from.isNull()),
        }
    )


def with_yearly_validity(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add contiguous validity intervals, each starting on 1 January of the year after ``data_year``."""
    valid_from = F.make_date(F.col("data_year") + 1, F.lit(1), F.lit(1))
    return close_validity_intervals(
        versions_df.withColumn("valid_from", valid_from), key, days_before_next=1
    )


def detect_changes(existing_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return new or changed staged rows, with ``change_type`` and ``old_hash`` added.

    Both inputs must have one row per ``business_key`` and a ``row_hash`` column. Keys missing from
    ``staged_df`` are not treated as deletes.
    """
    existing_hashes_df = existing_df.select(
        "business_key", F.col("row_hash").alias("old_hash")
    )
    return (
        staged_df.join(existing_hashes_df, "business_key", "left")
        .filter(~F.col("row_hash").eqNullSafe(F.col("old_hash")))
        .withColumn(
            "change_type", F.when(F.col("old_hash").isNull(), INSERT).otherwise(UPDATE)
        )
    )


def apply_changes(
    dimension_df: DataFrame, changes_df: DataFrame, run_date: date
) -> DataFrame:
    """Expire the current version of each changed key on ``run_date`` and append the new versions."""
    changed_keys_df = changes_df.select("business_key", F.lit(True).alias("_changed"))
    should_expire = F.col("_changed") & is_current()
    existing_df = dimension_df.join(
        changed_keys_df, "business_key", "left"
    ).withColumns(
        {
            "valid_to": F.when(should_expire, F.lit(run_date)).otherwise(
                F.col("valid_to")
            ),
            "is_current": F.when(should_expire, "No").otherwise(F.col("is_current")),
        }
    )
    new_df = changes_df.withColumns(open_ended_validity(run_date))
    return existing_df.select(*dimension_df.columns).unionByName(
        new_df.select(*dimension_df.columns)
    )


def change_counts() -> list[Column]:
    """Return aggregate expressions that count ``inserts`` and ``updates`` in a change set."""
    return [
        F.count_if(F.col("change_type") == INSERT).alias("inserts"),
        F.count_if(F.col("change_type") == UPDATE).alias("updates"),
    ]
