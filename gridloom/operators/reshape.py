"""Reshaping operators: unpivoting, subtotal aggregation and schema alignment."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField

from gridloom.sources.literals import cast_sql, literal_table, struct_type


def wide_to_long(
    df: DataFrame, key: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Unpivot all non-key columns to one row per non-null value, with column names in ``variable_col``."""
    if set(df.columns) <= set(key):
        df = df.withColumn(value_col, F.lit(None).cast("double"))
    return df.unpivot(list(key), None, variable_col, value_col).filter(
        F.col(value_col).isNotNull()
    )


def aggregate_with_totals(
    df: DataFrame,
    how: Literal["cube", "rollup"],
    group_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Compute a cube or rollup that includes the grand total even for empty input.

    Spark omits the grand total for empty input. To force it, a placeholder row of nulls is added, which
    the aggregates must ignore. Subtotals that contain only the placeholder are dropped.
    """
    placeholder_df = literal_table(df.sparkSession, "_blank boolean", [(True,)])
    padded_df = df.unionByName(placeholder_df, allowMissingColumns=True)
    grouped = (
        padded_df.cube(*group_cols) if how == "cube" else padded_df.rollup(*group_cols)
    )
    should_keep = F.bool_or(F.col("_blank").isNull()) | (
        F.grouping_id() == 2 ** len(group_cols) - 1
    )
    return (
        grouped.agg(*aggregates, should_keep.alias("_wanted"))
        .filter("_wanted")
        .drop("_wanted")
    )


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null.

    Use :func:`find_uncastable_columns` first to detect values that cannot be cast to their target type.
    """
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    fields = struct_type(schema)
    return df.selectExpr(
        *(cast_sql(quoted_cols.get(field.name, "NULL"), field) for field in fields)
    )


def find_uncastable_columns(df: DataFrame, schema: str) -> Column:
    """Return, per row, the comma-separated names of columns whose values cannot be cast to ``schema``."""

    def flag_uncastable(field: StructField) -> Column:
        value = F.col(field.name)
        target_type = field.dataType
        needs_check = value.isNotNull()
        if isinstance(target_type, DecimalType) and isinstance(
            source_types[field.name], DoubleType
        ):
            # Casting double to decimal is slow, so skip values too small to overflow.
            needs_check = (
                F.abs(value) > 10.0 ** (target_type.precision - target_type.scale) / 4
            )
        return F.when(needs_check & value.try_cast(target_type).isNull(), field.name)

    source_types = {field.name: field.dataType for field in df.schema}
    common_fields = [
        field for field in struct_type(schema) if field.name in source_types
    ]
    return F.concat_ws(
        ",",
        *(
            flag_uncastable(field)
            for field in common_fields
            if field.dataType != source_types[field.name]
        ),
    )
