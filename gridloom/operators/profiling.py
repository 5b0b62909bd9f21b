"""Column-level statistics, computed in a single pass over each table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gridloom.operators.joins import union_all


def profile_columns(
    tables: Mapping[str, DataFrame],
    build_aggregates: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per ``table_name`` and ``column_name`` with the metrics from ``build_aggregates``."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                *(expr.alias(name) for name, expr in build_aggregates(field).items()),
            )
            for field in df.schema
        ]
        stats_df = df.agg(F.array(*column_stats).alias("columns"))
        return stats_df.select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``null_count`` for every column."""
    row_count = F.count("*")
    return profile_columns(
        tables,
        lambda field: {
            "row_count": row_count,
            "null_count": row_count - F.count(field.name),
        },
    )
