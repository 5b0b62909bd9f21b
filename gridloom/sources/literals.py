"""Helpers for building DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


@cache
def struct_type(schema: str) -> StructType:
    """Parse a DDL schema string of the form 'name type, name type'."""
    return StructType.fromDDL(schema)


def cast_sql(expression: str, field: StructField) -> str:
    """Return SQL that casts an expression to the field's type and aliases it to the field's name."""
    return f"CAST({expression} AS {field.dataType.simpleString()}) AS `{field.name}`"


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame that has exact size statistics and can be read without a Python worker."""
    spark_schema = struct_type(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_exprs = [cast_sql("NULL", field) for field in struct_type(schema)]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
