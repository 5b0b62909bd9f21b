"""CSV export of the raw indicators for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.inputs import SCHEMAS, Inputs
from gridloom.sources.warehouse import Output, Table, Warehouse

INDICATOR_EXPORT = Table(
    "export_indicators",
    SCHEMAS["indicator_values"],
    split_by="dataset_name",
    file_format="csv",
)


def indicator_csv_export(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Export the indicators as CSV partitioned by dataset, and return the data read back from the files.

    The round trip is lossless: quotes, line breaks, whitespace and numeric and timestamp precision are
    preserved, and nulls remain distinct from empty strings. Each export overwrites the previous one.
    """
    warehouse = Warehouse.at(spark, output)
    warehouse.replace(INDICATOR_EXPORT, Inputs(spark, folder).read("indicator_values"))
    return warehouse.read(INDICATOR_EXPORT)
