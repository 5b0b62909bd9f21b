"""Null replacement and not-null validation for published tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.defaults import null_default, or_default
from gridloom.operators.joins import union_all
from gridloom.plans.dimensions.registered import build_registered_dimensions
from gridloom.plans.indicators.profiles import read_profiles
from gridloom.plans.loads.rebuild import build_dimension_tables
from gridloom.sources.inputs import SCHEMAS, Inputs
from gridloom.sources.literals import literal_table, struct_type
from gridloom.sources.scratch import materialize
from gridloom.sources.warehouse import Output, Table, Warehouse

logger = logging.getLogger(__name__)

NULL_FREE_FACTS = Table("fact_null_free", SCHEMAS["staged_facts"])
REPLACED_NULLS = Table(
    "replaced_nulls",
    "table_name string, column_name string, row_count bigint, nulls_replaced bigint, default_value string",
)


class UnexpectedNullsError(Exception):
    """Raised when a table that must be published without nulls still contains them."""


def publish_without_nulls(
    warehouse: Warehouse,
    tables: Mapping[Table, DataFrame],
    append_tables: Collection[Table] = (),
) -> dict[Table, int]:
    """Fill nulls with defaults and overwrite each table, or append if it is in ``append_tables``.

    Nulls are counted during the write and reported in ``REPLACED_NULLS``. Nothing is published if the
    written files still contain nulls. Returns the number of rows written per table.
    """
    observations = {table: Observation() for table in tables}

    def fill_nulls(table: Table) -> DataFrame:
        count_exprs = [F.count(name).alias(name) for name in table.columns]
        df = table.conform(tables[table]).observe(observations[table], *count_exprs)
        return df.select(*map(or_default, struct_type(table.schema)))

    with warehouse.log.run("NULL_HANDLING") as run, warehouse.atomic():
        row_counts = warehouse.replace_all(
            {table: fill_nulls(table) for table in tables}, append_tables
        )
        require_no_nulls({table.name: warehouse.read(table) for table in tables})
        non_null_counts = {
            table: observation.get for table, observation in observations.items()
        }
        report = [
            (
                table.name,
                field.name,
                total,
                total - non_null_counts[table][field.name],
                str(null_default(field)),
            )
            for table, total in row_counts.items()
            for field in struct_type(table.schema)
        ]
        warehouse.replace(
            REPLACED_NULLS,
            literal_table(warehouse.spark, REPLACED_NULLS.schema, report),
        )
        run.records = sum(nulls_replaced for _, _, _, nulls_replaced, _ in report)
    logger.info("replaced %d nulls; see %s", run.records, REPLACED_NULLS.name)
    return row_counts


def require_no_nulls(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``UnexpectedNullsError`` if any table contains a null.

    Predicate pushdown answers this from Parquet statistics without scanning rows, except for
    ``timestamp_ntz`` columns. Those are checked separately to avoid a full scan of the other columns.
    """

    def build_null_checks(name: str, df: DataFrame) -> Iterator[DataFrame]:
        ntz_columns = [
            column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        other_columns = [column for column in df.columns if column not in ntz_columns]
        for columns in filter(None, (ntz_columns, other_columns)):
            has_null = " OR ".join(f"`{column}` IS NULL" for column in columns)
            yield df.filter(has_null).select(F.lit(name).alias("table_name"))

    violations = union_all(
        check for name, df in tables.items() for check in build_null_checks(name, df)
    )
    if failed_tables := sorted(name for (name,) in violations.distinct().collect()):
        raise UnexpectedNullsError(f"nulls remain in {', '.join(failed_tables)}")


def fact_null_proofing(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Publish the staged facts with nulls replaced by column defaults and all other values unchanged.

    Ids and energy amounts default to 0, and weather measures to a sentinel value such as -99.99.
    Replacement counts are reported per column, and the table is published only if no nulls remain.
    """
    warehouse = Warehouse.at(spark, output)
    publish_without_nulls(
        warehouse, {NULL_FREE_FACTS: Inputs(spark, folder).read("staged_facts")}
    )
    return warehouse.read(NULL_FREE_FACTS)


def dimension_null_proofing(
    spark: SparkSession,
    folder: str,
    output: Output = None,
    run_date: date = date(2024, 1, 1),
) -> DataFrame:
    """Publish the registered members of all seven dimensions without nulls.

    Attributes come from the keys for dates and times, from the catalogue for zones, and from country
    indicators for yearly versions. Only attributes that are still null get a default. Weather zones are
    valid from the run date. Returns the replacement count and default value per table and column.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    dimension_keys = inputs.read("dimension_keys")
    profiles = materialize(read_profiles(inputs))
    dimensions = build_registered_dimensions(
        dimension_keys, inputs.read("bidding_zones"), profiles, run_date
    )
    publish_without_nulls(warehouse, build_dimension_tables(dimensions))
    return warehouse.read(REPLACED_NULLS)
