"""Input tables and their declared schemas.

An input folder contains one Parquet file or directory per table, named ``<table>.parquet``. The
first column of every table is its only unique key, and referential integrity between tables is
not guaranteed. Timestamps are UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.sources.files import Folder
from gridloom.sources.literals import empty_table

SCHEMAS = {
    # Raw responses, as landed.
    "market_documents": """
        doc_id bigint, zone_code string, data_type string, body string, fetched_at timestamp_ntz
    """,
    "weather_responses": """
        response_id bigint, subzone_code string, body string, fetched_at timestamp_ntz
    """,
    "indicator_cubes": """
        cube_id bigint, request_id bigint, dataset_name string, source_rank int, body string,
        fetched_at timestamp_ntz
    """,
    # Staging tables. Every delivery is kept, and ids increase in arrival order.
    "energy_readings": """
        reading_id bigint, ts timestamp_ntz, zone_code string, country_code string,
        data_type string, generation_type string, quantity double, created_at timestamp_ntz
    """,
    "weather_hourly": """
        obs_id bigint, ts timestamp_ntz, subzone_code string, country_code string,
        temperature_avg double, humidity double, precipitation double, wind_speed double,
        wind_direction int, air_pressure double, cloud_cover double, created_at timestamp_ntz
    """,
    "climate_daily": """
        climate_id bigint, obs_date date, subzone_code string, country_code string,
        temperature_max double, temperature_min double, temperature_mean double,
        created_at timestamp_ntz
    """,
    "indicator_values": """
        value_id bigint, dataset_name string, country_code string, country_name string,
        time_period string, value double, extracted_at timestamp_ntz
    """,
    "staged_facts": """
        fact_id bigint, date_id bigint, time_id bigint, bidding_zone_id bigint,
        weather_zone_id bigint, generation_type_id bigint, weather_condition_id bigint,
        socioeconomic_profile_id bigint, actual_consumption double, forecasted_consumption double,
        generation_amount double, temperature_avg double, humidity double, precipitation double,
        wind_speed double, wind_direction int, air_pressure double, cloud_cover double,
        created_at timestamp_ntz
    """,
    "process_events": """
        event_id bigint, process_name string, country_code string, status string,
        records_processed bigint, error_message string, logged_at timestamp_ntz
    """,
    # Reference tables.
    "bidding_zones": """
        zone_code string, zone_name string, short_code string, country_code string,
        timezone string, control_area string, climate_zone string, elevation_avg double,
        coastal_proximity string, urbanization_level string, heating_type string,
        default_urban_poverty double, default_service double, default_industry double,
        default_household double
    """,
    "weather_sites": """
        subzone_code string, subzone_name string, country_code string, latitude double,
        longitude double
    """,
    "dimension_keys": """
        member_id bigint, dimension_name string, natural_key string, data_year int, category string
    """,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in an input folder."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_or_empty(self, table: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        return (
            self.read(table)
            if self.has(table)
            else empty_table(self.spark, SCHEMAS[table])
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files, oldest first. Without a limit, a micro-batch reads all pending files."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a single file only through a glob; this one also matches a directory.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")


def filter_with_id_pruning(
    df: DataFrame, condition: Column, id_column: str
) -> DataFrame:
    """Filter on a timestamp condition and add an id range predicate so later scans can skip row groups.

    Spark cannot prune Parquet row groups on ``timestamp_ntz`` columns. It can prune on ids, which increase
    over time, so one scan of the id and timestamp columns finds the id range of the matching rows.
    """
    filtered = df.filter(condition)
    min_id, max_id = filtered.agg(F.min(id_column), F.max(id_column)).first()
    return filtered.filter(F.col(id_column).between(min_id, max_id))


def repartition_for_parsing(
    documents: DataFrame, id_column: str, always: bool = False
) -> DataFrame:
    """Repartition documents so that expensive parsing runs on all cores.

    Documents compress so well that even a small input can be slow to parse. Inputs with at least one
    partition per core are returned unchanged, unless ``always`` forces repartitioning by id.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = documents.rdd.getNumPartitions()
    if num_partitions >= parallelism and not always:
        return documents
    return documents.repartition(max(parallelism, num_partitions), id_column)
