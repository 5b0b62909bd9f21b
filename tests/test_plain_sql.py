"""Tests that each job matches its reference SQL query, where one exists."""

import pytest

from gridloom.catalog import JOBS
from gridloom.sources.warehouse import Warehouse
from tests.support.tables import STATEMENTS, InputFolder, assert_same_rows, records


@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
def test_job_matches_reference_sql(spark, tables, name):
    expected = tables.expected(name)
    assert expected, "the tables give this job nothing to do"
    assert_same_rows(JOBS[name](spark, tables.path), expected)


@pytest.mark.parametrize(
    "name",
    [
        "incremental_load",
        "revision_load",
        "stream_daily_weather",
        "stream_weather_episodes",
    ],
)
def test_daily_partitioning_does_not_change_results(spark, odd, tmp_path, name):
    warehouse = Warehouse(spark, str(tmp_path), period="day")
    assert_same_rows(JOBS[name](spark, odd.path, warehouse), odd.expected(name))


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return InputFolder(tmp_path_factory.mktemp("empty")).write()


# Expected row counts for jobs that return a fixed set of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "column_type_profile": 42,
    "dim_weather_zone_build": 1,
    "dimension_history_run": 6,
    "dimension_null_proofing": 84,
    "dimension_staging_run": 7,
    "distinct_reading_estimates": 1,
    "fact_validate_repair": 12,
    "indicator_coverage": 11,
    "profile_quality_summary": 1,
    "staging_null_counts": 54,
    "staging_table_counts": 12,
    "star_rollup_report": 1,
    "warehouse_rebuild": 14,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty, name):
    assert len(records(JOBS[name](spark, empty.path))) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
