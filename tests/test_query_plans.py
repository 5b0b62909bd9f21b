"""Tests for physical plan properties that jobs need to scale but that results cannot reveal."""

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from gridloom.catalog import JOBS
from gridloom.operators.joins import asof_join, join_aggregate
from gridloom.sources.inputs import Inputs, filter_with_id_pruning
from tests.support.rows import reading
from tests.support.tables import values

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
]


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return explain_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name", [name for name in READ_ONLY_JOBS if name != "indicator_period_grid"]
)
def test_reports_require_no_broadcast_cross_join_or_row_wise_udf(cluster, odd, name):
    assert not re.findall(
        "Broadcast|Cartesian|BatchEvalPython",
        explain_plan(JOBS[name](cluster, odd.path)),
    )


def test_period_grid_broadcasts_datasets_only_within_row_threshold(
    cluster, odd, monkeypatch
):
    assert "BroadcastNestedLoopJoin" in explain_plan(
        JOBS["indicator_period_grid"](cluster, odd.path)
    )
    monkeypatch.setattr("gridloom.operators.joins.BROADCAST_ROWS", 1)
    assert "Broadcast" not in explain_plan(
        JOBS["indicator_period_grid"](cluster, odd.path)
    )


def test_rollup_uses_hash_aggregation(spark, odd):
    assert "SortAggregate" not in explain_plan(JOBS["energy_rollup"](spark, odd.path))


def test_scan_applies_predicate_pushdown_and_column_pruning(spark, sample):
    plan = explain_plan(JOBS["forecast_accuracy"](spark, sample.path))
    assert "PushedFilters: [In(data_type, [actual_load,forecast])]" in plan
    assert not re.search("created_at|country_code|generation_type", plan)


def test_timestamp_filter_is_pushed_down_as_id_range(spark, inputs):
    years = {1: 2022, 2: 2024, 3: 2023, 4: 2024, 5: 2023}
    inputs.add(
        "energy_readings",
        [reading(reading_id, f"{year}-01-01", 1) for reading_id, year in years.items()],
    )
    readings_df = Inputs(spark, inputs.path).read("energy_readings")
    filtered_df = filter_with_id_pruning(
        readings_df, F.year("ts") == 2024, "reading_id"
    )
    assert (
        "GreaterThanOrEqual(reading_id,2), LessThanOrEqual(reading_id,4)"
        in explain_plan(filtered_df)
    )
    assert values(filtered_df, "reading_id") == [2, 4]
    assert filter_with_id_pruning(
        readings_df, F.year("ts") == 2025, "reading_id"
    ).isEmpty()


def test_peak_loads_apply_top_n_limit_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain_plan(JOBS["country_peak_loads"](spark, sample.path)),
    )


@pytest.mark.parametrize(
    "name", ["energy_derived_metrics", "capture_prices", "residual_load"]
)
def test_readings_are_scanned_once(cluster, odd, name):
    assert get_executed_plan(JOBS[name](cluster, odd.path)).count("Scan parquet") == 1


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: join_aggregate(df, lookup_df, ["key"]),
        lambda df, lookup_df: asof_join(df, lookup_df, ["key"], F.col("id"), "first"),
    ],
    ids=["summary", "as-of"],
)
def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(cluster, join):
    id_col = F.col("id")
    skewed_df = cluster.range(60_000).withColumn(
        "key", F.when(id_col % 10 == 0, id_col).otherwise(-1)
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min(id_col).alias("first"))
    assert "skew=true" in get_executed_plan(join(skewed_df, lookup_df))
