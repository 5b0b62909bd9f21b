"""Tests that fact assembly avoids unnecessary shuffles and sorts."""

from pyspark.sql import functions as F

from gridloom.operators.dedupe import last_per_key, deduplicate_within_batches
from gridloom.plans.facts.assembly import build_facts_from_staging, read_staged_series
from gridloom.plans.facts.energy import roll_up_deliveries
from gridloom.sources.inputs import Inputs
from gridloom.sources.warehouse import period_start
from tests.support.tables import values
from tests.test_query_plans import explain_plan


def test_rollup_shuffles_readings_once(spark, odd):
    rollup_df = roll_up_deliveries(Inputs(spark, odd.path).read("energy_readings"))
    assert explain_plan(rollup_df).count("- Exchange") == 1


def test_pre_shuffle_deduplication_keeps_latest_row_per_key(spark):
    duplicates_df = spark.range(0, 9000, 1, 2).withColumn(
        "key", F.when(F.col("id") % 2 == 0, "even")
    )
    deduplicated_df = deduplicate_within_batches(duplicates_df, ["key"], "id")
    assert deduplicated_df.count() == 4
    assert values(last_per_key(deduplicated_df, ["key"], "id"), "id") == [8998, 8999]


def test_fact_plan_has_no_extra_month_sort_or_shuffle_after_lookups(cluster, odd):
    inputs = Inputs(cluster, odd.path)
    facts_df = build_facts_from_staging(inputs, *read_staged_series(inputs)).withColumn(
        "month", period_start("ts", "month")
    )
    plan_after_lookups = explain_plan(facts_df.sortWithinPartitions("month")).split(
        "BroadcastHashJoin"
    )[0]
    plan_after_weather_join, _ = plan_after_lookups.split("SortMergeJoin")
    assert (
        "Sort" not in plan_after_weather_join and "Exchange" not in plan_after_lookups
    )
