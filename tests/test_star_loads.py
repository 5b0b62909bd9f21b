"""Tests for star schema updates: versioned loads, restatements, classified profiles and wide feeds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gridloom.plans.facts import restatement
from gridloom.plans.facts.assembly import STAGED_FACTS
from gridloom.plans.ingest.wide_feed import stage_wide_feed, wide_feed_load
from gridloom.plans.loads import profile_star
from gridloom.plans.loads.backfill import LoadCounts
from gridloom.plans.loads.rebuild import FACTS
from gridloom.plans.runs import versioned
from gridloom.plans.star import FACT_KEY, FACT_MEASURES
from gridloom.sources.inputs import Inputs
from gridloom.sources.literals import literal_table
from gridloom.sources.warehouse import Warehouse
from tests.support import rows
from tests.support.failures import InjectedFailure, stop, fail_after
from tests.support.rows import at
from tests.support.tables import (
    assert_same_rows,
    get_logged_events,
    select_columns,
    records,
    values,
)
from tests.test_runs import expected_full_summary

JANUARY = date(2024, 1, 1)
AUGUST = date(2024, 8, 1)


def test_facts_retain_dimension_versions_from_load_time(
    spark, inputs, warehouse, monkeypatch
):
    def make_cube(cube_id, dataset, years, cells, fetched_at):
        body = rows.cube_json({"geo": ["AA"], "time": years, "unit": ["X", "Y"]}, cells)
        return rows.cube(cube_id, body, dataset_name=dataset, fetched_at=at(fetched_at))

    year_boundary_xml = rows.hourly_xml("2023-12-31T23:00Z", 1, 2)
    inputs.write(
        bidding_zones=[rows.zone("A"), rows.zone("Z"), rows.zone("B", "BB")],
        market_documents=[
            rows.document(1, year_boundary_xml, data_type="generation"),
            rows.document(2, year_boundary_xml, zone_code="B"),
        ],
        indicator_cubes=[
            make_cube(1, "population", ["2023"], {"0": 100, "1": 999}, "2023-12-01"),
            make_cube(2, "unemployment_rate", ["2023"], {"0": 5}, "2023-12-01"),
            make_cube(
                3, "population", ["2023", "2024"], {"0": 101, "2": 102}, "2024-01-01"
            ),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(versioned, "publish_star", fail_after(2, versioned.publish_star))
        versioned.versioned_warehouse_run(spark, inputs.path, warehouse)
    first_load_facts = records(warehouse.read(FACTS))

    for _ in range(2):
        report = versioned.versioned_warehouse_run(spark, inputs.path, warehouse)
        assert values(report, *report.columns) == [
            ("A", date(2023, 12, 31), 1, 1, 2023, 100, JANUARY, "No", 5, JANUARY),
            ("A", JANUARY, 1, 2, 2024, 102, AUGUST, "Yes", 0, AUGUST),
            *(("B", day, 1, 0, *[None] * 6) for day in (date(2023, 12, 31), JANUARY)),
        ]
    assert_same_rows(warehouse.read(FACTS).filter("year(ts) = 2023"), first_load_facts)
    assert len(set(values(warehouse.read(FACTS), "row_id"))) == 4


def test_two_versioned_loads_match_one_full_load(spark, odd):
    columns = ["zone_code", "fact_date", "fact_rows", "generation_total"]
    report = versioned.versioned_warehouse_run(spark, odd.path)
    assert_same_rows(
        report.select(columns), select_columns(expected_full_summary(odd), columns)
    )


def test_restatement_matches_full_build_and_is_idempotent(spark, tables, warehouse):
    first_report = records(
        restatement.fact_restatement_run(spark, tables.path, warehouse)
    )
    stored_facts = warehouse.read(STAGED_FACTS).drop("capacity_factor")
    assert_same_rows(
        stored_facts,
        select_columns(tables.expected("fact_build"), stored_facts.columns),
    )
    rerun_report = restatement.fact_restatement_run(spark, tables.path, warehouse)
    assert set(values(rerun_report, "inserted", "deleted", "revised")) == {(0, 0, 0)}
    assert sum(values(rerun_report, "kept")) == sum(
        row["fact_rows"] for row in first_report
    )


def test_restatement_counts_changes_and_skips_unaffected_partitions(
    spark, inputs, tmp_path
):
    late_arrival = {"created_at": at("2024-01-01")}
    warehouse = Warehouse(spark, str(tmp_path / "out"), "day")
    inputs.write(
        energy_readings=[
            *(
                rows.generation(day, f"2023-12-0{day}", 100 / day, "B16")
                for day in (1, 2, 3, 4)
            ),
            rows.generation(5, "2023-12-02", 40, "B16", **late_arrival),
            rows.generation(6, "2023-12-03", None, "B16", **late_arrival),
        ],
        weather_hourly=[rows.observation(1, "2023-12-04", **late_arrival)],
    )
    report = restatement.fact_restatement_run(spark, inputs.path, warehouse)
    assert [row[1:] for row in values(report, *report.columns[1:])] == [
        (0, 0, 0, 1, 1),
        (0, 0, 1, 0, 1),
        (0, 1, 0, 0, 0),
        (1, 1, 0, 0, 1),
    ]
    assert values(warehouse.read(STAGED_FACTS), "capacity_factor") == pytest.approx(
        [0.25, 0.4, 1]
    )
    assert ".replace." in warehouse.locations(STAGED_FACTS, ["2023-12-01"])[0]
    assert (
        get_logged_events(warehouse, "FACT_RESTATEMENT")[-1]["records_processed"] == 2
    )


def test_measure_comparison_is_skipped_for_new_dates(spark):
    def make_facts(num_days):
        measure = F.when(F.col("id") == 0, float(num_days)).otherwise(
            F.raise_error("a new date was compared")
        )
        return (
            spark.range(num_days)
            .withColumns(
                {
                    **dict.fromkeys(FACT_KEY, F.lit("A")),
                    **dict.fromkeys(FACT_MEASURES, measure),
                }
            )
            .withColumn(
                "ts",
                F.date_add(F.lit(JANUARY), F.col("id").cast("int")).cast(
                    "timestamp_ntz"
                ),
            )
        )

    report = restatement.compare_facts(
        make_facts(1), make_facts(2), [JANUARY, date(2024, 1, 2)]
    )
    assert values(report, *report.columns[1:]) == [
        (JANUARY, 0, 0, 1, 0, 1),
        (date(2024, 1, 2), 1, 0, 0, 0, 1),
    ]


def test_profile_load_matches_reference_sql_and_updates_only_profile_id(
    spark, tables, warehouse
):
    profiles = profile_star.profile_star_load(spark, tables.path, warehouse)
    assert_same_rows(
        profiles.drop(profile_star.PROFILE_ID), tables.expected("profile_fact_counts")
    )
    facts = warehouse.read(profile_star.PROFILED_FACTS).drop(profile_star.PROFILE_ID)
    assert_same_rows(facts, select_columns(tables.rows("staged_facts"), facts.columns))


def test_country_without_indicators_defaults_to_standard_profile(
    spark, inputs, warehouse, monkeypatch
):
    inputs.add("bidding_zones", [rows.zone(default_service=50.0)]).add(
        "staged_facts", []
    ).add("dimension_keys", [])
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(profile_star, "with_profiles", stop)
        profile_star.profile_star_load(spark, inputs.path, warehouse)
    assert not warehouse.exists(profile_star.CLASSIFIED_PROFILES)
    profiles = profile_star.profile_star_load(
        spark, inputs.path, warehouse, run_date=date(2030, 5, 5)
    )
    assert values(profiles, *profiles.columns[1:]) == [
        ("AA", 2030, "Standard", 0, 0, 65, 50, 30, 0, 2, "Natural Gas", 0)
    ]


def test_later_wide_feed_inserts_missing_rows_without_updating_existing(
    spark, inputs, warehouse
):
    inputs.add("bidding_zones", [rows.zone("A-XX"), rows.zone("B-XX")])
    zones = Inputs(spark, inputs.path).read("bidding_zones")
    noon = at("2024-01-01 12:00")
    key_schema = "zone_code string, ts timestamp_ntz"
    first_feed = literal_table(
        spark,
        f"{key_schema}, B16 double, B19 int",
        [("B-XX", noon, 2.0, 0), ("A-XX", noon, 1.0, None)],
    )
    second_feed = literal_table(
        spark, f"Tidal double, B16 double, {key_schema}", [(-3.0, 9.0, "A-XX", noon)]
    )
    assert stage_wide_feed(warehouse, first_feed, zones, 1) == LoadCounts(
        inserted=2, skipped=1
    )
    assert stage_wide_feed(
        warehouse, first_feed.select("zone_code", "ts"), zones, 1
    ) == LoadCounts(0, 0)
    second_feed.write.parquet(f"{inputs.path}/generation_feed.parquet")
    for _ in range(2):
        staged = wide_feed_load(spark, inputs.path, warehouse, feed_no=2)
        assert values(
            staged, "production_type", "generation", "zone_code", "feed_no"
        ) == [
            ("B16", 1, "A-XX", 1),
            ("B19", 0, "B-XX", 1),
            ("Tidal", -3, "A-XX", 2),
        ]
