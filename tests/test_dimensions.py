"""Tests for dimension staging, surrogate key assignment and SCD Type 2 merges."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridloom.functions.times import DateRange
from gridloom.operators.merge import MergeCounts
from gridloom.operators.versions import END_OF_TIME
from gridloom.plans.dimensions import history, staging, zones
from gridloom.plans.dimensions.keys import dimension_key_extension
from gridloom.plans.indicators.profiles import read_profiles
from gridloom.sources.inputs import Inputs
from tests.support import rows
from tests.support.failures import InjectedFailure, stop
from tests.support.rows import at
from tests.support.tables import (
    assert_same_rows,
    get_logged_events,
    select_columns,
    records,
    values,
)

FIRST_RUN = date(2024, 1, 1)
SECOND_RUN = date(2024, 8, 1)


def build_dimension_snapshots(tables, query_name):
    """Return two snapshots keyed by business key: from indicators extracted before 2024, and from all."""
    initial_rows = [
        row
        for row in tables.rows("indicator_values")
        if row["extracted_at"] < at("2024-01-01")
    ]
    snapshots = tables.expected(
        query_name, indicator_values=initial_rows
    ), tables.expected(query_name)
    return [{row["business_key"]: row for row in snapshot} for snapshot in snapshots]


def test_zone_versions_match_sql_and_have_unique_deterministic_hashes(spark, tables):
    versions_df = zones.dim_zone_versions(spark, tables.path)
    assert_same_rows(versions_df.drop("row_hash"), tables.expected("zone_versions"))
    hashes = values(versions_df, "row_hash")
    assert len(set(hashes)) == len(hashes)
    assert values(zones.dim_zone_versions(spark, tables.path), "row_hash") == hashes


def test_scd2_merge_expires_only_changed_zones(spark, tables, warehouse):
    before, after = build_dimension_snapshots(tables, "zone_versions")
    upserted_keys = {
        key
        for key, row in after.items()
        if key not in before
        or any(row[name] != before[key][name] for name in zones.ZONE_MEASURES)
    }
    current_fields = {"valid_to": END_OF_TIME, "is_current": "Yes"}
    expired_fields = {"valid_to": SECOND_RUN, "is_current": "No"}
    expected = [
        {
            **row,
            "valid_from": FIRST_RUN,
            **(expired_fields if key in upserted_keys else current_fields),
        }
        for key, row in before.items()
    ]
    expected += [
        {**after[key], "valid_from": SECOND_RUN, **current_fields}
        for key in upserted_keys
    ]

    versions_df = history.scd2_zone_merge(spark, tables.path, warehouse)

    assert_same_rows(
        versions_df.drop("version_id"),
        select_columns(expected, versions_df.columns[1:]),
    )
    assert values(versions_df, "version_id") == list(range(1, len(expected) + 1))
    assert max(
        values(versions_df.filter(F.col("valid_from") == FIRST_RUN), "version_id")
    ) == len(before)
    change_log_df = warehouse.read(history.CHANGE_LOG)
    assert change_log_df.count() == len(expected)
    updates_df = change_log_df.filter("change_type = 'UPDATE' AND old_hash != new_hash")
    assert (
        values(updates_df, "business_key") == sorted(upserted_keys & set(before)) != []
    )
    assert_same_rows(
        history.scd2_zone_merge(spark, tables.path, warehouse), records(versions_df)
    )


def test_history_run_merges_all_scd2_dimensions(spark, inputs, warehouse):
    later_extract = {"extracted_at": at("2024-05-01")}
    inputs.write(
        bidding_zones=[
            rows.zone("A1", "AA"),
            rows.zone("A2", "AA"),
            rows.zone("B1", "BB"),
        ],
        indicator_values=[
            rows.indicator(1, "population", "2022", 100),
            rows.indicator(2, "population", "2022", 101, **later_extract),
            rows.indicator(3, "population", "2023", 102, **later_extract),
        ],
    )
    # The revised value updates 2022. The 2023 value inserts versions that the weather zones then reference.
    expected = [
        ("bidding_zone", FIRST_RUN, 3, 0),
        ("bidding_zone", SECOND_RUN, 2, 2),
        ("socioeconomic_profile", FIRST_RUN, 1, 0),
        ("socioeconomic_profile", SECOND_RUN, 1, 1),
        ("weather_zone", FIRST_RUN, 3, 0),
        ("weather_zone", SECOND_RUN, 0, 2),
    ]
    for _ in range(2):
        report_df = history.dimension_history_run(spark, inputs.path, warehouse)
        assert values(report_df, *report_df.columns) == expected

    weather_zones_df = warehouse.read(history.HISTORIES["weather_zone"]).select(
        "valid_from", "bidding_zone_id"
    )
    joined_df = weather_zones_df.join(
        warehouse.read(history.HISTORIES["bidding_zone"]).drop("valid_from"),
        "bidding_zone_id",
        "left",
    )
    assert values(joined_df, "valid_from", "business_key") == [
        *((FIRST_RUN, key) for key in ("A1_2022", "A2_2022", "B1")),
        *((SECOND_RUN, key) for key in ("A1_2023", "A2_2023")),
    ]
    noop_report_df = history.dimension_history_run(
        spark, inputs.path, warehouse, [date(2025, 1, 1)]
    )
    assert (
        values(noop_report_df.filter("year(change_date) = 2025"), "inserts", "updates")
        == [(0, 0)] * 3
    )


def test_repeated_or_failed_merge_leaves_history_unchanged(
    spark, odd, warehouse, monkeypatch
):
    inputs = Inputs(spark, odd.path)
    staged_df = zones.build_profile_versions(
        read_profiles(inputs), inputs.read("bidding_zones")
    )
    history.merge_dimension(warehouse, "socioeconomic_profile", staged_df, FIRST_RUN)
    initial_rows = records(warehouse.read(history.HISTORIES["socioeconomic_profile"]))

    rerun_counts = history.merge_dimension(
        warehouse, "socioeconomic_profile", staged_df, SECOND_RUN
    )
    assert rerun_counts == MergeCounts(0, 0)
    with pytest.raises(ValueError, match="from after 2023-12-31"):
        history.merge_dimension(
            warehouse, "socioeconomic_profile", staged_df, date(2023, 12, 31)
        )
    monkeypatch.setattr(history, "apply_changes", stop)
    with pytest.raises(InjectedFailure):
        history.merge_dimension(
            warehouse,
            "socioeconomic_profile",
            staged_df.withColumn("row_hash", F.lit("x")),
            SECOND_RUN,
        )

    assert_same_rows(
        warehouse.read(history.HISTORIES["socioeconomic_profile"]), initial_rows
    )
    assert warehouse.read(history.CHANGE_LOG).count() == len(initial_rows)


def test_profile_changes_are_logged_once(spark, tables, warehouse):
    before, after = build_dimension_snapshots(tables, "dim_profile_versions")
    tracked_cols = [*zones.PROFILE_MEASURES, "primary_heating_type"]
    inserted_keys = set(after) - set(before)
    updated_keys = {
        key
        for key in after
        if key in before
        and select_columns([after[key]], tracked_cols)
        != select_columns([before[key]], tracked_cols)
    }

    history.scd2_change_log(spark, tables.path, warehouse)
    changes = records(history.scd2_change_log(spark, tables.path, warehouse))

    assert (
        sorted(change["business_key"] for change in changes)
        == sorted(inserted_keys | updated_keys)
        != []
    )
    for change in changes:
        is_insert = change["business_key"] in inserted_keys
        assert change["change_type"] == ("INSERT" if is_insert else "UPDATE")
        assert (change["old_hash"] is None) == is_insert
        assert (
            re.fullmatch("[0-9a-f]{32}", change["new_hash"])
            and change["new_hash"] != change["old_hash"]
        )
        assert (change["inserts"], change["updates"]) == (
            len(inserted_keys),
            len(updated_keys),
        )
    assert history.scd2_change_log(
        spark, tables.path, warehouse, run_date=date(2024, 8, 2)
    ).isEmpty()
    assert warehouse.read(history.PROFILE_CHANGE_LOG).count() == len(changes)
    assert not warehouse.exists(history.CHANGE_LOG)


def test_all_seven_dimensions_are_staged(spark, tables, warehouse):
    zone_count = len(tables.rows("bidding_zones"))
    profiles = tables.expected("dim_profile_versions")
    expected = [
        ("dim_bidding_zone", len(tables.expected("zone_versions")), zone_count),
        ("dim_date", 1096, None),
        ("dim_generation_type", 18, None),
        (
            "dim_socioeconomic_profile",
            len(profiles),
            len({row["country_code"] for row in profiles}),
        ),
        ("dim_time", 24, None),
        ("dim_weather_condition", 14, None),
        ("dim_weather_zone", zone_count, zone_count),
    ]
    report_df = staging.dimension_staging_run(spark, tables.path, warehouse)
    assert values(report_df, *report_df.columns) == [(*row, row[1]) for row in expected]
    for dimension_df in staging.read_staged_dimensions(warehouse).values():
        assert min(values(dimension_df, dimension_df.columns[0])) > 0
    completion_event = get_logged_events(warehouse, "DIMENSION_PROCESSING")[-1]
    assert completion_event["records_processed"] == sum(row[1] for row in expected)


def test_date_dimension_accepts_custom_range(spark, odd, warehouse):
    staging.dimension_staging_run(
        spark, odd.path, warehouse, dates=DateRange(date(2024, 4, 30), date(2024, 5, 1))
    )
    dates_df = warehouse.read(staging.STAGED_DIMENSIONS["date"])
    assert values(dates_df, "date_id", "holiday_name", "is_school_day") == [
        (20240430, "", "Yes"),
        (20240501, "Labour Day", "No"),
    ]


def test_surrogate_key_collision_aborts_staging(spark, odd, warehouse, monkeypatch):
    monkeypatch.setattr(staging, "hashed_id", lambda key: F.lit(1))
    with pytest.raises(ValueError, match="same id"):
        staging.dimension_staging_run(spark, odd.path, warehouse)
    assert not any(map(warehouse.exists, staging.STAGED_DIMENSIONS.values()))


def test_dimension_key_extension_is_idempotent(spark, odd, warehouse):
    first_run_df = dimension_key_extension(spark, odd.path, warehouse)
    rerun_df = dimension_key_extension(spark, odd.path, warehouse)
    assert_same_rows(rerun_df.drop("origin"), records(first_run_df.drop("origin")))
    assert set(values(rerun_df, "origin")) == {"existing"}
