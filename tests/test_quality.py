"""Tests for data quality checks, repairs and profiling of staged data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gridloom.plans.quality import deliveries, integrity, nulls
from gridloom.plans.quality.outliers import clipped_series_baseline
from gridloom.plans.quality.staging import column_type_profile, staging_table_counts
from gridloom.plans.series import SERIES_KEY
from gridloom.plans.star import DIMENSIONS
from gridloom.sources.inputs import Inputs
from gridloom.sources.literals import literal_table
from gridloom.sources.warehouse import Table
from tests.support import brute_force, rows
from tests.support.failures import stop
from tests.support.rows import at
from tests.support.tables import assert_same_rows, select_columns, records, values


def test_repair_preserves_other_columns_and_is_idempotent(spark, odd, warehouse):
    integrity.fact_repair(spark, odd.path, warehouse)
    repaired_df = warehouse.read(integrity.REPAIRED_FACTS)
    other_columns = ["fact_id", "wind_speed", "created_at"]
    assert_same_rows(
        repaired_df.select(*other_columns),
        select_columns(odd.rows("staged_facts"), other_columns),
    )
    rerun_df = integrity.repair(
        repaired_df.drop("repairs"), Inputs(spark, odd.path).read("dimension_keys")
    )
    assert set(values(rerun_df, "repairs")) == {0}


def test_valid_facts_are_written_without_repair(spark, inputs, warehouse, monkeypatch):
    required_dims = ["date", "time", "bidding_zone", "weather_zone"]
    inputs.write(
        dimension_keys=[
            rows.dimension_member(i, name, "key")
            for i, name in enumerate(required_dims, start=1)
        ],
        staged_facts=[
            {
                "fact_id": 1,
                **{f"{name}_id": i for i, name in enumerate(required_dims, start=1)},
            }
        ],
    )
    monkeypatch.setattr(integrity, "repair", stop)
    report_df = integrity.fact_validate_repair(spark, inputs.path, warehouse)
    assert values(report_df, "before_count", "after_count") == [(0, 0)] * 12
    assert warehouse.read(integrity.REPAIRED_FACTS).count() == 1


def test_nulls_are_filled_with_defaults_by_column_name_and_type(spark, warehouse):
    defaults = {
        "timezone string": "UTC",
        "area_code string": "UNK",
        "remark string": "Unknown",
        "is_open string": "No",
        "flag boolean": False,
        "year int": 0,
        "wind_direction int": -999,
        "quantity double": 0.0,
        "soil_temperature double": -99.99,
        "latitude double": -999.99,
        "day date": date(1900, 1, 1),
        "seen timestamp_ntz": at("1900-01-01"),
    }
    table = Table("kinds", ", ".join(defaults))
    nulls.publish_without_nulls(
        warehouse, {table: literal_table(spark, table.schema, [[None] * len(defaults)])}
    )
    assert values(warehouse.read(table), *table.columns) == [tuple(defaults.values())]
    assert set(values(warehouse.read(nulls.REPLACED_NULLS), "nulls_replaced")) == {1}


def test_replaced_nulls_are_reported_per_column(spark, odd, warehouse):
    nulls.fact_null_proofing(spark, odd.path, warehouse)
    facts = odd.rows("staged_facts")
    expected = sorted(
        (name, sum(fact[name] is None for fact in facts)) for name in facts[0]
    )
    assert (
        values(warehouse.read(nulls.REPLACED_NULLS), "column_name", "nulls_replaced")
        == expected
    )


def test_table_with_remaining_nulls_is_not_published(
    spark, odd, warehouse, monkeypatch
):
    monkeypatch.setattr(nulls, "or_default", lambda field: F.col(field.name))
    with pytest.raises(nulls.UnexpectedNullsError):
        nulls.fact_null_proofing(spark, odd.path, warehouse)
    assert not warehouse.exists(nulls.NULL_FREE_FACTS)


@pytest.mark.parametrize("row", [(None, 1), (at("2024-01-01"), None)])
def test_single_null_is_detected_in_any_column_type(spark, row):
    with pytest.raises(nulls.UnexpectedNullsError, match="levels"):
        nulls.require_no_nulls(
            {"levels": literal_table(spark, "ts timestamp_ntz, level int", [row])}
        )


def test_null_filling_preserves_all_dimension_members(spark, tables, warehouse):
    report_df = nulls.dimension_null_proofing(spark, tables.path, warehouse)
    assert sum(values(report_df, "nulls_replaced")) > 0
    keys_by_dimension = brute_force.group_by_key(
        tables.rows("dimension_keys"), "dimension_name"
    )
    for name, table in DIMENSIONS.items():
        members = records(warehouse.read(table))
        expected_ids = {0, *(key["member_id"] for key in keys_by_dimension[(name,)])}
        assert sorted(member[f"{name}_id"] for member in members) == sorted(
            expected_ids
        )
        assert all(None not in member.values() for member in members)


def test_null_filling_uses_defaults_only_when_no_source_has_a_value(
    spark, inputs, warehouse
):
    versions = [("A", 2021), ("A", 2022), ("A", 2030), ("A", None), ("X", 2021)]
    inputs.write(
        bidding_zones=[rows.zone()],
        indicator_values=[
            rows.indicator(1, "gdp_per_capita", "2021", 5),
            rows.indicator(2, "population", "2022", 7),
        ],
        dimension_keys=[
            *(
                rows.dimension_member(member_id, "bidding_zone", code, data_year=year)
                for member_id, (code, year) in enumerate(versions, 1)
            ),
            rows.dimension_member(6, "date", "1987-05-04"),
            rows.dimension_member(7, "date", "soon"),
            rows.dimension_member(8, "time", "07:15"),
            rows.dimension_member(9, "generation_type", "B99", category="Storage"),
        ],
    )
    nulls.dimension_null_proofing(spark, inputs.path, warehouse)

    def get_member_attributes(dimension, *columns):
        return values(
            warehouse.read(DIMENSIONS[dimension]), f"{dimension}_id", *columns
        )[1:]

    assert get_member_attributes("bidding_zone", "zone_name", "gdp_per_capita") == [
        (1, "Zone A", 5),
        *((member_id, "Zone A", -99.99) for member_id in (2, 3, 4)),
        (5, "Unknown Zone", -99.99),
    ]
    assert get_member_attributes("date", "year", "day_of_week") == [
        (6, 1987, "Monday"),
        (7, 0, "Unknown"),
    ]
    assert get_member_attributes("time", "hour", "minute") == [(8, 7, 15)]
    assert get_member_attributes("generation_type", "category") == [(9, "Storage")]


def test_table_counts_distinguish_missing_from_empty_tables(spark, inputs):
    inputs.add("bidding_zones", [rows.zone()]).add("weather_sites", [])
    counts_df = staging_table_counts(spark, inputs.path)
    assert values(counts_df, "is_present", "row_count") == [(False, 0)] * 10 + [
        (True, 0),
        (True, 1),
    ]


def test_column_types_are_inferred_from_values(spark, inputs):
    inputs.write(
        energy_readings=[rows.reading(127, "2024-01-01", 1.0, zone_code="🌍" * 51)],
        weather_hourly=[rows.observation(2**31, "2024-01-01", wind_direction=128)],
        indicator_values=[rows.indicator(2**15, None, None, None, country_name="x ")],
        process_events=[
            rows.event(-5, "2024-01-01", "FAILED", error_message="x" * 501)
        ],
    )
    profile = {
        row["column_name"]: tuple(row.values())[2:]
        for row in records(column_type_profile(spark, inputs.path))
    }
    expected = {
        "reading_id": (127, None, "TINYINT"),
        "event_id": (-5, None, "TINYINT"),
        "wind_direction": (128, None, "SMALLINT"),
        "value_id": (2**15, None, "INT"),
        "obs_id": (2**31, None, "BIGINT"),
        "records_processed": (None, None, "BIGINT"),
        "quantity": (None, None, "DECIMAL(15,2)"),
        "logged_at": (None, None, "DATETIME2"),
        "obs_date": (None, None, "DATE"),
        "dataset_name": (None, None, "NVARCHAR(50)"),
        "zone_code": (None, 51, "NVARCHAR(51)"),
        "country_name": (None, 2, "NVARCHAR(100)"),
        "error_message": (None, 501, "NVARCHAR(500)"),
    }
    assert {name: profile[name] for name in expected} == expected


@pytest.mark.parametrize("ids_per_block", [1, 10**12])
def test_delivery_audit_is_independent_of_block_size(spark, odd, ids_per_block):
    readings_df = Inputs(spark, odd.path).read("energy_readings")
    assert_same_rows(
        deliveries.audit_deliveries(readings_df, ids_per_block),
        odd.expected("delivery_audit"),
    )


def test_reconciliation_counts_every_key_once(spark, tables):
    def get_latest_quantities(readings, sort_key):
        latest = brute_force.top_row_per_key(
            readings, brute_force.READING_KEY, sort_key
        )
        return {
            tuple(row[name] for name in brute_force.READING_KEY): row["quantity"]
            for row in latest
            if row["quantity"] is not None
        }

    raw = get_latest_quantities(
        brute_force.parse_market_points(tables.rows("market_documents")),
        lambda row: (row["doc_id"], row["place"]),
    )
    staged = get_latest_quantities(
        tables.rows("energy_readings"), lambda row: row["reading_id"]
    )
    keys = [
        {"day": (key[0], key[1], key[3].date()), "key": key} for key in raw | staged
    ]
    expected = []
    for (day,), group in brute_force.group_by_key(keys, "day").items():
        group_keys = [row["key"] for row in group]
        differences = [
            abs(raw[key] - staged[key])
            for key in group_keys
            if key in raw and key in staged
        ]
        changes = [difference for difference in differences if difference >= 0.005]
        unmatched_counts = [
            sum(key not in side for key in group_keys) for side in (staged, raw)
        ]
        expected.append(
            (
                *day,
                len(differences) - len(changes),
                len(changes),
                *unmatched_counts,
                max(changes, default=None),
            )
        )
    result_df = deliveries.document_reconciliation(spark, tables.path)
    assert values(result_df, *result_df.columns) == sorted(expected)


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, tables, inputs
):
    exact_counts = tables.sql("""
        SELECT country_code, date_trunc('month', created_at)::DATE AS month, count(*) AS deliveries,
            count(DISTINCT (zone_code, data_type, generation_type, ts)) AS distinct_keys
        FROM energy_readings GROUP BY ROLLUP (1, 2) ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
        """)
    result_df = deliveries.distinct_reading_estimates(spark, tables.path)
    expected = [
        (*tuple(row.values())[:3], pytest.approx(row["distinct_keys"], rel=0.02, abs=1))
        for row in exact_counts
    ]
    assert values(result_df, *result_df.columns) == expected

    readings = tables.rows("energy_readings")
    inputs.add("energy_readings", readings[::-1]).add("energy_readings", readings[::3])
    with_duplicates_df = deliveries.distinct_reading_estimates(spark, inputs.path)
    assert_same_rows(
        with_duplicates_df.drop("deliveries"), records(result_df.drop("deliveries"))
    )


def test_baselines_match_reference_sigma_clipping(spark, tables):
    result_df = clipped_series_baseline(spark, tables.path)
    expected = []
    for series_key, group in brute_force.group_by_key(
        tables.expected("current_readings"), *SERIES_KEY
    ).items():
        clipped_stats = brute_force.clip([row["quantity"] for row in group], 3.5)
        expected.append(
            dict(zip(result_df.columns, (*series_key, *clipped_stats.values())))
        )
    assert_same_rows(result_df, expected)
