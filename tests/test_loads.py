"""Tests for backfills, incremental loads, upserts and rebuilds, including failures and reruns."""

import re
from datetime import date
from decimal import Decimal

import pytest

from gridloom.functions.times import DateRange
from gridloom.operators.merge import MergeCounts
from gridloom.plans.loads import backfill, incremental, rebuild, upserts
from gridloom.plans.star import DIM_DATE, DIM_GENERATION_TYPE
from gridloom.sources.inputs import SCHEMAS, Inputs
from tests.support import brute_force, rows
from tests.support.failures import InjectedFailure, fail_after
from tests.support.rows import at
from tests.support.tables import (
    InputFolder,
    assert_same_rows,
    get_logged_events,
    select_columns,
    values,
)


def expected_history(tables):
    short_codes = {
        zone["zone_code"]: zone["short_code"] for zone in tables.rows("bidding_zones")
    }
    points = [
        {
            **point,
            "short_code": short_codes.get(
                point["zone_code"],
                re.sub(r"^10Y([A-Za-z]{2}).*-.*", r"\1", point["zone_code"]),
            ),
        }
        for point in brute_force.parse_market_points(tables.rows("market_documents"))
    ]
    deduplicated_points = brute_force.top_row_per_key(
        points,
        backfill.MARKET_HISTORY.key,
        lambda point: (-point["doc_id"], point["place"]),
    )
    return select_columns(deduplicated_points, backfill.MARKET_HISTORY.columns)


@pytest.mark.parametrize("batch_days", [7, 30])
def test_backfill_keeps_first_document_per_key(spark, tables, batch_days):
    assert_same_rows(
        backfill.historical_backfill(spark, tables.path, batch_days=batch_days),
        expected_history(tables),
    )


def test_interrupted_backfill_keeps_committed_batches_and_resumes(
    spark, odd, warehouse, monkeypatch
):
    expected = expected_history(odd)
    read = Inputs(spark, odd.path).read
    monkeypatch.setattr(warehouse, "append", fail_after(2, warehouse.append))
    with pytest.raises(InjectedFailure):
        backfill.historical_backfill(spark, odd.path, warehouse)
    committed_count = warehouse.read(backfill.MARKET_HISTORY).count()
    assert 0 < committed_count < len(expected)

    counts = backfill.backfill(
        warehouse,
        read("market_documents"),
        read("bidding_zones"),
        backfill.get_backfill_range(backfill.RUN_DATE),
    )

    assert counts.inserted == len(expected) - committed_count
    assert counts.inserted + counts.skipped == len(
        brute_force.parse_market_points(odd.rows("market_documents"))
    )
    assert_same_rows(warehouse.read(backfill.MARKET_HISTORY), expected)


def test_backfill_filters_by_data_type_zone_and_date(spark, inputs):
    body = rows.hourly_xml("2024-01-01T22:00Z", 1, 2, 3)
    inputs.write(
        market_documents=[
            rows.document(1, body, zone_code="B"),
            rows.document(2, body, data_type="price"),
            rows.document(3, body),
        ]
    )
    date_range = DateRange(date(2024, 1, 1), date(2024, 1, 1))
    loaded_df = backfill.historical_backfill(
        spark, inputs.path, data_type="actual_load", zone_code="A", dates=date_range
    )
    assert values(loaded_df, "doc_id", "quantity") == [(3, 1), (3, 2)]


def test_backfill_respects_run_date_and_counts_out_of_range_rows(
    spark, inputs, warehouse
):
    inputs.write(
        market_documents=[
            rows.document(1, rows.hourly_xml("2028-02-28T23:00Z", 1, 2, 3))
        ]
    )
    assert values(
        backfill.historical_backfill(spark, inputs.path, run_date=date(2028, 2, 29)),
        "quantity",
    ) == [1]
    input_dfs = map(
        Inputs(spark, inputs.path).read, ("market_documents", "bidding_zones")
    )
    counts = backfill.backfill(
        warehouse, *input_dfs, backfill.get_backfill_range(backfill.RUN_DATE)
    )
    assert counts == backfill.LoadCounts(inserted=0, skipped=0, outside=3)


def test_stale_delivery_does_not_overwrite_newer_revision(spark, tmp_path, warehouse):
    for reading_id in (9, 2):
        readings = [
            rows.generation(reading_id, "2024-01-01", reading_id, "B16"),
            rows.reading(
                reading_id + 1, "2024-01-01", 10 * reading_id, data_type="price"
            ),
        ]
        folder = InputFolder(tmp_path / str(reading_id)).add(
            "energy_readings", readings
        )
        loaded_df = upserts.revision_load(spark, folder.path, warehouse)
    assert values(loaded_df, "generation_amount", "electricity_price") == [(9, 90)]


def test_rebuilt_facts_are_partitioned_by_date_dimension(spark, inputs, warehouse):
    inputs.write(
        dimension_keys=[
            rows.dimension_member(1, "date", "2024-01-31"),
            rows.dimension_member(2, "date", "2024-02-01"),
        ],
        staged_facts=[{"fact_id": i, "date_id": i} for i in (1, 2, 3)],
    )
    rebuild.warehouse_rebuild(spark, inputs.path, warehouse)
    assert warehouse.partitions(rebuild.FACTS) == [
        "1900-01-01",
        "2024-01-01",
        "2024-02-01",
    ]
    january_df = warehouse.read_dates(
        rebuild.FACTS, DateRange(date(2024, 1, 1), date(2024, 1, 31))
    )
    assert (values(january_df, "date_id"), len(january_df.inputFiles())) == ([1], 1)


def test_incremental_load_is_idempotent(spark, odd, warehouse):
    incremental.incremental_load(spark, odd.path, warehouse)
    assert_same_rows(
        incremental.incremental_load(spark, odd.path, warehouse),
        odd.expected("incremental_load"),
    )
    assert (
        get_logged_events(warehouse, "INCREMENTAL_LOAD")[-1]["records_processed"] == 0
    )


def test_upserts_report_merge_action_per_row(spark, warehouse):
    def make_batch(*readings):
        return spark.createDataFrame(readings, SCHEMAS["energy_readings"])

    january, march = "2024-01-01", "2024-03-01"
    upserts.upsert_generation(
        warehouse,
        make_batch(
            rows.generation(1, january, 1.0, "B16"),
            rows.generation(2, march, 2.0, None),
        ),
    )
    generation_result = upserts.upsert_generation(
        warehouse,
        make_batch(
            rows.generation(3, march, None, None), rows.generation(4, march, 4.0, "B16")
        ),
    )
    assert generation_result.counts == MergeCounts(inserted=1, updated=1)
    assert values(
        generation_result.rows, "reading_id", "generation_amount", "action"
    ) == [
        (1, 1.0, "kept"),
        (3, None, "updated"),
        (4, 4.0, "inserted"),
    ]

    upserts.upsert_prices(
        warehouse,
        make_batch(
            rows.reading(5, january, 50.0, data_type="price"),
            rows.reading(6, march, 60.0, data_type="price"),
        ),
    )
    price_result = upserts.upsert_prices(
        warehouse, make_batch(rows.reading(7, march, None, data_type="price"))
    )
    assert values(
        price_result.rows, "ts", "previous_price", "electricity_price", "action"
    ) == [
        (at(january), 50.0, 50.0, "kept"),
        *[(at(march), 60.0, None, "updated")] * 2,
    ]


def test_rebuild_overwrites_all_tables_and_assigns_row_ids(spark, odd, warehouse):
    rebuild.warehouse_rebuild(spark, odd.path, warehouse)
    assert_same_rows(
        rebuild.warehouse_rebuild(spark, odd.path, warehouse),
        odd.expected("warehouse_rebuild"),
    )
    for table in (rebuild.FACTS, rebuild.SRC_WEATHER):
        loaded_df = warehouse.read(table)
        valid_audit_df = loaded_df.filter("row_id > 0 AND loaded_at IS NOT NULL")
        assert valid_audit_df.select("row_id").distinct().count() == loaded_df.count()
        assert set(values(loaded_df, "solar_radiation")) == {None}
    unknown_member_df = warehouse.read(DIM_GENERATION_TYPE).filter(
        "generation_type_id = 0"
    )
    assert values(unknown_member_df, "type_name") == ["Unknown"]


def test_missing_staging_tables_are_treated_as_empty(spark, inputs):
    report_df = rebuild.warehouse_rebuild(spark, inputs.path)
    assert (
        values(report_df, "staged_rows", "loaded_rows") == [(0, 0)] * 7 + [(0, 1)] * 7
    )


def test_rebuild_failure_before_fact_load_publishes_nothing(
    spark, odd, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse, "replace_all", fail_after(1, warehouse.replace_all))
    with pytest.raises(InjectedFailure):
        rebuild.warehouse_rebuild(spark, odd.path, warehouse)
    assert not warehouse.exists(DIM_DATE)
    assert not (warehouse.root / rebuild.FACTS.name).exists()


def test_typed_facts_round_half_away_from_zero_and_reject_overflows(
    spark, inputs, warehouse
):
    temperatures = [1.005, -2.675, 999.994, 999.995, -1000.0, None]
    inputs.write(
        staged_facts=[
            {"fact_id": fact_id, "temperature_avg": value}
            for fact_id, value in enumerate(temperatures)
        ]
    )
    loaded = values(
        rebuild.fact_typed_load(spark, inputs.path, warehouse), "temperature_avg"
    )
    assert loaded == [None, Decimal("-2.68"), Decimal("1.01"), Decimal("999.99")]
    rejected = values(
        warehouse.read(rebuild.OVERFLOWING_FACTS), "fact_id", "overflowing_columns"
    )
    assert rejected == [(3, "temperature_avg"), (4, "temperature_avg")]
