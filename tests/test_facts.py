"""Tests for fact assembly and merge logic not covered by the reference SQL."""

from datetime import date, timedelta

import pytest

from gridloom.functions.times import DateRange
from gridloom.plans.dimensions.calendar import DIM_INSTANT, observed_time_dimension
from gridloom.plans.facts import energy, locations, market
from gridloom.plans.facts.assembly import STAGED_FACTS, fact_build
from tests.support import rows
from tests.support.failures import InjectedFailure, stop
from tests.support.rows import at
from tests.support.tables import assert_same_rows, get_logged_events, records, values


def test_fact_build_handles_missing_weather_tables(spark, odd, inputs, warehouse):
    for table in ("energy_readings", "indicator_values", "dimension_keys"):
        inputs.add(table, odd.rows(table))
    expected = odd.expected("fact_build", weather_hourly=[], climate_daily=[])
    fact_build(spark, inputs.path, warehouse)
    assert_same_rows(fact_build(spark, inputs.path, warehouse), expected)
    assert get_logged_events(warehouse, "FACT_PROCESSING")[-1][
        "records_processed"
    ] == len(expected)


def test_renewable_percentage_is_independent_of_weather_site_count(spark, inputs):
    noon = "2024-01-01 12:00"
    inputs.write(
        energy_readings=[
            rows.generation(1, noon, 30, "B16"),
            rows.generation(2, noon, 50, "B10"),
            rows.generation(3, noon, 20, None),
        ],
        weather_hourly=[
            rows.observation(i, noon, subzone_code=f"AA-{i}") for i in range(2)
        ],
    )
    percentages = values(
        fact_build(spark, inputs.path), "generation_type", "renewable_percentage"
    )
    assert percentages == sorted([("B10", 0.0), ("B16", 30.0), ("B20", 0.0)] * 2)


def test_date_range_read_prunes_monthly_partitions(spark, inputs, warehouse):
    inputs.write(
        energy_readings=[
            rows.reading(month, f"2024-0{month}-01", month) for month in (1, 2, 3)
        ]
    )
    fact_build(spark, inputs.path, warehouse)
    february_df = warehouse.read_dates(
        STAGED_FACTS, DateRange(date(2024, 2, 1), date(2024, 2, 29))
    )
    assert (
        values(february_df, "actual_consumption"),
        len(february_df.inputFiles()),
    ) == ([2], 1)


def test_rollup_deduplicates_readings_with_revised_country(spark, inputs):
    readings = [
        (1, "2024-01-01", 5, "AA"),
        (2, "2024-01-01", 6, "BB"),
        (3, "2024-01-02", 7, "AA"),
        (4, "2024-01-02", None, "BB"),
    ]
    inputs.add(
        "energy_readings",
        [rows.reading(*row, country_code=country) for *row, country in readings],
    )
    assert values(
        energy.energy_rollup(spark, inputs.path), "country_code", "actual_consumption"
    ) == [("BB", 6)]


def test_merge_combines_actual_load_with_earlier_forecast(spark, inputs, warehouse):
    noon = "2024-01-01 12:00"
    forecast = rows.reading(5, noon, 90, data_type="forecast")
    inputs.write(
        bidding_zones=[rows.zone()],
        weather_sites=[rows.site()],
        energy_readings=[forecast],
    )
    market.fact_merge_run(spark, inputs.path, warehouse, run_date=date(2024, 1, 1))
    inputs.add(
        "energy_readings",
        [rows.reading(6, noon, 100), {**forecast, "reading_id": 1, "quantity": 1}],
    )
    inputs.add("weather_hourly", [rows.observation(1, noon, temperature_avg=3.0)])
    facts_df = market.fact_merge_run(
        spark, inputs.path, warehouse, run_date=date(2024, 1, 2)
    )
    assert values(facts_df, *market.LOAD_MEASURES) == [(100, 90, 3)]


def test_energy_sample_contains_first_100_rows_by_key(spark, odd, warehouse):
    rollup_keys = values(
        energy.energy_rollup(spark, odd.path, warehouse), *energy.ENERGY_KEY
    )
    assert (
        values(warehouse.read(energy.ENERGY_SAMPLE), *energy.ENERGY_KEY)
        == rollup_keys[:100]
    )


def test_energy_sample_skips_retracted_readings(spark, inputs, warehouse):
    timestamps = [at("2024-01-01") + timedelta(hours=hour) for hour in range(150)]
    readings = [rows.reading(i, ts, 1.0) for i, ts in enumerate(timestamps)]
    retractions = [
        rows.reading(1000 + i, ts, None) for i, ts in enumerate(timestamps[:20])
    ]
    energy.energy_rollup(
        spark, inputs.add("energy_readings", readings + retractions).path, warehouse
    )
    assert values(warehouse.read(energy.ENERGY_SAMPLE), "ts") == timestamps[20:120]


def test_fact_merge_is_idempotent(spark, odd, warehouse):
    dimensions = (market.MARKET_DATES, market.MARKET_TIMES, market.MARKET_ZONES)
    market.fact_merge_run(spark, odd.path, warehouse)
    snapshots = [records(warehouse.read(table)) for table in dimensions]
    facts_df = market.fact_merge_run(spark, odd.path, warehouse)
    assert_same_rows(facts_df, odd.expected("fact_merge_run"))
    for table, snapshot in zip(dimensions, snapshots):
        assert_same_rows(warehouse.read(table), snapshot)
        assert facts_df.join(
            warehouse.read(table), list(table.key), "left_anti"
        ).isEmpty()


def test_merge_preserves_existing_loads_and_updates_generation_and_prices(
    spark, inputs, warehouse
):
    first_hour = "2024-01-01 00:00"
    second_hour = "2024-01-01 01:00"
    inputs.write(
        bidding_zones=[rows.zone()],
        dimension_keys=[rows.dimension_member(1, "generation_type", "B16")],
        energy_readings=[
            rows.reading(11, first_hour, 100),
            rows.generation(12, first_hour, 10, "B16"),
            rows.reading(13, second_hour, 50, data_type="price"),
        ],
    )
    market.fact_merge_run(spark, inputs.path, warehouse)
    revisions = [
        rows.reading(1, first_hour, 999),
        rows.generation(2, first_hour, None, "B16"),
        rows.reading(3, first_hour, 40, data_type="price"),
        rows.reading(4, second_hour, 200),
    ]
    facts_df = market.fact_merge_run(
        spark, inputs.add("energy_readings", revisions).path, warehouse
    )
    measures = ("actual_consumption", "generation_amount", "electricity_price")
    assert values(facts_df, "ts", "generation_type", *measures) == [
        (at(first_hour), None, 100, None, 40),
        (at(first_hour), "B16", None, None, 40),
        (at(second_hour), None, 200, None, 50),
    ]


def test_daily_merge_covers_run_date_and_previous_seven_days(spark, inputs):
    timestamps = [
        "2024-01-02 23:59",
        "2024-01-03 00:00",
        "2024-01-10 23:59",
        "2024-01-11 00:00",
    ]
    inputs.write(
        bidding_zones=[rows.zone()],
        energy_readings=[
            rows.reading(*id_and_ts, 1) for id_and_ts in enumerate(timestamps)
        ],
    )
    facts_df = market.fact_merge_run(spark, inputs.path, run_date=date(2024, 1, 10))
    assert values(facts_df, "date_id") == [20240103, 20240110]


def test_failed_merge_commits_no_tables(spark, odd, warehouse, monkeypatch):
    monkeypatch.setattr(market, "append_numbered", stop)
    with pytest.raises(InjectedFailure):
        market.fact_merge_run(spark, odd.path, warehouse)
    assert not any(
        map(
            warehouse.exists,
            (market.MARKET_FACTS, market.MARKET_DATES, market.MARKET_TIMES),
        )
    )


def test_location_fact_load_is_idempotent_with_valid_foreign_keys(
    spark, odd, warehouse
):
    locations.location_fact_load(spark, odd.path, warehouse)
    facts_df = locations.location_fact_load(spark, odd.path, warehouse)
    expected = odd.expected("location_fact_load")
    assert_same_rows(facts_df, expected)
    completion_events = get_logged_events(warehouse, "LOCATION_FACT_LOAD")[1::2]
    assert [event["records_processed"] for event in completion_events] == [
        len(expected),
        0,
    ]
    for table in (DIM_INSTANT, locations.DIM_LOCATION, locations.DIM_WEATHER_BAND):
        assert facts_df.join(warehouse.read(table), list(table.key)).count() == len(
            expected
        )


def test_observed_time_dimension_is_idempotent(spark, odd, warehouse):
    observed_time_dimension(spark, odd.path, warehouse)
    assert_same_rows(
        observed_time_dimension(spark, odd.path, warehouse),
        odd.expected("observed_time_dimension"),
    )
