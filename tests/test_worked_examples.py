"""Job tests with hand-calculated expected results, focused on boundary conditions."""

from datetime import date, timedelta

import pytest

from gridloom.catalog import JOBS
from gridloom.functions.economy import DATASETS
from gridloom.operators.versions import END_OF_TIME
from tests.support import rows
from tests.support.rows import at
from tests.support.tables import values

NEW_YEAR = at("2024-01-01")


@pytest.fixture
def run(spark, inputs):
    def run_job(name, columns, **tables):
        result = values(
            JOBS[name](spark, inputs.write(**tables).path), *columns.split()
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result
        ]

    return run_job


def hour(offset):
    return NEW_YEAR + timedelta(hours=offset)


def feed(data_type, quantities, **overrides):
    """Build readings from a mapping of hour offsets (relative to NEW_YEAR) to quantities."""
    return [
        rows.reading(0, hour(offset), quantity, data_type=data_type, **overrides)
        for offset, quantity in quantities.items()
    ]


def with_sequential_ids(*feeds):
    """Concatenate the feeds and assign sequential reading IDs in input order."""
    return [
        {**row, "reading_id": i}
        for i, row in enumerate(row for readings in feeds for row in readings)
    ]


def test_capture_price_is_generation_weighted_over_priced_hours(run):
    readings = with_sequential_ids(
        feed("price", {0: 100, 1: -20, 2: 40}),
        feed("generation", {0: 5, 0.5: 15, 1: 30, 3: 99}, generation_type="B16"),
    )
    columns = "generation_mwh revenue capture_price base_price capture_rate"
    assert run("capture_prices", columns, energy_readings=readings) == [
        (40, 400, 10, 40, 0.25)
    ]


def test_gap_detection_uses_smaller_step_when_modes_tie(run):
    readings = with_sequential_ids(
        feed("actual_load", {0: 1, 0.5: 1, 1: 1, 1.5: None, 2.25: 1, 3.5: 1})
    )
    gaps = run(
        "series_gaps",
        "last_before first_after step_minutes missing_points",
        energy_readings=readings,
    )
    assert gaps == [(hour(1), hour(2.25), 30, 2), (hour(2.25), hour(3.5), 30, 2)]


def test_gap_fill_interpolates_temperatures_across_at_most_twelve_hours(run):
    temperatures = {0: 0.0, 3: 80.1, 12: 24.0, 25: -80.0, 26: None}
    weather = [
        rows.observation(offset, hour(offset), temperature_avg=temp)
        for offset, temp in temperatures.items()
    ]
    filled = run(
        "weather_gap_fill", "hour_start temperature_avg method", weather_hourly=weather
    )
    assert [row[1:] for row in filled] == [
        (0, "observed"),
        *((2 * offset, "interpolated") for offset in range(1, 12)),
        (24, "observed"),
        *[(None, "missing")] * 12,
        (-80, "observed"),
        (None, "missing"),
    ]


def test_scd2_creates_version_for_reverted_value_but_not_unchanged_value(run):
    extractions = [(1, 10), (2, 10), (3, 99), (3, 11), (4, 10)]
    indicators = [
        rows.indicator(
            i, "population", "2022", value, extracted_at=at(f"2024-01-0{day}")
        )
        for i, (day, value) in enumerate(extractions)
    ]
    assert run(
        "scd2_profile_history",
        "valid_from valid_to change_type population",
        indicator_values=indicators,
    ) == [
        (date(2024, 1, 1), date(2024, 1, 3), "INSERT", 10),
        (date(2024, 1, 3), date(2024, 1, 4), "UPDATE", 11),
        (date(2024, 1, 4), END_OF_TIME, "UPDATE", 10),
    ]


def test_overlap_guard_counts_hour_boundaries_and_treats_refused_starts_as_open(run):
    log = [
        ("10:00", "RUNNING"),
        ("11:59", "RUNNING"),
        ("13:00", "RUNNING"),
        ("13:01", "FAILED"),
        ("13:02", "RUNNING"),
    ]
    events = [
        rows.event(i, f"2024-01-01 {time}", status)
        for i, (time, status) in enumerate(log)
    ]
    assert run(
        "overlap_guard_audit",
        "event_id previous_open hours_since refused",
        process_events=events,
    ) == [
        (0, False, None, False),
        (1, True, 1, True),
        (2, True, 2, False),
        (4, False, 0, False),
    ]


def test_coverage_statuses_change_at_thresholds(run):
    records = [("AA", DATASETS[0], value) for value in (1, None)] + [
        ("AA", DATASETS[2], None)
    ]
    records += [("AA", DATASETS[1], value) for value in (1, None, None)]
    records += [
        (f"C{count}", name, 1) for count in range(4, 10) for name in DATASETS[:count]
    ]
    indicators = [
        rows.indicator(i, name, "2022", value, country_code=code)
        for i, (code, name, value) in enumerate(records)
    ]
    coverage = run(
        "indicator_coverage",
        "country_code dataset_name status overall_status",
        indicator_values=indicators,
    )
    statuses = {name: status for code, name, status, _ in coverage if code == "AA"}
    assert [statuses[name] for name in DATASETS[:4]] == [
        "GOOD",
        "POOR",
        "NO_DATA",
        "EMPTY",
    ]
    overall_statuses = {code: status for code, *_, status in coverage}
    assert [overall_statuses[f"C{count}"] for count in range(4, 10)] == [
        "POOR",
        "FAIR",
        "FAIR",
        "GOOD",
        "GOOD",
        "EXCELLENT",
    ]


def test_negative_price_episode_spans_midnight_but_ends_at_zero_price_or_long_gap(run):
    readings = with_sequential_ids(
        feed("price", {-1: -2, 0: -4, 1: 0, 2: -1, 3.25: -5})
    )
    assert run(
        "negative_price_episodes",
        "start_ts readings min_price avg_price",
        energy_readings=readings,
    ) == [
        (hour(-1), 2, -4, -3),
        (hour(2), 1, -1, -1),
        (hour(3.25), 1, -5, -5),
    ]


def test_dst_start_day_has_twenty_three_hours(run):
    start_offset = 89 * 24 + 22
    readings = with_sequential_ids(
        feed("actual_load", {start_offset + quarter / 4: 10 for quarter in range(100)})
    )
    zones = [rows.zone(timezone="Europe/Warsaw")]
    days = run(
        "daily_zone_energy",
        "local_date load_hours consumption_mwh",
        energy_readings=readings,
        bidding_zones=zones,
    )
    assert days == [
        (date(2024, 3, 30), 1, 10),
        (date(2024, 3, 31), 23, 230),
        (date(2024, 4, 1), 1, 10),
    ]


def test_forecast_errors_are_split_at_peak_hour_boundaries(run):
    readings = with_sequential_ids(
        feed("actual_load", {6: 50, 7: 100, 20: 50, 21: 0, 22: 10}),
        feed("forecast", {6: 55, 7: 101, 20: 43, 21: 5}),
    )
    metrics = run(
        "forecast_accuracy",
        "is_peak_hour pairs mae rmse bias_percentage mape",
        energy_readings=readings,
    )
    assert metrics == [(False, 1, 5, 5, 10, 10), (True, 2, 4, 5, -6.5, 7.5)]


def test_delivery_audit_compares_consecutive_deliveries_and_flags_delays_over_one_day(
    run,
):
    readings = with_sequential_ids(
        *(
            feed("actual_load", {0: quantity}, created_at=hour(24))
            for quantity in (1, 1, 4, None, None, 9)
        ),
        feed("actual_load", {1: 1}, created_at=hour(26)),
    )
    columns = "deliveries reading_keys repeats revisions max_revision late_keys avg_delay_hours"
    assert run("delivery_audit", columns, energy_readings=readings) == [
        (7, 2, 2, 3, 3, 1, 24.5)
    ]


def test_anomaly_detection_requires_one_day_of_history(run):
    def make_zone_readings(code, history):
        return feed("actual_load", dict(enumerate([*history, 15])), zone_code=code)

    readings = with_sequential_ids(
        make_zone_readings("A", [9, 11] * 12 + [10]),
        make_zone_readings("B", [9, 11] * 11 + [10]),
        make_zone_readings("C", [10] * 30),
    )
    anomalies = run(
        "load_anomalies",
        "zone_code history_count history_mean history_stddev z_score",
        energy_readings=readings,
    )
    assert anomalies == [("A", 25, 10, 1, 5)]


def test_fetch_plan_starts_one_hour_after_watermark_with_max_one_year_lookback(run):
    readings = [
        rows.reading(1, "2024-06-30 23:00", None),
        rows.reading(2, "2024-07-31 23:00", 1, data_type="price"),
    ]
    batches = run(
        "fetch_plan",
        "data_type batch_no batch_start batch_end",
        energy_readings=readings,
    )
    assert batches[:3] == [
        ("actual_load", 1, at("2024-07-01"), at("2024-07-31")),
        ("actual_load", 2, at("2024-07-31"), at("2024-08-01")),
        ("generation", 1, at("2023-08-02"), at("2023-09-01")),
    ]
    assert batches[-1] == ("generation", 13, at("2024-07-27"), at("2024-08-01"))


def test_residual_ramp_requires_previous_hour_and_rolling_mean_spans_one_day(run):
    readings = with_sequential_ids(
        feed("actual_load", {0: 100, 1: 120, 24: 40}),
        feed("generation", {0: 20, 0.5: 40}, generation_type="B19"),
        feed("generation", {0: 80}, generation_type="B16"),
        feed("generation", {1: 50}, generation_type="B14"),
    )
    hours = run(
        "residual_load",
        "hour_start residual_mw ramp_mw residual_24h_avg",
        energy_readings=readings,
    )
    assert [row[1:] for row in hours] == [
        (-10, None, -10),
        (120, 130, 55),
        (40, None, 80),
    ]


def test_per_capita_load_uses_latest_valid_population_as_of_reading_year(run):
    populations = [("2022", 50), ("2023", 25), ("2023", 0), ("2025", 10)]
    indicators = [
        rows.indicator(i, "population", *record) for i, record in enumerate(populations)
    ]
    readings = [rows.reading(1, "2021-12-31", 100), rows.reading(2, "2024-01-01", 100)]
    loads = run(
        "per_capita_load",
        "population_year per_capita_consumption",
        energy_readings=readings,
        indicator_values=indicators,
    )
    assert loads == [(None, None), (2022, 2)]


def test_power_curve_bins_max_wind_speed_and_capacity_includes_hours_without_weather(
    run,
):
    wind_speeds = [
        (0, "AA-1", 4.9),
        (0, "AA-2", 5.0),
        (1, "AA-1", 9.9),
        (2, "AA-1", 10.0),
    ]
    weather = [
        rows.observation(i, hour(offset), subzone_code=site, wind_speed=speed)
        for i, (offset, site, speed) in enumerate(wind_speeds)
    ]
    readings = with_sequential_ids(
        feed("generation", {0: 10, 1: 30, 2: 50, 3: 100}, generation_type="B19")
    )
    curve = run(
        "wind_power_curve",
        "wind_bin readings avg_capacity_factor",
        energy_readings=readings,
        weather_hourly=weather,
    )
    assert curve == [(5, 2, 0.2), (10, 1, 0.5)]


def test_generation_mix_reports_month_over_month_share_change(run):
    readings = with_sequential_ids(
        feed("generation", {-1: 25, 0: 60}, generation_type="B16"),
        feed("generation", {-1: 75, 0: 40}),
    )
    keys = [rows.dimension_member(1, "generation_type", "B16", category="Renewable")]
    columns = "month_start category share_percentage share_change"
    mix = run(
        "generation_mix_monthly", columns, energy_readings=readings, dimension_keys=keys
    )
    assert [row[1:] for row in mix] == [
        ("Renewable", 25, None),
        ("Unknown", 75, None),
        ("Renewable", 60, 35),
        ("Unknown", 40, -35),
    ]


def test_unmatched_facts_are_reported_separately_from_band_one(run):
    base_weather = {"humidity": 30.0, "precipitation": 0.0, "wind_speed": 5.0}
    weather = [
        rows.observation(i, hour(i), temperature_avg=temp, **base_weather)
        for i, temp in enumerate([0.0, 30.0])
    ]
    tables = {
        "energy_readings": with_sequential_ids(feed("actual_load", {0: 1, 1: 2, 2: 3})),
        "weather_sites": [rows.site()],
    }
    report = run(
        "weather_band_report",
        "weather_key fitted temperature_category avg_load",
        weather_hourly=weather,
        **tables,
    )
    assert report == [
        (1, False, "Bardzo zimno", 3),
        (1, True, "Bardzo zimno", 1),
        (8, True, "Ciepło", 2),
    ]


def test_source_choice_selects_first_source_with_an_entry_even_if_null(run):
    dimensions = {"geo": ["AA"], "time": ["2022"]}
    cubes = [
        rows.cube(1, rows.cube_json(dimensions, {"0": 5}), request_id=1, source_rank=2),
        rows.cube(2, rows.cube_json(dimensions, {}), request_id=1),
        rows.cube(
            3, rows.cube_json(dimensions, {"0": None}), request_id=1, source_rank=1
        ),
        rows.cube(4, '{"value": {"0"'),
        rows.cube(5, rows.cube_json(dimensions, {"0": 5})),
    ]
    columns = "request_id alternatives chosen_cube_id failed_before outcome"
    assert run("indicator_source_choice", columns, indicator_cubes=cubes) == [
        (1, 3, 3, 1, "fallback"),
        (4, 1, None, 1, "failed"),
        (5, 1, 5, 0, "primary"),
    ]


def test_latest_period_does_not_fall_back_when_value_is_null(run):
    records = [("2023-S2", 7), ("2023-S2", None), ("2023", 5), ("2024-Q1", 9)]
    indicators = [
        rows.indicator(i, "population", *record) for i, record in enumerate(records)
    ]
    latest = run(
        "latest_indicator_values",
        "time_period value value_id periods",
        indicator_values=indicators,
    )
    assert latest == [("2023-S2", None, 1, 2)]


def test_profile_repair_and_classification_use_strict_thresholds(run):
    raw_profile = {
        "household_size": 10.5,
        "service_sector": 100,
        "gdp_per_capita": 40_000,
        "unemployment_rate": 8,
    }
    indicators = [
        rows.indicator(i, name, "2022", value)
        for i, (name, value) in enumerate(raw_profile.items())
    ]
    zones = [
        rows.zone("A", default_household=3.0),
        rows.zone("B", default_industry=1.0),
    ]
    columns = (
        "household_size service_sector industry_sector energy_poverty profile_name"
    )
    assert run(
        "profile_repair_and_classes",
        columns,
        indicator_values=indicators,
        bidding_zones=zones,
    ) == [(3, 100, 30, 8, "Middle Income - High Unemployment")]


def test_date_dimension_spans_three_years_with_seasons_and_school_days(run):
    columns = "full_date day_of_week season is_holiday is_school_day"
    days = run("dim_date_build", columns, energy_readings=feed("price", {0: 1}))
    assert (len(days), days[0][0], days[-1][0]) == (
        1096,
        date(2023, 1, 1),
        date(2025, 12, 31),
    )
    assert set(days) > {
        (date(2024, 2, 29), "Thursday", "Winter", "No", "Yes"),
        (date(2024, 3, 2), "Saturday", "Spring", "No", "No"),
        (date(2024, 10, 3), "Thursday", "Autumn", "Yes", "No"),
    }


def test_zone_version_becomes_valid_one_year_after_data_year(run):
    data_years = {1: 2022, 2: 2023, 3: 2023, 4: None}
    keys = [
        rows.dimension_member(member_id, "bidding_zone", "A", data_year=year)
        for member_id, year in data_years.items()
    ]
    readings = [rows.reading(year, f"{year}-01-01", 1) for year in range(2021, 2025)]
    columns = "reading_id asof_member_id valid_member_id valid_to rules_agree"
    assert run(
        "zone_version_lookup", columns, energy_readings=readings, dimension_keys=keys
    ) == [
        (2021, 0, 0, None, True),
        (2022, 1, 0, None, False),
        (2023, 3, 1, date(2023, 12, 31), False),
        (2024, 3, 3, date(9999, 12, 31), True),
    ]


def test_forecast_alignment_treats_reading_revised_to_null_as_present(run):
    readings = with_sequential_ids(
        feed("actual_load", {0: 1, 1: 2}),
        feed("forecast", {1: 3, 2: 4}),
        feed("actual_load", {1: None}),
    )
    columns = "ts actual_load forecasted_load sides"
    assert run("load_forecast_alignment", columns, energy_readings=readings) == [
        (hour(0), 1, None, "actual_only"),
        (hour(1), None, 3, "both"),
        (hour(2), None, 4, "forecast_only"),
    ]


def test_generation_export_sums_by_fuel_and_maps_unknown_codes_to_other(run):
    mw_by_type = {"B02": 1, "B05": 2, "b16": 4, None: 8, "B16": None}
    readings = with_sequential_ids(
        *(
            feed("generation", {0: mw}, generation_type=code)
            for code, mw in mw_by_type.items()
        )
    )
    assert run(
        "generation_wide_export", "coal solar other", energy_readings=readings
    ) == [(3, None, 12)]


def test_weather_at_threshold_falls_through_to_next_condition(run):
    weather = [
        rows.observation(1, hour(0), temperature_avg=-1, precipitation=5.1),
        rows.observation(
            2,
            hour(1),
            temperature_avg=7,
            precipitation=5,
            wind_speed=50,
            cloud_cover=20,
        ),
        rows.observation(3, hour(24)),
    ]
    common_fields = {
        "subzone_code": "AA-1",
        "country_code": "AA",
        "obs_date": NEW_YEAR.date(),
        "created_at": NEW_YEAR,
    }
    climate = [
        {**common_fields, "climate_id": i, "temperature_mean": mean}
        for i, mean in enumerate([30, 4])
    ]
    columns = "ts weather_condition temperature_min solar_radiation heating_degree_days cooling_degree_days"
    assert run(
        "weather_enrichment", columns, weather_hourly=weather, climate_daily=climate
    ) == [
        (hour(0), "Snow", -1, None, 14, 0),
        (hour(1), "Partly Cloudy", -1, 800, 14, 0),
        (hour(24), "Overcast", None, None, None, None),
    ]


def test_weather_merge_joins_hourly_mean_excluding_out_of_range_temperatures(run):
    weather = [
        rows.observation(i, hour(0), subzone_code=f"AA-{i}", temperature_avg=temp)
        for i, temp in enumerate([80, 10, 81])
    ]
    readings = with_sequential_ids(feed("actual_load", {0.75: 1, 1: 1}))
    columns = "reading_id weather_rows temperature_avg"
    merged = run(
        "country_weather_merge",
        columns,
        energy_readings=readings,
        weather_hourly=weather,
    )
    assert merged == [(0, 3, 45), (1, 0, None)]


def test_band_lookup_selects_lowest_key_when_multiple_bands_match(run):
    boundary_values = {"temperature_avg": 20, "precipitation": 0.1, "wind_speed": 5}
    weather = [
        rows.observation(1, hour(0), humidity=30, **boundary_values),
        rows.observation(2, hour(0), **boundary_values),
    ]
    bands = run(
        "weather_band_lookup",
        "obs_id weather_key matching_bands",
        weather_hourly=weather,
    )
    assert bands == [(1, 5, 4), (2, 1, 0)]


def test_short_codes_from_lookup_and_pattern_can_collide(run):
    codes = ["10YAB-1", "10YAB2", "10Yab-3", "xAB"]
    readings = with_sequential_ids(
        *(feed("price", {0: None}, zone_code=code) for code in codes)
    )
    columns = "zone_code short_code method zones_sharing"
    assert run(
        "short_zone_codes",
        columns,
        energy_readings=readings,
        bidding_zones=[rows.zone("xAB")],
    ) == [
        ("10YAB-1", "AB", "pattern", 2),
        ("10YAB2", "10YAB2", "unchanged", 1),
        ("10Yab-3", "ab", "pattern", 1),
        ("xAB", "AB", "lookup", 2),
    ]


def test_run_window_includes_start_and_end_dates(run):
    keys = [
        rows.dimension_member(1, "bidding_zone", "A"),
        rows.dimension_member(2, "date", "2024-06-29"),
    ]
    facts = [
        {
            "fact_id": date_id,
            "bidding_zone_id": 1,
            "date_id": date_id,
            "created_at": NEW_YEAR,
        }
        for date_id in (2, 3)
    ]
    timestamps = [
        "2024-05-31 23:59",
        "2024-06-28 23:59",
        "2024-06-29",
        "2024-07-01 23:59",
        "2024-07-02",
    ]
    readings = with_sequential_ids(
        [
            rows.reading(0, ts, None, zone_code=zone)
            for ts in timestamps
            for zone in "AB"
        ]
    )
    tables = {
        "staged_facts": facts,
        "dimension_keys": keys,
        "energy_readings": readings,
    }
    assert run(
        "pending_run_window", "zone_code start_date pending_readings", **tables
    ) == [
        ("A", date(2024, 6, 29), 2),
        ("B", date(2024, 6, 1), 3),
    ]


def test_orphan_check_flags_key_from_wrong_dimension_but_ignores_zero_and_null(run):
    keys = [
        rows.dimension_member(1, "date", "2024-01-01"),
        rows.dimension_member(2, "time", "00:00"),
    ]
    facts = [
        {"fact_id": i, "date_id": date_id, "created_at": NEW_YEAR}
        for i, date_id in enumerate([1, 0, None, 2, -1, 2])
    ]
    columns = "key_column key_value fact_rows first_fact_id found_in"
    assert run(
        "fact_orphan_keys", columns, staged_facts=facts, dimension_keys=keys
    ) == [
        ("date_id", -1, 1, 4, None),
        ("date_id", 2, 2, 3, "time"),
    ]


def test_staging_summary_includes_duplicates_and_counts_non_null_rows_separately(run):
    readings = with_sequential_ids(
        feed("price", {0: 1, 5: None}),
        feed("price", {0: 1}),
        feed("price", {1: 2}, zone_code="B"),
    )
    weather = [rows.observation(1, hour(2))]
    columns = "table_name data_type row_count rows_with_value sources last_ts"
    assert run(
        "staging_summary", columns, energy_readings=readings, weather_hourly=weather
    ) == [
        ("energy_readings", "price", 4, 3, 2, hour(5)),
        ("weather_hourly", None, 1, 0, 1, hour(2)),
    ]


def test_day_type_is_derived_from_local_date(run):
    readings = with_sequential_ids(
        feed("actual_load", {-1: 1, -0.75: 2, -0.5: 4, -0.25: 13, -2: 7, 23: 9})
    )
    zones = [rows.zone(timezone="Europe/Paris")]
    columns = "day_type local_hour avg_load median_load"
    assert run(
        "load_profile_by_day_type",
        columns,
        energy_readings=readings,
        bidding_zones=zones,
    ) == [
        ("holiday", 0, 5, 3),
        ("weekend", 23, 7, 7),
        ("workday", 0, 9, 9),
    ]


def test_population_is_counted_once_for_multi_zone_country(run):
    readings = with_sequential_ids(
        feed("actual_load", {0: 10, 1: 30}),
        feed("actual_load", {0: 5}, zone_code="B"),
        feed("actual_load", {0: 7}, zone_code="C", country_code="CC"),
    )
    indicators = [
        rows.indicator(1, "population", "2022", 50_000),
        rows.indicator(2, "population", "2023", 0),
    ]
    columns = "profile_name total_load_mw population watts_per_capita"
    assert run(
        "demand_by_income_class",
        columns,
        energy_readings=readings,
        indicator_values=indicators,
    ) == [
        ("Lower Middle Income", 25, 50_000, 500),
        ("Unknown", 7, None, None),
    ]


def test_price_coupling_is_transitive_and_ignores_incomplete_curves(run):
    def make_price_curve(zone, day, hours):
        return feed(
            "price",
            {24 * day + offset: offset for offset in range(hours)},
            zone_code=zone,
        )

    days = [("AB", 24), ("BC", 24), ("CD", 23)]
    readings = with_sequential_ids(
        *(
            make_price_curve(zone, day, hours)
            for day, (zones, hours) in enumerate(days)
            for zone in zones
        )
    )
    groups = run(
        "price_coupling_groups",
        "zone_code group_zone group_size",
        energy_readings=readings,
    )
    assert groups == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]


def test_cumulative_heating_degree_days_reset_in_july(run):
    daily_means = {
        "2024-06-29": 10,
        "2024-06-30": None,
        "2024-07-01": 15,
        "2024-07-02": 20,
    }
    common_fields = {
        "subzone_code": "AA-1",
        "country_code": "AA",
        "created_at": NEW_YEAR,
    }
    climate = [
        {
            **common_fields,
            "climate_id": i,
            "obs_date": at(day).date(),
            "temperature_mean": mean,
        }
        for i, (day, mean) in enumerate(daily_means.items())
    ]
    readings = with_sequential_ids([rows.reading(0, day, 1) for day in daily_means])
    columns = "load_date heating_degree_days cooling_degree_days heating_to_date"
    days = run(
        "degree_day_demand", columns, energy_readings=readings, climate_daily=climate
    )
    assert [day[1:] for day in days] == [
        (8, 0, 8),
        (None, None, 8),
        (3, 0, 3),
        (0, 2, 3),
    ]


def test_weather_condition_uses_lowest_subzone_code_and_mape_excludes_zero_load(run):
    readings = with_sequential_ids(
        feed("actual_load", {0: 100, 0.5: 0, 1: 8}), feed("forecast", {0: 110, 0.5: 50})
    )
    weather = [
        rows.observation(1, hour(0), cloud_cover=19),
        rows.observation(2, hour(0), subzone_code="AA-2", wind_speed=99),
    ]
    columns = "weather_condition readings avg_load mape"
    assert run(
        "load_by_weather_condition",
        columns,
        energy_readings=readings,
        weather_hourly=weather,
    ) == [
        ("Clear", 2, 50, 10),
        ("Unknown", 1, 8, None),
    ]


def test_normalised_load_is_constant_when_load_depends_only_on_heating_degrees(run):
    readings = with_sequential_ids(
        feed("actual_load", {0: 100, 24: 120, 48: 170, 72: 999})
    )
    temperatures = {0: 25, 24: 14, 48: 4, 72: 81}
    weather = [
        rows.observation(offset, hour(offset), temperature_avg=temp)
        for offset, temp in temperatures.items()
    ]
    columns = "mw_per_degree normalised_load"
    days = run(
        "weather_normalised_load",
        columns,
        energy_readings=readings,
        weather_hourly=weather,
    )
    assert days == [(5, 130)] * 3
