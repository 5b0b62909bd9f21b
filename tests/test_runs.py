"""End-to-end tests for the full and daily loads, the process log and the concurrent-run guard."""

from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from gridloom.catalog import JOBS
from gridloom.functions.times import DateRange
from gridloom.plans.facts.assembly import STAGED_FACTS
from gridloom.plans.facts.market import MARKET_FACTS
from gridloom.plans.loads import rebuild
from gridloom.plans.runs import daily, full
from gridloom.plans.runs.process_log import (
    FULL_LOAD,
    LoadAlreadyRunningError,
    process_runs,
    require_no_active_load,
)
from gridloom.plans.star import DIMENSIONS
from gridloom.sources.inputs import Inputs
from tests.support import brute_force, rows
from tests.support.failures import InjectedFailure, stop
from tests.support.rows import at
from tests.support.tables import (
    STATEMENTS,
    assert_same_rows,
    get_logged_events,
    select_columns,
    records,
    values,
)
from tests.test_query_plans import explain_plan


def get_logged_statuses(warehouse, process_name):
    return [event["status"] for event in get_logged_events(warehouse, process_name)]


@pytest.mark.parametrize(
    "name",
    [
        "market_ingest",
        "weather_ingest",
        "climate_ingest",
        "indicator_ingest",
        "dimension_staging_run",
        "fact_build",
        "fact_validate_repair",
    ],
)
def test_missing_input_is_logged_as_failed_run(spark, inputs, warehouse, name):
    with pytest.raises(AnalysisException):
        JOBS[name](spark, inputs.path, warehouse)
    started, failed = records(warehouse.log.events().orderBy("event_id"))
    assert (started["status"], failed["status"]) == ("RUNNING", "FAILED")
    assert "PATH_NOT_FOUND" in failed["error_message"]


def test_process_runs_match_stack_based_reference(spark, tables):
    expected = []
    for events in brute_force.group_by_key(
        tables.rows("process_events"), "process_name", "country_code"
    ).values():
        open_runs = []
        for event in sorted(
            events, key=lambda event: (event["logged_at"], event["event_id"])
        ):
            if event["status"] == "RUNNING":
                null_end_fields = {"end_time": None, "duration_seconds": None}
                open_runs.append(
                    {
                        **event,
                        "run_id": event["event_id"],
                        "start_time": event["logged_at"],
                        **null_end_fields,
                    }
                )
                expected.append(open_runs[-1])
            elif open_runs:
                run = open_runs.pop()
                seconds = (event["logged_at"] - run["start_time"]) // timedelta(
                    seconds=1
                )
                run.update(event, end_time=event["logged_at"], duration_seconds=seconds)
    runs = process_runs(spark, tables.path)
    assert_same_rows(runs, select_columns(expected, runs.columns))


@pytest.mark.parametrize(
    "log, is_refused",
    [
        ([], False),
        ([("11:00", "RUNNING", "AA")], True),
        ([("10:59", "RUNNING", "AA")], False),
        ([("11:00", "RUNNING", "AA"), ("11:00", "FAILED", "AA")], False),
        ([("11:00", "RUNNING", "AA"), ("11:30", "SUCCESS", "BB")], True),
        (
            [
                ("11:00", "RUNNING", "AA"),
                ("11:10", "RUNNING", "BB"),
                ("11:20", "SUCCESS", "BB"),
            ],
            False,
        ),
    ],
)
def test_concurrent_run_guard_raises_only_for_active_load(
    spark, inputs, log, is_refused
):
    events = [
        rows.event(event_id, f"2024-08-01 {time}", status, country_code=country)
        for event_id, (time, status, country) in enumerate(log)
    ]
    events_df = Inputs(spark, inputs.add("process_events", events).path).read(
        "process_events"
    )
    if is_refused:
        with pytest.raises(LoadAlreadyRunningError):
            require_no_active_load(events_df, at("2024-08-01 12:00"))
    else:
        require_no_active_load(events_df, at("2024-08-01 12:00"))


def test_full_load_is_rejected_while_another_is_running(spark, odd, warehouse):
    with warehouse.log.run(FULL_LOAD, start=at("2024-07-31 23:30")), pytest.raises(
        LoadAlreadyRunningError
    ):
        full.full_warehouse_run(spark, odd.path, warehouse)
    assert warehouse.root.names() == ["run_log"]


def test_unfinished_attempt_of_same_run_requires_take_over(spark, inputs, warehouse):
    run_time = at("2024-08-01")
    inputs.write(
        bidding_zones=[rows.zone("A"), rows.zone("B")],
        market_documents=[
            rows.document(
                doc_id, rows.hourly_xml("2024-01-01T00:00Z", 1), zone_code=code
            )
            for doc_id, code in enumerate("AB")
        ],
        indicator_cubes=[
            rows.cube(1, rows.cube_json({"geo": ["AA"], "time": ["2022"]}, {"0": 5}))
        ],
    )
    with warehouse.log.run(FULL_LOAD, start=run_time):
        pass
    with warehouse.log.run(FULL_LOAD, start=run_time):
        with pytest.raises(LoadAlreadyRunningError):
            full.full_warehouse_run(spark, inputs.path, warehouse, run_time)
        full.full_warehouse_run(spark, inputs.path, warehouse, run_time, take_over=True)
    # Both zones resolve to their country's profile.
    first_id, second_id = values(
        warehouse.read(rebuild.FACTS), "socioeconomic_profile_id"
    )
    assert first_id == second_id != 0


def test_rollup_shuffles_staged_points_once(spark, odd, warehouse, monkeypatch):
    plans = []
    monkeypatch.setattr(
        full,
        "assemble_facts",
        lambda rollup_df, *_: stop(plans.append(explain_plan(rollup_df))),
    )
    points = (
        Inputs(spark, odd.path)
        .read("energy_readings")
        .withColumnRenamed("reading_id", "doc_id")
    )
    with pytest.raises(InjectedFailure):
        full.build_star_facts(warehouse, points, None, at("2024-08-01"))
    assert plans[0].count("- Exchange") == 1


def expected_full_summary(tables):
    country_by_zone = {
        zone["zone_code"]: zone["country_code"] for zone in tables.rows("bidding_zones")
    }
    points = [
        point
        for point in brute_force.parse_market_points(tables.rows("market_documents"))
        if point["zone_code"] in country_by_zone
    ]
    readings = []
    for reading_id, group in enumerate(
        brute_force.group_by_key(points, *brute_force.READING_KEY).values()
    ):
        latest_doc_id = max(point["doc_id"] for point in group)
        total = sum(
            point["quantity"] for point in group if point["doc_id"] == latest_doc_id
        )
        readings.append(
            {
                **group[0],
                "reading_id": reading_id,
                "quantity": total,
                "country_code": country_by_zone[group[0]["zone_code"]],
            }
        )
    return tables.sql(
        f"""
        WITH moments AS (
            SELECT zone_code, country_code, ts, count(*) AS energy_rows,
                max(actual_consumption) AS consumption, sum(generation_amount) AS generation
            FROM ({STATEMENTS["energy_rollup"]}) GROUP BY ALL
        ),
        weather AS (
            SELECT country_code, ts, count(DISTINCT subzone_code) AS sites
            FROM ({STATEMENTS["weather_ingest"]}) GROUP BY ALL
        )
        SELECT zone_code, ts::DATE AS fact_date, sum(energy_rows * coalesce(sites, 1)) AS fact_rows,
            sum(energy_rows * coalesce(sites, 0)) AS weather_rows,
            coalesce(sum(consumption), 0) AS consumption_total,
            coalesce(sum(generation), 0) AS generation_total
        FROM moments LEFT JOIN weather USING (country_code, ts) GROUP BY ALL
        """,
        energy_readings=readings,
    )


def test_full_load_publishes_valid_star_schema(spark, tables, warehouse):
    assert_same_rows(
        full.full_warehouse_run(spark, tables.path, warehouse),
        expected_full_summary(tables),
    )
    facts = warehouse.read(rebuild.FACTS).toArrow()
    assert not any(column.null_count for column in facts.columns)
    for name, table in DIMENSIONS.items():
        members = warehouse.read(table).toArrow()
        member_ids = members[f"{name}_id"].to_pylist()
        foreign_keys = set(facts[f"{name}_id"].to_pylist())
        assert not any(column.null_count for column in members.columns)
        assert len(member_ids) == len(set(member_ids)) and {0} < foreign_keys | {
            0
        } <= set(member_ids)
    for table in (
        *rebuild.SRC_FEEDS.values(),
        rebuild.SRC_WEATHER,
        rebuild.SRC_CLIMATE,
        rebuild.SRC_INDICATORS,
    ):
        assert not warehouse.read(table).isEmpty()


def test_full_load_resumes_after_failure_and_skips_completed_stages(
    spark, odd, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(full, "assemble_facts", stop)
        full.full_warehouse_run(spark, odd.path, warehouse)
    assert (
        "stopped by the test"
        in get_logged_events(warehouse, FULL_LOAD)[-1]["error_message"]
    )
    assert not any(
        map(warehouse.exists, (STAGED_FACTS, rebuild.FACTS, *DIMENSIONS.values()))
    )

    assert_same_rows(
        full.full_warehouse_run(spark, odd.path, warehouse), expected_full_summary(odd)
    )
    published_locations = warehouse.locations(rebuild.FACTS)
    full.full_warehouse_run(spark, odd.path, warehouse)

    assert warehouse.locations(rebuild.FACTS) == published_locations
    assert get_logged_statuses(warehouse, FULL_LOAD)[1::2] == [
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]
    assert get_logged_statuses(warehouse, "ENERGY_EXTRACTION") == ["RUNNING", "SUCCESS"]


def test_facts_with_unresolved_keys_are_not_published(
    spark, odd, warehouse, monkeypatch
):
    assemble_facts = full.assemble_facts
    monkeypatch.setattr(
        full,
        "assemble_facts",
        lambda *args: assemble_facts(*args).replace(0, -1, "weather_condition_id"),
    )
    with pytest.raises(full.UnresolvedKeys, match="weather_condition_id -1"):
        full.full_warehouse_run(spark, odd.path, warehouse)
    assert not warehouse.exists(rebuild.FACTS)


def expected_daily_summary(tables):
    points = brute_force.parse_market_points(tables.rows("market_documents"))
    points.sort(key=lambda point: (point["doc_id"], -point["place"]))
    hourly_weather = tables.sql(f"""
        SELECT row_number() OVER (ORDER BY response_id, i) AS obs_id, subzone_code, ts,
            h.temperature_2m[i] AS temperature_avg
        FROM ({STATEMENTS["hourly_entries"]})
        """)
    return tables.sql(
        f"""
        SELECT zone_code, date_id, count(*) AS fact_rows, count(generation_type) AS generation_rows,
            count(electricity_price) AS priced_rows, count(temperature_avg) AS temperature_rows,
            coalesce(sum(actual_consumption), 0) AS consumption_total,
            coalesce(sum(generation_amount), 0) AS generation_total
        FROM ({STATEMENTS["fact_merge_run"]}) GROUP BY ALL
        """,
        energy_readings=[
            {**point, "reading_id": reading_id}
            for reading_id, point in enumerate(points)
        ],
        weather_hourly=hourly_weather,
    )


def test_daily_load_is_idempotent(spark, tables, warehouse):
    expected = expected_daily_summary(tables)
    assert_same_rows(daily.daily_update_run(spark, tables.path, warehouse), expected)
    facts = records(warehouse.read(MARKET_FACTS))
    assert_same_rows(daily.daily_update_run(spark, tables.path, warehouse), expected)
    assert_same_rows(warehouse.read(MARKET_FACTS), facts)


def test_daily_load_resumes_from_latest_fact_date(spark, inputs, warehouse):
    days = ["2023-12-10", "2023-12-11", "2024-01-05", "2024-03-01"]
    documents = [
        rows.document(doc_id, rows.hourly_xml(f"{day}T00:00Z", 1))
        for doc_id, day in enumerate(days)
    ]
    inputs.write(bidding_zones=[rows.zone()], market_documents=documents)
    first_summary = daily.daily_update_run(
        spark, inputs.path, warehouse, run_date=date(2024, 1, 10)
    )
    assert values(first_summary, "date_id") == [20231211, 20240105]
    assert daily.get_run_window(warehouse, date(2024, 6, 1)) == DateRange(
        date(2024, 1, 5), date(2024, 6, 1)
    )
    second_summary = daily.daily_update_run(
        spark, inputs.path, warehouse, run_date=date(2024, 6, 1)
    )
    assert values(second_summary, "date_id") == [20231211, 20240105, 20240301]


def test_daily_loads_retain_history_and_skip_fully_loaded_documents(
    spark, inputs, warehouse, monkeypatch
):
    parsed_doc_ids = []
    read_points = daily.read_points
    monkeypatch.setattr(
        daily,
        "read_points",
        lambda df: parsed_doc_ids.append(values(df, "doc_id")) or read_points(df),
    )
    inputs.write(
        bidding_zones=[rows.zone()], market_documents=[rows.document(1, "<broken")]
    )
    for day in (2, 3, 4):
        actual, forecast = (
            rows.hourly_xml(f"2024-01-0{data_day}T00:00Z", data_day)
            for data_day in (day - 1, day)
        )
        new_documents = [
            rows.document(10 * day, actual),
            rows.document(10 * day + 1, forecast, data_type="forecast"),
        ]
        inputs.add("market_documents", new_documents)
        summary = daily.daily_update_run(
            spark, inputs.path, warehouse, run_date=date(2024, 1, day)
        )
    assert parsed_doc_ids == [[1, 20, 21], [21, 30, 31], [31, 40, 41]]
    assert values(summary, "date_id", "consumption_total") == [
        (20240100 + day, day % 4) for day in (1, 2, 3, 4)
    ]


def test_daily_load_skips_documents_fetched_before_cutoff(spark, inputs):
    documents = [
        rows.document(
            day,
            rows.hourly_xml(f"2024-01-0{day}T00:00Z", 1),
            fetched_at=at(f"2024-01-0{day}"),
        )
        for day in (1, 2)
    ]
    inputs.write(bidding_zones=[rows.zone()], market_documents=documents)
    summary = daily.daily_update_run(spark, inputs.path, fetched_since=at("2024-01-02"))
    assert values(summary, "date_id") == [20240102]


def test_failed_daily_stage_blocks_downstream_stages(
    spark, odd, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(daily, "read_hours", stop)
        daily.daily_update_run(spark, odd.path, warehouse)
    assert get_logged_statuses(warehouse, "WEATHER_EXTRACTION") == ["RUNNING", "FAILED"]
    assert get_logged_statuses(warehouse, "FACT_MERGE") == []
    assert_same_rows(
        daily.daily_update_run(spark, odd.path, warehouse), expected_daily_summary(odd)
    )
