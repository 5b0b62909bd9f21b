"""Tests that streaming results match batch results across micro-batch splits, failures and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from gridloom.sources.files import Folder
from gridloom.streaming import alerts, deltas, ingest, marks, weather
from gridloom.streaming.runner import Pace
from tests.support import brute_force, rows
from tests.support.failures import fail_after
from tests.support.rows import at
from tests.support.tables import assert_same_rows, select_columns, values

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_into_files(table_rows, sort_column, files=4):
    """Sort rows by `sort_column`, or shuffle them if it is None, and split them into one chunk per file."""
    if sort_column:
        ordered = sorted(table_rows, key=lambda row: row[sort_column])
    else:
        ordered = Random(1).sample(table_rows, len(table_rows))
    return list(batched(ordered, -(-len(ordered) // files)))


@pytest.mark.parametrize(
    "job, table, order",
    [
        (ingest.stream_reading_ingest, "energy_readings", "reading_id"),
        (ingest.stream_fact_keys, "energy_readings", None),
        (alerts.stream_forecast_alerts, "energy_readings", None),
        (marks.stream_high_water_marks, "energy_readings", "created_at"),
        (weather.stream_daily_weather, "weather_hourly", None),
        (weather.stream_weather_episodes, "weather_hourly", None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_resumes_from_checkpoint(
    spark, odd, inputs, warehouse, job, table, order
):
    inputs.add("dimension_keys", odd.rows("dimension_keys"))
    for file_index, file_rows in enumerate(split_into_files(odd.rows(table), order)):
        inputs.add(table, file_rows)
        if file_index % 2:
            result = job(spark, inputs.path, warehouse, ONE_FILE_PER_BATCH)
    assert_same_rows(result, odd.expected(job.__name__))


@pytest.mark.parametrize(
    "step", ["replace", "once"], ids=["before-publishing", "after-publishing"]
)
def test_retried_batch_is_applied_exactly_once(
    spark, odd, inputs, warehouse, monkeypatch, step
):
    for file_rows in split_into_files(
        odd.rows("energy_readings"), "created_at", files=3
    ):
        inputs.add("energy_readings", file_rows)
    monkeypatch.setattr(warehouse, step, fail_after(2, getattr(warehouse, step)))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        marks.stream_high_water_marks(spark, inputs.path, warehouse, ONE_FILE_PER_BATCH)
    result = marks.stream_high_water_marks(
        spark, inputs.path, warehouse, ONE_FILE_PER_BATCH
    )
    assert_same_rows(result, odd.expected("stream_high_water_marks"))


def test_stream_with_trigger_interval_runs_until_stopped(spark, inputs, warehouse):
    inputs.add("energy_readings", [rows.reading(1, "2024-01-01", 1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest.stream_reading_ingest,
            spark,
            inputs.path,
            warehouse,
            Pace(every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            inputs.add("energy_readings", [rows.reading(2, "2024-01-02", 1)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "reading_id") == [1, 2]


def test_high_water_mark_excludes_tied_arrivals_across_batches(spark, inputs):
    event_and_arrival_times = [
        ("03:00", "09:00"),
        ("08:00", "10:00"),
        ("05:00", "10:00"),
        ("02:30", "10:00"),
    ]
    for reading_id, (ts, arrival) in enumerate(event_and_arrival_times):
        reading = rows.reading(
            reading_id, f"2024-01-01 {ts}", 1, created_at=at(f"2024-01-01 {arrival}")
        )
        inputs.add("energy_readings", [reading])
    result = marks.stream_high_water_marks(spark, inputs.path, pace=ONE_FILE_PER_BATCH)
    assert values(result, "readings", "behind_mark", "max_minutes_behind") == [
        (4, 1, 30)
    ]


def test_high_water_mark_stream_rejects_files_out_of_arrival_order(spark, inputs):
    for reading_id, day in enumerate(["2024-01-02", "2024-01-01"]):
        inputs.add("energy_readings", [rows.reading(reading_id, day, 1)])
    with pytest.raises(StreamingQueryException, match="not in arrival order"):
        marks.stream_high_water_marks(spark, inputs.path, pace=ONE_FILE_PER_BATCH)


def test_document_ingest_keeps_latest_fetch_regardless_of_arrival_order(
    spark, tables, inputs, warehouse
):
    documents = tables.rows("market_documents")
    for file_rows in split_into_files(documents, None, files=3):
        result = ingest.stream_document_ingest(
            spark, inputs.add("market_documents", file_rows).path, warehouse
        )
    points = brute_force.parse_market_points(documents)
    latest_points = brute_force.top_row_per_key(
        points,
        brute_force.READING_KEY,
        lambda point: (point["fetched_at"], point["doc_id"], point["place"]),
    )
    assert_same_rows(result, select_columns(latest_points, result.columns))
    rejected_ids = {document["doc_id"] for document in documents} - {
        point["doc_id"] for point in points
    }
    assert values(warehouse.read(ingest.STREAM_REJECTS), "doc_id") == sorted(
        rejected_ids
    )


def test_revision_can_retract_daily_aggregate_and_late_rows_are_counted(
    spark, inputs, warehouse
):
    for observation in (
        rows.observation(1, "2024-01-01 12:00", temperature_avg=5.0),
        rows.observation(2, "2024-01-01 12:00", temperature_avg=None),
        rows.observation(
            3,
            "2024-01-01 12:00",
            temperature_avg=7.0,
            created_at=at("2024-01-03 12:01"),
        ),
    ):
        inputs.add("weather_hourly", [observation])
    assert weather.stream_daily_weather(
        spark, inputs.path, warehouse, ONE_FILE_PER_BATCH
    ).isEmpty()
    assert values(warehouse.read(weather.LATE_OBSERVATIONS), "too_late") == [0, 0, 1]


def test_late_row_merges_two_episodes_across_partitions(spark, inputs):
    timestamps = [
        "2024-02-01 03:00",
        "2024-01-31 23:00",
        "2024-02-01 05:30",
        "2024-02-01 01:00",
    ]
    for obs_id, ts in enumerate(timestamps):
        observation = rows.observation(
            obs_id, ts, wind_speed=60.0, subzone_code=f"AA-{obs_id % 2}"
        )
        inputs.add("weather_hourly", [observation])
    episodes = weather.stream_weather_episodes(
        spark, inputs.path, pace=ONE_FILE_PER_BATCH
    )
    assert values(episodes, "start_ts", "end_ts", "sites") == [
        (at("2024-01-31 23:00"), at("2024-02-01 03:00"), 2),
        (at("2024-02-01 05:30"), at("2024-02-01 05:30"), 1),
    ]


def daily_file(table, day):
    ts = f"2024-01-{day:02d}T12:00"
    return {
        "energy_readings": [
            rows.reading(2 * day, ts, 100),
            rows.reading(2 * day + 1, ts, 50, data_type="forecast"),
        ],
        "weather_hourly": [
            rows.observation(day, ts, temperature_avg=1.0, wind_speed=60.0)
        ],
        "market_documents": [rows.document(day, rows.hourly_xml(f"{ts}Z", 1, 2))],
    }[table]


@pytest.mark.parametrize(
    "job, table, batches",
    [
        (ingest.stream_reading_ingest, "energy_readings", 30),
        (ingest.stream_document_ingest, "market_documents", 6),
        (alerts.stream_forecast_alerts, "energy_readings", 6),
        (weather.stream_daily_weather, "weather_hourly", 30),
        (weather.stream_weather_episodes, "weather_hourly", 6),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_io_stays_constant_as_history_grows(
    spark, inputs, warehouse, monkeypatch, job, table, batches
):
    io_metrics = [Counter()]

    def spy_on(target, method_name, on_result):
        original = getattr(target, method_name)
        monkeypatch.setattr(
            target,
            method_name,
            lambda *args: (result := original(*args), on_result(result))[0],
        )

    spy_on(
        warehouse,
        "_write",
        lambda row_count: io_metrics[-1].update(rows_written=row_count),
    )
    spy_on(
        warehouse,
        "read",
        lambda df: io_metrics[-1].update(files_read=len(df.inputFiles())),
    )
    spy_on(
        Folder, "names", lambda names: io_metrics[-1].update(folders_listed=len(names))
    )
    spy_on(warehouse, "once", lambda _: io_metrics.append(Counter()))
    for day in range(1, batches + 1):
        inputs.add(table, daily_file(table, day))
    assert job(spark, inputs.path, warehouse, ONE_FILE_PER_BATCH).count() >= batches
    assert io_metrics[1]["rows_written"] and io_metrics[1:-1] == [io_metrics[1]] * (
        batches - 1
    )


def test_day_over_write_limit_is_compacted_without_changing_rows(
    spark, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(deltas, "MAX_WRITES_PER_DAY", 2)
    updates = [
        (1, "AA-1", 1.0),
        (5, "AA-2", 2.0),
        (3, "AA-1", None),
        (4, "AA-2", 9.0),
        (6, "AA-3", 3.0),
    ]
    for obs_id, site, temperature in updates:
        observation = rows.observation(
            obs_id, "2024-01-01", subzone_code=site, temperature_avg=temperature
        )
        inputs.add("weather_hourly", [observation])
    daily_weather = weather.stream_daily_weather(
        spark, inputs.path, warehouse, ONE_FILE_PER_BATCH
    )
    assert values(daily_weather, "subzone_code", "temperature_mean") == [
        ("AA-2", 2),
        ("AA-3", 3),
    ]
    assert len(warehouse.locations(weather.LATEST_TEMPERATURES.stored)) == 1


def test_single_day_batch_avoids_skew_when_keys_cannot_be_broadcast(
    cluster, inputs, monkeypatch
):
    monkeypatch.setattr("gridloom.operators.joins.BROADCAST_ROWS", 0)
    natural_keys = zip(
        ingest.READING_DIMENSIONS, ["2024-01-01", "00:00", "A", "A", "B16"]
    )
    inputs.add(
        "dimension_keys",
        [
            rows.dimension_member(n, *key, data_year=2020)
            for n, key in enumerate(natural_keys, 1)
        ],
    )
    for reading_ids in batched(range(40_000), 5000):
        inputs.add(
            "energy_readings",
            [rows.generation(i, "2024-01-01", i, "B16") for i in reading_ids],
        )
    facts = ingest.stream_fact_keys(cluster, inputs.path)
    assert values(
        facts.groupBy("date_id", "generation_type_id").count(), "date_id", "count"
    ) == [(1, 40_000)]
    assert len(facts.inputFiles()) >= 4
