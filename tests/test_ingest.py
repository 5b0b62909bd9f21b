"""Tests for raw document ingestion, checked against pure-Python XML and JSON parsers."""

import pytest

from gridloom.catalog import JOBS
from gridloom.plans.ingest import cubes, market, weather
from gridloom.plans.ingest.wide_feed import unpivot_generation
from gridloom.sources.literals import literal_table
from tests.support import brute_force, rows
from tests.support.rows import at
from tests.support.tables import (
    assert_same_rows,
    get_logged_events,
    select_columns,
    records,
    values,
)


def test_market_ingest_matches_reference_parser(spark, tables):
    zones = {zone["zone_code"]: zone for zone in tables.rows("bidding_zones")}
    unknown_zone = {"zone_name": None, "country_code": None}
    points = brute_force.parse_market_points(tables.rows("market_documents"))
    staged_df = market.market_ingest(spark, tables.path)
    expected = (
        {**zones.get(point["zone_code"], unknown_zone), **point} for point in points
    )
    assert_same_rows(staged_df, select_columns(expected, staged_df.columns))


def test_each_period_uses_its_own_start_and_resolution(spark, inputs):
    body = rows.market_xml(
        rows.series(
            rows.period("2023-04-01T00:00Z", [(1, 15714), (2, 15638), (3, 15689)]),
            rows.period("2023-04-02T01:00+01:00", [(2, 1.5)], "PT15M"),
            rows.period(
                "2023-04-03T00:00Z",
                [(10**17, 1), (-(10**17), 1), (1, "1d"), (1, "1e999")],
            ),
        )
    )
    inputs.write(market_documents=[rows.document(1, body)])
    assert values(market.market_ingest(spark, inputs.path), "ts", "quantity") == [
        (at("2023-04-01 00:00"), 15714),
        (at("2023-04-01 01:00"), 15638),
        (at("2023-04-01 02:00"), 15689),
        (at("2023-04-02 00:15"), 1.5),
    ]


def test_market_ingest_writes_feeds_backup_rejects_and_log(spark, odd, warehouse):
    market.market_ingest(spark, odd.path, warehouse)
    staged_rows = records(market.market_ingest(spark, odd.path, warehouse))

    for (feed,), points in brute_force.group_by_key(staged_rows, "data_type").items():
        assert_same_rows(warehouse.read(market.STAGED_MARKET, [feed]), points)
    assert_same_rows(warehouse.read(market.MARKET_BACKUP), staged_rows)
    staged_ids = {point["doc_id"] for point in staged_rows}
    expected_rejects = [
        doc for doc in odd.rows("market_documents") if doc["doc_id"] not in staged_ids
    ]
    rejected_df = warehouse.read(market.REJECTED_DOCUMENTS).select("doc_id", "body")
    assert_same_rows(rejected_df, select_columns(expected_rejects, ["doc_id", "body"]))
    log = [
        (event["status"], event["records_processed"])
        for event in get_logged_events(warehouse, "ENERGY_EXTRACTION")
    ]
    assert log == [("RUNNING", 0), ("SUCCESS", len(staged_rows))] * 2


def test_rejected_documents_match_reference_parser(spark, tables):
    expected = []
    for doc in tables.rows("market_documents"):
        root, reasons = brute_force.parse_xml_root(doc["body"]), []
        if not (doc["body"] or "").strip():
            reason = "empty"
        elif root is None:
            reason = "malformed"
        elif root.tag == "Acknowledgement_MarketDocument":
            reason, reasons = "acknowledgement", root.findall("Reason")
        elif root.find("TimeSeries") is None:
            reason = "no_series"
        else:
            continue
        reason_fields = {
            f"reason_{tag}": brute_force.text(reasons[0], tag) if reasons else None
            for tag in ("code", "text")
        }
        expected.append(
            {**doc, "reason": reason, "reason_count": len(reasons), **reason_fields}
        )
    rejected_df = market.market_document_rejects(spark, tables.path)
    assert_same_rows(rejected_df, select_columns(expected, rejected_df.columns))


def test_document_counts_match_reference_parser(spark, tables):
    xpaths = {
        "series_count": "TimeSeries",
        "period_count": "TimeSeries/Period",
        "point_count": "TimeSeries/Period/Point",
    }
    doc_stats = []
    for doc in tables.rows("market_documents"):
        root = brute_force.parse_xml_root(doc["body"])
        counts = {
            name: 0 if root is None else len(root.findall(xpath))
            for name, xpath in xpaths.items()
        }
        doc_stats.append(
            {**doc, "root_name": None if root is None else root.tag, **counts}
        )
    expected = [
        {
            "data_type": data_type,
            "root_name": root_name,
            "documents": len(group),
            **{name: sum(doc[name] for doc in group) for name in xpaths},
            "max_points": max(doc["point_count"] for doc in group),
        }
        for (data_type, root_name), group in brute_force.group_by_key(
            doc_stats, "data_type", "root_name"
        ).items()
    ]
    assert_same_rows(market.market_document_census(spark, tables.path), expected)


@pytest.mark.parametrize(
    "job, backup, process",
    [
        (weather.weather_ingest, weather.WEATHER_BACKUP, "WEATHER_EXTRACTION"),
        (weather.climate_ingest, weather.CLIMATE_BACKUP, "CLIMATE_EXTRACTION"),
    ],
    ids=["hourly", "daily"],
)
def test_weather_staging_is_backed_up_and_logged(
    spark, odd, warehouse, job, backup, process
):
    staged_rows = records(job(spark, odd.path, warehouse))
    assert_same_rows(warehouse.read(backup).drop("entry_no"), staged_rows)
    assert get_logged_events(warehouse, process)[-1]["records_processed"] == len(
        staged_rows
    )


def test_invalid_weather_responses_are_rejected_with_reason(spark, inputs):
    # The invalid response bodies are synthetic.
    bodies = [
        None,
        " ",
        '{"hourly": {"ti',
        {"error": True, "reason": "no such site"},
        {"hourly": {"time": ["soon"]}},
    ]
    bodies += [
        {"daily": {"time": ["2024-01-01"]}},
        {"hourly": {"time": [None, "2024-01-01T00:00"]}},
    ]
    inputs.write(
        weather_responses=[rows.response(i, body) for i, body in enumerate(bodies)]
    )
    rejected_df = weather.weather_response_rejects(spark, inputs.path)
    assert values(rejected_df, "response_id", "reason", "detail") == [
        (0, "empty", None),
        (1, "empty", None),
        (2, "malformed", None),
        (3, "error", "no such site"),
        (4, "no_times", None),
    ]


def test_unparseable_values_become_null_without_affecting_others(spark, inputs):
    hourly = {
        "time": ["2024-01-01T00:00", "2024-01-01T01:00"],
        "temperature_2m": ["warm", 2],
        "cloudcover": 7,
    }
    inputs.write(weather_responses=[rows.response(1, {"hourly": hourly})])
    assert values(
        weather.weather_ingest(spark, inputs.path), "temperature_avg", "cloud_cover"
    ) == [
        (None, None),
        (2.0, None),
    ]


def test_only_second_schema_version_stores_radiation_column(spark, odd, warehouse):
    weather.weather_schema_evolution(spark, odd.path, warehouse)
    v2_path, v1_path = warehouse.locations(weather.HOURS_WITH_RADIATION)
    added_columns = set(spark.read.parquet(v2_path).columns) - set(
        spark.read.parquet(v1_path).columns
    )
    assert added_columns == {"solar_radiation"}


def test_cube_cells_match_reference_parser(spark, tables):
    expected = []
    for cube in tables.rows("indicator_cubes"):
        content = brute_force.parse_cube(cube["body"])
        for key, codes in brute_force.positional_cells(content).items():
            expected.append(
                {
                    "cube_id": cube["cube_id"],
                    "cell_index": int(key),
                    "dataset_name": cube["dataset_name"],
                    "geo": codes.pop("geo", None),
                    "time_period": codes.pop("time", None),
                    "other_codes": ";".join(
                        f"{name}={codes[name]}" for name in sorted(codes)
                    ),
                    "value": (
                        None
                        if content["value"][key] is None
                        else float(content["value"][key])
                    ),
                    "status": content.get("status", {}).get(key),
                }
            )
    assert_same_rows(cubes.cube_cells(spark, tables.path), expected)


def test_indicator_ingest_uses_first_non_empty_cube(spark, tables, warehouse):
    countries = {zone["country_code"] for zone in tables.rows("bidding_zones")}
    expected, failed_ids = [], []
    for (request_id,), attempts in brute_force.group_by_key(
        tables.rows("indicator_cubes"), "request_id"
    ).items():
        valid_cubes = [
            cube
            for cube in attempts
            if brute_force.parse_cube(cube["body"]).get("value")
        ]
        if not valid_cubes:
            failed_ids.append(request_id)
            continue
        cube = min(valid_cubes, key=lambda cube: (cube["source_rank"], cube["cube_id"]))
        content = brute_force.parse_cube(cube["body"])
        for key, codes in (
            brute_force.positional_cells(content) | brute_force.named_cells(content)
        ).items():
            if codes.get("geo") in countries and codes["time"]:
                labels = content["dimension"]["geo"]["category"]["label"]
                value = content["value"][key]
                cell = {
                    "cell_key": key,
                    "time_period": codes["time"],
                    "value": None if value is None else float(value),
                }
                expected.append(
                    {
                        **cube,
                        **cell,
                        "country_code": codes["geo"],
                        "country_name": labels.get(codes["geo"], codes["geo"]),
                    }
                )
    staged_df = cubes.indicator_ingest(spark, tables.path, warehouse)
    assert_same_rows(staged_df, select_columns(expected, staged_df.columns))
    assert (
        values(warehouse.read(cubes.FAILED_REQUESTS), "request_id")
        == sorted(failed_ids)
        != []
    )
    raw_cubes = tables.rows("indicator_cubes")
    expected_rejects = [
        cube
        for cube in raw_cubes
        if not brute_force.parse_cube(cube["body"]).get("value")
    ]
    assert_same_rows(warehouse.read(cubes.REJECTED_CUBES), expected_rejects)


def test_unpivot_handles_arbitrary_feed_columns(spark):
    wide_df = literal_table(
        spark,
        "site string, `Fossil Gas` double, `Hydro.Run` int",
        [("a", 0.0, None), ("b", -1.5, 2)],
    )
    assert values(
        unpivot_generation(wide_df, ["site"]), "site", "production_type", "generation"
    ) == [
        ("a", "Fossil Gas", 0.0),
        ("b", "Fossil Gas", -1.5),
        ("b", "Hydro.Run", 2.0),
    ]


def test_false_error_flag_is_not_classified_as_error(spark, inputs):
    inputs.add(
        "weather_responses",
        [rows.response(1, {"error": False}), rows.response(2, {"error": True})],
    )
    rejected_df = JOBS["weather_response_rejects"](spark, inputs.path)
    assert values(rejected_df, "response_id", "reason") == [
        (1, "no_times"),
        (2, "error"),
    ]
