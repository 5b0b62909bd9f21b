"""Generate small tables that cover the edge cases allowed by the input schemas.

All data, including the corrupted documents, is synthetic. Zones and sites have inconsistent country
codes, load readings have generation types, timestamps fall off minute boundaries and into
daylight-saving gaps, and values lie exactly on rule thresholds.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta
from itertools import product
from random import Random

from gridloom.functions.economy import DATASETS
from gridloom.plans.star import FACT_IDS
from tests.support import rows
from tests.support.rows import at, element

COUNTRY_BY_ZONE = {
    "10YAA-N": "AA",
    "10YAA-S": "AA",
    "10Y9B": "BB",
    "10Ybb-X": "BB",
    "10YCC": "CC",
    "É ": "DD",
}
SITES = ("AA-1", "AA-2", "BB-1", "BB-2", "EE-1")
GENERATION_TYPES = (
    None,
    "B01",
    "B04",
    "B10",
    "B16",
    "b16",
    "B18",
    "B19",
    "B19 ",
    "B20",
    "B25",
)
FEEDS = ("actual_load", "forecast", "generation", "price")
# Calendar year boundaries, European and US daylight-saving transitions, and the heating year boundary.
START_TIMES = [
    at(day)
    for day in (
        "2022-12-31",
        "2023-10-28",
        "2023-12-31",
        "2024-03-09",
        "2024-03-30",
        "2024-06-30",
    )
]

MEASURES = {
    "temperature_avg": (
        None,
        -80.5,
        -80.0,
        -3.5,
        0.0,
        10.0,
        18.0,
        20.0,
        31.255,
        80.0,
        999.995,
    ),
    "humidity": (None, 0.0, 30.0, 55.125, 70.0, 104.0),
    "precipitation": (None, 0.0, 0.1, 2.0, 5.0, 5.1, 10.0),
    "wind_speed": (None, -1.0, 0.0, 5.0, 15.0, 30.0, 50.0, 50.1, 999.994),
    "wind_direction": (None, 0, 359),
    "air_pressure": (None, 990.005, 1013.25),
    "cloud_cover": (None, 0.0, 19.9, 20.0, 50.0, 80.0, 100.0),
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "bidding_zones": _generate_zones(),
        "weather_sites": [
            rows.site(code) for code in ("AA-1", "AA-2", "AA-3", "BB-2", "FF-1")
        ],
        "dimension_keys": _generate_dimension_keys(rng),
        "energy_readings": _generate_readings(rng),
        "weather_hourly": _generate_weather(rng),
        "climate_daily": _generate_climate(rng),
        "indicator_values": _generate_indicators(rng),
        "staged_facts": _generate_facts(rng),
        "process_events": _generate_events(rng),
        "market_documents": _generate_documents(rng),
        "weather_responses": _generate_responses(rng),
        "indicator_cubes": _generate_cubes(rng),
    }


def _biased_choice(rng: Random, default: object, *edge_cases: object) -> object:
    return default if rng.random() < 0.88 else rng.choice(edge_cases)


def _random_timestamp(rng: Random) -> datetime:
    seconds = _biased_choice(rng, 0, 900, 900, 1800, 1800, 30.5)
    return rng.choice(START_TIMES) + timedelta(
        hours=rng.randrange(12, 36), seconds=seconds
    )


def _random_delay(rng: Random) -> timedelta:
    return timedelta(
        hours=_biased_choice(rng, 2, -49, -48, -20, 24, 24.001, 48, 48.001, 900)
    )


def _random_measures(rng: Random) -> dict:
    return {name: rng.choice(choices) for name, choices in MEASURES.items()}


def _generate_zones() -> list[dict]:
    return [
        rows.zone(
            "10YAA-N",
            "AA",
            timezone="Europe/Oslo",
            heating_type="",
            default_service=71.0,
            short_code="bb",
        ),
        rows.zone(
            "10YAA-S",
            "AA",
            timezone="Asia/Kolkata",
            heating_type="Oil",
            climate_zone="None",
        ),
        rows.zone("10Y9B", "BB", default_household=3.0, elevation_avg=-4.0),
        rows.zone("É ", "DD", timezone="Atlantic/Azores", heating_type="Wood"),
        rows.zone("silent", "ZZ"),
    ]


def _generate_dimension_keys(rng: Random) -> list[dict]:
    days = [
        str(start.date() + timedelta(days))
        for start in START_TIMES[1:]
        for days in (0, 1)
    ]
    natural_keys = {
        "date": [*days, "soon"],
        "time": ["00:00", "01:00", "02:00", "13:15", "23:00", "1:00", "12:60", "24:00"],
        "generation_type": ["B01", "B04", "B16", "B19", "B20"],
        "weather_condition": ["Clear", "Rain", "Overcast", "snow"],
        **dict.fromkeys(
            ("weather_zone", "bidding_zone", "socioeconomic_profile"),
            list(COUNTRY_BY_ZONE)[:4],
        ),
    }
    keys = [rows.dimension_member(0, "weather_zone", "UNKNOWN")]
    for member_id in range(1, 90):
        dimension = rng.choice(list(natural_keys))
        attributes = {
            "data_year": rng.choice([None, 2020, 2023, 2023, 2024, 2025]),
            "category": rng.choice([None, "Renewable", "Mild", "Unknown"]),
        }
        keys.append(
            rows.dimension_member(
                member_id, dimension, rng.choice(natural_keys[dimension]), **attributes
            )
        )
    return keys


def _generate_readings(rng: Random) -> list[dict]:
    readings = []
    for _ in range(7000):
        ts = _random_timestamp(rng)
        zone_code = rng.choice(list(COUNTRY_BY_ZONE))
        feed = _biased_choice(rng, rng.choice(FEEDS), "generation", "Price")
        readings.append(
            {
                "ts": ts,
                "zone_code": zone_code,
                "country_code": _biased_choice(
                    rng, COUNTRY_BY_ZONE[zone_code], "AA", "BB"
                ),
                "data_type": feed,
                "generation_type": _random_generation_type(rng, feed),
                "quantity": _random_quantity(rng, feed),
                "created_at": ts + _random_delay(rng),
            }
        )
    # Link three zones by full days of identical prices; two of them are linked only transitively.
    for (day, zone_code), hour in product(
        [(5, "10YCC"), (5, "É "), (6, "É "), (6, "10Y9B")], range(24)
    ):
        ts = datetime(2024, 2, day, hour)
        readings.append(
            rows.reading(0, ts, hour - 8.5, zone_code=zone_code, data_type="price")
        )
    # Add ten days of steady load with a daily spike, and a constant load with a spike in the last hour.
    for hour in range(240):
        ts = datetime(2024, 3, 4) + timedelta(hours=hour)
        baseline = 100 + rng.randrange(50) / 10
        readings.append(
            rows.reading(
                0, ts, baseline + 2 * hour * (hour % 24 == 23), zone_code="steady"
            )
        )
        readings.append(
            rows.reading(0, ts, 0.1 if hour < 239 else 9.0, zone_code="constant")
        )
    ids = rng.sample(range(-(10**7), 10**8), len(readings))
    return [
        {**reading, "reading_id": reading_id}
        for reading_id, reading in zip(ids, readings)
    ]


def _random_generation_type(rng: Random, feed: str) -> str | None:
    return (
        rng.choice(GENERATION_TYPES)
        if feed == "generation"
        else _biased_choice(rng, None, "B16")
    )


def _random_quantity(rng: Random, feed: str) -> float | None:
    baseline = (
        rng.randrange(-100, 140)
        if feed == "price"
        else rng.randrange(9000, 11000) / 100
    )
    if rng.random() < 0.01:
        return float(baseline) * 40
    return _biased_choice(rng, float(baseline), None, 0.0, -5.0, 100.0, 105.0)


def _generate_weather(rng: Random) -> list[dict]:
    observations = []
    for obs_id in rng.sample(range(10**6), 1300):
        ts = _random_timestamp(rng)
        code = rng.choice(SITES)
        location = {
            "subzone_code": code,
            "country_code": _biased_choice(rng, code[:2], "AA", "DD"),
        }
        observations.append(
            rows.observation(
                obs_id,
                ts,
                created_at=ts + _random_delay(rng),
                **location,
                **_random_measures(rng),
            )
        )
    return observations


def _generate_climate(rng: Random) -> list[dict]:
    return [
        {
            "climate_id": climate_id,
            "obs_date": _random_timestamp(rng).date(),
            "subzone_code": code,
            "country_code": _biased_choice(rng, code[:2], "DD"),
            "temperature_mean": rng.choice(MEASURES["temperature_avg"]),
            "created_at": _random_timestamp(rng),
        }
        for climate_id, code in enumerate(rng.choices(SITES, k=90))
    ]


def _generate_indicators(rng: Random) -> list[dict]:
    periods = ("2021", "2023", "2024", "2021-S1", "2023-S1", "2023-S2")
    return [
        rows.indicator(
            value_id,
            _biased_choice(
                rng, rng.choice(DATASETS), None, "", "Population", "a/b*[c]"
            ),
            _biased_choice(
                rng, rng.choice(periods), None, " 2021", "2022-Q3", "2023\n", "2019-S2"
            ),
            rng.choice(
                [
                    None,
                    0.0,
                    -1.0,
                    0.1,
                    4.9,
                    5.0,
                    8.0,
                    10.0,
                    100.0,
                    100.1,
                    15e3,
                    25e3,
                    3e4,
                    4e4,
                    41e3,
                ]
            ),
            country_code=_biased_choice(
                rng, rng.choice(["AA", "BB", "CC"]), None, "DD", "aa", "EU"
            ),
            country_name=rng.choice(
                [None, "", " padded ", 'say "a,b"', "two\r\nlines", "\\N", "Ñandú 🌍"]
            ),
            extracted_at=_random_timestamp(rng) + timedelta(microseconds=value_id),
        )
        for value_id in range(450)
    ]


def _generate_facts(rng: Random) -> list[dict]:
    return [
        {
            "fact_id": fact_id,
            **{
                name: _biased_choice(rng, rng.randrange(95), None, None, 0, -1)
                for name in FACT_IDS
            },
            "actual_consumption": _biased_choice(rng, 1.005, None, -2.675, 1e16),
            "generation_amount": rng.choice([None, 0.0, 12.345]),
            "created_at": _random_timestamp(rng),
            **_random_measures(rng),
        }
        for fact_id in range(600)
    ]


def _generate_events(rng: Random) -> list[dict]:
    return [
        {
            "event_id": event_id,
            "process_name": rng.choice(["FULL_ETL_PROCESS", "FACT_PROCESSING"]),
            "country_code": _biased_choice(rng, "AA", "BB"),
            "status": rng.choice(
                ["RUNNING", "RUNNING", "RUNNING", "SUCCESS", "FAILED", "running"]
            ),
            "records_processed": rng.choice([None, 0, 40_000]),
            "error_message": _biased_choice(rng, None, "made-up error " * 60),
            "logged_at": _random_timestamp(rng),
        }
        for event_id in range(600)
    ]


def _generate_series(rng: Random, feed: str) -> str:
    def generate_period() -> str:
        start = f"{_random_timestamp(rng):%Y-%m-%dT%H:%M}"
        points = [
            (
                _biased_choice(rng, position, None, 1, 0, " 2 ", "1.5"),
                _biased_choice(
                    rng, rng.randrange(500) / 4, None, "N/A", "\n7 ", "NaN", "-1e2"
                ),
            )
            for position in range(1, 9)
        ]
        return rows.period(
            _biased_choice(
                rng,
                f"{start}Z",
                None,
                "soon",
                f"{start}:00Z",
                f"{start}+01:00",
                f"{start}-02:30",
            ),
            points,
            rng.choice(["PT15M", "PT60M", "PT1H", "PT2H", "P1D", None]),
            "price.amount" if feed == "price" else "quantity",
        )

    domains = [
        '<in_Domain.mRID codingScheme="A01"> in </in_Domain.mRID>',
        element("outBiddingZone_Domain.mRID", "out"),
    ]
    return rows.series(
        *rng.sample(domains, rng.randrange(3)),
        *(generate_period() for _ in range(_biased_choice(rng, 1, 0, 3))),
        psr_type=_random_generation_type(rng, feed),
    )


def _generate_documents(rng: Random) -> list[dict]:
    reasons = [
        element("Reason", element("code", 999), element("text", " a &amp; b ")),
        element("Reason", element("code", "B1")),
    ]
    valid_xml = rows.hourly_xml("2024-01-01T00:00Z", 1, 2)
    prefixed_xml = re.sub(r"(</?)(?=\w)", r"\1m:", valid_xml).replace(
        "xmlns", "xmlns:m"
    )
    edge_cases = [
        *(
            None,
            "",
            " \n",
            "no markup",
            "<html><body>503</body></html>",
            "<empty/>",
            "<empty/>tail",
        ),
        *(
            valid_xml[:-9],
            valid_xml + "tail",
            valid_xml + valid_xml,
            " " + valid_xml,
            valid_xml + "<!-- done -->",
            prefixed_xml,
        ),
        valid_xml.replace("<Period>", "<Period>&unknown;"),
        valid_xml.replace("TimeSeries", "timeseries"),
        rows.market_xml("<TimeSeries/>"),
        *(
            rows.market_xml(*children, root="Acknowledgement_MarketDocument")
            for children in (reasons, reasons[1:], [])
        ),
    ]
    documents = [
        rows.document(doc_id, body, zone_code="10Y9B")
        for doc_id, body in enumerate(edge_cases)
    ]
    for doc_id in rng.sample(range(100, 1000), 160):
        feed = _biased_choice(rng, rng.choice(FEEDS), "other/feed")
        body = rows.market_xml(
            *(_generate_series(rng, feed) for _ in range(rng.randrange(1, 4)))
        )
        metadata = {
            "zone_code": rng.choice(list(COUNTRY_BY_ZONE)),
            "fetched_at": rng.choice(START_TIMES),
        }
        documents.append(rows.document(doc_id, body, data_type=feed, **metadata))
    return documents


def _generate_responses(rng: Random) -> list[dict]:
    hourly_fields = {
        "temperature_2m": "temperature_avg",
        "precipitation": "precipitation",
        "pressure_msl": "air_pressure",
        "shortwave_radiation": "cloud_cover",
        **dict.fromkeys(("relativehumidity_2m", "relative_humidity_2m"), "humidity"),
        **dict.fromkeys(("windspeed_10m", "wind_speed_10m"), "wind_speed"),
        **dict.fromkeys(("winddirection_10m", "wind_direction_10m"), "wind_direction"),
        **dict.fromkeys(("cloudcover", "cloud_cover"), "cloud_cover"),
    }
    daily_fields = {
        f"temperature_2m_{stat}": "temperature_avg" for stat in ("max", "min", "mean")
    }

    def generate_section(time_format: str, fields: dict[str, str]) -> dict:
        times = [
            _biased_choice(
                rng, _random_timestamp(rng).strftime(time_format), None, "pending"
            )
            for _ in range(12)
        ]
        included_fields = {
            name: measure for name, measure in fields.items() if rng.random() < 0.7
        }
        return {
            "time": times,
            **{
                name: rng.choices(
                    MEASURES[measure], k=_biased_choice(rng, 12, 0, 5, 15)
                )
                for name, measure in included_fields.items()
            },
        }

    bodies = [
        {
            "hourly": generate_section("%Y-%m-%dT%H:%M", hourly_fields),
            "daily": generate_section("%Y-%m-%d", daily_fields),
        }
        for _ in range(60)
    ]
    valid_json = json.dumps(bodies[0])
    bodies += [
        None,
        "",
        valid_json[:-20],
        valid_json + " tail",
        "[]",
        {"error": True, "reason": "made up"},
        {"hourly": {}},
    ]
    return [
        rows.response(response_id, body, rng.choice(SITES))
        for response_id, body in enumerate(bodies)
    ]


def _generate_cubes(rng: Random) -> list[dict]:
    def generate_body() -> dict:
        dimensions = [
            ("geo", ["EU", "AA", "BB", "DD"]),
            ("time", ["2021", "2023", "2023-S1"]),
            ("unit", ["a", "b"]),
            ("unit2", ["x"]),
        ]
        rng.shuffle(dimensions)
        keys = [
            *map(str, range(26)),
            "007",
            "9" * 30,
            "-1",
            "total",
            "a:AA:2021",
            "2023:BB:AA",
            "AA:1999",
        ]
        values = {key: rng.choice([None, 3, 0.25, 5e6]) for key in rng.sample(keys, 14)}
        return rows.cube_json(
            dict(dimensions), values, status=dict.fromkeys(rng.sample(keys, 8), "p")
        )

    invalid_bodies = [
        None,
        json.dumps(generate_body())[:-5],
        {"error": "made up"},
        rows.cube_json({"geo": [], "time": ["2021"]}, {}),
    ]
    bodies = [
        *(generate_body() for _ in range(20)),
        *invalid_bodies * 4,
        rows.cube_json({"unit": ["a"]}, {"0": None}),
    ]
    rng.shuffle(bodies)
    return [
        rows.cube(
            cube_id,
            body,
            request_id=rng.randrange(18),
            source_rank=rng.randrange(2),
            dataset_name=rng.choice(DATASETS[:2]),
        )
        for cube_id, body in enumerate(bodies)
    ]
