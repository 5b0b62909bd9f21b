"""Factory helpers for input rows and documents. All test data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

at = datetime.fromisoformat


def reading(
    reading_id: int, ts: str | datetime, quantity: float | None, **overrides: object
) -> dict:
    ts = at(ts) if isinstance(ts, str) else ts
    defaults = {
        "zone_code": "A",
        "country_code": "AA",
        "data_type": "actual_load",
        "created_at": ts,
    }
    return {
        "reading_id": reading_id,
        "ts": ts,
        "quantity": quantity,
        **defaults,
        **overrides,
    }


def generation(
    reading_id: int,
    ts: str,
    quantity: float | None,
    code: str | None,
    **overrides: object,
) -> dict:
    return reading(
        reading_id,
        ts,
        quantity,
        data_type="generation",
        generation_type=code,
        **overrides,
    )


def observation(obs_id: int, ts: str | datetime, **overrides: object) -> dict:
    ts = at(ts) if isinstance(ts, str) else ts
    return {
        "obs_id": obs_id,
        "ts": ts,
        "subzone_code": "AA-1",
        "country_code": "AA",
        "created_at": ts,
        **overrides,
    }


def indicator(
    value_id: int,
    dataset: str | None,
    period: str | None,
    value: float | None,
    **overrides: object,
) -> dict:
    fields = {
        "dataset_name": dataset,
        "country_code": "AA",
        "time_period": period,
        "value": value,
    }
    return {
        "value_id": value_id,
        **fields,
        "extracted_at": at("2023-12-01"),
        **overrides,
    }


def event(event_id: int, logged_at: str, status: str, **overrides: object) -> dict:
    defaults = {"process_name": "FULL_ETL_PROCESS", "country_code": "AA"}
    return {
        "event_id": event_id,
        "logged_at": at(logged_at),
        "status": status,
        **defaults,
        **overrides,
    }


def zone(zone_code: str = "A", country_code: str = "AA", **overrides: object) -> dict:
    defaults = {"zone_name": f"Zone {zone_code}", "short_code": zone_code[-2:]}
    return {
        "zone_code": zone_code,
        "country_code": country_code,
        **defaults,
        **overrides,
    }


def site(subzone_code: str = "AA-1") -> dict:
    return {
        "subzone_code": subzone_code,
        "subzone_name": 'Tówn, "old"',
        "country_code": subzone_code[:2],
    }


def dimension_member(
    member_id: int, dimension: str, natural_key: str, **overrides: object
) -> dict:
    return {
        "member_id": member_id,
        "dimension_name": dimension,
        "natural_key": natural_key,
        **overrides,
    }


def document(doc_id: int, body: str | None, **overrides: object) -> dict:
    defaults = {
        "zone_code": "A",
        "data_type": "actual_load",
        "fetched_at": at("2024-01-02"),
    }
    return {"doc_id": doc_id, "body": body, **defaults, **overrides}


def response(
    response_id: int, body: Mapping | str | None, subzone_code: str = "AA-1"
) -> dict:
    text = json.dumps(body) if isinstance(body, Mapping) else body
    return {
        "response_id": response_id,
        "subzone_code": subzone_code,
        "body": text,
        "fetched_at": at("2024-01-02"),
    }


def cube(cube_id: int, body: Mapping | str | None, **overrides: object) -> dict:
    text = json.dumps(body) if isinstance(body, Mapping) else body
    defaults = {"request_id": cube_id, "dataset_name": "population", "source_rank": 0}
    return {
        "cube_id": cube_id,
        "body": text,
        "fetched_at": at("2024-01-02"),
        **defaults,
        **overrides,
    }


def element(name: str, *content: object) -> str:
    """Build an XML element, or return an empty string if its content is None."""
    return (
        "" if content == (None,) else f"<{name}>{''.join(map(str, content))}</{name}>"
    )


def period(
    start: str | None,
    points: Sequence[tuple],
    resolution: str | None = "PT60M",
    value: str = "quantity",
) -> str:
    point_elements = (
        element("Point", element("position", position), element(value, amount))
        for position, amount in points
    )
    interval = element("timeInterval", element("start", start))
    return element(
        "Period", interval, element("resolution", resolution), *point_elements
    )


def series(*content: str, psr_type: str | None = None) -> str:
    return element(
        "TimeSeries", element("MktPSRType", element("psrType", psr_type)), *content
    )


def market_xml(*content: str, root: str = "GL_MarketDocument") -> str:
    return f'<?xml version="1.0"?>\n<{root} xmlns="urn:example:market">{"".join(content)}</{root}>\n'


def hourly_xml(start: str, *quantities: float) -> str:
    return market_xml(series(period(start, list(enumerate(quantities, start=1)))))


def cube_json(
    axes: Mapping[str, Sequence[str]],
    value: Mapping[str, float | None],
    **overrides: object,
) -> dict:
    """Build a JSON-stat cube with its dimensions and index entries listed in reverse order."""
    dimension = {
        name: {
            "category": {
                "index": {code: codes.index(code) for code in reversed(codes)},
                "label": {code: f"Name of {code}" for code in codes[1:]},
            }
        }
        for name, codes in reversed(axes.items())
    }
    sizes = [len(codes) for codes in axes.values()]
    return {
        "value": value,
        "id": list(axes),
        "size": sizes,
        "dimension": dimension,
        **overrides,
    }
