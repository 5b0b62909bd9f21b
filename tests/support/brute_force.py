"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import product
from xml.etree import ElementTree

import numpy as np

READING_KEY = ("zone_code", "data_type", "generation_type", "ts")


def group_by_key(rows: Iterable[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return dict(groups)


def top_row_per_key(
    rows: Iterable[dict], key_columns: Iterable[str], rank_fn: Callable[[dict], object]
) -> list[dict]:
    """Return the row with the highest ``rank_fn`` value for each key."""
    return [
        max(group, key=rank_fn) for group in group_by_key(rows, *key_columns).values()
    ]


def parse_xml_root(body: str | None) -> ElementTree.Element | None:
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def text(element: ElementTree.Element, path: str) -> str | None:
    return element.findtext(path, "").strip() or None


def parse_market_points(documents: Iterable[dict]) -> list[dict]:
    """Return all valid time series points, with ``place`` increasing in document order."""
    points = []
    for document in documents:
        root = parse_xml_root(document["body"])
        for series in root.findall("TimeSeries") if root is not None else []:
            metadata = {
                "bidding_zone": text(series, "outBiddingZone_Domain.mRID")
                or text(series, "in_Domain.mRID"),
                "generation_type": text(series, "MktPSRType/psrType"),
            }
            for period in series.findall("Period"):
                for ts, quantity in _period_values(period):
                    points.append(
                        {
                            **document,
                            **metadata,
                            "ts": ts,
                            "quantity": quantity,
                            "place": len(points),
                        }
                    )
    return points


def _period_values(period: ElementTree.Element) -> Iterator[tuple[datetime, float]]:
    resolution = re.fullmatch(r"PT(\d+)([MH])", text(period, "resolution") or "")
    minutes = (
        int(resolution[1]) * {"M": 1, "H": 60}[resolution[2]] if resolution else 60
    )
    for point in period.findall("Point"):
        try:
            start = datetime.fromisoformat(
                text(period, "timeInterval/start")
            ).astimezone(UTC)
            ts = start + timedelta(minutes=(int(text(point, "position")) - 1) * minutes)
            quantity = float(text(point, "quantity") or text(point, "price.amount"))
        except (TypeError, ValueError):
            continue
        if math.isfinite(quantity):
            yield ts.replace(tzinfo=None), quantity


def parse_cube(body: str | None) -> dict:
    try:
        return json.loads(body or "")
    except ValueError:
        return {}


def positional_cells(cube: dict) -> dict[str, dict[str, str]]:
    """Map each in-range numeric key to its dimension codes by enumerating every cell of the cube."""
    if not cube.get("value"):
        return {}
    indexes = [cube["dimension"][name]["category"]["index"] for name in cube["id"]]
    cells = list(product(*(sorted(index, key=index.get) for index in indexes)))
    return {
        key: dict(zip(cube["id"], cells[int(key)]))
        for key in cube["value"]
        if key.isdigit() and int(key) < len(cells)
    }


def named_cells(cube: dict) -> dict[str, dict[str, str | None]]:
    """Parse the dimension codes from each non-numeric key that has a non-null value."""
    return {
        key: {
            name: next(
                (
                    code
                    for code in key.split(":")
                    if code in dimension["category"]["index"]
                ),
                None,
            )
            for name, dimension in cube["dimension"].items()
        }
        for key, value in cube["value"].items()
        if not key.isdigit() and value is not None
    }


def clip(values: list[float], sigmas: float) -> dict:
    remaining, rounds = values, 0
    while True:
        mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= sigmas * stddev]
        if len(inliers) == len(remaining):
            counts = {
                "rounds": rounds,
                "kept": len(remaining),
                "removed": len(values) - len(remaining),
            }
            return {
                **counts,
                "mean": mean,
                "stddev": stddev,
                "min_kept": min(remaining),
                "max_kept": max(remaining),
            }
        remaining, rounds = inliers, rounds + 1


def huber_loss(residuals: np.ndarray, delta: float) -> float:
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= delta, abs_error * abs_error / 2, delta * (abs_error - delta / 2)
    ).mean()


def min_huber_loss(x: np.ndarray, y: np.ndarray, delta: float) -> float:
    """Approximate the minimum Huber loss of a linear fit using gradient descent."""
    design = np.c_[np.ones_like(x), (x - x.mean()) / x.std()]
    coefficients = np.zeros(2)
    for _ in range(5000):
        coefficients += (
            design.T @ np.clip(y - design @ coefficients, -delta, delta) / len(y)
        )
    return huber_loss(y - design @ coefficients, delta)
