"""Tests for finding staged points that the versioned load has not yet loaded."""

from gridloom.plans.runs.versioned import find_unloaded_points
from gridloom.sources.inputs import Inputs
from tests.support import rows
from tests.support.tables import values
from tests.test_query_plans import explain_plan


def test_anti_joins_only_points_up_to_latest_fact_date(cluster, inputs):
    staged_rows = [
        rows.reading(1, "2024-01-01", 1),
        rows.reading(2, "2024-01-02", 1),
        rows.reading(3, "2024-01-02", 1, zone_code="B"),
        rows.reading(4, "2024-01-02 23:00", 1),
        rows.reading(5, "2024-01-03", 1),
    ]
    points = Inputs(cluster, inputs.add("energy_readings", staged_rows).path).read(
        "energy_readings"
    )
    unloaded_points = find_unloaded_points(points, points.filter("reading_id = 2"))
    assert values(unloaded_points, "reading_id") == [1, 3, 4, 5]
    assert "Union" in explain_plan(unloaded_points).split("LeftAnti")[0]
    assert "Join" not in explain_plan(
        find_unloaded_points(points, points.filter("reading_id = 0"))
    )
