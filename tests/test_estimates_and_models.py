"""Tests that approximate statistics and ML jobs meet their accuracy guarantees."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from gridloom.plans.analytics.prices import QUANTILES, load_price_quantiles
from gridloom.plans.analytics.weather_response import robust_temperature_slope
from gridloom.plans.models.day_ahead_load import day_ahead_load_model
from gridloom.plans.models.high_price import high_price_classifier
from gridloom.plans.models.load_shapes import (
    SHAPE_CENTROIDS,
    fill_empty_clusters,
    load_shape_clusters,
)
from gridloom.plans.models.renewable_output import renewable_output_model
from gridloom.plans.models.scores import MODEL_SCORES, TRAINING_CUTOFF
from gridloom.sources.literals import literal_table
from tests.support import brute_force, rows
from tests.support.rows import at
from tests.support.tables import assert_same_rows, records, values


def with_weather(tables, readings):
    weather = pd.DataFrame(tables.expected("country_weather"))
    return readings.assign(hour_start=readings.ts.dt.floor("h")).merge(weather)


def join_with_expected(result, expected):
    """Join the result to the expected rows, asserting a one-to-one match with no unmatched rows."""
    result = pd.DataFrame(records(result))
    joined = result.merge(expected, validate="1:1")
    assert len(joined) == len(result) == len(expected) > 0
    return joined


def read_model_scores(warehouse):
    return dict(values(warehouse.read(MODEL_SCORES), "metric", "value"))


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    feeds = [
        row
        for row in tables.expected("current_feeds")
        if row["data_type"] in ("actual_load", "price")
    ]
    feeds_with_month = [
        {**row, "month_start": row["ts"].date().replace(day=1)} for row in feeds
    ]
    groups = brute_force.group_by_key(
        feeds_with_month, "country_code", "data_type", "month_start"
    )
    estimates = records(load_price_quantiles(spark, tables.path))
    assert len(estimates) == len(groups)
    for row in estimates:
        sorted_values = sorted(
            reading["quantity"] for reading in groups[tuple(row.values())[:3]]
        )
        assert row["readings"] == len(sorted_values)
        assert (row["min_quantity"], row["max_quantity"]) == (
            sorted_values[0],
            sorted_values[-1],
        )
        for name, probability in QUANTILES.items():
            min_rank = max(math.floor((probability - 0.005) * len(sorted_values)), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * len(sorted_values) + 1),
                len(sorted_values),
            )
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def test_temperature_regression_minimizes_huber_loss_within_tolerance(spark, tables):
    loads = pd.DataFrame(tables.expected("current_loads"))
    points = with_weather(tables, loads).dropna(subset="temperature_avg")
    points_by_zone = {
        code: (zone.temperature_avg.to_numpy(), zone.quantity.to_numpy())
        for code, zone in points.groupby("zone_code")
        if len(zone) >= 24 and np.ptp(zone.temperature_avg) > 1 and zone.quantity.any()
    }
    fits = records(robust_temperature_slope(spark, tables.path))
    assert sorted(fit["zone_code"] for fit in fits) == sorted(points_by_zone) != []
    for fit in fits:
        x, y = points_by_zone[fit["zone_code"]]
        assert (fit["points"], fit["delta"]) == (
            len(y),
            pytest.approx(np.abs(y).mean() / 10),
        )
        assert fit["mean_loss"] == pytest.approx(
            brute_force.huber_loss(
                y - fit["intercept"] - fit["slope"] * x, fit["delta"]
            )
        )
        assert (
            fit["mean_loss"]
            <= brute_force.min_huber_loss(x, y, fit["delta"]) * 1.001 + 1e-20
        )


def test_load_model_outperforms_hourly_mean_baseline(spark, sample, warehouse):
    loads = pd.DataFrame(sample.expected("current_loads")).assign(
        hour=lambda df: df.ts.dt.hour
    )
    train_set = loads[loads.ts < TRAINING_CUTOFF]
    means = (
        train_set.groupby(["zone_code", "hour"])
        .quantity.mean()
        .reset_index(name="baseline")
    )
    result = join_with_expected(
        day_ahead_load_model(spark, sample.path, warehouse),
        loads[loads.ts >= TRAINING_CUTOFF].merge(means),
    )
    metrics = {
        "model_mae": (result.predicted_load - result.quantity).abs().mean(),
        "baseline_mae": (result.baseline - result.quantity).abs().mean(),
    }
    assert metrics["model_mae"] < 0.8 * metrics["baseline_mae"]
    assert read_model_scores(warehouse) == pytest.approx(metrics)


def test_renewable_model_halves_baseline_mae(spark, sample, warehouse):
    readings = pd.DataFrame(sample.expected("current_readings"))
    readings = with_weather(
        sample, readings[readings.generation_type.isin(["B16", "B18", "B19"])]
    )
    train_set = readings[readings.ts < TRAINING_CUTOFF]
    means = (
        train_set.groupby(["zone_code", "generation_type"])
        .quantity.mean()
        .reset_index(name="baseline")
    )
    test_set = readings[readings.ts >= TRAINING_CUTOFF].merge(means)
    result = join_with_expected(
        renewable_output_model(spark, sample.path, warehouse), test_set
    )
    metrics = {
        "model_mae": (result.predicted_generation - result.quantity).abs().mean(),
        "baseline_mae": (result.baseline - result.quantity).abs().mean(),
    }
    assert metrics["model_mae"] < 0.5 * metrics["baseline_mae"]
    assert read_model_scores(warehouse) == pytest.approx(metrics)


def test_high_price_classifier_exceeds_auc_threshold(spark, sample, warehouse):
    feeds = pd.DataFrame(sample.expected("current_feeds"))
    test_set = feeds[(feeds.data_type == "price") & (feeds.ts >= TRAINING_CUTOFF)]
    result = join_with_expected(
        high_price_classifier(spark, sample.path, warehouse), test_set
    )
    assert result.is_high.equals(result.quantity > 120)
    positive_scores = result.probability[result.is_high].to_numpy()
    negative_scores = result.probability[~result.is_high].to_numpy()
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc > 0.8
    assert read_model_scores(warehouse) == pytest.approx(
        {"area_under_roc": auc}, abs=0.01
    )


@pytest.mark.parametrize(
    "job, lowest, highest, blind_for",
    [
        (day_ahead_load_model, -math.inf, math.inf, timedelta(days=1)),
        (renewable_output_model, 0, math.inf, timedelta(days=365)),
        (high_price_classifier, 0, 1, timedelta(days=1)),
    ],
    ids=["load", "renewables", "prices"],
)
def test_predictions_are_in_range_and_have_no_data_leakage(
    spark, odd, inputs, job, lowest, highest, blind_for
):
    perturbation_start = at("2024-01-01 03:00")

    def perturb_reading(reading):
        is_future_actual = (
            reading["ts"] >= perturbation_start and reading["data_type"] != "forecast"
        )
        if is_future_actual and reading["quantity"]:
            return {**reading, "quantity": reading["quantity"] * 1.2}
        return reading

    def collect_predictions(input_path):
        df = job(spark, input_path)
        return records(
            df.drop(df.columns[-2]).withColumnRenamed(df.columns[-1], "prediction")
        )

    inputs.write(
        energy_readings=map(perturb_reading, odd.rows("energy_readings")),
        weather_hourly=odd.rows("weather_hourly"),
    )
    before = collect_predictions(odd.path)
    after = collect_predictions(inputs.path)
    assert all(
        math.isfinite(row["prediction"]) and lowest <= row["prediction"] <= highest
        for row in before
    )
    assert_same_rows(
        *(
            [row for row in run if row["ts"] < perturbation_start + blind_for]
            for run in (after, before)
        )
    )


def min_kmeans_cost(shapes, starts):
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = shapes[rng.choice(len(shapes), 4, replace=False)]
        for _ in range(200):
            squared_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [shapes[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_load_shape_clustering_cost_is_near_best_of_ten_kmeans_runs(
    spark, sample, warehouse
):
    loads = pd.DataFrame(sample.expected("current_loads"))
    hourly_loads = loads.pivot_table(
        "quantity", ["zone_code", loads.ts.dt.date], loads.ts.dt.hour
    )
    hourly_loads = hourly_loads[(hourly_loads > 0).all(axis=1)]
    shapes = hourly_loads.div(hourly_loads.mean(axis=1), axis=0).to_numpy()

    clustered_df = load_shape_clusters(spark, sample.path, warehouse)
    result = (
        pd.DataFrame(records(clustered_df))
        .set_index(["zone_code", "load_date"])
        .sort_index()
    )

    centroids = np.array(
        [
            centroid
            for _, centroid in values(
                warehouse.read(SHAPE_CENTROIDS), "cluster", "centre"
            )
        ]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert list(result.index) == list(hourly_loads.index)
    assert list(result.cluster) == list(distances.argmin(axis=1)) and set(
        result.cluster
    ) == {0, 1, 2, 3}
    assert np.allclose(result.distance, distances.min(axis=1))
    assert np.allclose(list(result.centre), centroids[result.cluster])
    assert (result.distance**2).sum() <= 1.1 * min_kmeans_cost(shapes, starts=10)
    assert_same_rows(
        load_shape_clusters(spark, sample.path).drop("centre"),
        records(clustered_df.drop("centre")),
    )


def test_shapes_become_centroids_when_fewer_shapes_than_clusters(spark, inputs):
    start = at("2024-01-01")
    inputs.write(
        energy_readings=[
            rows.reading(hour, start + timedelta(hours=hour), 5.0 + max(hour, 48))
            for hour in range(72)
        ]
    )
    assignments = values(load_shape_clusters(spark, inputs.path), "cluster", "distance")
    assert assignments == [
        (0, pytest.approx(0)),
        (1, pytest.approx(0)),
        (1, pytest.approx(0)),
    ]


def test_empty_clusters_are_reseeded_with_rare_shapes(spark):
    shapes_df = literal_table(
        spark, "shape array<double>", [([1.0],)] * 50 + [([1.001],), ([5.0],)]
    )
    centroids_df = fill_empty_clusters(shapes_df, [[1.0], [99.0]], clusters=3)
    assert values(centroids_df, "cluster", "centre") == [
        (0, [1.0]),
        (1, [1.001]),
        (2, [5.0]),
    ]
