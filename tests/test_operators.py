"""Tests for the generic operators, checked against reference implementations on skewed keys."""

import statistics
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridloom.operators.clipping import sigma_clip
from gridloom.operators.components import component_roots
from gridloom.operators.dedupe import first_per_key, last_per_key
from gridloom.operators.huber import fit_huber_lines
from gridloom.operators.joins import asof_join, cross_join_labels
from gridloom.operators.median import exact_median
from gridloom.operators.merge import merge
from gridloom.operators.numbering import add_sequential_ids
from gridloom.operators.ordered import (
    with_preceding_aggregates,
    with_range_blocks,
    with_previous_row,
    with_rolling_stats,
)
from gridloom.operators.ridge import fit_ridge
from gridloom.sources.literals import literal_table
from tests.support import brute_force
from tests.support.rows import at
from tests.support.tables import assert_same_rows, records, values


@pytest.fixture(scope="module")
def series(spark):
    """Return irregular time series with long gaps, a null key and a hot key holding most rows."""
    rng = Random(3)
    rows = [
        (
            key,
            at("1969-12-20") + timedelta(minutes=30 * step),
            rng.choice([-1, 1]) * rng.paretovariate(1.5) // 0.25,
        )
        for key, size in (("hot", 900), (None, 60), ("pair", 2), ("single", 1))
        for step in rng.sample(range(2000), size)
    ]
    return literal_table(
        spark, "key string, ts timestamp_ntz, value double", rows
    ).repartition(5)


def test_deduplication_does_not_skip_null_values(spark):
    df = literal_table(
        spark, "key string, id int, value double", [(None, 1, 5.0), (None, 2, None)]
    )
    assert values(last_per_key(df, ["key"], "id"), "id", "value") == [(2, None)]
    assert values(first_per_key(df, ["key"], "id"), "id", "value") == [(1, 5.0)]


def test_asof_join_never_matches_future_versions(spark):
    df = literal_table(
        spark,
        "key string, year int",
        [("a", 2019), ("a", 2020), ("a", 2022), ("a", 2030), ("b", 2030)],
    )
    versions_df = literal_table(
        spark, "key string, since int", [("a", 2020), ("a", 2023)]
    )
    assert values(
        asof_join(df, versions_df, ["key"], F.col("year"), "since"),
        "key",
        "year",
        "since",
    ) == [
        ("a", 2019, None),
        ("a", 2020, 2020),
        ("a", 2022, 2020),
        ("a", 2030, 2023),
        ("b", 2030, None),
    ]


def test_cross_join_returns_each_combination_once(spark):
    grid_df = cross_join_labels(
        spark.range(3).toDF("row"), spark.range(40).toDF("label")
    )
    assert values(grid_df, "row", "label") == list(product(range(3), range(40)))


def test_range_blocks_split_hot_key_and_preserve_order(spark):
    df = spark.range(300_000).select(
        F.lit("hot").alias("key"), F.md5(F.hex("id")).alias("code")
    )
    blocks = (
        with_range_blocks(df, ["key", "code"], "block")
        .toArrow()
        .sort_by("code")["block"]
        .to_numpy()
    )
    assert (np.diff(blocks) >= 0).all()
    assert np.bincount(blocks).max() < len(blocks) / 3


def test_merge_updates_only_source_columns_when_condition_holds(spark):
    target_df = literal_table(
        spark, "key int, own string, level int", [(1, "a", 5), (1, "b", 9), (2, "c", 1)]
    )
    source_df = literal_table(spark, "key int, level int", [(1, 7), (3, 7)])
    merged_df = merge(
        target_df,
        source_df,
        ["key"],
        when=lambda target, source: source["level"] > target["level"],
    )
    assert values(merged_df, "key", "own", "level", "action") == [
        (1, "a", 7, "updated"),
        (1, "b", 9, "kept"),
        (2, "c", 1, "kept"),
        (3, None, 7, "inserted"),
    ]


def test_sequential_ids_follow_sort_order_across_partitions(spark):
    codes_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("code")
    )
    numbered_df = add_sequential_ids(codes_df, ["code"], "number", after=40)
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.toArrow().sort_by("code")["number"].to_pylist() == list(
        range(41, 300_041)
    )


def test_preceding_aggregates_match_native_window(series):
    window = (
        Window.partitionBy("key")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = series.withColumns(
        {"total": F.sum("value").over(window), "last": F.max("ts").over(window)}
    )
    result_df = with_preceding_aggregates(
        series,
        ["key"],
        ["ts"],
        F.to_date("ts"),
        total=(F.sum, F.col("value")),
        last=(F.max, F.col("ts")),
    )
    assert_same_rows(result_df, records(expected_df))


def test_previous_row_is_found_across_block_boundaries(series):
    max_gap = timedelta(hours=1)
    previous_row = F.lag(F.struct("ts", "value")).over(
        Window.partitionBy("key").orderBy("ts")
    )
    expected_df = series.withColumn(
        "previous",
        F.when(previous_row["ts"] + F.lit(max_gap) >= F.col("ts"), previous_row),
    )
    assert_same_rows(
        with_previous_row(series, ["key"], "ts", max_gap, ["value"]),
        records(expected_df),
    )


def test_rolling_stats_match_reference_implementation(series):
    lookback = timedelta(hours=30)
    rows = records(series)
    expected = []
    for row in rows:
        window_values = [
            other["value"]
            for other in rows
            if other["key"] == row["key"]
            and row["ts"] - lookback <= other["ts"] < row["ts"]
        ]
        stats = {
            "count": len(window_values),
            "mean": statistics.fmean(window_values) if window_values else None,
            "stddev": (
                statistics.stdev(window_values) if len(window_values) > 1 else None
            ),
            "min": min(window_values, default=None),
            "max": max(window_values, default=None),
        }
        expected.append(row | stats)
    result_df = with_rolling_stats(series, ["key"], "ts", "value", lookback)
    assert_same_rows(result_df.select(*series.columns, "history.*"), expected)


def test_median_is_exact(series):
    expected = [
        {"key": key, "median": statistics.median(row["value"] for row in group)}
        for (key,), group in brute_force.group_by_key(records(series), "key").items()
    ]
    assert_same_rows(exact_median(series, ["key"], "value"), expected)


@pytest.mark.parametrize("count", [53, 53_000])
@pytest.mark.parametrize("level", [0.0, 1e9])
def test_sigma_clip_keeps_values_on_threshold_at_any_scale(spark, count, level):
    df = spark.range(count).select(
        F.lit("a").alias("key"),
        F.when(F.col("id") % 53 < 4, level + 4).otherwise(level + 1).alias("value"),
    )
    assert values(sigma_clip(df, ["key"], "value", 3.5), "kept", "removed") == [
        (count, 0)
    ]


def test_sigma_clip_matches_reference_implementation(spark, series):
    constant_df = literal_table(
        spark, "key string, value double", [("constant", 0.1)] * 7
    )
    df = series.drop("ts").union(constant_df)
    expected = [
        {"key": key, **brute_force.clip([row["value"] for row in group], 3.5)}
        for (key,), group in brute_force.group_by_key(records(df), "key").items()
    ]
    assert max(group["rounds"] for group in expected) > 3
    assert_same_rows(sigma_clip(df, ["key"], "value", 3.5), expected)


@pytest.fixture
def long_tailed(spark):
    """Return a single group that needs many clipping iterations, and its expected result."""
    samples = [float(i % 10) for i in range(200)] + [
        (-10.0) ** power for power in range(2, 10)
    ]
    expected = {"key": None, **brute_force.clip(samples, 3.5)}
    assert expected["rounds"] == 8
    df = literal_table(
        spark, "key string, value double", [(None, value) for value in samples]
    )
    return df.repartition(2), [expected]


def test_sigma_clip_runs_multiple_iterations_in_single_pass(long_tailed, new_copies):
    df, expected = long_tailed
    assert_same_rows(sigma_clip(df, ["key"], "value", 3.5), expected)
    assert new_copies() == 2


def test_sigma_clip_runs_extra_passes_when_outliers_exceed_tail_limit(
    long_tailed, new_copies, monkeypatch
):
    monkeypatch.setattr("gridloom.operators.clipping.TAIL_VALUES", 1)
    df, expected = long_tailed
    assert_same_rows(sigma_clip(df, ["key"], "value", 3.5), expected)
    assert new_copies() > 2


@pytest.mark.parametrize("shift", [0.0, 1e6])
def test_huber_regression_minimizes_loss_even_with_large_offset(spark, shift):
    rng = np.random.default_rng(5)
    x = rng.uniform(-10, 25, 300)
    y_with_outliers = (1000 - 12 * x + rng.normal(0, 60, 300)) * np.where(
        rng.random(300) < 0.1, 3, 1
    )
    groups = {"faulty": (x, y_with_outliers), "exact": (x[:30], 5 + 2 * x[:30])}
    points = [
        (key, 100.0, *point) for key, group in groups.items() for point in zip(*group)
    ]
    df = literal_table(spark, "key string, delta double, x double, y double", points)

    fits = records(
        fit_huber_lines(df.withColumn("x", F.col("x") + shift), ["key"], 1e-4)
    )

    assert sorted(fit["key"] for fit in fits) == ["exact", "faulty"]
    for fit in fits:
        x, y = groups[fit["key"]]
        assert fit["mean_loss"] == pytest.approx(
            brute_force.huber_loss(
                y - fit["intercept"] - fit["slope"] * (x + shift), 100
            )
        )
        assert (
            fit["mean_loss"] <= brute_force.min_huber_loss(x, y, 100) * 1.0001 + 1e-12
        )


def test_ridge_weights_match_closed_form_solution(spark):
    rng = np.random.default_rng(2)
    x = np.c_[np.ones(50), rng.normal(size=50), np.zeros(50)]
    y = x @ [1, 2, 3] + rng.normal(size=50)
    df = literal_table(
        spark, "key int, x double, y double", [(1, *point) for point in zip(x[:, 1], y)]
    )
    (weights,) = values(
        fit_ridge(df, ["key"], [F.lit(1.0), F.col("x"), F.lit(0.0)], F.col("y"), 0.5),
        "weights",
    )
    assert weights == pytest.approx(np.linalg.solve(x.T @ x + 0.5 * np.eye(3), x.T @ y))


def test_connected_components_resolve_long_shuffled_chain(spark):
    chain = Random(4).sample(range(10, 210), 200)
    edges = [("a", *edge) for edge in zip(chain, chain[1:])]
    edges += [("a", 2, 1), ("a", 1, 2), ("a", 3, 3), ("b", 11, 12)]
    roots_df = component_roots(
        literal_table(spark, "graph string, u int, v int", edges), ["graph"], "u", "v"
    )
    assert values(roots_df, "graph", "node", "root") == [
        ("a", 2, 1),
        *(("a", node, 10) for node in range(11, 210)),
        ("b", 12, 11),
    ]
