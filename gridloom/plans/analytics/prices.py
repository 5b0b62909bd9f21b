"""Electricity price reports: capture prices, quantiles, negative price episodes and price coupling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.energy import (
    ACTUAL_LOAD,
    GENERATION,
    PRICE,
    feed_quantity,
    is_feed,
    generation_type_or_null,
)
from gridloom.functions.times import month_start
from gridloom.functions.values import or_else, ratio
from gridloom.operators.components import component_roots
from gridloom.operators.joins import join_aggregate
from gridloom.operators.ordered import with_preceding_aggregates, with_previous_row
from gridloom.plans.series import (
    SERIES_KEY,
    get_latest_feed_readings,
    current_readings,
    compute_hourly_means,
)
from gridloom.sources.inputs import Inputs
from gridloom.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
MAX_EPISODE_STEP = timedelta(minutes=60)
MIN_CURVE_POINTS = 24


def capture_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each generation type's capture price per zone and month, and compare it to the mean price.

    Hourly energy is valued at the hourly price, and hours without a price are excluded. A
    ``capture_rate`` below 1 means that the type generates when electricity is cheap.
    """
    readings_df = (
        Inputs(spark, folder).read("energy_readings").filter(is_feed(GENERATION, PRICE))
    )
    latest_df = current_readings(readings_df).withColumn(
        "generation_type", generation_type_or_null()
    )
    # In both windows, a partition holds one row per generation type plus one price row.
    hour_window = Window.partitionBy("hour_start", "day", "zone_code")
    month_window = Window.partitionBy("month_start", "zone_code")
    price = F.col("price")
    return (
        compute_hourly_means(latest_df, *SERIES_KEY)
        .withColumn("price", F.max(feed_quantity(PRICE)).over(hour_window))
        .filter(price.isNotNull())
        .groupBy(*SERIES_KEY, month_start("hour_start").alias("month_start"))
        .agg(
            F.sum("quantity").alias("generation_mwh"),
            F.sum(F.col("quantity") * price).alias("revenue"),
            F.avg(feed_quantity(PRICE)).alias("mean_price"),
        )
        .withColumn("capture_price", ratio(F.col("revenue"), F.col("generation_mwh")))
        .withColumn("base_price", F.max("mean_price").over(month_window))
        .withColumn("capture_rate", ratio(F.col("capture_price"), F.col("base_price")))
        .filter(is_feed(GENERATION))
        .drop("data_type", "mean_price")
    )


def load_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate load-duration and price quantiles per country and month using mergeable sketches.

    Count, minimum and maximum are exact. The quantiles have a rank error of at most 0.05% and do not
    require sorting a country's readings.
    """
    approx_quantiles = F.percentile_approx(
        "quantity", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_latest_feed_readings(
            Inputs(spark, folder).read("energy_readings"), ACTUAL_LOAD, PRICE
        )
        .groupBy("country_code", "data_type", month_start("ts").alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            F.min("quantity").alias("min_quantity"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("quantity").alias("max_quantity"),
        )
    )


def negative_price_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find episodes of consecutive negative prices in each zone, which indicate a power surplus.

    An episode ends at a non-negative price or a gap of more than one hour between readings. Episodes
    can span day and month boundaries.
    """
    prices_df = get_latest_feed_readings(
        Inputs(spark, folder).read("energy_readings"), PRICE
    )
    negative_df = with_previous_row(
        prices_df, ["zone_code"], "ts", MAX_EPISODE_STEP, ["quantity"]
    ).filter(F.col("quantity") < 0)
    new_episode_ts = F.when(
        ~or_else(F.col("previous.quantity") < 0, False), F.col("ts")
    )
    return (
        with_preceding_aggregates(
            negative_df,
            ["zone_code"],
            ["ts"],
            F.to_date("ts"),
            last_start=(F.max, new_episode_ts),
        )
        .groupBy(
            "zone_code", F.coalesce(new_episode_ts, "last_start").alias("start_ts")
        )
        .agg(
            F.max("ts").alias("end_ts"),
            F.count("*").alias("readings"),
            F.min("quantity").alias("min_price"),
            F.avg("quantity").alias("avg_price"),
        )
    )


def fingerprint_daily_curves(prices_df: DataFrame) -> DataFrame:
    """Return one row per zone and day, with a ``curve`` fingerprint of its (ts, quantity) pairs.

    The fingerprint is the pair count plus a 192-bit hash, which avoids collecting the pairs into a list.
    """
    hash_cols = ("ts", F.col("quantity") + 0.0)
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), *hash_cols)).alias(f"hash_{seed}")
        for seed in range(3)
    )
    return prices_df.groupBy("zone_code", F.to_date("ts").alias("day")).agg(
        F.struct(F.count("*").alias("points"), *hashes).alias("curve")
    )


def price_coupling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of price-coupled zones in each month.

    Two zones are connected if they have identical price curves on a day with at least 24 points. Each
    group is identified by its lowest zone code, and an isolated zone forms a group of one.

    Zones that share a curve are connected to the lowest zone code among them rather than pairwise, so a
    curve shared by n zones produces n edges.
    """
    prices_df = get_latest_feed_readings(
        Inputs(spark, folder).read("energy_readings"), PRICE
    )
    curves_df = materialize(
        fingerprint_daily_curves(prices_df).withColumn(
            "month_start", month_start("day")
        )
    )
    complete_df = curves_df.filter(F.col("curve.points") >= MIN_CURVE_POINTS)
    edges_df = join_aggregate(
        complete_df,
        complete_df.groupBy("curve").agg(F.min("zone_code").alias("hub")),
        ["curve"],
    )
    roots_df = component_roots(edges_df, ["month_start"], "zone_code", "hub")
    group_sizes_df = roots_df.groupBy(
        "month_start", F.col("root").alias("group_zone")
    ).count()
    return (
        curves_df.select("month_start", "zone_code")
        .distinct()
        .join(
            roots_df.withColumnRenamed("node", "zone_code"),
            ["month_start", "zone_code"],
            "left",
        )
        .withColumn("group_zone", F.coalesce("root", "zone_code"))
        .join(group_sizes_df, ["month_start", "group_zone"], "left")
        .select(
            "month_start",
            "zone_code",
            "group_zone",
            (or_else("count", 0) + 1).alias("group_size"),
        )
    )
