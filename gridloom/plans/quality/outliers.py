"""Outlier detection for energy readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import ACTUAL_LOAD
from gridloom.functions.values import ratio
from gridloom.operators.clipping import sigma_clip
from gridloom.operators.ordered import with_rolling_stats
from gridloom.plans.series import SERIES_KEY, get_latest_feed_readings, current_readings
from gridloom.sources.inputs import Inputs

HISTORY_SPAN = timedelta(days=7)
MIN_HISTORY = 24
ANOMALY_SIGMAS = 4.0
CLIPPING_SIGMAS = 3.5


def load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return load readings more than four standard deviations from their zone's trailing seven-day mean.

    The window must contain at least 24 readings that are not all equal. It includes only earlier
    readings, so a result doesn't change when later ones arrive.
    """
    load_readings = get_latest_feed_readings(
        Inputs(spark, folder).read("energy_readings"), ACTUAL_LOAD
    )
    history = F.col("history")
    return (
        with_rolling_stats(load_readings, ["zone_code"], "ts", "quantity", HISTORY_SPAN)
        .filter((history["count"] >= MIN_HISTORY) & (history["min"] < history["max"]))
        .select(
            "zone_code",
            "ts",
            F.col("quantity").alias("load_mw"),
            *(
                history[name].alias(f"history_{name}")
                for name in ("count", "mean", "stddev")
            ),
            ratio(F.col("quantity") - history["mean"], history["stddev"]).alias(
                "z_score"
            ),
        )
        .filter(F.abs("z_score") > ANOMALY_SIGMAS)
    )


def clipped_series_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the baseline mean and standard deviation of every series by iterative sigma clipping.

    A few tripled readings inflate the unclipped standard deviation enough to mask smaller outliers.
    Values more than 3.5 standard deviations from the mean are therefore removed and both statistics
    recomputed, until no outliers remain.
    """
    latest_readings = current_readings(Inputs(spark, folder).read("energy_readings"))
    return sigma_clip(
        latest_readings, SERIES_KEY, "quantity", CLIPPING_SIGMAS
    ).withColumnsRenamed({"mean": "mean_quantity", "stddev": "stddev_quantity"})
