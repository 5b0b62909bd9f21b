"""Feature engineering shared by several models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_previous_day(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``day_before``, a struct of ``columns`` lagged exactly 24 hours per key, or null if missing."""
    lagged = df.select(
        *key,
        (F.col("ts") + F.lit(timedelta(days=1))).alias("ts"),
        F.struct(*columns).alias("day_before"),
    )
    return df.join(lagged, [*key, "ts"], "left")


def compute_hourly_baselines(
    df: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``usual_<measure>`` and ``mean_<measure>`` for each key and all 24 values of ``hour``.

    ``usual_<measure>`` is the mean for that hour of day. ``mean_<measure>`` is the overall mean, which
    is also the fallback for hours with no data.
    """
    hourly_stats = df.groupBy(*key, F.hour("ts").alias("hour")).agg(
        *(F.avg(name).alias(name) for name in measures),
        *(F.count(name).alias(f"{name}_count") for name in measures),
    )

    def compute_overall_mean(name: str) -> Column:
        count = F.col(f"{name}_count")
        return F.try_divide(F.sum(F.col(name) * count), F.sum(count)).alias(
            f"mean_{name}"
        )

    means_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct(*measures)))
    )
    hour_means = F.try_element_at("seen", F.col("hour"))
    return (
        hourly_stats.groupBy(*key)
        .agg(means_by_hour.alias("seen"), *map(compute_overall_mean, measures))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumns(
            {
                f"usual_{name}": F.coalesce(hour_means[name], f"mean_{name}")
                for name in measures
            }
        )
        .drop("seen")
    )


def with_hourly_baselines(
    df: DataFrame, baselines: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the output of :func:`compute_hourly_baselines` on key and hour of day."""
    return df.withColumn("hour", F.hour("ts")).join(baselines, [*key, "hour"], how)
