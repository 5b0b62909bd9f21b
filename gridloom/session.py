"""Build a Spark session tuned for these jobs.

Job results do not depend on these settings: any Spark 4 session works, regardless of its time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the final shuffle of a cached batch; otherwise each append writes small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Let a task write several time partitions concurrently instead of sorting rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The time series compress to a few bytes per row, so one megabyte already justifies a task, and
    # on-disk size alone would make millions of rows look small enough to broadcast.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.fileCompressionFactor": "4",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads run hundreds of plans and streams repeat the same ones, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "gridloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
