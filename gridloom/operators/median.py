"""An exact median for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in the memory of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.operators.joins import null_safe_join

# Log-scale buckets about 1.6% wide: fewer than 100,000 cover all doubles.
_BUCKETS_PER_E_FOLD = 64


def exact_median(df: DataFrame, key: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``median`` of the non-null values per key, averaging the middle two for an even count.

    A coarse histogram locates the buckets containing the median, and only their values are ranked.
    """
    value = F.col(value_column)
    count = F.col("count")
    total = F.col("total")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_E_FOLD)
    bucketed_df = df.filter(value.isNotNull()).select(
        *key, value, bucket.alias("bucket")
    )
    group_window = Window.partitionBy(*key)
    bucket_window = Window.partitionBy(*key, "bucket")
    contains_median = (F.col("below") <= total / 2) & (
        total / 2 <= F.col("below") + count
    )
    median_buckets_df = (
        bucketed_df.groupBy(*key, "bucket")
        .count()
        .withColumn("total", F.sum(count).over(group_window))
        .withColumn("below", F.sum(count).over(group_window.orderBy("bucket")) - count)
        .filter(contains_median)
        .drop("count")
    )
    return (
        null_safe_join(bucketed_df, median_buckets_df, [*key, "bucket"], "inner")
        .groupBy(*key, "bucket", "total", "below", value_column)
        .count()
        .withColumn(
            "below",
            F.col("below")
            + F.sum(count).over(bucket_window.orderBy(value_column))
            - count,
        )
        .filter(contains_median)
        .groupBy(*key)
        .agg(F.avg(value_column).alias("median"))
    )
