"""Window functions over series that may be too long for one task.

``Window.partitionBy(key)`` sends a whole series to a single task. These operators split each series
into blocks, evaluate the window per block, and carry over the required state from preceding blocks.
The results match those of the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridloom.functions.times import epoch_micros, to_micros
from gridloom.functions.values import or_else, ratio
from gridloom.sources.scratch import materialize

# With blocks this many times the window's lookback, about 3% of the rows are shuffled twice.
_LOOKBACKS_PER_BLOCK = 32


def with_range_blocks(
    df: DataFrame, order: Sequence[str], block_column: str
) -> DataFrame:
    """Assign rows to roughly equal-sized blocks along ``order``, for data that may all fall on one day.

    The blocks are range partitions. They are materialized, because recomputing them
    could produce different partition boundaries.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(block_column, F.spark_partition_id())
    )


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggregates: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add cumulative aggregates over all preceding rows of the key. They are null on the key's first row.

    Each aggregate is ``name=(F.sum, F.min or F.max, value)``. ``order`` must be unique within a key,
    and ``block`` must be non-decreasing along it (its date, for example). One extra row is prepended to
    each block to carry the aggregate of all preceding blocks.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(frame)
            for name, (agg_func, _) in aggregates.items()
        }

    values_df = df.withColumns(
        {"_block": block, **{name: value for name, (_, value) in aggregates.items()}}
    )
    carryover_df = (
        values_df.groupBy(*key, "_block")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(aggregate_preceding(Window.partitionBy(*key).orderBy("_block")))
    )
    return (
        values_df.withColumn("_own", F.lit(True))
        .unionByName(
            carryover_df.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*key, "_block").orderBy("_own", *order)
            )
        )
        .filter("_own")
        .drop("_block", "_own")
    )


def with_lookback_columns(
    df: DataFrame,
    key: Sequence[str],
    time_column: str,
    lookback: timedelta,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that depend only on rows within ``lookback``.

    ``build_columns`` receives a window over the key, ordered by ``time_column`` in microseconds. Rows near
    the end of a block are replicated into the next one.
    """
    replicated_df = _replicate_boundary_rows(
        df, time_column, lookback, lookback * _LOOKBACKS_PER_BLOCK
    )
    window = Window.partitionBy(*key, "_block").orderBy("_micros")
    return _drop_replicated_rows(replicated_df.withColumns(dict(build_columns(window))))


def with_previous_row(
    df: DataFrame,
    key: Sequence[str],
    time_column: str,
    lookback: timedelta,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: the time and ``columns`` of the key's preceding row, if within ``lookback``."""

    def build_previous(window: WindowSpec) -> dict[str, Column]:
        previous = F.lag(F.struct(time_column, *columns)).over(window)
        return {
            "previous": F.when(
                F.col(time_column) - previous[time_column] <= F.lit(lookback), previous
            )
        }

    return with_lookback_columns(df, key, time_column, lookback, build_previous)


def with_rolling_stats(
    df: DataFrame,
    key: Sequence[str],
    time_column: str,
    value_column: str,
    lookback: timedelta,
) -> DataFrame:
    """Add ``history``: count, mean, stddev, min and max of the values in [time - lookback, time).

    Spark recomputes a sliding frame for every row. With blocks exactly one lookback long, a row's
    history is a suffix of the previous block plus a prefix of its own. Both are expanding frames,
    which cost one step per row, and their moments combine without loss of precision (Chan, Golub
    and LeVeque, 1979).
    """
    block_window = Window.partitionBy(*key, "_block")
    prefix_frame = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_frame = block_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def compute_moments(values: Column, frame: WindowSpec) -> Column:
        count = F.count(values).over(frame)
        return F.struct(
            count.alias("count"),
            or_else(F.avg(values).over(frame), 0.0).alias("mean"),
            or_else(F.var_pop(values).over(frame) * count, 0.0).alias("squares"),
            F.min(values).over(frame).alias("min"),
            F.max(values).over(frame).alias("max"),
        )

    prev, curr = F.col("_old"), F.col("_new")
    count = prev["count"] + curr["count"]
    correction = (
        F.pow(curr["mean"] - prev["mean"], 2)
        * prev["count"]
        * ratio(curr["count"], count)
    )
    history = F.struct(
        count.alias("count"),
        ratio(prev["mean"] * prev["count"] + curr["mean"] * curr["count"], count).alias(
            "mean"
        ),
        F.sqrt(ratio(prev["squares"] + curr["squares"] + correction, count - 1)).alias(
            "stddev"
        ),
        F.least(prev["min"], curr["min"]).alias("min"),
        F.greatest(prev["max"], curr["max"]).alias("max"),
    )
    moments_df = _replicate_boundary_rows(
        df, time_column, lookback, lookback
    ).withColumns(
        {
            "_old": compute_moments(
                F.when(~F.col("_own"), F.col(value_column)), suffix_frame
            ),
            "_new": compute_moments(
                F.when(F.col("_own"), F.col(value_column)), prefix_frame
            ),
        }
    )
    return (
        _drop_replicated_rows(moments_df)
        .withColumn("history", history)
        .drop("_old", "_new")
    )


def _replicate_boundary_rows(
    df: DataFrame, time_column: str, lookback: timedelta, block_size: timedelta
) -> DataFrame:
    """Assign each row to its ``_block``, and copy it to the next one if that starts within ``lookback``."""
    block_start = F.col("_micros") - F.col("_offset")
    should_replicate = F.col("_offset") >= to_micros(block_size - lookback)
    blocks = F.when(
        should_replicate, F.array(block_start, block_start + to_micros(block_size))
    )
    return (
        df.withColumn("_micros", epoch_micros(F.col(time_column)))
        .withColumn("_offset", F.pmod("_micros", F.lit(to_micros(block_size))))
        .withColumn("_block", F.explode(blocks.otherwise(F.array(block_start))))
        .withColumn("_own", F.col("_block") == block_start)
    )


def _drop_replicated_rows(replicated_df: DataFrame) -> DataFrame:
    return replicated_df.filter("_own").drop("_micros", "_offset", "_block", "_own")
