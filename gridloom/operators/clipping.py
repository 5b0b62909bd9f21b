"""Iterative sigma clipping per group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.operators.joins import null_safe_join, union_all
from gridloom.sources.literals import struct_type
from gridloom.sources.scratch import materialize

# Tolerances relative to the stddev and mean, so rounding error doesn't clip a value that is on the limit.
STDDEV_TOLERANCE = 1e-9
MEAN_TOLERANCE = 1e-13

# Approximate number of values from each tail of a group that a pass sends to one task.
TAIL_VALUES = 250_000
# Until a group converges, only its size, round count and the bounds of its kept values are valid.
STATE_SCHEMA = """
    rounds int, kept bigint, removed bigint, mean double, stddev double, min_kept double, max_kept double,
    _size bigint, _is_settled boolean
"""


def sigma_clip(
    df: DataFrame, key: Sequence[str], value_column: str, sigmas: float
) -> DataFrame:
    """Remove values more than ``sigmas`` standard deviations from their group's mean, until convergence.

    Returns one row per group: the number of ``rounds`` that removed values, the ``kept`` and ``removed``
    counts, and the ``mean``, population ``stddev``, ``min_kept`` and ``max_kept`` of the kept values.

    The values are materialized once, in sorted blocks per group and partition. A group need not fit in
    one task: clipping only affects the tails, and the values between them are summarized by their moments.
    """
    if sigmas <= 1:
        raise ValueError("clipping at one deviation or less can remove every value")
    blocks = (
        df.select(
            *key,
            F.col(value_column).cast("double").alias("value"),
            F.spark_partition_id().alias("_block"),
        )
        .groupBy(*key, "_block")
        .agg(
            F.count("*").alias("_rows"),
            F.sort_array(F.collect_list("value")).alias("_values"),
        )
    )
    return union_all(_iter_converged_groups(materialize(blocks), key, sigmas))


def _iter_converged_groups(
    blocks: DataFrame, key: Sequence[str], sigmas: float
) -> Iterator[DataFrame]:
    """Yield the results of the groups that converge in each pass.

    A group's kept values always form a range, so its state fits in one row and the values
    themselves are never rewritten.
    """
    initial_state = {
        "rounds": F.lit(0),
        "min_kept": F.lit(-np.inf),
        "max_kept": F.lit(np.inf),
    }
    active_df = (
        blocks.groupBy(*key)
        .agg(F.sum("_rows").alias("_size"))
        .withColumns(initial_state)
    )
    while True:
        split_df = _split_tails_and_cores(
            null_safe_join(blocks, active_df, key, "inner"), key
        )
        state_df = materialize(_run_clipping_rounds(split_df, key, sigmas))
        yield state_df.where("_is_settled").drop("_size", "_is_settled")
        active_df = state_df.where(~F.col("_is_settled"))
        if active_df.isEmpty():
            return


def _split_tails_and_cores(blocks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Split each block's kept values into its share of the group's tails and the remaining core's moments."""
    kept, tail_size, core, mean = map(F.col, ("_kept", "_tail", "_core", "_mean"))
    low = F.col("min_kept")
    high = F.col("max_kept")
    zero = F.lit(0.0)
    return (
        blocks.withColumn(
            "_kept", F.filter("_values", lambda value: value.between(low, high))
        )
        .withColumn(
            "_tail", F.ceil(F.size(kept) / F.col("_size") * TAIL_VALUES).cast("int")
        )
        .withColumn(
            "_core",
            F.slice(
                kept, tail_size + 1, F.greatest(F.size(kept) - 2 * tail_size, F.lit(0))
            ),
        )
        .withColumn(
            "_mean",
            F.try_divide(F.aggregate(core, zero, lambda acc, x: acc + x), F.size(core)),
        )
        .select(
            *key,
            "rounds",
            "_size",
            "_mean",
            F.size(core).alias("_count"),
            F.aggregate(core, zero, lambda acc, x: acc + (x - mean) * (x - mean)).alias(
                "_squares"
            ),
            F.array_min(core).alias("_least"),
            F.array_max(core).alias("_greatest"),
            F.concat(
                F.slice(kept, 1, tail_size),
                F.slice(kept, tail_size + F.size(core) + 1, tail_size),
            ).alias("_tails"),
        )
    )


def _run_clipping_rounds(
    split_df: DataFrame, key: Sequence[str], sigmas: float
) -> DataFrame:
    """Return each group's state once it converges, or once a round clips a core and needs another pass."""
    schema = StructType([*split_df.select(*key).schema, *struct_type(STATE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    stddev_factor = sigmas * (1 + STDDEV_TOLERANCE)
    mean_factor = MEAN_TOLERANCE

    def clip_group(group: pa.Table) -> pa.Table:
        size = group["_size"][0].as_py()
        rounds = group["rounds"][0].as_py()
        tails = np.sort(group["_tails"].combine_chunks().flatten().to_numpy())
        has_core = group["_count"].to_numpy() > 0
        stat_columns = ("_count", "_mean", "_squares", "_least", "_greatest")
        counts, means, sum_squares, minima, maxima = (
            group[name].to_numpy()[has_core] for name in stat_columns
        )
        core_low = minima.min(initial=np.inf)
        core_high = maxima.max(initial=-np.inf)
        mean = None
        stddev = 0.0
        low = None
        high = None
        cores_intact = True
        while cores_intact and (num_kept := int(counts.sum()) + tails.size):
            low = tails.min(initial=core_low)
            high = tails.max(initial=core_high)
            mean = (np.sum(counts * means) + tails.sum()) / num_kept
            total_sum_squares = np.sum(
                sum_squares + counts * (means - mean) ** 2
            ) + np.sum((tails - mean) ** 2)
            stddev = np.sqrt(total_sum_squares / num_kept) if low < high else 0.0
            limit = stddev_factor * stddev + mean_factor * abs(mean)
            if stddev == 0 or not (low < mean - limit or high > mean + limit):
                break
            rounds = rounds + 1
            low = max(low, mean - limit)
            high = min(high, mean + limit)
            tails = tails[(low <= tails) & (tails <= high)]
            cores_intact = bool(low <= core_low and core_high <= high)
        state = (
            rounds,
            num_kept,
            size - num_kept,
            mean,
            stddev,
            low,
            high,
            size,
            cores_intact,
        )
        columns = [*(group[name][:1] for name in key), *([field] for field in state)]
        return pa.table(columns, schema=arrow_schema)

    return split_df.groupBy(*key).applyInArrow(clip_group, schema)
