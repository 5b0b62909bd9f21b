"""Split rows into contiguous shards of roughly equal byte size using global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import passthrough_struct
from gridloom.llm.offsets import assign_offsets
from gridloom.operators.joins import broadcast_if_small
from gridloom.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    sort_key: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based index within the shard.

    Rows are sorted by ``group_key`` and ``sort_key``, and their cumulative size is split into equal
    ranges. Each row goes to the shard containing its midpoint. A group that spans a shard boundary moves
    entirely to the shard containing the group's midpoint, unless it exceeds both the largest row size
    and ``tolerance`` times the mean shard size. Such a group is split across adjacent shards, as it is
    across tasks. No shard deviates from the mean by more than the larger of those two limits.

    Sizes that are null or below 1 count as 1. Null keys sort first and form one group. Duplicate rows
    each get a slot, and small inputs may leave some shards empty. Existing ``shard`` and ``slot`` columns
    are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        passthrough_struct(df, ("shard", "slot")),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        group_key.alias("group"),
        sort_key.alias("order"),
    )
    offsets = assign_offsets(
        keyed_df.repartitionByRange("group", "order").sortWithinPartitions(
            "group", "order"
        )
    )
    midpoint_shard = F.expr(
        f"CAST(CAST(2 * before + size AS decimal(25)) * {num_shards} DIV {2 * max(offsets.total, 1)} AS int)"
    )
    initial_df = offsets.rows.withColumn("shard", midpoint_shard)

    # At most one group spans each shard boundary.
    reassignments = materialize(
        initial_df.groupBy(F.col("group").alias("moved_group"))
        .agg(
            F.min("before").alias("before"),
            F.sum("size").alias("size"),
            (F.min("shard") < F.max("shard")).alias("is_cut"),
        )
        .filter(
            F.col("is_cut")
            & (
                F.col("size")
                <= max(offsets.largest, int(tolerance * offsets.total / num_shards))
            )
        )
        .select("moved_group", midpoint_shard.alias("moved_to"))
    )
    sharded_df = initial_df.join(
        broadcast_if_small(reassignments, num_shards),
        F.col("group").eqNullSafe(F.col("moved_group")),
        "left",
    ).select("row", "ordinal", F.coalesce("moved_to", "shard").alias("shard"))
    shard_starts = sharded_df.groupBy("shard").agg(F.min("ordinal").alias("first"))
    return sharded_df.join(
        broadcast_if_small(shard_starts, num_shards), "shard"
    ).select("row.*", "shard", (F.col("ordinal") - F.col("first")).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot.

    Shards are contiguous, so each task writes its own range without another shuffle.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
