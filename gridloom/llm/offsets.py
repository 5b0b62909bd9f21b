"""Two-pass global prefix sums that avoid an unpartitioned window."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.batches import Batches, lengths_to_offsets
from gridloom.operators.joins import broadcast_if_small
from gridloom.sources.literals import literal_table, struct_type
from gridloom.sources.scratch import materialize


class RowOffsets(NamedTuple):
    """Rows with their global offsets, plus the total and maximum row size."""

    rows: DataFrame
    total: int
    largest: int


def assign_offsets(
    df: DataFrame,
    preprocess: Callable[[Batches], Batches] = iter,
    schema: StructType | None = None,
) -> RowOffsets:
    """Add a zero-based row index (``ordinal``) and the exclusive prefix sum of ``size`` (``before``).

    Rows are ordered by partition, then by position within it. The first pass computes per-partition
    prefix sums and is materialized to shared storage, so a task retry cannot reorder rows after the
    totals are collected. The second pass adds the totals of all earlier partitions. Rows are not shuffled.

    ``preprocess`` optionally maps the input to batches of ``schema`` first, in the same Python worker.
    """
    schema = schema or df.schema

    def add_local_offsets(batches: Batches) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        count = 0
        total = 0
        for batch in preprocess(batches):
            offsets = total + lengths_to_offsets(batch["size"].to_numpy())
            yield (
                batch.append_column("part", pa.array(np.full(len(batch), partition_id)))
                .append_column("ordinal", pa.array(count + np.arange(len(batch))))
                .append_column("before", pa.array(offsets[:-1]))
            )
            count, total = count + len(batch), offsets[-1]

    offset_fields = struct_type("part bigint, ordinal bigint, before bigint")
    local_df = materialize(
        df.mapInArrow(add_local_offsets, StructType([*schema, *offset_fields])),
        codec="zstd",
    )

    # Collects only one row per partition, regardless of table size.
    partition_stats = sorted(
        local_df.groupBy("part")
        .agg(F.count("*"), F.sum("size"), F.max("size"))
        .collect()
    )
    base_offsets, count, total = [], 0, 0
    for partition_id, partition_rows, partition_total, _ in partition_stats:
        base_offsets.append((partition_id, count, total))
        count, total = count + partition_rows, total + partition_total
    base_df = literal_table(
        df.sparkSession,
        "part bigint, base_count bigint, base_total bigint",
        base_offsets,
    )
    global_df = local_df.join(
        broadcast_if_small(base_df, len(base_offsets)), "part"
    ).select(
        *schema.names,
        (F.col("ordinal") + F.col("base_count")).alias("ordinal"),
        (F.col("before") + F.col("base_total")).alias("before"),
    )
    return RowOffsets(
        global_df, total, max((max_size for *_, max_size in partition_stats), default=0)
    )
