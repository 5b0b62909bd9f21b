"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.sources.literals import literal_table
from gridloom.sources.scratch import materialize


def add_sequential_ids(
    df: DataFrame, order: Sequence[str], id_column: str, after: int = 0
) -> DataFrame:
    """Assign consecutive ids in ``order``, starting at ``after + 1``.

    A global ``row_number`` would sort everything in one task. Instead, each range partition numbers
    its own rows and is offset by the row count of the preceding partitions. The sorted rows are
    materialized first, because recomputing the sort could produce different partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per shuffle partition, regardless of table size.
    partitions = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    start_ids = accumulate((size for _, size, _ in partitions), initial=after + 1)
    offsets_df = literal_table(
        df.sparkSession,
        "_range int, _shift bigint",
        [
            (partition_id, start - min_serial)
            for (partition_id, _, min_serial), start in zip(partitions, start_ids)
        ],
    )
    return sorted_df.join(offsets_df, "_range", "left").select(
        (F.col("_serial") + F.col("_shift")).alias(id_column), *df.columns
    )


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the largest existing id, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]


def hashed_id(*key: Column | str) -> Column:
    """Return a positive id hashed from the key alone, so it is stable across rebuilds.

    With 62 bits, the probability of a collision among ten million keys is one in 100,000. Callers that
    persist these ids must check them for uniqueness.
    """
    return F.shiftrightunsigned(F.xxhash64(*key), 2) + 1


def generate_unique_id() -> Column:
    """Generate a positive id that is unique within one write. The ids are cheap but not consecutive."""
    return F.monotonically_increasing_id() + 1
