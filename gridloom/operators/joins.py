"""Null-safe, as-of and interval joins, which Spark has no single call for.

A side is broadcast only if a row count or Spark's runtime statistics show it to be small. Otherwise Spark
shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.sources.scratch import materialize

BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    """Join on null-safe equality of ``key`` and any extra ``conditions``. Key columns appear only once."""
    right_aliases = {name: f"_right_{name}" for name in key}
    key_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    )
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {name: F.coalesce(name, right_aliases[name]) for name in key}
        )
    return joined_df.drop(*right_aliases.values())


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``agg_df``, an aggregation by ``key``, onto the rows of ``df``.

    A plain join would run in the final aggregation stage, where Spark can neither measure the size of
    the aggregate nor split a hot key. Null-safe keys get their own shuffle, which allows both.
    They also imply no not-null filter, so two sides with the same lineage can reuse upstream shuffles.
    """
    return null_safe_join(df, agg_df, key, how)


def interval_join(
    df: DataFrame, versions: DataFrame, key: Sequence[str], in_interval: Column
) -> DataFrame:
    """Left join each row to the version of its key that satisfies ``in_interval``.

    The key makes this an equi-join, and hot keys are split as in :func:`join_aggregate`. A key's intervals
    must not overlap, or rows would be duplicated.
    """
    return null_safe_join(df, versions, key, "left", in_interval)


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    as_of: Column,
    valid_from: str,
) -> DataFrame:
    """Left join each row to the version of its key with the latest ``valid_from`` at or before ``as_of``.

    ``versions`` must have one row per key and ``valid_from``, such as one per year. Only that side is
    sorted, to build the intervals; the large side is neither sorted nor grouped.
    """
    valid_to = F.lead(valid_from).over(Window.partitionBy(*key).orderBy(valid_from))
    in_interval = (F.col(valid_from) <= as_of) & (
        F.col("_until").isNull() | (as_of < F.col("_until"))
    )
    return interval_join(
        df, versions.withColumn("_until", valid_to), key, in_interval
    ).drop("_until")


def cross_join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross join rows with labels, for reports that must include combinations with no data."""
    return df.crossJoin(broadcast_if_small(labels, labels.count()))


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count's upper bound is small; otherwise return it unchanged."""
    return F.broadcast(df) if row_count_bound <= BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, and broadcast it if small to avoid a shuffle.

    Otherwise Spark starts shuffling the large side of a join before it has measured the small one.
    """
    lookup_df = materialize(df)
    return broadcast_if_small(lookup_df, lookup_df.count())
