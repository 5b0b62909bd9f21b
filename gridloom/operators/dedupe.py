"""Deduplication by key.

These operators use aggregations rather than ranking windows. Each task partially aggregates before the
shuffle, so a key with a billion duplicates is shuffled as one row per task. Every column has
its own aggregate, which lets Spark prune unused columns all the way down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the largest ``order`` per key. ``order`` must be unique within a key."""
    return _one_per_key(df, key, order, F.max_by)


def first_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the smallest ``order`` per key. ``order`` must be unique within a key."""
    return _one_per_key(df, key, order, F.min_by)


def deduplicate_within_batches(
    df: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Drop rows superseded within their Arrow batch by a row with the same key and a larger ``order``.

    Intended for plans that select the latest row after shuffling on only part of the key, where Spark does
    no map-side reduction. A hot key is shuffled as one row per batch, and no task holds more than a batch.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest = (
                pa.table(batch)
                .group_by(list(key), use_threads=False)
                .aggregate([(order, "max")])
            )
            yield batch.filter(pc.is_in(batch[order], latest[f"{order}_max"]))

    return df.mapInArrow(deduplicate, df.schema)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*agg_exprs)
