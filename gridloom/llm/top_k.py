"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Spark partitions queries
and candidates into blocks of bounded size. Each pair of blocks computes a local top k from sorted lists,
and the results are merged by ranking them per query.

A row is shuffled once per block of the other side, so blocks are large. Bounds are tracked for every
query and entry, so lists are short: a task scans one set of lists at a time, and uses the scores found
so far to terminate each scan earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.sources.scratch import materialize

QUERY_BATCH_SIZE = 128
# Approximate cap on vector components per block, so blocks of high-dimensional vectors get fewer rows.
BLOCK_COMPONENTS = 1 << 22
NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null where it is null, non-finite or overflows int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_rows: int = 32_768,
    list_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors hold integers, and shorter ones are treated as zero-padded. Ranks start at 1 and ties go to
    the smaller id. A query never matches its own id, and gets all candidates if there are fewer than ``k``.
    Neither queries nor candidates are deduplicated. A row is skipped if its id, its vector or a component
    is null, or if its squared norm would overflow int64. Other columns are ignored.
    """
    if min(k, block_rows, list_rows) < 1:
        raise ValueError("k and the rows of a block and a list must be at least 1")
    query_df, query_blocks = _assign_blocks(
        queries, id_column, vector_column, block_rows
    )
    min_blocks = math.ceil(
        candidates.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    candidate_df, candidate_blocks = _assign_blocks(
        candidates, id_column, vector_column, block_rows, min_blocks
    )

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, list_rows)

    key = ("query_block", "candidate_block")
    query_df = query_df.withColumnRenamed("block", key[0]).withColumn(
        key[1], explode_block_ids(candidate_blocks)
    )
    candidate_df = candidate_df.withColumnRenamed("block", key[1]).withColumn(
        key[0], explode_block_ids(query_blocks)
    )
    matches_df = (
        query_df.groupBy(*key)
        .cogroup(candidate_df.groupBy(*key))
        .applyInArrow(
            search_block_pair,
            "serial bigint, query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("serial").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    block_rows: int,
    min_blocks: int = 1,
) -> tuple[DataFrame, int]:
    """Hash valid rows into even blocks by a materialized row id, so duplicates are spread out too."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = materialize(
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).cast("array<long>").alias("vector"),
        )
        .filter(F.col("id").isNotNull() & (squared_norm < 2.0**63))
        .withColumns(
            {"serial": F.monotonically_increasing_id(), "width": F.size("vector")}
        )
    )
    num_rows, num_components = valid_df.agg(F.count("*"), F.sum("width")).first()
    num_blocks = math.ceil(
        max(min_blocks, num_rows / block_rows, (num_components or 0) / BLOCK_COMPONENTS)
    )
    return (
        valid_df.drop("width").withColumn(
            "block", F.pmod(F.xxhash64("serial"), F.lit(num_blocks))
        ),
        num_blocks,
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, list_rows: int
) -> pa.Table:
    candidates, k = candidates.sort_by("id"), min(k, len(candidates))
    ids, scores = np.empty((2, len(queries), k), np.int64)
    for start in range(0, len(queries), list_rows):
        batch = slice(start, start + list_rows)
        ids[batch], scores[batch] = _block_top_k(
            queries[batch], candidates, k, list_rows
        )
    query_idx, rank_idx = np.nonzero(scores != NO_SCORE)
    query_columns = queries.select(["serial", "id"]).take(query_idx).columns
    return pa.table(
        [*query_columns, ids[query_idx, rank_idx], scores[query_idx, rank_idx]],
        ["serial", "query_id", "vec_id", "score"],
    )


def _block_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, list_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` ids and scores, best first. ``candidates`` must be sorted by id."""
    best_ids, best_scores = np.full((2, len(queries), k), NO_SCORE)
    for start in range(0, len(candidates), list_rows):
        batch = candidates.slice(start, list_rows)
        ids, (weights, vectors) = batch["id"].to_numpy(), _to_matrices(queries, batch)
        allowed = queries["id"].to_numpy()[:, None] != ids
        top_indices, _ = top_k_no_random_access(
            weights, vectors, allowed, min(k, len(ids)), best_scores[:, -1]
        )
        top_indices.sort()

        # The bounds identify the top k but not their exact scores, so only those vectors are read in full.
        scores = np.column_stack(
            [(weights * vectors[indices]).sum(axis=1) for indices in top_indices.T]
        )
        scores[~np.take_along_axis(allowed, top_indices, axis=1)] = NO_SCORE
        combined = np.hstack([best_ids, ids[top_indices]]), np.hstack(
            [best_scores, scores]
        )
        # Unlike negation, the bitwise complement reverses the order of all 64-bit integers.
        order = np.argsort(~combined[1], axis=1, kind="stable")[:, :k]
        best_ids, best_scores = (
            np.take_along_axis(array, order, axis=1) for array in combined
        )
    return best_ids, best_scores


def _to_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    """Yield each table's vectors as a zero-padded matrix, all of the same width.

    Dimensions missing from an entire table cannot affect any score and are dropped.
    """
    columns = [table["vector"].combine_chunks() for table in tables]
    width = max(1, min(pc.max(column.value_lengths()).as_py() for column in columns))
    for column in columns:
        truncated = pc.list_slice(column, 0, width)
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < truncated.value_lengths().to_numpy()[:, None]] = (
            truncated.flatten().to_numpy()
        )
        yield matrix


def read_sorted_lists(
    vectors: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan each dimension's sorted list inwards from both ends, since weights may have either sign.

    After each chunk, yield the number of entries read per list, and the lower and upper bounds of
    every component. An unread component is bounded by the values at the two cursors.
    """
    count, width = vectors.shape
    row_indices = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, row_indices, axis=0)
    seen = np.zeros(vectors.shape, bool)
    known = np.zeros_like(vectors)
    dimensions = np.arange(width)
    depth, middle = 0, (count + 1) // 2
    while depth < middle:
        # Chunks grow at first, then shrink towards the middle, where the bounds converge quickly.
        next_depth = depth + max(
            1, min(max(3 * depth, middle // 8), (middle - depth) * 2 // 3)
        )
        for chunk in (
            slice(depth, next_depth),
            slice(count - next_depth, count - depth),
        ):
            seen[row_indices[chunk], dimensions] = True
            known[row_indices[chunk], dimensions] = values[chunk]
        depth = next_depth
        lower = values[depth - 1]
        upper = values[count - depth]
        yield min(2 * depth, count), np.where(seen, known, lower), np.where(
            seen, known, upper
        )


def top_k_no_random_access(
    weights: np.ndarray,
    vectors: np.ndarray,
    allowed: np.ndarray,
    k: int,
    threshold: np.ndarray | int = NO_SCORE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each query's top ``k`` vectors and the number of entries it read per list.

    A query terminates once no upper bound outside its top k reaches the k-th lower bound, or none exceeds
    ``threshold``, a score already found elsewhere. Rows that don't exceed the threshold are selected only
    as padding. Ties go to the earlier row. Rows that are not ``allowed`` rank last.
    """
    count, width = vectors.shape
    # Bounds are scaled by 2 * count to leave room for a tie-breaker. Doubles represent them exactly
    # below 2**53; beyond that, fall back to Python integers.
    limit = (
        4
        * count
        * (width * int(np.abs(weights).max()) * int(np.abs(vectors).max()) + 1)
    )
    dtype = np.float64 if limit < 2**53 else object
    weights = weights.astype(dtype) * count
    tie_breaker = np.arange(count)[::-1].astype(dtype)
    scaled_thresholds = (
        np.broadcast_to(threshold, len(weights)).astype(dtype) * 2 * count + count
    )

    top_indices = np.zeros((len(weights), k), np.int64)
    depths = np.zeros(len(weights), np.int64)
    for depth, min_values, max_values in read_sorted_lists(vectors):
        centres = (max_values + min_values).astype(dtype).T
        radii = (max_values - min_values).astype(dtype).T
        active_queries = np.flatnonzero(depths == 0)
        for batch in np.array_split(
            active_queries, math.ceil(len(active_queries) / QUERY_BATCH_SIZE)
        ):
            centre = weights[batch] @ centres + tie_breaker
            radius = np.abs(weights[batch]) @ radii
            lower = np.where(allowed[batch], centre - radius, -limit)
            upper = np.where(allowed[batch], centre + radius, -limit)
            current_top = np.argpartition(lower, -k, axis=1)[:, -k:]
            np.put_along_axis(upper, current_top, -limit, axis=1)
            kth_lower = np.take_along_axis(lower, current_top, axis=1).min(axis=1)
            is_done = upper.max(axis=1) <= np.maximum(
                kth_lower, scaled_thresholds[batch]
            )
            top_indices[batch[is_done]], depths[batch[is_done]] = (
                current_top[is_done],
                depth,
            )
        if depths.all():
            break
    return top_indices, depths
