"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
with the logarithm of a component's size, the edge count never increases, and no step collects the
neighbours of a node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.joins import join_aggregate
from gridloom.sources.scratch import CheckpointChain


def component_roots(
    edges: DataFrame, scope: Sequence[str], left: str, right: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Roots get no row of their own. Each distinct value of the ``scope`` columns is a separate graph.
    """
    checkpoints = CheckpointChain()
    links = checkpoints.advance(_orient_edges, edges, scope, left, right)
    while not _is_star_forest(links, scope):
        links = checkpoints.advance(_small_star, _large_star(links, scope), scope)
    return links


def _orient_edges(
    edges: DataFrame, scope: Sequence[str], left: str, right: str
) -> DataFrame:
    """Deduplicate edges and direct each from its larger endpoint (``node``) to its smaller (``root``)."""
    return (
        edges.filter(F.col(left) != F.col(right))
        .select(
            *scope,
            F.greatest(left, right).alias("node"),
            F.least(left, right).alias("root"),
        )
        .distinct()
    )


def _min_roots(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    return links.groupBy(*scope, "node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Redirect each edge from its root to that root's own smallest root, if it has one."""
    parent_roots_df = _min_roots(links, scope).withColumnRenamed("node", "root")
    joined_df = join_aggregate(links, parent_roots_df, [*scope, "root"])
    return joined_df.select(*scope, "node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep only each node's smallest root, and connect its other roots to that one."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_aggregate(links, _min_roots(links, scope), [*scope, "node"])
    return joined_df.select(
        *scope, node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node has exactly one root and is not itself the root of another node."""
    return (
        links.unpivot(list(scope), ["node", "root"], "end", "vertex")
        .groupBy(*scope, "vertex")
        .agg((F.bool_or(F.col("end") == "node") & (F.count("*") > 1)).alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
