"""Mix data sources into shuffled shards according to target weights.

Each document gets a seeded hash, ``ticket``, as its sampling key. A source is split into blocks by
equal-width ticket ranges, so each block is a small random sample of whole documents and the documents
are never grouped or sorted by source. A source's quota is all of its blocks for each full epoch, plus
the blocks up to a cutoff ticket for the partial epoch. The splitting tree allocates the quotas across
shards, and each shard samples its own blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.batches import Batches
from gridloom.llm.frames import passthrough_struct, text_or_empty
from gridloom.llm.splitting_tree import MAX_BLOCKS, permute_draws, shard_draw_ranges
from gridloom.llm.words import WORD_PATTERN
from gridloom.operators.joins import broadcast_if_small, null_safe_join
from gridloom.sources.literals import literal_table
from gridloom.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

TICKET_RANGE = 2**52
# Each source needs its own weight and a row that is collected to the driver and broadcast.
MAX_SOURCES = 100_000
MIN_SHARDS = 16
SOURCE_PLAN_SCHEMA = """
    source string, number bigint, source_size bigint, target double, epochs bigint, blocks bigint,
    last_ticket bigint
"""


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`mix_sources`.

    ``rows`` is the mixed dataset. ``sizes`` has each input row's ``doc_id``, ``source``, ``ticket`` and
    ``size`` in words. ``sources`` has each ``source`` with its ``source_size`` and ``target``.
    """

    rows: DataFrame
    sizes: DataFrame
    sources: DataFrame


def cyclic_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles ``pattern`` over the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, cap: float
) -> list[Fraction]:
    """Allocate ``share`` of the total size by weight.

    Each target is limited to ``cap`` times its source's size; the excess is redistributed to the others.
    """
    limits, weights = [Fraction(cap) * size for size in sizes], list(
        map(Fraction, weights)
    )
    targets = [Fraction(0)] * len(sizes)
    budget = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: limits[index] / weights[index]
    ):
        targets[index] = min(limits[index], budget * weights[index] / remaining_weight)
        budget = budget - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 4096,
    shard_words: int = 1 << 22,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Sample ``share`` of the corpus by word count, allocated across sources by weight.

    The output has the input columns plus ``shard``, ``epoch`` and ``ticket``, which replace any existing
    columns with those names. Each partition is one shard in random order. Documents are sampled whole,
    at most ``max_epochs`` times, and each source ends up within half a document of its target. The
    result is deterministic for the same rows and seed, regardless of input partitioning.

    Null is treated as a regular source. Sources without a weight are excluded, as are null texts and
    texts with no words. Rows with the same id and text share a ticket and count as one document in the
    error bound above. Empty input produces empty output; more than 100,000 sources raises ``ValueError``.
    """
    spark = documents.sparkSession
    text = text_or_empty(text_column)
    keyed_docs = documents.select(
        passthrough_struct(documents, ("shard", "epoch", "ticket")),
        F.col(id_column).alias("doc_id"),
        F.col(source_column).cast("string").alias("source"),
        F.pmod(F.xxhash64(F.lit(seed), id_column, text), F.lit(TICKET_RANGE)).alias(
            "ticket"
        ),
        text.alias("text"),
    )
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = materialize(keyed_docs.select("doc_id", "source", "ticket", word_count))
    plan = _plan_sources(sizes, weights, share, max_epochs, block_words)
    sources = F.broadcast(literal_table(spark, SOURCE_PLAN_SCHEMA, plan))

    quotas = np.array([_block_quota(*source[-3:]) for source in plan], np.int64)
    n_shards = max(
        MIN_SHARDS, math.ceil(sum(source[3] for source in plan) / shard_words)
    )
    sampled_blocks = (
        _draw_blocks(spark.range(n_shards), quotas, n_shards, seed)
        .join(sources.select("number", "blocks"), "number")
        .selectExpr(
            "number",
            "draw % blocks AS block",
            "CAST(draw DIV blocks AS int) AS epoch",
            "shard",
        )
    )
    mixed = (
        null_safe_join(
            keyed_docs.filter(F.col("text").rlike(WORD_PATTERN)),
            sources,
            ["source"],
            "inner",
        )
        .withColumn("block", _ticket_bucket(F.col("blocks")))
        .join(broadcast_if_small(sampled_blocks, quotas.sum()), ["number", "block"])
        .filter(
            (F.col("epoch") < F.col("epochs"))
            | (F.col("ticket") <= F.col("last_ticket"))
        )
        .select("row.*", "shard", "epoch", "ticket")
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(F.xxhash64("ticket", "epoch"))
    )
    return Mixture(mixed, sizes, sources.select("source", "source_size", "target"))


def _ticket_bucket(n_buckets: Column) -> Column:
    return F.floor(F.col("ticket") / TICKET_RANGE * n_buckets)


def _block_quota(full_epochs: int, n_blocks: int, cutoff_ticket: int) -> int:
    return (
        full_epochs * n_blocks + math.floor(cutoff_ticket / TICKET_RANGE * n_blocks) + 1
    )


def _plan_sources(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int, block_words: int
) -> list[tuple]:
    """Build the sampling plan, with one ``SOURCE_PLAN_SCHEMA`` row per source."""
    totals = dict(
        sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before giving them weights"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    weights = weights(names) if callable(weights) else weights
    if share < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("neither the share nor a weight can be negative")
    targets = capped_targets(
        [totals[n] for n in names],
        [weights.get(n, 0) for n in names],
        share,
        max_epochs,
    )

    epoch_splits = {
        name: divmod(target, max(totals[name], 1))
        for name, target in zip(names, targets)
    }
    cutoffs = _find_ticket_cutoffs(
        sizes,
        [
            (name, totals[name], float(remainder))
            for name, (_, remainder) in epoch_splits.items()
            if remainder
        ],
    )
    block_words = max(block_words, math.ceil(2 * sum(targets) / MAX_BLOCKS))
    return [
        (
            name,
            source_index,
            totals[name],
            float(target),
            epoch_splits[name][0],
            max(1, math.ceil(totals[name] / block_words)),
            cutoffs.get(name, -1),
        )
        for source_index, (name, target) in enumerate(zip(names, targets))
    ]


def _find_ticket_cutoffs(
    sizes: DataFrame, source_targets: list[tuple[Source, int, float]]
) -> dict[Source, int]:
    """Find each source's cutoff ticket, where its cumulative word count is closest to the target.

    ``source_targets`` holds (source, source size, target word count) tuples. Tickets are split into
    about sqrt(source size) range buckets. Bucket totals identify the bucket where the target is reached,
    and only that bucket is sorted, so both windows hold about sqrt(source size) rows per source.
    """
    targets = [
        (source, math.isqrt(size) + 1, target_words)
        for source, size, target_words in source_targets
    ]
    targets = literal_table(
        sizes.sparkSession, "source string, ranges bigint, goal double", targets
    )
    bucketed = null_safe_join(
        sizes, F.broadcast(targets), ["source"], "inner"
    ).withColumn("range", _ticket_bucket(F.col("ranges")))

    def compute_remaining_target(df: DataFrame, order_column: str) -> DataFrame:
        totals = df.groupBy("source", "goal", order_column).agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        ) - F.col("size")
        return totals.withColumn("goal", F.col("goal") - preceding_size)

    cutoff_buckets = (
        compute_remaining_target(bucketed, "range")
        .filter("goal > 0 AND goal <= size")
        .drop("size")
    )
    candidates = null_safe_join(
        bucketed.drop("goal"), F.broadcast(cutoff_buckets), ["source", "range"], "inner"
    )
    cutoff_rows = compute_remaining_target(candidates, "ticket").filter(
        "goal > 0 AND goal <= size"
    )
    return dict(
        cutoff_rows.selectExpr(
            "source", "IF(2 * goal >= size, ticket, ticket - 1)"
        ).collect()
    )


def _draw_blocks(
    shard_ids: DataFrame, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return one row per block ``draw``, with its source index (``number``) and assigned ``shard``."""

    def generate_draws(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, counts = shard_draw_ranges(quotas, n_shards, shard, seed)
            for source_index in np.flatnonzero(counts).tolist():
                draws = permute_draws(
                    starts[source_index] + np.arange(counts[source_index]),
                    int(quotas[source_index]),
                    seed,
                    source_index,
                )
                key_columns = {
                    "number": np.full(len(draws), source_index),
                    "shard": np.full(len(draws), shard, np.int32),
                }
                yield pa.record_batch({**key_columns, "draw": draws})

    return shard_ids.mapInArrow(generate_draws, "number bigint, shard int, draw bigint")
