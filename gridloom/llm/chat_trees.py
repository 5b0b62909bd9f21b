"""Merge conversations into prefix trees to deduplicate shared turns for training.

Sorting conversations by their turn hashes gives the depth-first order of the corpus's prefix tree.
Each conversation then only needs to be compared with the previous one. This also handles skew: a
very common first turn is just a long range of the sort order, spread across many tasks.

A per-conversation summary without the text is computed first. It lets conversations with a unique
first turn skip the sort, and identifies those too large to collect into one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gridloom.llm.batches import Batches, rows_to_batches, iter_rows
from gridloom.llm.chat_template import ChatTemplate
from gridloom.llm.frames import broadcast_model, text_or_empty
from gridloom.llm.offsets import assign_offsets
from gridloom.operators.joins import broadcast_if_small, join_aggregate
from gridloom.sources.literals import struct_type
from gridloom.sources.scratch import materialize

Turn = tuple[str, str]
EncodedTurn = tuple[list[int], list[bool]]

TREE_SCHEMA = """
    input_ids array<int>, position_ids array<bigint>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, uses: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, node: int>>
"""
TURN_ORDER = ("is_last", "turn", "role", "text")
# Per-turn overhead added to the role and text size; this bounds the number of empty turns per row.
TURN_BYTES = 64


def format_chat_trees(
    turns: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 8192,
    max_bytes: int = 1 << 20,
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` into one row per conversation prefix tree.

    - ``input_ids``: the tokens of the deduplicated turns, in depth-first order;
    - ``position_ids``: each token's position within its own conversations;
    - ``loss_mask``: true for assistant text;
    - ``nodes``: per turn, the ``start`` and ``end`` token offsets, the number of conversations that
      share it (``uses``), and the intervals of its ``ancestors``. A token attends to those intervals
      and to the earlier tokens of its own node;
    - ``conversations``: each ``conv_id`` and its final ``node``;
    - ``part``: the row's index within a chain, otherwise null.

    A tree is closed at ``max_tokens`` tokens or conversations, or at the end of its partition; the
    next tree repeats the shared prefix. A conversation over ``max_tokens`` gets its own tree. One over
    ``max_bytes`` is distributed across tasks and becomes a chain: rows of whole turns, numbered by
    ``part`` from 0. Positions continue across parts, and tokens also attend to all earlier parts.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), role and text;
    duplicate rows are kept as repeated turns. Rows with a null id form one conversation. Empty input
    produces no trees, and other columns are ignored.
    """
    get_template = broadcast_model(turns.sparkSession, ChatTemplate(tokenizer_file))
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNull().alias("is_last"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    summaries = _summarize_conversations(turns)
    oversized_ids = summaries.where(F.col("bytes") > max_bytes).select("conv_id")
    if not (count := oversized_ids.count()):
        return _format_trees(turns, summaries, get_template, max_tokens)
    regular, oversized = (
        join_aggregate(
            turns, broadcast_if_small(oversized_ids, count), ["conv_id"], how
        )
        for how in ("anti", "semi")
    )
    return _format_trees(regular, summaries, get_template, max_tokens).unionByName(
        _format_chains(oversized, get_template, max_tokens)
    )


def _summarize_conversations(turns: DataFrame) -> DataFrame:
    """Compute each conversation's size (``bytes``) and first-turn hash (``opening``); ties take the lowest hash."""
    turn_stats = turns.select(
        "conv_id",
        (F.octet_length("role") + F.octet_length("text") + TURN_BYTES).alias("bytes"),
        F.struct("is_last", "turn", F.xxhash64("role", "text").alias("hash")).alias(
            "said"
        ),
    )
    aggregations = F.sum("bytes").alias("bytes"), F.min("said")["hash"].alias("opening")
    return materialize(turn_stats.groupBy("conv_id").agg(*aggregations))


def _format_trees(
    turns: DataFrame,
    summaries: DataFrame,
    get_template: Callable[[], ChatTemplate],
    max_tokens: int,
) -> DataFrame:
    schema = struct_type(TREE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            (row["id"], list(zip(row["roles"], row["texts"])))
            for row in iter_rows(batches)
        )
        return rows_to_batches(
            build_trees(rows, get_template(), max_tokens), arrow_schema, "input_ids"
        )

    # A non-null join key lets both joins below reuse the shuffle that groups the turns.
    join_key = F.coalesce("conv_id", F.lit(0)).alias("key")
    conversations = (
        turns.select("*", join_key)
        .repartition("key")
        .groupBy("key", "conv_id")
        .agg(F.sort_array(F.collect_list(F.struct(*TURN_ORDER))).alias("turns"))
        .selectExpr(
            "key", "conv_id AS id", "turns.role AS roles", "turns.text AS texts"
        )
    )
    shared_first_turns = summaries.groupBy("opening").count().where("count > 1")
    shared_prefix_keys = materialize(
        join_aggregate(summaries, shared_first_turns, ["opening"], "semi").select(
            join_key
        )
    )
    turn_hashes = F.zip_with(
        "roles", "texts", lambda role, text: F.xxhash64(role, text)
    )
    depth_first = (
        conversations.join(shared_prefix_keys, "key", "semi")
        .withColumn("path", turn_hashes)
        .repartitionByRange("path", "id")
        .sortWithinPartitions("path", "id")
        .drop("path")
    )
    trees = (
        conversations.join(shared_prefix_keys, "key", "anti")
        .union(depth_first)
        .mapInArrow(format_partition, schema)
    )
    return trees.withColumn("part", F.lit(None).cast("long"))


def _format_chains(
    turns: DataFrame, get_template: Callable[[], ChatTemplate], max_tokens: int
) -> DataFrame:
    """Format each range partition of turns from position 0, then offset the positions using prefix sums."""
    schema = struct_type(f"{TREE_SCHEMA}, conv_id bigint, size bigint")
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        parts = (
            {**part, "conv_id": conv_id, "size": len(part["input_ids"])}
            for conv_id, rows in groupby(iter_rows(batches), lambda row: row["conv_id"])
            for part in build_chain(
                conv_id,
                ((r["role"], r["text"]) for r in rows),
                get_template(),
                max_tokens,
            )
        )
        return rows_to_batches(parts, arrow_schema, "input_ids")

    # Partition on a text prefix to keep the range bounds small; sort on the full text within partitions.
    partitioned = turns.repartitionByRange(
        "conv_id", *TURN_ORDER[:-1], F.substring("text", 1, 64)
    )
    parts = assign_offsets(
        partitioned.sortWithinPartitions("conv_id", *TURN_ORDER),
        format_partition,
        schema,
    ).rows
    start_offsets = parts.groupBy("conv_id").agg(
        F.min("ordinal").alias("first"), F.min("before").alias("origin")
    )
    rebased_columns = {
        "position_ids": F.transform(
            "position_ids",
            lambda position: position + F.col("before") - F.col("origin"),
        ),
        "part": F.col("ordinal") - F.col("first"),
    }
    return (
        join_aggregate(parts, start_offsets, ["conv_id"])
        .withColumns(rebased_columns)
        .select(*struct_type(TREE_SCHEMA).names, "part")
    )


def build_trees(
    conversations: Iterable[tuple[int | None, list[Turn]]],
    template: ChatTemplate,
    max_tokens: int,
) -> Iterator[dict]:
    """Merge conversations, given in depth-first order, into trees. Turns are compared by content, not by hash."""
    tree, previous, encoded = _Tree(), [], []
    for conv_id, turns in conversations:
        prefix_len = 0
        while (
            prefix_len < min(len(turns), len(previous))
            and turns[prefix_len] == previous[prefix_len]
        ):
            prefix_len += 1
        encoded = encoded[:prefix_len] + [
            template.encode_turn(*turn) for turn in turns[prefix_len:]
        ]
        new_tokens = sum(len(ids) for ids, _ in encoded[prefix_len:])
        is_full = (
            len(tree.conversations) >= max_tokens
            or new_tokens
            and len(tree.input_ids) + new_tokens > max_tokens
        )
        if tree.conversations and (is_full or not prefix_len):
            yield tree.as_row()
            tree, prefix_len = _Tree(), 0
        tree.add(prefix_len, encoded[prefix_len:])
        tree.end(conv_id)
        previous = turns
    if tree.conversations:
        yield tree.as_row()


def build_chain(
    conv_id: int | None, turns: Iterable[Turn], template: ChatTemplate, max_tokens: int
) -> Iterator[dict]:
    """Split a stream of turns into single-branch trees at turn boundaries."""
    tree = _Tree()
    for turn in turns:
        ids, mask = template.encode_turn(*turn)
        if tree.nodes and len(tree.input_ids) + len(ids) > max_tokens:
            tree.end(conv_id)
            yield tree.as_row()
            tree = _Tree()
        tree.add(len(tree.nodes), [(ids, mask)])
    tree.end(conv_id)
    yield tree.as_row()


class _Tree:
    def __init__(self) -> None:
        self.input_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes = []
        self.conversations = []
        self.branch: list[int] = []

    def add(self, prefix_len: int, turns: list[EncodedTurn]) -> None:
        """Add ``turns`` as a branch after the first ``prefix_len`` turns of the latest conversation."""
        del self.branch[prefix_len:]
        for ids, mask in turns:
            ancestors = (
                _visible_intervals(self.nodes[self.branch[-1]]) if self.branch else []
            )
            start = len(self.input_ids)
            position = sum(end - begin for begin, end in ancestors)
            self.branch.append(len(self.nodes))
            self.nodes.append(
                {
                    "start": start,
                    "end": start + len(ids),
                    "uses": 0,
                    "ancestors": ancestors,
                }
            )
            self.input_ids += ids
            self.loss_mask += mask
            self.position_ids += range(position, position + len(ids))

    def end(self, conv_id: int | None) -> None:
        """Record the current branch as a conversation."""
        for node in self.branch:
            self.nodes[node]["uses"] += 1
        self.conversations.append((conv_id, self.branch[-1]))

    def as_row(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "branch"}


def _visible_intervals(node: dict) -> list[tuple[int, int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *earlier, last = node["ancestors"] or [(0, 0)]
    if last[1] == node["start"]:
        return [*earlier, (last[0], node["end"])]
    return [*earlier, last, (node["start"], node["end"])]
