"""Decode conversations from their prefix trees to inspect exactly what a trainer receives."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gridloom.llm.batches import Batches, rows_to_batches, iter_rows
from gridloom.llm.chat_template import ChatTemplate, parse_turns, unescape
from gridloom.llm.frames import broadcast_model
from gridloom.sources.literals import struct_type

CONVERSATION_SCHEMA = """
    conv_id bigint, part bigint, turns array<struct<role: string, text: string>>, loss_text string,
    formatted string
"""
DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint
"""


def read_conversations(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Reconstruct each conversation from the tokens that its final token attends to.

    The result contains ``conv_id``, ``turns``, the unescaped ``loss_text`` selected by the loss mask, and
    the ``formatted`` text with template markers. A multi-part conversation yields one row per ``part``.
    """
    get_template = broadcast_model(trees.sparkSession, ChatTemplate(tokenizer_file))
    schema = struct_type(CONVERSATION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            _read_trees(batches, get_template()), arrow_schema, "formatted"
        )

    return trees.drop("position_ids").mapInArrow(decode_partition, schema)


def digest_conversations(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the :func:`read_conversations` output.

    ``turns_sha256`` covers the role and text of every turn, each newline-terminated. ``loss_sha256``
    covers the text selected by the loss mask. Partial digests cannot be merged, so multi-part
    conversations are repartitioned, sorted and hashed incrementally. Other trees need no shuffle.
    """
    get_template = broadcast_model(trees.sparkSession, ChatTemplate(tokenizer_file))
    schema = struct_type(DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            _read_trees(batches, get_template()), lambda part: part["conv_id"]
        )
        return rows_to_batches(
            (_digest_conversation(*group) for group in conversations),
            arrow_schema,
            "turns_sha256",
        )

    trees = trees.drop("position_ids")
    conv_id = F.col("conversations")[0]["conv_id"]
    multipart_df = (
        trees.where("part IS NOT NULL")
        .repartition(conv_id)
        .sortWithinPartitions(conv_id, "part")
    )
    return (
        trees.where("part IS NULL")
        .union(multipart_df)
        .mapInArrow(digest_partition, schema)
    )


def _read_trees(batches: Batches, template: ChatTemplate) -> Iterator[dict]:
    for tree in iter_rows(batches):
        for node_index, members in groupby(
            tree["conversations"], lambda member: member["node"]
        ):
            spans = (*tree["nodes"][node_index]["ancestors"], tree["nodes"][node_index])
            token_indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            token_ids = tree["input_ids"][token_indices]
            formatted = template.decode(token_ids.tolist())
            conversation = {
                "part": tree["part"],
                "turns": parse_turns(formatted),
                "loss_text": unescape(
                    template.decode(
                        token_ids[tree["loss_mask"][token_indices]].tolist()
                    )
                ),
                "formatted": formatted,
            }
            yield from (
                {"conv_id": member["conv_id"], **conversation} for member in members
            )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in part["turns"]).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        row["n_turns"] += len(part["turns"])
        row["loss_chars"] += len(part["loss_text"])
        row["formatted_chars"] += len(part["formatted"])
    return {
        **row,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
