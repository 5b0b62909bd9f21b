"""Sequence packing: concatenate all document tokens and split the stream into fixed-length windows.

Token ids are stored as binary strings of little-endian unsigned 32-bit integers, which a trainer can
memory-map directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.batches import Batches, slice_batches
from gridloom.llm.frames import broadcast_model, text_or_empty
from gridloom.llm.offsets import assign_offsets
from gridloom.llm.tokenizing import ID_TYPE, Encoder
from gridloom.sources.literals import struct_type

TOKEN_ID_BYTES = ID_TYPE.itemsize
TEXT_BATCH_BYTES = 2 << 20


def pack_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Append ``end_id`` to each document and split it into pieces that fill ``window``-token sequences.

    Documents are tokenized once and keep their input order. Stream positions come from prefix sums
    over per-partition token counts, so documents are not shuffled and only the final sequence can be
    shorter than the window.

    Each piece has ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (within the sequence) and ``ids``. Rows with null or duplicate ids are packed too;
    ``doc_position``, the stream offset of the document's first token, distinguishes duplicates. Null or
    empty text produces only ``end_id``. An empty table produces no pieces, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    get_encoder = broadcast_model(documents.sparkSession, Encoder(tokenizer_file))
    end_bytes = end_id.to_bytes(TOKEN_ID_BYTES, "little")

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", TEXT_BATCH_BYTES):
            ids = pc.binary_join_element_wise(
                get_encoder().encode(batch["text"]), end_bytes, b""
            )
            token_counts = pc.divide(
                pc.binary_length(ids).cast(pa.int64()), TOKEN_ID_BYTES
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "size": token_counts}
            )

    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    offsets = assign_offsets(
        texts, tokenize, struct_type("doc_id bigint, ids binary, size bigint")
    )

    # Using length(ids) here makes Spark fetch the ids once per document instead of once per piece.
    seq_ids = F.expr(
        f"sequence(before DIV {window}, (before + length(ids) DIV {TOKEN_ID_BYTES} - 1) DIV {window})"
    )
    seq_start = F.col("sequence_id") * window
    global_start = F.greatest("before", seq_start)
    start = global_start - F.col("before")
    length = F.least(F.col("before") + F.col("size"), seq_start + window) - global_start
    return offsets.rows.withColumn("sequence_id", F.explode(seq_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.col("size").alias("doc_tokens"),
        "sequence_id",
        (global_start - seq_start).alias("offset"),
        F.col("before").alias("doc_position"),
        F.substring(
            "ids",
            (start * TOKEN_ID_BYTES + 1).cast("int"),
            (length * TOKEN_ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, padded ``ids`` and document ``boundaries``.

    A short sequence is padded to ``window`` unless its length is a power of two. Each aggregation
    group holds at most ``window`` tokens.
    """

    def to_boundary(piece: Column) -> Column:
        return piece.dropFields("ids")

    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids, (padded_length * TOKEN_ID_BYTES).cast("int"), padding
        ).alias("ids"),
        F.transform("pieces", to_boundary).alias("boundaries"),
    )
