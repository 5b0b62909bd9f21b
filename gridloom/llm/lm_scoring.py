"""Score documents by the cross-entropy difference between a target and a background language model.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both models are
interpolated bigram models with the same vocabulary and smoothing.

Bigram counts are exact, unpruned and distributed. The corpus is stored as chunks of word ids. Each
chunk sends its partial counts to hash buckets keyed by bigram, receives the corpus totals, and scores
its documents. A bucket receives each bigram at most once per chunk, regardless of its frequency. When
there are too many chunks for one task, intermediate relay tasks merge the messages by tree aggregation.

The vocabulary is also distributed. Only the most frequent words are broadcast; each chunk looks up the
ids and counts of its remaining words with a join on the word hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.batches import Batches, lengths_to_offsets, slice_batches
from gridloom.llm.frames import broadcast_model, text_or_empty
from gridloom.llm.varints import pack_lists, unpack_lists
from gridloom.llm.words import split_words
from gridloom.sources.scratch import CheckpointChain, materialize

# Two reserved ids precede the word ids: the document start/end marker and the out-of-vocabulary token.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
TARGET, BACKGROUND = 0, 1
MIN_TARGET_COUNT = 2
DRAFT_CHUNK_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, ids binary, rare_words array<bigint>"
CHUNK_SCHEMA = "chunk bigint, doc_ids array<bigint>, in_target array<boolean>, ids binary, rare_counts binary"
MESSAGE_SCHEMA = "chunk bigint, bucket bigint, gaps binary, counts binary"
RESPONSE_SCHEMA = "chunk bigint, bucket bigint, counts binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """The broadcast portion of a vocabulary of ``size`` ids.

    ``hashes`` and ``ids`` cover the most frequent words, including out-of-vocabulary ones. For each model,
    ``counts`` holds the count of every id below ``first_rare``, and ``totals`` the total token count.
    """

    hashes: pa.Array
    ids: pa.Array
    counts: np.ndarray
    totals: np.ndarray
    size: int

    @property
    def first_rare(self) -> int:
        return self.counts.shape[1]


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    head_words: int = 1 << 18,
    bigram_weight: float = 0.5,
    bucket_tokens: int = 1 << 21,
    fan_in: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per document.

    Losses are in bits per token and the score is their difference, so lower means closer to the target.
    The target model is fitted on rows where ``in_target`` is true, and the background model on all rows.
    Scoring is leave-one-out: a document's own counts are excluded so they cannot improve its score.

    Tokens are the ASCII-lowercased words plus an end-of-document token. The vocabulary is uncapped and
    contains every word that occurs at least twice in the target; all other words map to a single
    unknown token.

    At most ``head_words`` words are broadcast. Each aggregation task holds the bigrams of about
    ``bucket_tokens`` tokens, from up to roughly ``fan_in`` chunks. These settings do not affect results.

    A null or empty text has only the end-of-document token. Every row is counted and scored regardless
    of its id. With no target rows, all words are unknown and the target model is uniform. Other columns
    are ignored.
    """
    if not 0 <= bigram_weight < 1:
        raise ValueError("the bigram weight must lie in [0, 1)")
    if fan_in < 2:
        raise ValueError("a task must merge the counts of at least two chunks")
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
        text_or_empty(text_column).alias("text"),
    )
    fitted_vocabulary, rare_words = _fit_vocabulary(texts, head_words)
    vocabulary = broadcast_model(documents.sparkSession, fitted_vocabulary)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        parallelism, math.ceil(fitted_vocabulary.totals[BACKGROUND] / bucket_tokens)
    )

    def count_bigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        )
        return (_count_chunk(chunk, vocabulary(), n_buckets) for chunk in chunks)

    def score_documents(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_chunk(chunk, totals, vocabulary(), n_buckets, bigram_weight)

    chunks = CheckpointChain().advance(_encode_texts, texts, vocabulary, rare_words)
    messages = chunks.drop("doc_ids", "rare_counts").mapInArrow(
        count_bigrams, MESSAGE_SCHEMA
    )
    totals = _lookup_bigram_counts(messages, chunks.count(), fan_in)
    return (
        chunks.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(
            score_documents,
            "doc_id bigint, n_tokens bigint, target_loss double, background_loss double",
        )
        .withColumn("score", F.col("target_loss") - F.col("background_loss"))
    )


def _lookup_bigram_counts(
    messages: DataFrame, n_senders: int, fan_in: int
) -> DataFrame:
    """Return the corpus-wide counts of the bigrams in each message.

    With more than ``fan_in`` senders, each relay merges the messages of a subset of them, looks up the
    totals as if it were a single chunk, and splits the response among its senders.
    """
    if n_senders <= fan_in:
        return messages.groupBy("bucket").applyInArrow(_total_counts, RESPONSE_SCHEMA)
    n_relays = math.ceil(n_senders / fan_in)
    group_keys = ("relay", "bucket")
    grouped = messages.withColumn(
        "relay", F.pmod(F.xxhash64("chunk"), F.lit(n_relays))
    ).groupBy(*group_keys)
    responses = materialize(
        _lookup_bigram_counts(
            grouped.applyInArrow(_merge_messages, MESSAGE_SCHEMA), n_relays, fan_in
        )
    )
    responses_by_relay = responses.withColumnRenamed("chunk", "relay").groupBy(
        *group_keys
    )
    return grouped.cogroup(responses_by_relay).applyInArrow(_hand_back, RESPONSE_SCHEMA)


def _fit_vocabulary(texts: DataFrame, head_words: int) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary to broadcast and a DataFrame of the remaining (rare) words.

    The DataFrame has each word's hash (``word``), its ``id``, and its ``target`` and ``background`` counts.
    """

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_words(pc.ascii_lower(batch["text"]))
            in_target = batch["in_target"].to_numpy(zero_copy_only=False)
            counts = _count_per_model(
                words.codes, np.repeat(in_target, words.counts), len(words.spellings)
            )
            yield pa.record_batch(
                [words.hashes().view(np.int64), *counts],
                ["word", "target", "background"],
            )
            boundary_row = [
                pa.nulls(1, pa.int64()),
                [int(in_target.sum())],
                [len(batch)],
            ]
            yield pa.record_batch(boundary_row, ["word", "target", "background"])

    # The row with a null word holds the end-of-document counts.
    counts = materialize(
        texts.drop("doc_id")
        .mapInArrow(count_words, "word bigint, target bigint, background bigint")
        .groupBy("word")
        .agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
    )

    is_word = F.col("word").isNotNull()
    is_known = is_word & (F.col("target") >= MIN_TARGET_COUNT)

    def sum_if(condition: Column) -> Column:
        masked_counts = (
            F.when(condition, F.col(model)) for model in ("target", "background")
        )
        return F.array(*(F.zeroifnull(F.sum(column)) for column in masked_counts))

    n_known, *totals = counts.agg(
        F.count_if(is_known), sum_if(~is_word), sum_if(is_word), sum_if(is_known)
    ).first()
    boundary_totals, word_totals, known_totals = np.array(totals, np.int64)
    vocab_size = FIRST_WORD + n_known
    if vocab_size**2 > np.iinfo(np.int64).max:
        raise OverflowError(
            f"the bigrams of {n_known} words cannot be numbered in 64 bits"
        )

    in_head = F.col("background") >= _head_count_threshold(
        counts.filter(is_word), head_words
    )
    head = (
        counts.filter(is_word & in_head)
        .toArrow()
        .sort_by([("background", "descending")])
    )
    head_counts = np.array([head["target"].to_numpy(), head["background"].to_numpy()])
    has_id = head_counts[TARGET] >= MIN_TARGET_COUNT
    vocabulary = Vocabulary(
        head["word"].combine_chunks(),
        pa.array(
            np.where(has_id, FIRST_WORD + lengths_to_offsets(has_id)[:-1], UNKNOWN)
        ),
        np.column_stack(
            [boundary_totals, word_totals - known_totals, head_counts[:, has_id]]
        ),
        boundary_totals + word_totals,
        vocab_size,
    )
    return vocabulary, _add_sequential_ids(
        counts.filter(is_known & ~in_head), vocabulary.first_rare
    )


def _head_count_threshold(words: DataFrame, head_words: int) -> int:
    """Return the smallest power-of-two background count threshold met by at most ``head_words`` words."""
    running_total = 0
    for bits, n_words in sorted(
        words.groupBy(F.length(F.bin("background"))).count().collect(), reverse=True
    ):
        running_total += n_words
        if running_total > head_words:
            return 1 << bits
    return 1


def _add_sequential_ids(words: DataFrame, start_id: int) -> DataFrame:
    """Add a contiguous ``id`` column that starts at ``start_id`` and is stable across reads."""
    materialized = materialize(
        words.withColumns(
            {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = materialized.groupBy("part").agg(
        F.count("*").alias("n_words"), F.min("id").alias("least")
    )
    partition_start = (
        start_id + F.sum("n_words").over(Window.orderBy("part")) - F.col("n_words")
    )
    offsets = partition_stats.select(
        "part", (partition_start - F.col("least")).alias("shift")
    )
    return materialized.join(F.broadcast(offsets), "part").select(
        *words.columns, (F.col("id") + F.col("shift")).alias("id")
    )


def _encode_texts(
    texts: DataFrame, vocabulary: Callable[[], Vocabulary], rare_words: DataFrame
) -> DataFrame:
    """Encode texts as chunks of token ids, looking up each non-broadcast word once per chunk."""

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _encode_chunk(batch, vocabulary())
            for batch in slice_batches(batches, "text")
        )

    def resolve_ids(draft: pa.Table, matches: pa.Table) -> pa.Table:
        return _resolve_chunk(draft, matches, vocabulary())

    drafts = materialize(
        texts.mapInArrow(encode_batches, DRAFT_CHUNK_SCHEMA).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
    )
    lookups = drafts.select(
        F.col("chunk").alias("asker"), F.posexplode("rare_words").alias("place", "word")
    )
    matches = lookups.join(rare_words, "word").drop("word")
    drafts_by_chunk = drafts.drop("rare_words").groupBy("chunk")
    return drafts_by_chunk.cogroup(matches.groupBy("asker")).applyInArrow(
        resolve_ids, CHUNK_SCHEMA
    )


def _count_per_model(
    values: np.ndarray, in_target: np.ndarray, size: int
) -> np.ndarray:
    return np.array(
        [
            np.bincount(values[in_target], minlength=size),
            np.bincount(values, minlength=size),
        ]
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. The high-order byte planes are mostly zeros."""
    return zstandard.compress(
        values.astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes(), 1
    )


def _decompress_ints(compressed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_py()), np.uint8
    ).reshape(8, -1)
    return byte_planes.T.copy().view("<i8").ravel()


def _encode_chunk(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Encode a batch of documents as one row of token ids, with a boundary token after each document.

    A non-broadcast word gets a provisional id: ``first_rare`` plus its index in ``rare_words``.
    """
    words = split_words(pc.ascii_lower(batch["text"]))
    hashes = words.hashes().view(np.int64)
    head_ids = vocabulary.ids.take(pc.index_in(pa.array(hashes), vocabulary.hashes))
    word_ids = head_ids.fill_null(vocabulary.first_rare).to_numpy().copy()
    is_rare = word_ids == vocabulary.first_rare
    rare_words, rare_indices = np.unique(hashes[is_rare], return_inverse=True)
    word_ids[is_rare] += rare_indices
    ids = np.insert(
        word_ids[words.codes], lengths_to_offsets(words.counts)[1:], BOUNDARY
    )
    *doc_arrays, rare_array = (
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in (batch["doc_id"], batch["in_target"], pa.array(rare_words))
    )
    return pa.record_batch(
        [*doc_arrays, [_compress_ints(ids)], rare_array],
        ["doc_ids", "in_target", "ids", "rare_words"],
    )


def _resolve_chunk(
    draft: pa.Table, matches: pa.Table, vocabulary: Vocabulary
) -> pa.Table:
    """Replace provisional ids with final ids and attach both models' rare-word counts, ordered by id."""
    ids = _decompress_ints(draft["ids"][0])
    matches = matches.sort_by("id")
    id_mapping = np.arange(ids.max() + 1)
    id_mapping[vocabulary.first_rare :] = UNKNOWN
    id_mapping[vocabulary.first_rare + matches["place"].to_numpy()] = matches[
        "id"
    ].to_numpy()
    counts = np.concatenate(
        [matches["target"].to_numpy(), matches["background"].to_numpy()]
    )
    return (
        draft.select(["chunk", "doc_ids", "in_target"])
        .append_column("ids", pa.array([_compress_ints(id_mapping[ids])]))
        .append_column("rare_counts", pa.array([_compress_ints(counts)]))
    )


class ChunkTokens(NamedTuple):
    """A chunk's distinct ``bigrams`` and each token's id, document index, target flag and bigram index."""

    ids: np.ndarray
    documents: np.ndarray
    in_target: np.ndarray
    bigram_of: np.ndarray
    bigrams: np.ndarray


def _read_chunk_tokens(
    chunk: pa.RecordBatch | pa.Table, vocabulary: Vocabulary
) -> ChunkTokens:
    ids = _decompress_ints(chunk["ids"][0])
    # The last id is a boundary token, so rolling the array makes it the first document's start marker.
    previous_ids = np.roll(ids, 1)
    doc_indices = np.cumsum(previous_ids == BOUNDARY) - 1
    bigrams, bigram_indices = np.unique(
        previous_ids * vocabulary.size + ids, return_inverse=True
    )
    in_target = chunk["in_target"][0].values.to_numpy(zero_copy_only=False)[doc_indices]
    return ChunkTokens(ids, doc_indices, in_target, bigram_indices, bigrams)


def _sort_by_bucket(
    bigrams: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably group sorted bigrams by hash bucket, and the sorted bucket ids."""
    bucket_ids = (
        (bigrams.view(np.uint64) * _HASH_MULTIPLIER >> 32) % n_buckets
    ).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order]


def _count_chunk(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, n_buckets: int
) -> pa.RecordBatch:
    """Build one message per bucket with its delta-encoded bigrams and both models' partial counts."""
    tokens = _read_chunk_tokens(chunk, vocabulary)
    order, bucket_ids = _sort_by_bucket(tokens.bigrams, n_buckets)
    bigrams = tokens.bigrams[order]
    counts = _count_per_model(tokens.bigram_of, tokens.in_target, len(order))[:, order]
    bucket_starts = np.flatnonzero(np.diff(bucket_ids.astype(np.int64), prepend=-1))
    deltas = np.diff(bigrams, prepend=0)
    offsets = np.append(bucket_starts, len(bigrams))
    deltas[bucket_starts] = bigrams[bucket_starts]
    return pa.record_batch(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(bucket_starts)),
            "bucket": bucket_ids[bucket_starts].astype(np.int64),
            "gaps": pack_lists(deltas, offsets),
            "counts": _pack_counts(counts, offsets),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pack_lists(counts.T.ravel(), 2 * offsets)


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    return unpack_lists(messages["counts"])[0].reshape(-1, 2).T


class BucketMessages:
    """The messages for one bucket and the sorted, distinct ``bigrams`` they contain."""

    def __init__(self, messages: pa.Table) -> None:
        self.messages = messages
        deltas, self.bounds = unpack_lists(messages["gaps"])
        prefix_sums = lengths_to_offsets(deltas)
        decoded_bigrams = prefix_sums[1:] - np.repeat(
            prefix_sums[self.bounds[:-1]], np.diff(self.bounds)
        )
        self.bigrams, self.bigram_of = np.unique(decoded_bigrams, return_inverse=True)

    def sums(self) -> np.ndarray:
        """Sum each model's bigram counts across the messages."""
        counts = _unpack_counts(self.messages)
        return np.array(
            [np.bincount(self.bigram_of, model_counts) for model_counts in counts],
            np.int64,
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response per message with the total counts of its bigrams."""
        packed = _pack_counts(totals[:, self.bigram_of], self.bounds)
        return self.messages.select(["chunk", "bucket"]).append_column("counts", packed)


def _total_counts(messages: pa.Table) -> pa.Table:
    bucket = BucketMessages(messages)
    return bucket.answers(bucket.sums())


def _merge_messages(messages: pa.Table) -> pa.Table:
    bucket = BucketMessages(messages)
    offsets = np.array([0, len(bucket.bigrams)])
    return pa.table(
        {
            "chunk": messages["relay"][:1],
            "bucket": messages["bucket"][:1],
            "gaps": pack_lists(np.diff(bucket.bigrams, prepend=0), offsets),
            "counts": _pack_counts(bucket.sums(), offsets),
        }
    )


def _hand_back(messages: pa.Table, answer: pa.Table) -> pa.Table:
    return BucketMessages(messages).answers(_unpack_counts(answer))


def _score_chunk(
    chunk: pa.Table,
    totals: pa.Table,
    vocabulary: Vocabulary,
    n_buckets: int,
    bigram_weight: float,
) -> pa.Table:
    tokens = _read_chunk_tokens(chunk, vocabulary)
    bigram_counts = np.empty((2, len(tokens.bigrams)), np.int64)
    bigram_counts[:, _sort_by_bucket(tokens.bigrams, n_buckets)[0]] = _unpack_counts(
        totals.sort_by("bucket")
    )
    word_counts = np.hstack(
        [vocabulary.counts, _decompress_ints(chunk["rare_counts"][0]).reshape(2, -1)]
    )
    word_indices = tokens.ids.copy()
    is_rare = tokens.ids >= vocabulary.first_rare
    word_indices[is_rare] = (
        vocabulary.first_rare + np.unique(tokens.ids[is_rare], return_inverse=True)[1]
    )

    def count_within_document(values: np.ndarray, size: int) -> np.ndarray:
        _, group_indices, counts = np.unique(
            tokens.documents * size + values, return_inverse=True, return_counts=True
        )
        return counts[group_indices]

    doc_lengths = np.bincount(tokens.documents)
    doc_word_counts = count_within_document(tokens.ids, vocabulary.size)
    doc_bigram_counts = count_within_document(tokens.bigram_of, len(tokens.bigrams))

    def compute_loss(model: int, in_training_set: np.ndarray | bool) -> np.ndarray:
        unigram_counts = (
            word_counts[model][word_indices] - in_training_set * doc_word_counts
        )
        pair_counts = (
            bigram_counts[model][tokens.bigram_of] - in_training_set * doc_bigram_counts
        )
        total_tokens = (
            vocabulary.totals[model] - in_training_set * doc_lengths[tokens.documents]
        )
        # The context is the previous token; a document's first token uses that document's own boundary.
        context_counts = np.roll(unigram_counts, 1)
        offsets = lengths_to_offsets(doc_lengths)
        context_counts[offsets[:-1]] = unigram_counts[offsets[1:] - 1]
        unigram_prob = (unigram_counts + 1) / (total_tokens + vocabulary.size)
        bigram_prob = np.where(
            context_counts > 0,
            pair_counts / np.maximum(context_counts, 1),
            unigram_prob,
        )
        token_losses = -np.log2(
            bigram_weight * bigram_prob + (1 - bigram_weight) * unigram_prob
        )
        return np.bincount(tokens.documents, token_losses) / doc_lengths

    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "n_tokens": doc_lengths,
            "target_loss": compute_loss(TARGET, tokens.in_target),
            "background_loss": compute_loss(BACKGROUND, True),
        }
    )
