"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

No stage emits document pairs or collects an unbounded list or group:

1. The first scan hashes each shingle set to deduplicate identical sets, and finds the frequent shingles.
2. The second scan builds an inverted index of each set's prefix, with frequent shingles ordered last.
   Most sets share no prefix token with another set and are pruned here.
3. The remaining sets are partitioned into bounded-size cells, with near-duplicates mostly co-located.
   Each posting list is aggregated into blocks by cell and set size. A set requests a candidate cell
   only if that cell's blocks pass the length and positional filters in several posting lists.
4. Each pair of cells with such requests is a tile, which one task joins using ``set_relations``. The
   task returns a link count and one spanning edge per set, used to compute the connected components.

Counting links in a near-duplicate cluster that spans many cells requires a tile for every pair of those
cells. Computing only components does not: a ring of tiles connects the cluster first, and it is then
treated as a single unit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.batches import Batches, concat_ranges, slice_batches
from gridloom.llm.frames import passthrough_struct, broadcast_model, text_or_empty
from gridloom.llm.set_relations import find_similar_sets
from gridloom.llm.shingles import prefix_length, max_candidate_size, shingle_sets
from gridloom.operators.components import component_roots
from gridloom.operators.joins import broadcast_if_small, join_aggregate, union_all
from gridloom.sources.scratch import materialize

# Token order affects performance but never the result, so the frequency table can be capped.
MAX_FREQUENT_TOKENS = 1 << 18
MIN_SETS_IN_SLICE = 3
# Per-set overhead added to the shingle count when sizing cells; limits the number of small sets per cell.
SET_WEIGHT = 256
# Prefixes are extended so that similar sets share this many prefix tokens. Chance matches on a single
# shingle become more common as the corpus grows, while chance matches on several stay rare.
REQUIRED_SHARED_TOKENS = 4


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    cell_shingles: int = 1 << 19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold``. ``component_id`` is the smallest id in the connected component, and ``n_links``
    counts the other directly linked rows, including exact duplicates. Shingles are compared as 64-bit
    tokens. If ``count_links`` is false, ``n_links`` is omitted and even a very large near-duplicate
    cluster takes only linear work.

    A null text or one with no words has an empty set and no links. Every input row produces an output
    row, even if its id is null or duplicated. A component whose ids are all null has a null
    ``component_id``. Other columns are ignored.
    """
    texts = _keyed_texts(documents, id_column, text_column)
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
    return _cluster_texts(texts, width, threshold, cell_shingles, count_links).select(
        columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    cell_shingles: int = 1 << 19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, with all its columns.

    Rows without links are kept, including empty texts. Duplicate rows are reduced to one.
    """
    texts = _keyed_texts(documents, id_column, text_column)
    linked = materialize(
        _cluster_texts(texts, width, threshold, cell_shingles, count_links=False)
        .filter(F.col("n_links") > 0)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.bool_or("is_first").alias("is_first"),
            (F.count("*") > 1).alias("is_repeated"),
        )
    )
    flagged = join_aggregate(
        texts, broadcast_if_small(linked, linked.count()), ["doc_id", "text_hash"]
    )
    deduplicated = flagged.filter(
        "is_first IS NULL OR is_first AND NOT is_repeated"
    ).select("row")
    if not linked.filter("is_first AND is_repeated").isEmpty():
        duplicates = flagged.filter("is_first AND is_repeated").groupBy(
            "doc_id", "text_hash"
        )
        deduplicated = deduplicated.union(
            duplicates.agg(F.first("row").alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _keyed_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add the composite join key (``doc_id``, ``text_hash``), since ids may be null or duplicated."""
    return documents.select(
        passthrough_struct(documents, ()),
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
        text_or_empty(text_column).alias("text"),
    )


def _cluster_texts(
    texts: DataFrame,
    width: int,
    min_similarity: float,
    cell_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's set size, link count and component; ``is_first`` marks the representative.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    texts = texts.drop("row")
    doc_stats, frequent_tokens = _compute_shingle_stats(texts, width)
    postings = _shared_postings(texts, width, threshold, frequent_tokens)

    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash"
    )
    sets = materialize(
        doc_stats.filter(F.col("n_shingles") > 0)
        .groupBy("key", "digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )
    groups = _assign_home_groups(postings, threshold)
    ring_edges = []
    if (
        not count_links
        and not (
            ring := _adjacent_cell_requests(_assign_cells(groups, cell_shingles))
        ).isEmpty()
    ):
        ring_edges.append(_join_tiles(texts, sets, ring, width, threshold))
        groups = _regroup_large_components(groups, sets, ring_edges[0], cell_shingles)
    requests = _candidate_cell_requests(
        postings, _assign_cells(groups, cell_shingles), threshold
    )
    edges = union_all(
        [*ring_edges, _join_tiles(texts, sets, requests, width, threshold)]
    )

    roots = component_roots(edges, [], "digest", "partner").withColumnRenamed(
        "node", "digest"
    )
    linked_sets = (
        sets.join(
            edges.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left"
        )
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("links") > 0)
        .join(roots, "digest", "left")
        .withColumn("root", F.coalesce("root", "digest"))
    )
    representatives = linked_sets.groupBy("root").agg(F.min("first").alias("lead"))
    linked_sets = join_aggregate(linked_sets, representatives, ["root"]).select(
        "digest", "links", "lead"
    )
    representative = F.coalesce("lead", sort_key)
    return join_aggregate(doc_stats, linked_sets, ["digest"]).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        (representative == sort_key).alias("is_first"),
    )


def _key(digest: bytes) -> int:
    """Return a set's 64-bit index key. A collision only produces extra candidates."""
    return int.from_bytes(digest[:8], signed=True)


def _compute_shingle_stats(texts: DataFrame, width: int) -> tuple[DataFrame, pa.Table]:
    """Return each row's set size and digest, plus a table of frequent tokens and their counts."""

    def compute_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            digests = list(map(xxhash.xxh3_128_digest, sets))
            sizes = list(map(len, sets))
            keys = list(map(_key, digests))
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], digests, keys, sizes], columns
            )

            distinct_sets = dict(zip(digests, sets)).values()
            tokens, counts = np.unique(
                np.concatenate(list(distinct_sets)), return_counts=True
            )
            tokens, counts = (
                tokens[counts >= MIN_SETS_IN_SLICE],
                counts[counts >= MIN_SETS_IN_SLICE],
            )
            null_arrays = [
                pa.nulls(len(tokens), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.binary())
            ]
            yield pa.record_batch([*null_arrays, tokens, counts], columns)

    # A single scan emits both row types: rows with a null digest hold a token and its count.
    columns = ["doc_id", "text_hash", "digest", "key", "n"]
    stats = materialize(
        texts.mapInArrow(
            compute_stats,
            "doc_id bigint, text_hash bigint, digest binary, key bigint, n bigint",
        )
    )
    frequent_tokens = (
        stats.filter(F.col("digest").isNull())
        .groupBy(F.col("key").alias("token"))
        .agg(F.sum("n").alias("count"))
        .orderBy(F.desc("count"), "token")
        .limit(MAX_FREQUENT_TOKENS)
    )
    doc_stats = stats.filter(F.col("digest").isNotNull()).withColumnRenamed(
        "n", "n_shingles"
    )
    return doc_stats, frequent_tokens.toArrow().sort_by("token")


def _shared_postings(
    texts: DataFrame, width: int, threshold: Fraction, frequent_tokens: pa.Table
) -> DataFrame:
    """Return postings for the prefix tokens that may be shared with another set.

    Each posting has its set's ``key`` and ``size``, and ``reach``, the maximum candidate set size.
    """
    # A sentinel entry keeps every lookup in bounds. Counts are rounded to powers of two so that
    # a passage's shingles sort in the same order as those of its near-duplicates.
    token_lookup = np.append(
        frequent_tokens["token"].to_numpy(), np.iinfo(np.int64).max
    )
    get_token_order = broadcast_model(
        texts.sparkSession,
        (
            token_lookup,
            np.append(np.log2(frequent_tokens["count"].to_numpy()), 0).astype(np.int8),
        ),
    )

    def extended_prefix_length(size):
        return np.minimum(
            size, prefix_length(size, threshold) + REQUIRED_SHARED_TOKENS - 1
        )

    def select_prefix(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known_tokens, known_log_counts = get_token_order()
        indices = np.searchsorted(known_tokens, tokens)
        log_counts = known_log_counts[indices] * (known_tokens[indices] == tokens)
        prefix_indices = np.argsort(log_counts, kind="stable")[
            : extended_prefix_length(len(tokens))
        ]
        return tokens[prefix_indices], log_counts[prefix_indices] > 0

    def build_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = {
                xxhash.xxh3_128_digest(s): s
                for s in shingle_sets(batch["text"], width)
                if len(s)
            }
            if not sets:
                continue
            tokens, is_frequent = map(
                np.concatenate, zip(*map(select_prefix, sets.values()))
            )
            sizes = np.array(list(map(len, sets.values())))
            lengths = extended_prefix_length(sizes)
            keys = np.repeat(list(map(_key, sets)), lengths)
            sizes = np.repeat(sizes, lengths)
            # Tokens before a required match are absent from the candidate, except other required matches.
            misses = np.maximum(
                concat_ranges(np.zeros_like(lengths), lengths)
                - (REQUIRED_SHARED_TOKENS - 1),
                0,
            )
            max_sizes = max_candidate_size(sizes, misses, threshold)
            yield pa.record_batch(
                {
                    "token": tokens,
                    "key": keys,
                    "size": sizes,
                    "reach": max_sizes,
                    "is_widespread": is_frequent,
                }
            )

    postings = texts.select("text").mapInArrow(
        build_postings,
        "token bigint, key bigint, size bigint, reach bigint, is_widespread boolean",
    )
    # Frequent tokens are already known to be shared, so salt their long posting lists to avoid skew.
    salt = F.when(F.col("is_widespread"), F.col("key"))
    salted = postings.withColumn("salt", salt).drop("is_widespread")
    token_window = Window.partitionBy("token", "salt")
    is_shared = F.col("salt").isNotNull() | (
        F.min("key").over(token_window) < F.max("key").over(token_window)
    )
    return materialize(
        salted.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .drop("is_shared", "salt")
    )


def _has_enough_shared_tokens(threshold: Fraction) -> Column:
    """Return an aggregate predicate that checks whether a set has enough postings for a possible match."""
    return F.count("*") >= F.least(
        F.lit(REQUIRED_SHARED_TOKENS), F.floor(F.max("size") * float(threshold))
    )


def _assign_home_groups(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set a ``weight`` and a ``home`` group: the minimum key in its longest posting list."""
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"), F.min("key").alias("least")
    )
    return materialize(
        join_aggregate(postings, token_stats, ["token"])
        .groupBy("key")
        .agg(
            F.max_by("least", "length").alias("home"),
            (F.max("size") + SET_WEIGHT).alias("weight"),
            _has_enough_shared_tokens(threshold).alias("is_witnessed"),
        )
        .filter("is_witnessed")
        .select("key", "home", "weight", F.lit(False).alias("is_connected"))
    )


def _cell_id(offset: int = 0) -> Column:
    return F.xxhash64("home", F.pmod(F.pmod("key", "parts") + offset, "parts"))


def _assign_cells(groups: DataFrame, cell_shingles: int) -> DataFrame:
    """Partition home groups evenly into cells. A set's ``unit`` is its group if connected, else its cell."""
    cell_counts = groups.groupBy("home").agg(
        F.ceil(F.sum("weight") / cell_shingles).alias("parts")
    )
    unit = F.when(F.col("is_connected"), F.col("home")).otherwise(_cell_id())
    return join_aggregate(groups, cell_counts, ["home"]).withColumns(
        {"cell": _cell_id(), "unit": unit}
    )


def _adjacent_cell_requests(cells: DataFrame) -> DataFrame:
    """Pair each cell with its two ring neighbours, for home groups with more than three cells."""
    neighbours = F.explode(F.array(_cell_id(-1), _cell_id(1)))
    return cells.filter(F.col("parts") > 3).select(
        "key", "cell", neighbours.alias("other_cell")
    )


def _regroup_large_components(
    groups: DataFrame, sets: DataFrame, edges: DataFrame, cell_shingles: int
) -> DataFrame:
    """Move each component that exceeds the cell capacity into its own home group, marked as connected."""
    roots = component_roots(edges, [], "digest", "partner").withColumnRenamed(
        "node", "digest"
    )
    labels = (
        sets.join(roots, "digest")
        .groupBy("key")
        .agg(F.min(F.xxhash64("root")).alias("label"))
    )
    labelled = groups.join(labels, "key", "left")
    sizes = (
        labelled.dropna(subset="label")
        .groupBy("label")
        .agg(F.sum("weight").alias("crowd_weight"))
    )
    is_large = F.coalesce(F.col("crowd_weight") > cell_shingles, F.lit(False))
    group_id = F.when(is_large, F.col("label")).otherwise(F.col("home"))
    regrouped = join_aggregate(labelled, sizes, ["label"]).withColumns(
        {"home": group_id, "is_connected": is_large}
    )
    return materialize(regrouped.select(groups.columns))


def _candidate_cell_requests(
    postings: DataFrame, cells: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each set and its ``cell``, return every ``other_cell`` whose unit may contain a match.

    The filter is symmetric, so two similar sets request each other's cells unless they are already
    known to be connected.
    """
    cell_postings = postings.join(cells, "key")
    size_band = F.floor(F.log("size") / math.log(1.01 / threshold))
    blocks = cell_postings.groupBy(
        "token", F.col("unit").alias("other_unit"), size_band.alias("band")
    ).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("best_reach"),
        F.when(F.min("key") == F.max("key"), F.min("key")).alias("only_key"),
    )
    within_size_bounds = (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("best_reach")
    )
    is_self_or_connected = F.expr(
        "only_key <=> key OR is_connected AND unit = other_unit"
    )
    return (
        join_aggregate(cell_postings, blocks, ["token"], "inner")
        .filter(within_size_bounds & ~is_self_or_connected)
        .groupBy("key", "cell", "other_unit")
        .agg(_has_enough_shared_tokens(threshold).alias("is_witnessed"))
        .filter("is_witnessed")
        .join(
            cells.selectExpr("unit AS other_unit", "cell AS other_cell").distinct(),
            "other_unit",
        )
    )


def _join_tiles(
    texts: DataFrame,
    sets: DataFrame,
    requests: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return each linked set's ``digest``, ``links`` count and a ``partner`` in its component, per tile."""
    assignments = materialize(
        requests.join(sets, "key").select(
            "first.doc_id",
            "first.text_hash",
            "digest",
            "copies",
            "cell",
            F.least("cell", "other_cell").alias("low_cell"),
            F.greatest("cell", "other_cell").alias("high_cell"),
        )
    )
    members = join_aggregate(
        texts,
        broadcast_if_small(assignments, assignments.count()),
        ["doc_id", "text_hash"],
        "inner",
    )

    def tokenize_rows(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, "text"):
            token_sets = shingle_sets(batch["text"], width)
            for row, tokens in zip(batch.drop_columns("text").to_pylist(), token_sets):
                yield {**row, "tokens": tokens}

    def join_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            tokenize_rows(batches), lambda row: (row["low_cell"], row["high_cell"])
        ):
            # Deduplicate by digest: rows with the same id and text yield the same set more than once.
            yield _join_tile(
                list({member["digest"]: member for member in tile}.values()), threshold
            )

    tiles = members.drop("doc_id", "text_hash").repartition("low_cell", "high_cell")
    return materialize(
        tiles.sortWithinPartitions("low_cell", "high_cell").mapInArrow(
            join_partition, "digest binary, partner binary, links bigint"
        )
    )


def _join_tile(members: list[dict], threshold: Fraction) -> pa.RecordBatch:
    """Run the similarity join for one tile: a self-join of one cell, or a join between two cells."""
    cells, copies = (
        np.array([member[name] for member in members]) for name in ("cell", "copies")
    )
    join_sides = (
        np.arange(len(members))
        if members[0]["low_cell"] == members[0]["high_cell"]
        else cells
    )
    labels = np.arange(len(members))
    links = np.zeros(len(members), np.int64)
    for index, similar_indices in find_similar_sets(
        [member["tokens"] for member in members], threshold
    ):
        matches = similar_indices[join_sides[similar_indices] != join_sides[index]]
        links[index] = copies[matches].sum()
        if (labels[matches] != labels[index]).any():
            labels[np.isin(labels, labels[matches])] = labels[index]

    digests = [member["digest"] for member in members]
    min_digests = {
        label: digest
        for digest, label in sorted(zip(digests, labels.tolist()), reverse=True)
    }
    edges = {
        "digest": digests,
        "partner": [min_digests[label] for label in labels.tolist()],
        "links": links,
    }
    return pa.record_batch(edges).filter(pa.array(links > 0))
