"""Queries that apply each operator to a full table in an input directory and return auditable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.chat_reading import digest_conversations
from gridloom.llm.chat_trees import format_chat_trees
from gridloom.llm.frames import read_labels, read_table, text_or_empty
from gridloom.llm.html_extraction import extract_main_text
from gridloom.llm.jaccard_join import jaccard_join
from gridloom.llm.lm_scoring import cross_entropy_difference
from gridloom.llm.mixing import Mixture, mix_sources, cyclic_weights
from gridloom.llm.packing import pack_pieces
from gridloom.llm.quality import RESULT_COLUMNS, fit_quality_rules, evaluate_quality
from gridloom.llm.secret_scan import FIXED_KINDS, KINDS, scan_secrets
from gridloom.llm.sharding import assign_shards
from gridloom.llm.tokenizing import tokenizer_path
from gridloom.llm.top_k import quantize, top_k_search
from gridloom.operators.joins import broadcast_if_small, join_aggregate

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2


def training_mix(documents: DataFrame) -> Mixture:
    """Sample 150% of the corpus word count with cyclic source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(documents, cyclic_weights(3, 1, 2), share=1.5, max_epochs=2)


def training_pieces(documents: DataFrame) -> DataFrame:
    """Return the pieces of packed 4,096-token sequences, each with its token ids and their checksum."""
    pieces = pack_pieces(
        documents, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, window=4096
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, quantizing to steps of 1/256."""
    vectors = read_table(spark, input_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link near-duplicates (Jaccard >= 0.9 on three-word shingles) and label their connected components."""
    return jaccard_join(
        read_table(spark, input_dir, "documents"), width=3, threshold=0.9
    )


def mixed_word_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix the sources and report each document's sampled word count alongside its source's target."""
    mixture = training_mix(
        read_table(spark, input_dir, "documents").select("doc_id", "text", "source")
    )
    use_counts = mixture.rows.groupBy("source", "ticket").agg(
        (F.max("epoch") + 1).alias("uses")
    )
    report = join_aggregate(
        join_aggregate(mixture.sizes, use_counts, ["source", "ticket"]),
        mixture.sources,
        ["source"],
    )
    sampled_words = F.col("size") * F.coalesce("uses", F.lit(0))
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def document_domain_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the clean labelled subset and the full corpus."""
    labels = read_labels(spark, input_dir).filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    clean_ids = labels.select("doc_id", F.lit(True).alias("is_clean")).distinct()
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    labelled = documents.join(
        broadcast_if_small(clean_ids, labels.count()), "doc_id", "left"
    )
    return cross_entropy_difference(labelled, F.col("is_clean"))


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with a checksum of its token ids."""
    pieces = training_pieces(read_table(spark, input_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the fixed-pattern matches.

    A span covers the full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        sort_key = F.struct(start, F.array_position(F.lit(list(KINDS)), kind), end)
        return F.struct(
            sort_key.alias("order"), F.concat_ws(":", kind, start, end).alias("text")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["text"], ","
        )

    return scan_secrets(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*FIXED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit quality rules on the labels and return each document's counts and filter result."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    rules = fit_quality_rules(documents, read_labels(spark, input_dir))
    return evaluate_quality(documents, rules).select("doc_id", *RESULT_COLUMNS)


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts adjacent.

    Document size includes one separator byte. Changing the shard count moves every shard boundary,
    so ``grown_shard`` (the document's shard after scaling to nine) is left null.
    """
    text = text_or_empty("text")
    manifest = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded_df = assign_shards(
        manifest, 8, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as trees and compute digests of the data a trainer would read from them."""
    tokenizer_file = tokenizer_path(CHAT_TOKENIZER)
    return digest_conversations(
        format_chat_trees(turns, tokenizer_file), tokenizer_file
    )
