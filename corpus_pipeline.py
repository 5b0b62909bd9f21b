"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///packed

The input directory contains ``documents.parquet`` and ``labels.parquet``. Each stage is checkpointed to
shared storage before the next one reads it, so losing an executor only reruns that executor's tasks. A
checkpoint is deleted once the next one is complete, so at most two exist at a time.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.frames import read_labels, read_table
from gridloom.llm.jaccard_join import drop_near_duplicates
from gridloom.llm.packing import assemble_sequences
from gridloom.llm.quality import fit_quality_rules, evaluate_quality
from gridloom.llm.queries import training_mix, training_pieces
from gridloom.llm.secret_scan import scan_secrets
from gridloom.session import build_session
from gridloom.sources.scratch import CheckpointChain


def _wrap_documents(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs, nesting the full row in a ``document`` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("document"), *input_columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by fixed thresholds and rules learned from the labels. Drop null and empty texts."""
    rules = fit_quality_rules(docs, read_labels(spark, sf_dir))
    return (
        evaluate_quality(_wrap_documents(docs, "text"), rules)
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates (Jaccard >= 0.8 on five-word shingles), keeping the smallest id.

    Texts that are null or contain no words never match and are retained.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` without dropping any rows. Null texts stay null."""
    document = F.col("document").withField("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        masked_length = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(F.size("secrets") > 0, masked_length).otherwise(
                F.col("document.n_chars")
            ),
        )
    return (
        scan_secrets(_wrap_documents(docs, "text"))
        .select(document.alias("document"))
        .select("document.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle whole documents so that each source, including null, meets its target weight.

    Texts that are null or contain no words are excluded.
    """
    return training_mix(_wrap_documents(docs, "doc_id", "text", "source")).rows.select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into segments of packed sequences, including duplicate and empty rows."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments with their ids."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    checkpoints = CheckpointChain()
    for _, stage in cleaning_stages:
        docs = checkpoints.advance(stage, spark, docs, sf_dir)
    return packing_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up the last sequence"
    )
    args = parser.parse_args()
    segments_df = run(build_session("corpus-pipeline"), args.input)
    assemble_sequences(segments_df, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
