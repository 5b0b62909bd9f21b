from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, mask_secrets, run
from gridloom.sources.literals import literal_table
from gridloom.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LABELS = "doc_id bigint, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 200), ["a", "b", None][n % 3]) for n in range(60)]
    low_quality = [
        (100 + n, generate_text(100 + n, 200).replace(" ", "### "), "a")
        for n in range(20)
    ]
    duplicates = [
        (200, clean[0][1], "b"),
        (201, make_near_duplicate(clean[1][1], 1, 1), "a"),
        clean[2],
    ]
    # Dummy password, not a real credential.
    secret_row = (300, generate_text(300, 200) + " password=Zr8nW3yKq5Tp", "a")
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        secret_row,
        *((None, text, "b") for text in EDGE_CASE_TEXTS),
    ]
    labels = [(row[0], 1) for row in clean[:30]] + [
        (row[0], 0) for row in low_quality[:10]
    ]
    literal_table(spark, LABELS, labels).write.parquet(str(tmp_path / "labels.parquet"))
    conflicting_names = ("document", "kept", "secrets", "shard", "ticket")
    docs = with_conflicting_columns(
        documents(spark, rows), *conflicting_names
    ).withColumn("n_chars", F.length("text").cast("long"))

    results, dtypes = [], docs.dtypes
    for _, stage in STAGES:
        assert docs.dtypes == dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduplicated, masked, mixed, segments = results

    assert Counter(row[:3] for row in filtered) == Counter(
        [*clean, *duplicates, secret_row]
    )
    assert Counter(row[:3] for row in deduplicated) == Counter([*clean, secret_row])
    assert {row[:3] for row in masked} == {
        *clean,
        (300, generate_text(300, 200) + " password=[SECRET]", "a"),
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == row.shard == "extra"
        for row in masked
    )
    assert set(mixed) < set(masked)
    assert abs(sum(len(split_words(row.text)) for row in mixed) - 1.5 * 61 * 200) <= 300
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row.doc_id for row in mixed)


def test_run_retains_only_mixture_and_token_checkpoints(spark, tmp_path, new_copies):
    rows = [
        (n, make_near_duplicate(generate_text(n % 6, 300), n, 1)) for n in range(12)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments = run(spark, str(tmp_path))
    assert new_copies() == 2
    assert {segment.doc_id for segment in segments.collect()} == set(range(6))


def test_masking_leaves_edge_case_rows_unchanged(spark):
    docs = documents(spark, [(None, text, None) for text in EDGE_CASE_TEXTS * 2])
    assert Counter(mask_secrets(spark, docs, "").collect()) == Counter(docs.collect())


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    literal_table(spark, LABELS, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
