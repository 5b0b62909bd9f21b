import random
import re
from collections import Counter

import numpy as np

from gridloom.llm.decision_list import Condition, Rule, learn_rules
from gridloom.llm.quality import COUNT_COLUMNS, fit_quality_rules, evaluate_quality
from gridloom.llm.queries import document_quality
from gridloom.sources.literals import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LABELS = "doc_id bigint, quality int"


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
        not failed,
    )


def test_counts_match_brute_force(spark):
    def make_unique_words(count):
        return " ".join(f"w{i}" for i in range(count))

    random_texts = [
        "".join(random.Random(seed).choices("ab #|\n\r😀", k=10 * seed))
        for seed in range(60)
    ]
    boundary_texts = [
        make_unique_words(49),
        make_unique_words(50),
        "x " * 30 + make_unique_words(30),
        "x " * 31 + make_unique_words(30),
        "a a a",
        "a a a a",
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *boundary_texts,
                generate_text(1, 60_000) * 2,
            ]
        ),
        (None, "a\n \na\n \na "),
        (0, None),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, rows), "lines", "windows", "statistics", "Kept", "n_words"
    )
    actual = (
        evaluate_quality(documents_df, [])
        .select("doc_id", "lines", *COUNT_COLUMNS, "base_failed", "kept")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, "extra", *brute_force(text)) for doc_id, text in rows
    )


def test_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def get_true_labels(features):
        return (features["a"] > 0.9) | (features["b"] > 0.6) & (features["c"] <= 0.3)

    rules = learn_rules(train, get_true_labels(train) ^ (rng.random(3000) < 0.04))
    assert sum(len(rule.conditions) for rule in rules) <= 6
    assert (
        np.any([rule.holds(holdout) for rule in rules], axis=0)
        == get_true_labels(holdout)
    ).mean() > 0.98
    assert learn_rules(train, rng.random(3000) < 0.1) == []


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("symbols_per_word", True, 0.5),)),
        Rule((Condition("capital_share", True, 0.5),)),
    ]
    rows = [
        (1, generate_text(1, 80)),
        (2, generate_text(2, 80).upper()),
        (3, generate_text(3, 80).upper().replace(" ", "## ")),
        (4, ""),
    ]
    reasons = {
        doc_id: row.rejected_by
        for doc_id, row in collect_by_id(
            evaluate_quality(documents(spark, rows), rules)
        ).items()
    }
    assert reasons == {
        1: None,
        2: "capital_share > 0.5",
        3: "symbols_per_word > 0.5",
        4: "fixed limits",
    }


def test_unusable_labels_and_empty_tables_produce_no_rules(spark):
    labels_df = literal_table(
        spark, LABELS, [(1, 1), (1, 0), (2, None), (None, 0), (9, 0)]
    )
    assert (
        fit_quality_rules(
            documents(spark, [(1, generate_text(1, 80)), (2, generate_text(2, 80))]),
            labels_df,
        )
        == []
    )
    assert fit_quality_rules(documents(spark, []), labels_df.limit(0)) == []
    assert evaluate_quality(documents(spark, []), []).collect() == []


def test_unlabeled_corpus_falls_back_to_fixed_thresholds(spark, tmp_path, caplog):
    documents(spark, [(1, generate_text(1, 80)), (2, "short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert list(
        collect_by_id(document_quality(spark, str(tmp_path)).where("kept"))
    ) == [1]
    assert "no labels" in caplog.text


def test_rules_generalize_to_holdout_without_python_udfs_or_shuffle(spark, sample):
    documents_df, labels_df = (
        spark.read.parquet(f"{sample.path}/{name}.parquet")
        for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        documents_df, fit_quality_rules(documents_df, labels_df.where("doc_id % 2 = 0"))
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_executed_plan(evaluated_df.where("kept"))
    )
    assert (
        get_executed_plan(evaluated_df.where("kept")).count("regexp_extract_all") == 1
    )
    # The fixed thresholds reject short texts regardless of label; the learned rules classify the rest.
    holdout = (
        evaluated_df.where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert {row.quality for row in holdout} == {0, 1}
    assert np.mean([row.kept == bool(row.quality) for row in holdout]) >= 0.99
