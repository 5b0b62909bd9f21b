import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gridloom.llm.frames import read_table
from gridloom.llm.lm_scoring import cross_entropy_difference
from gridloom.llm.queries import document_domain_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_lowercase_words,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, in_target):
    """Fit both models anew for every document, on all the others."""
    counts = Counter(
        word
        for doc_id, text in rows
        if in_target(doc_id)
        for word in split_lowercase_words(text)
    )
    known = {word for word, count in counts.items() if count >= 2}
    bigrams = [
        list(
            pairwise(
                [0, *(w if w in known else 1 for w in split_lowercase_words(text)), 0]
            )
        )
        for _, text in rows
    ]

    def loss(own, belongs):
        pairs = Counter(
            p
            for n, row in enumerate(rows)
            if n != own and belongs(row[0])
            for p in bigrams[n]
        )
        firsts, seconds = (
            Counter(pair[side] for pair in pairs.elements()) for side in (0, 1)
        )
        bits, total = 0, pairs.total()
        for first, second in bigrams[own]:
            unigram = (seconds[second] + 1) / (total + len(known) + 2)
            bigram = pairs[first, second] / firsts[first] if firsts[first] else unigram
            bits -= math.log2((unigram + bigram) / 2)
        return bits / len(bigrams[own])

    return [
        (row[0], len(bigrams[n]), loss(n, in_target), loss(n, lambda _: True))
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize("target_below", [15, -1])
def test_losses_match_models_fitted_without_the_document(spark, target_below):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 10 * seed) for seed in range(25)),
                generate_text(99, 20_000),
            ]
        )
    )
    rows += [rows[10], (None, "The THE the of")]
    table = with_conflicting_columns(
        documents(spark, rows), "in_target", "chunk", "score"
    )
    scored = cross_entropy_difference(
        table, F.col("doc_id") < target_below, bucket_tokens=500
    ).collect()
    expected = brute_force(
        rows, lambda doc_id: doc_id is not None and doc_id < target_below
    )
    for row, wanted in zip(
        *(sorted(each, key=lambda r: str(r[0])) for each in (scored, expected)),
        strict=True,
    ):
        assert tuple(row) == pytest.approx((*wanted, wanted[2] - wanted[3]))


def test_a_word_seen_twice_is_known_however_large_the_target(spark):
    rows = list(enumerate(["a " * 2_100_000, "plinth plinth", "plinth", "xqzv"]))
    scores = collect_by_id(
        cross_entropy_difference(documents(spark, rows), F.col("doc_id") < 2)
    )
    assert scores[2].target_loss < scores[3].target_loss
    for wanted in brute_force(rows, lambda doc_id: doc_id < 2):
        assert scores[wanted[0]][:4] == pytest.approx(wanted)


@pytest.mark.parametrize("head_words", [0, 20])
def test_words_that_are_not_broadcast_are_counted_exactly(cluster, head_words):
    texts = [
        f"{generate_text(n, 100)} once{n} twice{n // 2}" + " junk" * 99 * (n > 20)
        for n in range(30)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    table = documents(cluster, rows, parts=7)
    scores = collect_by_id(
        cross_entropy_difference(table, F.col("doc_id") < 15, head_words=head_words)
    )
    for wanted in brute_force(rows, lambda doc_id: doc_id < 15):
        assert scores[wanted[0]][:4] == pytest.approx(wanted)


def test_a_tree_of_relays_changes_no_score(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(seed, 200) for seed in range(30))])
    )
    direct, relayed = (
        cross_entropy_difference(
            documents(spark, rows, parts=7), F.col("doc_id") < 20, **options
        )
        for options in ({}, {"fan_in": 2})
    )
    assert "_hand_back" in get_executed_plan(
        relayed
    ) and "_hand_back" not in get_executed_plan(direct)
    assert collect_by_id(relayed) == collect_by_id(direct)


def test_an_empty_table_has_no_scores(spark):
    assert cross_entropy_difference(documents(spark, []), F.lit(True)).collect() == []


def test_clean_sample_documents_score_lower_than_junk(spark, sample):
    scores = collect_by_id(document_domain_scores(spark, sample.path))
    labels = [
        row
        for row in read_table(spark, sample.path, "labels").collect()
        if scores[row.doc_id].n_tokens > 50
    ]
    good, bad = (
        [scores[row.doc_id].score for row in labels if row.quality == kind]
        for kind in (1, 0)
    )
    assert sum(low < high for low in good for high in bad) > 0.8 * len(good) * len(bad)
