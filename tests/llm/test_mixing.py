from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.llm.mixing import capped_targets, mix_sources, cyclic_weights
from gridloom.llm.queries import mixed_word_counts
from gridloom.llm.splitting_tree import permute_draws, shard_draw_ranges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_capped_targets_redistribute_excess_by_weight():
    assert capped_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx(
        [200, 250 / 3, 500 / 3]
    )
    assert capped_targets([10, 1000, 300], [3, 1, 2], 1.5, 2) == [20, 1345, 600]
    assert capped_targets([10, 0, 10], [1, 5, 0], 3, 2) == [20, 0, 0]


@pytest.mark.parametrize("shards", [1, 2, 7, 64, 3000])
def test_shards_draw_every_block_exactly_once(shards):
    quotas = np.array([1000, 0, 1, 360, 77])
    draw_ranges = [
        shard_draw_ranges(quotas, shards, shard, seed=1) for shard in range(shards)
    ]
    assert np.ptp([counts.sum() for _, counts in draw_ranges]) <= 1
    for source in np.flatnonzero(quotas).tolist():
        draws = np.concatenate(
            [
                starts[source] + np.arange(counts[source])
                for starts, counts in draw_ranges
            ]
        )
        assert sorted(permute_draws(draws, int(quotas[source]), 1, source)) == list(
            range(quotas[source])
        )


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        shard_draw_ranges(np.array([300, 500]), 8, 5, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(37.5, abs=0.5)
    assert np.var(counts) == pytest.approx(100 * 3 / 8 * 5 / 8 * 700 / 799, rel=0.15)


def test_sources_meet_targets_regardless_of_partitioning(spark):
    names = ["hot", "hot", "hot", "Zed", "é", "😀", "￮", None]
    rows = [(n, generate_text(n, 5 + n % 40), names[n % 8]) for n in range(800)]
    rows += [(900 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        (None, "no id", "hot"),
        (950, None, "void"),
        (951, generate_text(0, 3000), "long"),
    ]

    def build_mixture(num_partitions):
        df = with_conflicting_columns(
            documents(spark, rows, num_partitions), "Shard", "block", "target", "number"
        )
        return mix_sources(df, cyclic_weights(3, 1, 2), share=1.5, block_words=64)

    mixture = build_mixture(2)
    mixed = mixture.rows.withColumn("partition", F.spark_partition_id()).collect()
    assert [row[:-1] for row in mixed] == [
        row[:] for row in build_mixture(5).rows.collect()
    ]
    assert {(row.partition - row.shard, row.size) for row in mixed} == {(0, "extra")}
    assert len({row.shard for row in mixed if row.source == "hot"}) == 16

    sorted_sources = ["Zed", "hot", "long", "odd", "void", "é", "￮", "😀", None]
    sizes = [
        sum(len(split_words(text)) for _, text, source in rows if source == name)
        for name in sorted_sources
    ]
    targets = dict(zip(sorted_sources, capped_targets(sizes, [3, 1, 2] * 3, 1.5, 2)))
    assert {
        row.source: row.target for row in mixture.sources.collect()
    } == pytest.approx(targets)
    for name, target in targets.items():
        max_doc_words = max(
            len(split_words(text)) for _, text, source in rows if source == name
        )
        assert (
            abs(
                sum(len(split_words(row.text)) for row in mixed if row.source == name)
                - target
            )
            <= max_doc_words / 2
        )
    assert Counter(row[:3] for row in mixed) <= Counter(rows * 2)


def test_unweighted_source_and_empty_input_return_no_rows(spark):
    df = documents(spark, [(1, "a b", "x"), (2, "c d", "y")])
    assert [row.doc_id for row in mix_sources(df, {"x": 1}).rows.collect()] == [1, 1]
    assert mix_sources(documents(spark, []), {}).rows.collect() == []


def test_word_count_report_covers_every_sample_document(spark, sample):
    rows_by_source = defaultdict(list)
    for row in mixed_word_counts(spark, sample.path).collect():
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    assert (
        sum(map(len, rows_by_source.values()))
        == spark.read.parquet(f"{sample.path}/documents.parquet").count()
    )
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
