import math

import duckdb
import numpy as np
import pytest

from gridloom.llm.frames import read_table
from gridloom.llm.queries import nearest_embeddings
from gridloom.llm.top_k import (
    _assign_blocks,
    top_k_no_random_access,
    quantize,
    top_k_search,
)
from gridloom.sources.literals import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support.tables import STATEMENTS

VECTORS = "vec_id bigint, vector array<bigint>"


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [1, 3, 100, 10**8])
@pytest.mark.parametrize("count", [1, 2, 7, 200])
def test_top_k_is_exact_with_ties_and_large_values(spread, count):
    rng = np.random.default_rng(count)
    k = min(4, count)
    weights, vectors = (
        rng.integers(-spread, spread + 1, (num_rows, 6)) for num_rows in (30, count)
    )
    top_indices, _ = top_k_no_random_access(
        weights, vectors, np.ones((30, count), bool), k
    )
    expected = np.argsort(-(weights @ vectors.T), axis=1, kind="stable")[:, :k]
    assert (np.sort(top_indices) == np.sort(expected)).all()


def test_scan_stops_early_when_no_other_candidate_can_enter_top_k():
    vectors = np.random.default_rng(0).integers(-5, 6, (1000, 8))
    vectors[[3, 500]] = 1000
    top_indices, depths = top_k_no_random_access(
        np.ones((1, 8), int), vectors, np.ones((1, 1000), bool), 2
    )
    assert sorted(top_indices[0]) == [3, 500]
    assert depths[0] < 200


def test_score_threshold_reduces_scan_depth_without_missing_higher_scores():
    rng = np.random.default_rng(2)
    candidate_mask = np.ones((50, 1000), bool)
    weights, vectors = (
        rng.integers(-50, 51, (num_rows, 16)) for num_rows in candidate_mask.shape
    )
    scores = weights @ vectors.T
    thresholds = scores.max(axis=1) - 1
    top_indices, depths = top_k_no_random_access(
        weights, vectors, candidate_mask, 5, thresholds
    )
    for indices, query_scores, threshold in zip(top_indices, scores, thresholds):
        assert set(np.flatnonzero(query_scores > threshold)) <= set(indices)
    assert (
        depths.sum()
        < top_k_no_random_access(weights, vectors, candidate_mask, 5)[1].sum()
    )


@pytest.mark.parametrize(
    "sizes", [{"block_rows": 8}, {"list_rows": 1}, {"list_rows": 7}]
)
def test_multi_block_search_matches_brute_force_on_edge_cases(spark, sizes):
    rng = np.random.default_rng(1)
    valid_rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(60)]
    valid_rows += [(100 + i, [3] * 5) for i in range(30)] + [
        (7, [1, 2]),
        valid_rows[0],
        (-50, []),
        (150, [0] * 7),
    ]
    valid_rows += [(160, [10**9] * 5), (170, [-(10**9)] * 5), (171, [1] * 3000)]
    invalid_rows = [(None, [1] * 5), (200, None), (250, [1, None]), (300, [2**62, 1])]
    vectors_df = with_conflicting_columns(
        literal_table(spark, VECTORS, valid_rows + invalid_rows),
        "serial",
        "block",
        "score",
        "id",
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, **sizes
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        [v for v in valid_rows if v[0] % 10 == 0], valid_rows, 5
    )


def test_small_input_of_duplicate_vectors_is_balanced_across_all_cores(spark):
    assigned_df, num_blocks = _assign_blocks(
        literal_table(spark, VECTORS, [(1, [1, 2])] * 600), "vec_id", "vector", 1000, 6
    )
    sizes = dict(assigned_df.groupBy("block").count().collect())
    assert num_blocks == len(sizes) == 6 and max(sizes.values()) < 150


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (1, [-2]), (2, [5])]])
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    vectors_df = literal_table(spark, VECTORS, rows)
    assert sorted(
        map(tuple, top_k_search(vectors_df, vectors_df, 5).collect())
    ) == brute_force(rows, rows, 5)


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    df = literal_table(
        spark, "v array<float>", [([0.5, -0.001, math.nan, -math.inf, None, 1e30],)]
    )
    assert df.select(quantize(df.v, 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_sample_nearest_embeddings_match_brute_force_and_reference_sql(spark, sample):
    rows = read_table(spark, sample.path, "embeddings").collect()
    vectors = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding]) for row in rows
    ]
    expected = brute_force([v for v in vectors if v[0] % 50 == 0], vectors, 5)
    assert (
        sorted(map(tuple, nearest_embeddings(spark, sample.path).collect())) == expected
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample.path}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert (
            sorted(connection.sql(STATEMENTS["nearest_embeddings"]).fetchall())
            == expected
        )
