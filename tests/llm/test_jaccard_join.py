import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridloom.llm import jaccard_join as join_module
from gridloom.llm.frames import read_table
from gridloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from gridloom.llm.queries import similar_documents
from gridloom.llm.set_relations import BlockIndex, find_similar_sets
from gridloom.llm.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts.update((a, b))
            if b not in components[a]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (rows[n][0], len(sets[n]), min_ids[n], link_counts[n]) for n in range(len(rows))
    )


def generate_clusters(seed):
    """Generate small sets at varying distances from a few cluster centres."""
    rng, sets = random.Random(seed), []
    for _ in range(5):
        centre = set(rng.sample(range(90), rng.randint(1, 60)))
        sets += [
            centre ^ set(rng.sample(range(90), rng.randint(0, 7))) or centre
            for _ in range(25)
        ]
    return sets


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
@pytest.mark.parametrize("seed", range(4))
def test_find_similar_sets_matches_brute_force(seed, percent):
    sets = generate_clusters(seed)
    matches = dict(
        find_similar_sets(
            [np.array(sorted(tokens)) for tokens in sets], Fraction(percent, 100)
        )
    )
    for i, query in enumerate(sets):
        expected = [
            n
            for n, other in enumerate(sets)
            if 100 * len(query & other) >= percent * len(query | other)
        ]
        assert matches[i].tolist() == expected


def test_near_duplicates_reuse_search_results_of_one_representative(monkeypatch):
    probes, original_search = [], BlockIndex.search
    monkeypatch.setattr(
        BlockIndex,
        "search",
        lambda *args: probes.append(args[1]) or original_search(*args),
    )
    sets = [np.append(np.arange(100), 1000 + i) for i in range(50)]
    assert all(
        len(matches) == 50 for _, matches in find_similar_sets(sets, Fraction(9, 10))
    )
    assert set(probes) == {0}


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_tokens_preserve_intersection_sizes(width):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b c a B C a b",
        "a b",
        "b a",
        "ÄB c",
        "äb c",
        generate_text(1, 200),
        generate_text(1, 150),
    ]
    token_sets = [
        set(tokens.tolist()) for tokens in shingle_sets(pa.array(texts), width)
    ]
    sets = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in token_sets] for b in token_sets] == [
        [len(a & b) for a in sets] for b in sets
    ]


def make_edge_case_rows():
    prefix = generate_text(1, 80)
    base_text = generate_text(2, 120)
    long_text = generate_text(3, 30_000)
    chain = [generate_text(4, 150)]
    for step in range(25):
        chain.append(make_near_duplicate(chain[-1], step, 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[base_text] * 20,
        *(make_near_duplicate(base_text, seed, seed % 5) for seed in range(120)),
        *(f"{prefix} {generate_text(100 + seed, seed)}" for seed in range(40)),
        base_text.upper().replace(" ", "\n"),
        long_text,
        make_near_duplicate(long_text, 1, 100),
        # Pairs exactly at and just below each similarity threshold.
        *(
            " ".join(f"w{n}" for n in range(length))
            for length in (11, 12, 14, 19, 20, 22, 24)
        ),
    ]
    ids = random.Random(5).sample(range(-50, 5000), len(texts))
    return [
        *zip(ids, texts),
        (None, base_text),
        (None, generate_text(6, 40)),
        (ids[20], generate_text(7, 9)),
        (ids[20], texts[20]),
    ]


@pytest.mark.parametrize(
    "width, percent, cell_shingles", [(3, 90, 5000), (5, 80, 1 << 19)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, cell_shingles
):
    rows = make_edge_case_rows()
    df = with_conflicting_columns(
        documents(spark, rows), "digest", "text_hash", "n_shingles", "component_id"
    )
    joined = jaccard_join(df, width, percent / 100, cell_shingles=cell_shingles)
    assert Counter(map(tuple, joined.collect())) == brute_force(rows, width, percent)


def test_skipping_link_counts_preserves_components_and_bounds_shuffled_rows(
    spark, monkeypatch
):
    shuffled_counts = []
    join_tiles = join_module._join_tiles
    monkeypatch.setattr(
        join_module,
        "_join_tiles",
        lambda *args: shuffled_counts.append(args[2].count()) or join_tiles(*args),
    )
    clique = [(10_000 + i, f"{generate_text(8, 60)} end{i}") for i in range(1500)]
    # The first of these rows matches a single member of the clique, and the second matches only the first.
    tail = [
        (20_000 + extra_words, f"{clique[700][1]} {generate_text(9, extra_words)}")
        for extra_words in (6, 12)
    ]
    rows = make_edge_case_rows() + clique + tail
    joined = jaccard_join(
        documents(spark, rows), 3, 0.9, count_links=False, cell_shingles=5000
    )
    assert Counter(map(tuple, joined.collect())) == Counter(
        row[:3] for row in brute_force(rows, 3, 90).elements()
    )
    assert sum(shuffled_counts) < 4 * len(rows)


def test_sample_documents_match_brute_force(spark, sample):
    rows = (
        read_table(spark, sample.path, "documents").select("doc_id", "text").collect()
    )
    assert Counter(
        map(tuple, similar_documents(spark, sample.path).collect())
    ) == brute_force(rows, 3, 90)


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (3, "alone"),
        (1, None),
        (2, ""),
    ]
    df = with_conflicting_columns(documents(spark, rows), "is_first")
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        [rows[1], rows[3], *rows[5:]]
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
