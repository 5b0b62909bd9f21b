import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridloom.llm.frames import read_table
from gridloom.llm.queries import document_shards
from gridloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def assign(df, num_shards):
    return assign_shards(
        df, num_shards, F.octet_length("text"), F.col("text"), F.col("doc_id")
    )


def assert_balanced_and_gapless(rows, num_shards, size_fn):
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += size_fn(row)
        slots_by_shard[row.shard].append(row.slot)
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - sizes.total() / num_shards) <= max(map(size_fn, rows))
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 7, 2000])
def test_shards_are_contiguous_and_balanced_despite_key_skew(spark, shards):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 20)] * 300,
        *(generate_text(seed, seed % 50) for seed in range(600)),
        generate_text(1, 300),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    assigned = assign(
        with_conflicting_columns(documents(spark, rows), "group", "Slot", "ordinal"),
        shards,
    ).collect()
    assert Counter((row.doc_id, row.text, row.group) for row in assigned) == Counter(
        (*r, "extra") for r in rows
    )
    assert_balanced_and_gapless(
        assigned, shards, lambda row: max(1, len((row.text or "").encode()))
    )
    ordered_texts = [
        (row.text or "").encode()
        for row in sorted(assigned, key=lambda row: (row.shard, row.slot))
    ]
    assert ordered_texts == sorted(ordered_texts)


def test_small_group_spanning_shard_boundary_is_written_to_one_shard(spark, tmp_path):
    rows = enumerate(["a" * 50, "bb", "bb", "bb", "bb", "c" * 51])
    write_shards(assign(documents(spark, rows), 2), str(tmp_path / "shards"))
    first_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=0"))
    assert sorted((row.slot, row.doc_id) for row in first_shard_df.collect()) == [
        (n, n) for n in range(5)
    ]


def test_empty_table_has_no_shards(spark):
    assert assign(documents(spark, []), 8).collect() == []


def test_sample_manifest_is_complete_balanced_and_colocates_duplicates(spark, sample):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample.path, "documents").collect()
    }
    rows = document_shards(spark, sample.path).collect()
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert_balanced_and_gapless(rows, 8, lambda row: row.size)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
