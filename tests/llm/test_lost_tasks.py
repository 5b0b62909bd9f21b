"""Tests that retrying tasks that fail after processing their input neither drops nor duplicates data."""

from pyspark.sql import functions as F

from gridloom.llm.jaccard_join import jaccard_join
from gridloom.llm.mixing import mix_sources
from gridloom.llm.offsets import assign_offsets
from tests.llm.corpus import documents, generate_text
from tests.support.failures import fail_first_task_attempt


def test_offsets_are_contiguous_after_task_retry(spark):
    result = assign_offsets(
        fail_first_task_attempt(
            spark.range(100, numPartitions=4).withColumn("size", F.lit(3))
        )
    )
    assert sorted(map(tuple, result.rows.collect())) == [
        (n, 3, n, 3 * n) for n in range(100)
    ]


def test_mixture_is_unchanged_after_task_retry(spark):
    df = documents(spark, [(n, generate_text(n, 10)) for n in range(50)])
    mixtures = [
        mix_sources(docs, {"web": 1}, share=1.5).rows.collect()
        for docs in (df, fail_first_task_attempt(df))
    ]
    assert mixtures[0] == mixtures[1] and len(mixtures[0]) == 75


def test_links_are_counted_once_after_task_retry(spark):
    df = documents(
        spark, [(n, f"{generate_text(n % 2, 100)} end{n // 4}") for n in range(8)]
    )
    assert sorted(map(tuple, jaccard_join(fail_first_task_attempt(df)).collect())) == [
        (n, 97, n % 2, 3) for n in range(8)
    ]
