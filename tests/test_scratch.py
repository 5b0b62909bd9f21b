"""Tests that CheckpointChain deletes only the checkpoints it has superseded."""

import pytest

from gridloom.operators.components import component_roots
from gridloom.sources.scratch import CheckpointChain, materialize


def ids(rows):
    return sorted(row.id for row in rows.collect())


def doubled(rows):
    return materialize(rows).selectExpr("2 * id AS id")


def test_retains_only_input_and_latest_checkpoints(spark, new_copies):
    chain = CheckpointChain()
    input_df = materialize(spark.range(3))
    result = chain.advance(doubled, chain.advance(doubled, input_df))
    assert new_copies() == 2
    assert (ids(input_df), ids(result)) == ([0, 1, 2], [0, 4, 8])


def test_nested_chain_checkpoint_is_cleaned_up_with_outer_step(spark, new_copies):
    result = CheckpointChain().advance(
        CheckpointChain().advance, doubled, spark.range(3)
    )
    assert new_copies() == 1
    assert ids(result) == [0, 2, 4]


def test_failed_step_can_be_retried(spark):
    def failing_step(rows):
        raise RuntimeError("stopped")

    chain = CheckpointChain()
    first_result = chain.advance(doubled, spark.range(3))
    with pytest.raises(RuntimeError, match="stopped"):
        chain.advance(failing_step, first_result)
    standalone_checkpoint = materialize(first_result)
    assert ids(chain.advance(doubled, first_result)) == [0, 4, 8]
    assert ids(standalone_checkpoint) == [0, 2, 4]


def test_component_roots_retains_one_checkpoint_across_iterations(spark, new_copies):
    roots = component_roots(
        spark.range(8).selectExpr("id", "id + 1 AS next"), [], "id", "next"
    )
    assert new_copies() == 1
    assert sorted(map(tuple, roots.collect())) == [(node, 0) for node in range(1, 9)]
