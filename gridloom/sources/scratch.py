"""Checkpointing and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.files import Folder
from gridloom.sources.formats import write_options

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without one; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gridloom-{purpose}-{uuid.uuid4().hex}"


class _ScratchDir(Folder):
    """Directory for one intermediate result. Its generated name is unique, so it never contains other data."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "step"))

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)


# Scratch directories created by the current CheckpointChain step. Nothing is tracked outside a step.
_step_scratch_dirs: ContextVar[list[_ScratchDir]] = ContextVar("step_copies")


def materialize(
    rows: DataFrame, split_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and return a DataFrame that reads them back.

    This truncates the lineage and survives the loss of any executor. Unlike a native checkpoint, the
    Parquet copy supports column pruning and has a known size, which Spark uses to pick join strategies.
    The output is partitioned by ``split_by``, if given, so later filters on it can prune partitions.
    """
    spark = rows.sparkSession
    scratch_dir = _ScratchDir(spark)
    rows.write.options(**write_options("parquet", rows)).parquet(
        scratch_dir.path, partitionBy=split_by, compression=codec
    )
    _step_scratch_dirs.get([]).append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


class CheckpointChain:
    """Checkpoints a sequence of dependent steps, keeping only the latest result on disk."""

    def __init__(self) -> None:
        self._held: list[_ScratchDir] = []

    def advance(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize ``step(*args)``, then delete the previous result and the step's intermediate results.

        Only the returned DataFrame remains readable. Nothing is deleted if the step fails, and data
        materialized outside the steps is never deleted. A step may use a nested ``CheckpointChain``.
        """
        created_dirs: list[_ScratchDir] = []
        token = _step_scratch_dirs.set(created_dirs)
        try:
            result = materialize(step(*args))
        finally:
            _step_scratch_dirs.reset(token)
        *stale_dirs, latest_dir = *self._held, *created_dirs
        self._held = [latest_dir]
        _step_scratch_dirs.get([]).append(latest_dir)
        for scratch_dir in stale_dirs:
            scratch_dir.remove()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for all writes in the ``with`` block, and unpersist on exit.

    The lineage is preserved, so partitions on a lost executor are recomputed.
    """
    rows.persist()
    try:
        # limit(0) lets the optimizer eliminate joins against an empty result.
        yield rows if rows.count() else rows.limit(0)
    finally:
        rows.unpersist()
