"""Runner that writes a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a stream.

    By default, the job processes all available files in one batch and stops. If ``every`` is set,
    such as '5 minutes', the job keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    store_batch: Callable[[Warehouse, DataFrame], object],
    pace: Pace,
) -> None:
    """Call ``store_batch`` on each micro-batch, and commit its writes atomically under the batch ID.

    Spark may replay the last batch after a restart; it is skipped if it was already committed.
    """

    def store_batch_once(batch: DataFrame, batch_id: int) -> None:
        warehouse.once(
            f"{name}-batch-{batch_id}", lambda: store_batch(warehouse, batch)
        )

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(store_batch_once).trigger(**trigger)
    with warehouse.sole_writer():
        query = writer.option(
            "checkpointLocation", (warehouse.root / "_checkpoints" / name).path
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
