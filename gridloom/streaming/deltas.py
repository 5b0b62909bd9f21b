"""Keyed merge-on-read tables to which each batch appends only its changes.

Rewriting a partition for every batch would cause heavy write amplification. Instead, row versions are
deduplicated by key on read, and a daily partition is compacted only after many batches have written to it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.dedupe import last_per_key
from gridloom.operators.joins import null_safe_join
from gridloom.sources.warehouse import Table, Warehouse

MAX_WRITES_PER_DAY = 64


def compact_partitions(
    warehouse: Warehouse, table: Table, read_fn: Callable[[list[str]], DataFrame]
) -> None:
    """Compact partitions that exceed ``MAX_WRITES_PER_DAY``, using the rows ``read_fn`` returns for them."""
    write_counts = Counter(partition for partition, _ in warehouse.live_folders(table))
    if to_compact := [
        partition
        for partition, count in write_counts.items()
        if count > MAX_WRITES_PER_DAY
    ]:
        warehouse.replace_partitions(table, read_fn(to_compact), to_compact)


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table. ``table`` is its logical definition, whose key must include its time column.

    Reads return the version of each key with the highest ``precedence``, a SQL expression. By default
    this is the most recently written version.
    """

    table: Table
    precedence: str = "revision"

    @property
    def stored(self) -> Table:
        schema = f"{self.table.schema}, revision bigint, is_deleted boolean"
        return replace(self.table, schema=schema, period="day")

    def read(
        self, warehouse: Warehouse, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current row for each key, optionally limited to the partitions in ``days``."""
        versions = warehouse.read(self.stored, days)
        if len(warehouse.locations(self.stored)) > len(
            warehouse.partitions(self.stored)
        ):
            versions = last_per_key(versions, self.table.key, F.expr(self.precedence))
        return versions.filter("NOT is_deleted").select(*self.table.columns)

    def upsert(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. No lookup of existing rows is needed."""
        self._append(warehouse, df.withColumn("is_deleted", F.lit(False)))

    def restate(
        self, warehouse: Warehouse, before: DataFrame, after: DataFrame
    ) -> None:
        """Replace the stored rows ``before`` with ``after``, writing only inserts, updates and deletes."""
        key = self.table.key
        payload = F.struct(*(name for name in self.table.columns if name not in key))
        old = before.select(*key, payload.alias("old"))
        new = self.table.conform(after).select(*key, payload.alias("new"))
        changes = null_safe_join(old, new, key, "full").filter(
            "old IS DISTINCT FROM new"
        )
        self._append(
            warehouse,
            changes.select(*key, "new.*", F.col("new").isNull().alias("is_deleted")),
        )

    def _append(self, warehouse: Warehouse, versions: DataFrame) -> None:
        warehouse.append(
            self.stored,
            versions.withColumn("revision", F.lit(warehouse.next_serial(self.stored))),
        )
        compact_partitions(warehouse, self.stored, partial(self._settled, warehouse))

    def _settled(self, warehouse: Warehouse, days: list[str]) -> DataFrame:
        return self.read(warehouse, days).withColumns(
            {"revision": F.lit(0), "is_deleted": F.lit(False)}
        )
