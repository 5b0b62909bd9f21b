"""Table storage with atomic commits, so an interrupted job cannot corrupt a table.

Spark's overwrite mode deletes a table before it writes the new one, and it cannot replace a table
that the same plan reads. Each write therefore goes to its own folder, and becomes visible once its
transaction's empty commit marker exists::

    <root>/<table>/<serial>.<mode>.<label>.<attempt>/[<partition>/]<files>
    <root>/_published/<label>/<attempt>

Files are never modified or deleted. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.functions.defaults import EARLIEST_DATE
from gridloom.functions.times import DateRange, month_start
from gridloom.functions.values import or_else
from gridloom.sources.files import Folder
from gridloom.sources.formats import read_options, write_options
from gridloom.sources.literals import cast_sql, empty_table, struct_type
from gridloom.sources.run_log import RunLog
from gridloom.sources.scratch import new_scratch_path

_REPLACE = "replace"
_APPEND = "append"
_PATCH = "patch"

# Maps each partition granularity to a function that truncates a timestamp to its partition's start date.
_PERIOD_STARTS = {"month": month_start, "day": F.to_date}


def period_start(time_column: str, period: str) -> Column:
    """Return the start date that names a row's time partition; null times map to ``EARLIEST_DATE``.

    Spark skips the sort on write when rows are already ordered by this expression.
    """
    day = or_else(F.to_date(time_column), EARLIEST_DATE)
    return or_else(_PERIOD_STARTS[period](day), EARLIEST_DATE)


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    ``key`` identifies a row in appends and merges. A table is partitioned either by the period
    that ``time_column`` falls into or by the values of ``split_by``. If set, ``period`` overrides
    the warehouse's partition granularity, and ``codec`` overrides the session's compression codec.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    time_column: str | None = None
    split_by: str | None = None
    file_format: str = "parquet"
    period: str | None = None
    codec: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(struct_type(self.schema).names)

    @property
    def is_partitioned(self) -> bool:
        return bool(self.time_column or self.split_by)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to their declared types."""
        fields = struct_type(self.schema)
        return df.selectExpr(*(cast_sql(f"`{field.name}`", field) for field in fields))


class Warehouse:
    """Tables and a run log stored under one root folder.

    ``period`` is the time partition granularity, 'month' or 'day', and is fixed by the first write.
    A merge rewrites only the affected partitions, so large deployments should use 'day'.
    """

    def __init__(self, spark: SparkSession, root: str, period: str = "month") -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.log = RunLog(self.root / "run_log")
        self._period = period
        self._markers = self.root / "_published"
        self._open_unit: str | None = None
        self._numbering = Lock()
        # Committed writes are immutable, so a long-running stream only needs to list each one once.
        self._published_writes: dict[tuple[str, bool], dict[str, Folder]] = {}
        self._listings: dict[str, list[str]] | None = None

    @classmethod
    def at(cls, spark: SparkSession, output: Output) -> Warehouse:
        """Resolve ``output`` to a warehouse, defaulting to a new one in the shared scratch folder."""
        if isinstance(output, Warehouse):
            return output
        return cls(spark, output or new_scratch_path(spark, "warehouse"))

    @contextmanager
    def atomic(self, label: str = "write") -> Iterator[None]:
        """Commit all writes in the block as one transaction, or none of them if it fails.

        Reads in the block see its uncommitted writes. A nested block joins the outer transaction.
        """
        if self._open_unit:
            yield
            return
        attempt_id = uuid.uuid4().hex
        self._open_unit = f"{label}.{attempt_id}"
        try:
            yield
            (self._markers / label).add_file(attempt_id)
        finally:
            self._open_unit = None

    @contextmanager
    def sole_writer(self) -> Iterator[None]:
        """Cache directory listings during the block. The tables it uses must have no other writers."""
        self._listings = {}
        try:
            yield
        finally:
            self._listings = None

    def once(self, label: str, action: Callable[[], object]) -> None:
        """Run ``action`` atomically, unless a transaction with this label is already committed."""
        if self._open_unit:
            raise RuntimeError(
                f"'{label}' cannot be published from inside another unit of work"
            )
        if not (self._markers / label).names():
            with self.atomic(label):
                action()

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with ``df``. Like the other writes, return the number of rows written."""
        return self._write(table, df, _REPLACE)

    def replace_all(
        self, tables: Mapping[Table, DataFrame], append_tables: Collection[Table] = ()
    ) -> dict[Table, int]:
        """Overwrite independent tables, or append to ``append_tables``, concurrently in one transaction."""
        with self.atomic():
            writes = [
                partial(
                    self.append if table in append_tables else self.replace, table, df
                )
                for table, df in tables.items()
            ]
            return dict(zip(tables, run_together(self.spark, writes)))

    def append(self, table: Table, df: DataFrame) -> int:
        return self._write(table, df, _APPEND)

    def replace_partitions(
        self, table: Table, df: DataFrame, periods: Collection[str]
    ) -> int:
        """Overwrite the time partitions in ``periods`` with ``df``, whose rows must all fall within them."""
        return self._write(table, df, _PATCH, periods)

    def compact(self, table: Table) -> int:
        """Compact a table's many small writes into a single write."""
        return self.replace(table, self.read(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. A missing table reads as empty."""
        paths = self.locations(table, partitions)
        if not paths:
            return empty_table(self.spark, table.schema)
        return (
            self.spark.read.schema(table.schema)
            .options(**read_options(table.file_format), recursiveFileLookup="true")
            .load(paths, table.file_format)
        )

    def read_dates(self, table: Table, dates: DateRange) -> DataFrame:
        """Read the rows of a time-partitioned table within ``dates``, pruning all other partitions."""
        start = (
            dates.first.replace(day=1)
            if self._period_name(table) == "month"
            else dates.first
        )
        periods = [
            period
            for period in self.partitions(table)
            if str(start) <= period <= str(dates.last)
        ]
        return self.read(table, periods).filter(
            dates.contains(F.col(table.time_column))
        )

    def exists(self, table: Table) -> bool:
        return bool(self.locations(table))

    def locations(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the folder paths in the table's current snapshot, excluding historical versions."""
        return [
            folder.path
            for partition, folder in self.live_folders(table)
            if partitions is None or partition in partitions
        ]

    def partitions(self, table: Table) -> list[str]:
        """Return the sorted names of the stored partitions."""
        return sorted({partition for partition, _ in self.live_folders(table)})

    def live_folders(self, table: Table) -> Iterator[tuple[str, Folder]]:
        """Yield (partition name, folder) for each data folder that no later write has superseded."""
        superseded: set[str] = set()
        for name in reversed(self._writes(table)):
            _, mode, txn_id = name.split(".", 2)
            folders = self._visible_folders(
                table, self.root / table.name / name, txn_id
            )
            if folders is None:
                continue
            yield from (item for item in folders.items() if item[0] not in superseded)
            if mode == _REPLACE:
                return
            if mode == _PATCH:
                superseded.update(folders)

    def periods_of(self, table: Table, df: DataFrame) -> list[str]:
        """Collect the names of the time partitions in ``df``; the result is bounded by its date range."""
        periods = df.select(self._period_of(table)).distinct()
        return sorted(str(period) for (period,) in periods.collect())

    def next_serial(self, table: Table) -> int:
        """Return the sequence number of the table's next write."""
        writes = self._writes(table)
        return int(writes[-1].split(".")[0]) + 1 if writes else 1

    def _period_name(self, table: Table) -> str:
        return table.period or self._period

    def _period_of(self, table: Table) -> Column:
        return period_start(table.time_column, self._period_name(table))

    def _partition_column(self, table: Table) -> str:
        return f"of_{table.split_by or self._period_name(table)}"

    def _writes(self, table: Table) -> list[str]:
        """List the names of the table's write folders, committed or not, oldest first."""
        listings = {} if self._listings is None else self._listings
        if table.name not in listings:
            listings[table.name] = (self.root / table.name).names()
        return listings[table.name]

    def _visible_folders(
        self, table: Table, write_dir: Folder, txn_id: str
    ) -> dict[str, Folder] | None:
        """Return a write's partition folders if it is committed or in the open transaction, else None."""
        if txn_id == self._open_unit:
            return self._partition_folders(table, write_dir)
        label, attempt_id = txn_id.rsplit(".", 1)
        cache_key = (write_dir.path, table.is_partitioned)
        if (
            cache_key not in self._published_writes
            and (self._markers / label / attempt_id).exists()
        ):
            self._published_writes[cache_key] = self._partition_folders(
                table, write_dir
            )
        return self._published_writes.get(cache_key)

    def _partition_folders(self, table: Table, write_dir: Folder) -> dict[str, Folder]:
        if not table.is_partitioned:
            return {"": write_dir}
        folders = {}
        for name in write_dir.names():
            column, _, value = name.partition("=")
            if column == self._partition_column(table):
                folders[unquote(value)] = write_dir / name
            elif value:
                expected_partitioning = table.split_by or self._period_name(table)
                raise ValueError(
                    f"{table.name} is not partitioned by {expected_partitioning}"
                )
        return folders

    def _write(
        self, table: Table, df: DataFrame, mode: str, periods: Collection[str] = ()
    ) -> int:
        df = table.conform(df)
        partition_column = self._partition_column(table)
        if table.split_by:
            # Spark would write empty strings to the null partition, whose name starts with an underscore.
            df = df.withColumn(
                partition_column, F.regexp_replace(table.split_by, r"\A(?=_|\z)", "_")
            )
        elif table.time_column:
            df = df.withColumn(partition_column, self._period_of(table))
            if self._period_name(table) == "day":
                # Rebalance so that a load spanning years doesn't write one file per task per day.
                df = df.hint("rebalance", partition_column)
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.mode(
            "append"
        )
        if table.is_partitioned:
            writer = writer.partitionBy(partition_column)
        if table.codec:
            writer = writer.option("compression", table.codec)
        with self.atomic():
            folder = self._next_folder(table, mode)
            writer.options(**write_options(table.file_format, df)).save(
                folder.path, table.file_format
            )
            # A partition that is now empty still needs a folder to supersede its previous data.
            for period in periods:
                (folder / f"{partition_column}={period}").create()
        return observation.get["rows"]

    def _next_folder(self, table: Table, mode: str) -> Folder:
        """Create the next write folder under a lock, as concurrent steps may append to the same table."""
        with self._numbering:
            name = f"{self.next_serial(table):09d}.{mode}.{self._open_unit}"
            folder = self.root / table.name / name
            folder.create()
            if self._listings is not None:
                self._listings[table.name].append(name)
        return folder


Output = Warehouse | str | None
