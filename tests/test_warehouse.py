"""Tests for warehouse tables under failures, retries and concurrent writes."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridloom.concurrency import run_together
from gridloom.functions.times import DateRange
from gridloom.operators.merge import (
    MergeCounts,
    append_missing,
    append_numbered,
    upsert,
)
from gridloom.sources.literals import literal_table
from gridloom.sources.scratch import cached, materialize, get_checkpoint_dir
from gridloom.sources.warehouse import Table, Warehouse
from tests.support.failures import fail_first_task_attempt
from tests.support.rows import at
from tests.support.tables import get_logged_events, values

LEVELS = Table(
    "levels",
    "ts timestamp_ntz, kind string, level double",
    key=("ts", "kind"),
    time_column="ts",
)
NAMES = Table("names", "name_id bigint, name string", key=("name",))
JANUARY = at("2024-01-31 23:00")
FEBRUARY = at("2024-02-01 00:00")
MARCH = at("2024-03-10 02:30")


@pytest.fixture(params=["month", "day"])
def warehouse(spark, tmp_path, request):
    return Warehouse(spark, str(tmp_path), request.param)


@pytest.fixture
def levels(spark):
    return lambda *rows: literal_table(spark, LEVELS.schema, rows)


def stored(warehouse):
    return values(warehouse.read(LEVELS), "ts", "kind", "level")


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.exists(LEVELS)
    assert stored(warehouse) == []


def test_replace_can_read_from_target_table(warehouse, levels):
    warehouse.append(LEVELS, levels((JANUARY, "a", 1.0)))
    warehouse.append(LEVELS, levels((MARCH, "a", 2.0)))
    snapshot = warehouse.read(LEVELS)
    assert (
        warehouse.replace(
            LEVELS, snapshot.filter("level = 2").withColumn("level", F.lit(3))
        )
        == 1
    )
    assert stored(warehouse) == [(MARCH, "a", 3.0)]
    assert values(snapshot, "level") == [1.0, 2.0]


def test_failed_write_leaves_table_unchanged(warehouse, levels):
    warehouse.replace(LEVELS, levels((JANUARY, "a", 1.0)))
    with pytest.raises(PySparkException):
        warehouse.replace(
            LEVELS,
            warehouse.read(LEVELS).withColumn("level", F.raise_error(F.col("kind"))),
        )
    warehouse.append(LEVELS, levels((JANUARY, "b", 2.0)))
    assert stored(warehouse) == [(JANUARY, "a", 1.0), (JANUARY, "b", 2.0)]


def test_task_retries_do_not_lose_or_duplicate_rows(warehouse, levels):
    rows = [(ts, kind, 1.0) for ts in (JANUARY, MARCH) for kind in "abcdef"]
    assert warehouse.append(LEVELS, fail_first_task_attempt(levels(*rows[:8]))) == 8
    assert upsert(
        warehouse, LEVELS, fail_first_task_attempt(levels(*rows[5:]))
    ) == MergeCounts(inserted=4, updated=3)
    assert stored(warehouse) == rows


def test_interrupted_transaction_rolls_back_all_writes(spark, warehouse, levels):
    with pytest.raises(KeyboardInterrupt), warehouse.atomic():
        warehouse.append(LEVELS, levels((JANUARY, "a", 1.0)))
        warehouse.append(NAMES, literal_table(spark, NAMES.schema, [(1, "a")]))
        assert stored(warehouse) == [(JANUARY, "a", 1.0)]
        assert not Warehouse(spark, warehouse.root.path).exists(NAMES)
        raise KeyboardInterrupt
    assert not warehouse.exists(LEVELS) and not warehouse.exists(NAMES)


def test_once_is_idempotent_per_label(warehouse, levels):
    for label in ("first", "first", "second"):
        warehouse.once(
            label, lambda: warehouse.append(LEVELS, levels((JANUARY, "a", 1.0)))
        )
    assert len(stored(warehouse)) == 2


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    warehouse, levels
):
    warehouse.replace(
        LEVELS,
        levels((JANUARY, None, 1.0), (FEBRUARY, None, 2.0), (FEBRUARY, "a", 3.0)),
    )
    january_partitions = warehouse.partitions(LEVELS)[:1]
    original_locations = warehouse.locations(LEVELS, january_partitions)

    counts = upsert(
        warehouse, LEVELS, levels((FEBRUARY, None, None), (MARCH, None, 4.0))
    )

    assert counts == MergeCounts(inserted=1, updated=1)
    assert stored(warehouse) == [
        (JANUARY, None, 1.0),
        (FEBRUARY, None, None),
        (FEBRUARY, "a", 3.0),
        (MARCH, None, 4.0),
    ]
    assert warehouse.locations(LEVELS, january_partitions) == original_locations
    assert upsert(warehouse, LEVELS, levels()) == MergeCounts(0, 0)


def test_replace_partitions_with_empty_input_clears_partition(warehouse, levels):
    warehouse.replace(LEVELS, levels((JANUARY, "a", 1.0), (FEBRUARY, "a", 2.0)))
    warehouse.replace_partitions(LEVELS, levels(), warehouse.partitions(LEVELS)[:1])
    assert stored(warehouse) == [(FEBRUARY, "a", 2.0)]


def test_append_missing_skips_existing_keys(warehouse, levels):
    assert append_missing(warehouse, LEVELS, levels((JANUARY, None, 1.0))) == 1
    assert (
        append_missing(
            warehouse, LEVELS, levels((JANUARY, None, 9.0), (JANUARY, "", 2.0))
        )
        == 1
    )
    assert stored(warehouse) == [(JANUARY, None, 1.0), (JANUARY, "", 2.0)]


def test_new_surrogate_keys_continue_from_existing_maximum(spark, warehouse):
    for names in ("db", "abc"):
        append_numbered(
            warehouse, NAMES, literal_table(spark, "name string", names), "name_id"
        )
    assert values(warehouse.read(NAMES), "name_id", "name") == [
        (1, "b"),
        (2, "d"),
        (3, "a"),
        (4, "c"),
    ]


def test_date_range_read_prunes_partitions(warehouse, levels):
    warehouse.replace(
        LEVELS, levels((JANUARY, "a", 1.0), (FEBRUARY, "a", 2.0), (MARCH, "a", 3.0))
    )
    df = warehouse.read_dates(LEVELS, DateRange(date(2024, 1, 31), date(2024, 1, 31)))
    assert values(df, "level") == [1.0]
    assert len(df.inputFiles()) == 1


def test_partition_granularity_cannot_change(spark, tmp_path, levels):
    Warehouse(spark, str(tmp_path), "day").replace(LEVELS, levels((JANUARY, "a", 1.0)))
    with pytest.raises(ValueError, match="not partitioned by month"):
        upsert(
            Warehouse(spark, str(tmp_path), "month"),
            LEVELS,
            levels((JANUARY, "a", 2.0)),
        )


def test_rows_with_null_timestamp_are_retained(warehouse, levels):
    warehouse.replace(LEVELS, levels((None, "a", 1.0), (JANUARY, "a", 2.0)))
    assert upsert(warehouse, LEVELS, levels((None, "a", 3.0))) == MergeCounts(
        inserted=0, updated=1
    )
    assert stored(warehouse) == [(None, "a", 3.0), (JANUARY, "a", 2.0)]


def test_concurrent_appends_all_commit_and_can_be_compacted(spark, warehouse, levels):
    rows = [(JANUARY, kind, 1.0) for kind in "abcd"]
    with warehouse.atomic():
        run_together(
            spark, [partial(warehouse.append, LEVELS, levels(row)) for row in rows]
        )
    assert len(warehouse.locations(LEVELS)) == 4
    warehouse.compact(LEVELS)
    assert len(warehouse.locations(LEVELS)) == 1
    assert stored(warehouse) == rows


def test_reader_sees_write_only_after_commit(spark, tmp_path, levels):
    writer = Warehouse(spark, str(tmp_path))
    reader = Warehouse(spark, str(tmp_path))
    with writer.atomic():
        writer.append(LEVELS, levels((JANUARY, "a", 1.0)))
        assert stored(reader) == []
    assert stored(reader) == [(JANUARY, "a", 1.0)]


def test_writes_do_not_delete_existing_files(warehouse, levels):
    warehouse.replace(LEVELS, levels((JANUARY, "a", 1.0)))
    files = set(Path(warehouse.root.path).rglob("*"))
    warehouse.replace(LEVELS, levels())
    assert files <= set(Path(warehouse.root.path).rglob("*"))


def test_failure_is_logged_with_error_message(warehouse):
    with pytest.raises(ValueError), warehouse.log.run("STAGE", start=JANUARY):
        raise ValueError("no\ninput")
    started, failed = get_logged_events(warehouse, "STAGE")
    assert (started["status"], started["logged_at"]) == ("RUNNING", JANUARY)
    assert (failed["status"], failed["error_message"]) == (
        "FAILED",
        "ValueError: no\ninput",
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(ValueError), cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise ValueError
    assert not df.storageLevel.useDisk


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
