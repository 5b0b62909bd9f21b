"""Test helpers for writing input tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gridloom.plain_sql import load_statements
from gridloom.sources.inputs import SCHEMAS
from gridloom.sources.warehouse import Warehouse

STATEMENTS = load_statements()

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in SCHEMAS[table].split(","))
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])


class InputFolder:
    def __init__(self, path: str | Path) -> None:
        self.path = str(path)

    def add(self, table: str, rows: Iterable[Mapping]) -> InputFolder:
        """Append a Parquet file with a later mtime than the existing files. Missing columns are null."""
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        temp_file = table_dir / ".landing"
        pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), temp_file)
        os.utime(
            temp_file,
            (temp_file.stat().st_atime, temp_file.stat().st_mtime + part_number),
        )
        temp_file.rename(table_dir / f"part-{part_number:03d}.parquet")
        return self

    def write(self, **tables: Iterable[Mapping]) -> InputFolder:
        """Write all input tables, leaving unspecified tables empty."""
        for table in SCHEMAS:
            self.add(table, tables.get(table, []))
        return self

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(Path(self.path, f"{table}.parquet")).to_pylist()

    def sql(self, statement: str, **overrides: Iterable[Mapping]) -> list[dict]:
        """Query the input tables in DuckDB, substituting the rows of any table in ``overrides``."""
        with duckdb.connect() as connection:
            for path in Path(self.path).glob("*.parquet"):
                if path.stem in SCHEMAS:
                    connection.register(path.stem, pq.read_table(path))
            for table, rows in overrides.items():
                connection.register(
                    table, pa.Table.from_pylist(list(rows), arrow_schema(table))
                )
            return connection.sql(statement).to_arrow_table().to_pylist()

    def expected(self, name: str, **overrides: Iterable[Mapping]) -> list[dict]:
        """Run the library's named reference SQL query and return its rows."""
        return self.sql(STATEMENTS[name], **overrides)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in records(df.select(*columns))), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def select_columns(rows: Iterable[Mapping], columns: Sequence[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def get_logged_events(warehouse: Warehouse, process_name: str) -> list[dict]:
    events = records(warehouse.log.events().orderBy("event_id"))
    return [event for event in events if event["process_name"] == process_name]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order, with a float tolerance of 1e-9."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def floats_last_key(row: dict) -> tuple:
        exact = [None if isinstance(value, float) else value for value in row.values()]
        rounded = [
            float(f"{value:.9g}") if isinstance(value, float) else None
            for value in row.values()
        ]
        return _sort_key(exact + rounded)

    for row, expected_row in zip(
        sorted(actual, key=floats_last_key), sorted(expected, key=floats_last_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)}, expected {list(expected_row)}"
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row}, expected {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Iterable) -> tuple:
    return tuple((value is not None, value) for value in row)
