"""Reader and writer options for a lossless round trip in each file format."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# RFC 4180 with a header. A null is an empty field; the empty string is a pair of quotes.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
CSV_ROWS_PER_FILE = 2_000_000


def write_options(file_format: str, df: DataFrame) -> dict[str, str]:
    """Return the options for writing ``df`` as 'csv', 'json' or 'parquet'."""
    if file_format == "csv":
        return {**_CSV_OPTIONS, "maxRecordsPerFile": str(CSV_ROWS_PER_FILE)}
    if file_format == "json":
        return {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    # Dictionary encoding is not worth the write time for high-cardinality measurement columns.
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }


def read_options(file_format: str) -> dict[str, str]:
    """Return the options for reading files written with :func:`write_options`."""
    if file_format == "csv":
        # Spark reads empty fields as null, as well as quoted fields that equal nullValue. A random
        # sentinel that appears in no file preserves quoted empty strings.
        return {
            **_CSV_OPTIONS,
            "multiLine": "true",
            "nullValue": uuid.uuid4().hex,
            "mode": "FAILFAST",
        }
    if file_format == "json":
        return {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}
    return {}
