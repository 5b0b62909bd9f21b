"""Strict parsers for raw text. Malformed input yields null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"\A[\d.eE+-]++\z"
_DATE = r"\A\d{4}-\d\d-\d\d\z"
_DATE_TIME = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d:\d\d)?\z"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept 'NaN', 'Infinity' and '1d'."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < math.inf), number)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Seconds and the offset are optional."""
    local_ts = F.regexp_extract(text, _DATE_TIME, 1).try_cast("timestamp_ntz")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(has_offset, local_ts - offset).otherwise(local_ts)


def parse_json(text: Column, schema: str) -> Column:
    """Parse a JSON object using ``schema``; fields with mismatched types become null.

    ``from_json`` stops at the closing brace. Validating the text as a single-element array
    also rejects payloads with trailing content.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(is_single_value, F.from_json(text, schema, _STRICT_JSON))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    Predicate pushdown inlines a projected expression into every pushed filter, which would
    reparse a document for each one. The optimizer cannot push these filters through a generator.
    """
    return F.explode(F.array(expr))
