"""Generic column expression helpers shared by the domain rules."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first matching rule (CASE WHEN). Null conditions are treated as false."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, F.when(*first)).otherwise(
        otherwise
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum_of(F.when(condition, 1).otherwise(0) for condition in conditions)


def or_else(value: Column | str, default: Any) -> Column:
    return F.coalesce(value, F.lit(default))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return first_match([(value < low, low), (value > high, high)], value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)


def percentage(numerator: Column, denominator: Column) -> Column:
    return ratio(numerator, denominator) * 100


def yes_no(condition: Column) -> Column:
    """Convert a condition to the 'Yes'/'No' flag used in dimension tables."""
    return F.when(condition, "Yes").otherwise("No")


def business_key(*parts: Column | str) -> Column:
    """Build a business key by joining the non-null parts with underscores."""
    return F.concat_ws("_", *parts)


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 32-character MD5 hex digest of the columns for change detection.

    Serializing to JSON disambiguates nulls, empty strings and separators inside values.
    """
    return F.md5(F.to_json(F.struct(*sorted(columns)), {"ignoreNullFields": "false"}))
