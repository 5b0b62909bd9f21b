"""Fault injection helpers that fail a job or its tasks mid-run."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark import TaskContext
from pyspark.sql import DataFrame


class InjectedFailure(Exception):
    pass


def stop(*arguments: object) -> None:
    raise InjectedFailure("stopped by the test")


def fail_after(num_calls: int, func: Callable) -> Callable:
    """Wrap ``func`` to raise ``InjectedFailure`` after call number ``num_calls`` completes."""
    call_counter = count(1)

    def wrapper(*arguments: object, **kwargs: object) -> object:
        result = func(*arguments, **kwargs)
        if next(call_counter) == num_calls:
            stop()
        return result

    return wrapper


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged; each task fails once after emitting them, then succeeds on retry."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)
