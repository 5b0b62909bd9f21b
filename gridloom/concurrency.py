"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run jobs concurrently and return results in order. On failure, wait for running jobs, then raise."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
