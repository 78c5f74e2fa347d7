"""Submit independent Spark jobs concurrently to use cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run all ``steps`` to completion, then return their results or raise the first failure."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(with_job_properties(step)) for step in steps]
    return [future.result() for future in futures]
