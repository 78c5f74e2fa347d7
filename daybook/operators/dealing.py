"""Scale the number of shuffle partitions with table size to keep per-task memory bounded.

By default, Spark sizes tasks by compressed bytes, but rows of keys and amounts need many times that memory to sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from daybook.settings import TASK_ROWS


def required_task_count(spark: SparkSession, size: int) -> int | None:
    """Return the number of tasks needed for ``size`` rows, or None if the default parallelism is enough."""
    num_tasks = ceil(size / TASK_ROWS.of(spark))
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def deal(
    rows: DataFrame, keys: Sequence[str], tasks: int | None, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions. If ``tasks`` is None, Spark chooses the count."""
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    return repartition(tasks, *keys) if tasks else repartition(*keys)
