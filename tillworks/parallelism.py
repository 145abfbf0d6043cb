"""Helpers for choosing partition counts and running Spark jobs concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that is expensive relative to its input size.

    Passing an explicit count stops adaptive query execution from coalescing the small partitions.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def task_count(
    spark: SparkSession, total_work: float, min_per_task: float, max_per_task: float
) -> int:
    """Return a task count of one per core, adjusted for the minimum and maximum work per task."""
    num_cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(total_work / max_per_task)
    if min_tasks > num_cores:
        return math.ceil(min_tasks / num_cores) * num_cores
    return max(1, min_tasks, min(num_cores, math.ceil(total_work / min_per_task)))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent steps in threads, under the caller's job group; return results in order."""
    with ThreadPoolExecutor(at_once or max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
