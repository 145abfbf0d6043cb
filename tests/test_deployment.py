"""Tests for cluster deployment: self-contained task serialization and core-based parallelism."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tillworks.kernels import arrays, least_squares, pair_counts, scoring
from tillworks.operators.als_settings import AlsSettings
from tillworks.parallelism import run_concurrently, task_count


def test_kernels_unpickle_without_package_installed():
    kernels = [
        arrays.without_close_copies,
        least_squares.make_fused_solver("customer_id", "stock_code", 0.01),
        least_squares.make_solver("stock_code", 0.01),
        pair_counts.make_band_reducer(4, 2, pair_counts.top_k_selector(1, cosine=True)),
        scoring.make_tile_scorer(
            scoring.SearchSettings(1, cosine=False, skip_self=False)
        ),
    ]
    script = "import pickle, sys; sys.modules['tillworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(kernels), check=True
    )


def test_task_count_bounds_work_per_task_and_rounds_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    workloads = (0, 10, 50 * cores, 100 * cores + 1)
    assert [task_count(spark, workload, 10, 100) for workload in workloads] == [
        1,
        1,
        cores,
        2 * cores,
    ]


def test_run_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "sales")
    try:
        results = run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [3, "sales"]
    with pytest.raises(ValueError, match="rank must be positive"):
        run_concurrently(spark, spark.range(3).count, lambda: AlsSettings(rank=0))
