"""Scratch space for multi-step operators, where each step may shuffle the whole corpus."""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import session_settings
from tillworks.sources import files
from tillworks.workspace import Materializer, scratch_scope

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"
_STEP_SETTINGS = {
    # A step's shuffle files are never read again once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _BATCH_SETTING: _BATCH_BYTES,
}

_lock = threading.Lock()
_active_step_counts: Counter[SparkSession] = Counter()
_restore_stacks: dict[SparkSession, ExitStack] = {}


def prefer_small_batches(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size, unless it has been set explicitly.

    Text data fills Spark's default 64 MB batches, and each task holds several copies off-heap.
    Lazy results are evaluated with the session's settings, so document jobs call this first.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def compact_partitions(summaries: DataFrame) -> DataFrame:
    """Rebalance summary rows, which are much smaller than their source documents.

    This avoids writing one small file per input split.
    """
    return summaries.hint("rebalance", "doc_id")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Open a ``scratch_scope`` that cleans up each step's shuffle files as soon as it finishes."""
    with scratch_scope(spark) as persist, _step_settings(spark):
        yield persist


def load_or_compute(
    spark: SparkSession,
    checkpoint_dir: str,
    origin: str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Load the table from ``checkpoint_dir``, computing and writing it first if it is missing.

    Each attempt writes to a new subdirectory and is committed by publishing a manifest, so partial
    output from interrupted runs is neither read nor deleted. ``origin`` identifies the input; a
    checkpoint written for a different origin raises ``ValueError``.
    """
    manifest_path = f"{checkpoint_dir}/_complete.json"
    if not files.exists(spark, manifest_path):
        attempt = f"attempt-{uuid.uuid4().hex}"
        compute().write.parquet(f"{checkpoint_dir}/{attempt}")
        files.publish_text(
            spark, manifest_path, json.dumps({"origin": origin, "table": attempt})
        )
    manifest = json.loads(files.read_text(spark, manifest_path))
    if manifest["origin"] != origin:
        raise ValueError(
            f"{checkpoint_dir} holds results for {manifest['origin']}, not for {origin}"
        )
    return spark.read.parquet(f"{checkpoint_dir}/{manifest['table']}")


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the step settings, restoring them only when the last concurrent operator exits."""
    with _lock:
        if not _active_step_counts[spark]:
            _restore_stacks[spark] = ExitStack()
            _restore_stacks[spark].enter_context(
                session_settings(spark, _STEP_SETTINGS)
            )
        _active_step_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_step_counts[spark] -= 1
            if not _active_step_counts[spark]:
                del _active_step_counts[spark]
                _restore_stacks.pop(spark).close()
