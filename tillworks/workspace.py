"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame to a table that outlives a ``scratch_scope``, and returns that table.
Materializer = Callable[[DataFrame], DataFrame]

_workspaces: dict[tuple[str, str | None], str] = {}
_workspaces_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique workspace path, cleaned up when the current scope or the application ends."""
    return (
        f"{_scope.get() or get_or_create_workspace(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Materializer]:
    """Redirect this thread's scratch data to a temporary directory that is deleted on exit.

    Yields a variant of ``materialize`` for results that must outlive the scope.
    """
    outer_context = copy_context()
    with files.temporary_folder(spark, new_scratch_path(spark, "scope")) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield lambda rows: outer_context.copy().run(materialize, rows)
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the workspace and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics: a join broadcasts the table only if it is under the broadcast
    threshold, and otherwise reshuffles it, which lets adaptive query execution handle skewed keys.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and also return the named aggregates observed during the write."""
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metric_cols)), Row(**observation.get)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count."""
    df, metrics = materialize_with_metrics(rows, size=F.count("*"))
    return df, metrics.size


def get_or_create_workspace(spark: SparkSession) -> str:
    """The application's own folder below ``spark.checkpoint.dir``, created on first use."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _workspaces_lock:
        if key not in _workspaces:
            _workspaces[key] = _create_workspace(spark, checkpoint_dir)
        return _workspaces[key]


def get_fallback_dir(master: str) -> str:
    """Return the system temp directory, which is only usable when Spark runs locally."""
    if master != "local" and not master.startswith(("local[", "local-cluster[")):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _create_workspace(spark: SparkSession, checkpoint_dir: str | None) -> str:
    sc = spark.sparkContext
    parent_dir = checkpoint_dir or sc.getCheckpointDir() or get_fallback_dir(sc.master)
    workspace_dir = f"{parent_dir.rstrip('/')}/tillworks-{uuid.uuid4().hex}"
    files.make_application_folder(spark, workspace_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{workspace_dir}/checkpoints")
    return workspace_dir
