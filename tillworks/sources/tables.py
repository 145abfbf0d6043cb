"""Output tables with exactly-once batch writes on any Hadoop file system.

Every write goes to a new directory of Parquet files, a *run*. A batch is committed by publishing a
small manifest, its *version*, which lists the runs that make up the table after that batch. Partial
writes are therefore never visible, a redelivered batch is stored once, and nothing is ever
overwritten or deleted. A table supports one writer at a time.

Compaction is size-tiered: recent runs are merged once enough accumulate, and an older run is
included only when the newer ones are large enough relative to it. Reads therefore open few
directories, and a row is rewritten only when its run grows by a multiple.
"""

import io
import json
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import PurePosixPath
from typing import ClassVar, NamedTuple, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.schemas import BIGINT, STRING, build_schema
from tillworks.sources import files

# Batch id for historical rows loaded before the stream starts. Streaming batch ids start at 0.
HISTORY_BATCH_ID = -1

# Manifests are nested by batch id rounded down to these steps, to keep directory listings short.
_VERSION_STEPS = (100_000, 100, 1)


class Table(Protocol):
    """Interface for an output table that jobs append to."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append the rows as one batch and return the row count."""

    def read(self) -> DataFrame:
        """Read all rows of the table."""

    def read_with_batch_ids(self) -> DataFrame:
        """Read all rows, with their ``batch_id`` if the table tracks it."""

    def last_batch_id(self) -> int | None:
        """Return the highest committed batch id, if known."""


def single_row(spark: SparkSession, schema: StructType, **values: object) -> DataFrame:
    """Build one row of literals, with nulls for omitted fields. It needs no Python worker."""
    columns = (
        F.lit(values.get(col.name)).cast(col.dataType).alias(col.name) for col in schema
    )
    return spark.range(0, 1, numPartitions=1).select(*columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as empty."""
    return single_row(spark, schema).limit(0)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with nulls."""
    columns = {name: F.col(name) for name in rows.columns}
    return rows.select(
        *(
            columns.get(col.name, F.lit(None)).cast(col.dataType).alias(col.name)
            for col in schema
        )
    )


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Pass the rows to ``write`` and return the row count without recomputing them.

    Use this only with Spark's file formats. Some connectors execute the DataFrame as a separate
    query, so the observed count would never be reported.
    """
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


class _Run(NamedTuple):
    folder: str
    rows: int


def _run_folder(label: str) -> str:
    return f"run={label}_{uuid.uuid4().hex}"


class _Version(NamedTuple):
    batch_id: int | None
    batch: _Run | None
    runs: list[_Run]


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table that is appended to or fully replaced by batches with increasing ids."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = field(default=(), kw_only=True)
    runs_per_merge: int = field(default=16, kw_only=True)

    # A run with this many rows already has well-sized files and needs no further compaction.
    _FULL_RUN: ClassVar[float] = 50_000_000

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append the rows unless the batch is already committed, and return its row count.

        ``batch_id`` defaults to the next id in sequence.
        """
        return self._commit(
            partial(self._write_batch, rows), batch_id, keeps_earlier=True
        )

    def append_row(
        self, values: Mapping[str, object], batch_id: int | None = None
    ) -> None:
        """Like ``append``, for one row of an unpartitioned log table. Runs no Spark job."""
        self._commit(partial(self._write_row, values), batch_id, keeps_earlier=True)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Like ``append``, but replace all existing rows and return the table."""
        self._commit(partial(self._write_batch, rows), batch_id, keeps_earlier=False)
        return self.read()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot after batch ``as_of``."""
        return self.read_with_batch_ids(as_of).drop("batch_id")

    def read_with_batch_ids(self, as_of: int | None = None) -> DataFrame:
        """Like ``read``, but include the ``batch_id`` that wrote each row."""
        runs = self._latest(as_of).runs
        return self._resolve(self._load(runs), len(runs))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the table's rows written by one batch, or no rows if it is not committed."""
        runs = self._latest().runs
        version = self._version(batch_id)
        if not version or version.batch in runs:
            return self._load([version.batch] if version else []).drop("batch_id")
        return self._load(runs).where(F.col("batch_id") == batch_id).drop("batch_id")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, self._version_path(batch_id))

    def last_batch_id(self) -> int | None:
        """Return the highest committed batch id, or ``None`` for a new table."""
        return self._latest().batch_id

    def superseded_folders(self) -> list[str]:
        """List run directories unreferenced by the latest version, for cleanup between writes."""
        active_folders = {run.folder for run in self._latest().runs}
        folders = files.glob_paths(self.spark, self.path, "run=*")
        return [
            folder
            for folder in folders
            if PurePosixPath(folder).name not in active_folders
        ]

    def _commit(
        self, write: Callable[[str], _Run], batch_id: int | None, keeps_earlier: bool
    ) -> int:
        last_id, _, runs = self._latest()
        if batch_id is None:
            batch_id = 0 if last_id is None else last_id + 1
        if last_id is not None and batch_id <= last_id:
            if committed_version := self._version(batch_id):
                return committed_version.batch.rows
            raise ValueError(
                f"batch {batch_id} comes too late: {self.path} holds batch {last_id}"
            )
        batch = write(str(batch_id))
        runs = [run for run in [*(runs if keeps_earlier else ()), batch] if run.rows]
        manifest = json.dumps({"batch": batch, "runs": self._merge_newest(runs)})
        files.publish_text(self.spark, self._version_path(batch_id), manifest)
        return batch.rows

    @property
    def _outgrowth(self) -> int:
        """Minimum ratio of newer rows to a run's own rows for compaction to start at that run.

        Compacting appended rows only reduces directories and blocks the next batch, so it is rare.
        """
        return self.runs_per_merge // 2

    def _merge_newest(self, runs: list[_Run]) -> list[_Run]:
        merge_start = len(runs)
        for start in reversed(range(len(runs) - self.runs_per_merge + 1)):
            oldest_size, *newer_sizes = (run.rows for run in runs[start:])
            if (
                oldest_size > sum(newer_sizes)
                or max(oldest_size, *newer_sizes) >= self._FULL_RUN
            ):
                break
            if oldest_size * self._outgrowth <= sum(newer_sizes):
                merge_start = start
        if not (runs_to_merge := runs[merge_start:]):
            return runs
        merged = self._resolve(self._load(runs_to_merge), len(runs_to_merge))
        return [*runs[:merge_start], self._write(merged, "merged")]

    def _resolve(self, rows: DataFrame, num_runs: int) -> DataFrame:
        """Return the current rows among those loaded from ``num_runs`` runs; by default, all."""
        return rows

    def _write(self, rows: DataFrame, label: str) -> _Run:
        def write_parquet(df: DataFrame) -> None:
            df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")

        folder = _run_folder(label)
        return _Run(folder, write_and_count(rows, write_parquet))

    def _write_batch(self, rows: DataFrame, label: str) -> _Run:
        return self._write(rows.select(*self.schema.names), label)

    def _write_row(self, values: Mapping[str, object], label: str) -> _Run:
        folder, buffer = _run_folder(label), io.BytesIO()
        pq.write_table(
            pa.Table.from_pylist([values], to_arrow_schema(self.schema)), buffer
        )
        files.write_bytes(
            self.spark, f"{self.path}/{folder}/row.parquet", buffer.getvalue()
        )
        return _Run(folder, 1)

    def _load(self, runs: Sequence[_Run]) -> DataFrame:
        schema = build_schema(self.schema, batch_id=BIGINT)
        if not runs:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(build_schema(schema, run=STRING)).option(
            "basePath", self.path
        )
        rows = reader.parquet(*(f"{self.path}/{run.folder}" for run in runs))
        # Only merged runs store batch ids in their files; other runs have the id in their path.
        path_batch_id = F.substring_index("run", "_", 1).try_cast(BIGINT)
        return rows.select(
            *self.schema.names, F.coalesce("batch_id", path_batch_id).alias("batch_id")
        )

    def _version_path(self, batch_id: int) -> str:
        segments = (f"{batch_id // step * step}.version" for step in _VERSION_STEPS)
        return "/".join([self.path, "_versions", *segments])

    def _version(self, batch_id: int) -> _Version | None:
        if not self.has_batch(batch_id):
            return None
        manifest = json.loads(files.read_text(self.spark, self._version_path(batch_id)))
        return _Version(
            batch_id, _Run(*manifest["batch"]), [_Run(*run) for run in manifest["runs"]]
        )

    def _latest(self, as_of: int | None = None) -> _Version:
        def iter_ids_desc(folder: str, depth: int) -> Iterator[int]:
            paths = files.glob_paths(self.spark, folder, "*.version")
            for first_id in sorted(
                (int(PurePosixPath(path).stem) for path in paths), reverse=True
            ):
                if as_of is None or first_id <= as_of:
                    child_path = f"{folder}/{first_id}.version"
                    yield from (
                        iter_ids_desc(child_path, depth - 1) if depth else [first_id]
                    )

        batch_id = next(
            iter_ids_desc(f"{self.path}/_versions", len(_VERSION_STEPS) - 1), None
        )
        return _Version(None, None, []) if batch_id is None else self._version(batch_id)


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table in which a batch replaces all earlier rows with the same ``keys``.

    An upsert writes only the changed rows; reads and compactions resolve the latest rows per key.
    With a ``version`` column, its highest value takes precedence regardless of arrival order.
    """

    keys: Sequence[str]
    version: str | None = None

    # Compaction removes superseded rows, so it benefits runs of any size.
    _FULL_RUN: ClassVar[float] = math.inf

    @property
    def _outgrowth(self) -> int:
        """Compact early, because superseded rows slow down every read."""
        return 1

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Insert rows for new keys, replace rows for existing keys, and return the row count."""
        return self.append(rows, batch_id)

    def compact(self) -> DataFrame:
        """Merge all runs into one, which can be read without a shuffle; return the table.

        This consumes a batch id, so do not use it on a table whose batch ids come from a stream.
        """
        return (
            self.replace(self.read()) if len(self._latest().runs) > 1 else self.read()
        )

    def read_matching(
        self, keys_df: DataFrame, where: Column | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Like ``read``, but only for rows that satisfy ``where`` and match a row of ``keys_df``.

        Both filters are applied before resolving the latest rows per key. If a superseded row
        passes them, the rows that replaced it must pass too, or the stale row is returned.
        """
        runs = self._latest(as_of).runs
        rows = self._load(runs) if where is None else self._load(runs).where(where)
        conditions = [rows[name].eqNullSafe(keys_df[name]) for name in keys_df.columns]
        return self._resolve(
            rows.join(keys_df, conditions, "left_semi"), len(runs)
        ).drop("batch_id")

    def _resolve(self, rows: DataFrame, num_runs: int) -> DataFrame:
        if num_runs < 2:
            return rows
        precedence = (
            F.struct(self.version, "batch_id") if self.version else F.col("batch_id")
        )
        is_latest = precedence == F.max(precedence).over(Window.partitionBy(*self.keys))
        return rows.withColumn("_wins", is_latest).where("_wins").drop("_wins")


@dataclass(frozen=True)
class ConnectorTable:
    """A table backed by any Spark data source, such as a document store.

    A redelivered micro-batch is written twice, unless the connector is configured to
    upsert by key; ``(partition_id, msg_offset)`` is a suitable key for the sales store.
    ``max_writers`` limits the number of concurrent write tasks, and therefore connections.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str]
    max_writers: int | None = None

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append the rows through the connector and return the row count."""
        rows.persist()
        try:
            row_count = rows.count()
            output_df = rows.coalesce(self.max_writers) if self.max_writers else rows
            output_df.write.format(self.format).options(**self.options).mode(
                "append"
            ).save()
        finally:
            rows.unpersist()
        return row_count

    def read(self) -> DataFrame:
        """Read all rows through the connector."""
        return self.spark.read.format(self.format).options(**self.options).load()

    def read_with_batch_ids(self) -> DataFrame:
        """Read all rows, with a null ``batch_id``."""
        return self.read().withColumn("batch_id", F.lit(None).cast(BIGINT))

    def last_batch_id(self) -> None:
        """Return ``None``, since connectors do not track batch ids."""
        return None
