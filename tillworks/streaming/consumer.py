"""What all consumers share: triggers, checkpoints, state settings and safe redelivery."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.kernels.arrays import without_close_copies
from tillworks.sources import files
from tillworks.sources.tables import HISTORY_BATCH_ID, Table, UpsertTable
from tillworks.workspace import scratch_scope

TRIGGER_INTERVAL = "5 seconds"

# Late messages count however late they are, so no watermark ever clears the state. It is kept on
# disk and not on the executors' heap, unless the session says otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


class Consumer(ABC):
    """Turns a stream into the rows of ``table``, each micro-batch exactly once.

    Spark delivers a micro-batch again if the query stopped before its checkpoint was written, so
    ``write_batch`` must leave the tables unchanged when it sees a batch id a second time.
    """

    output_mode = "append"

    def __init__(self, table: Table, checkpoint: str) -> None:
        self.table = table
        self.checkpoint = checkpoint

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """The streaming part of the work."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of ``transform``'s output."""
        self.table.append(batch, batch_id)

    def read(self) -> DataFrame:
        """The result so far."""
        return self.table.read()

    def start(
        self,
        stream: DataFrame,
        continuous: bool = False,
        after_write: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint, and run until the stream is drained or, if asked, forever."""
        spark = stream.sparkSession
        last_stored = self.table.last_batch_id()
        has_begun = last_stored not in (None, HISTORY_BATCH_ID)
        if has_begun and not files.glob_paths(spark, self.checkpoint, "offsets/[0-9]*"):
            raise ValueError(
                f"the table holds batches that the checkpoint {self.checkpoint} does not know; "
                "a stream that starts over would be taken for their repetition"
            )

        def deliver(batch: DataFrame, batch_id: int) -> None:
            if has_begun and batch_id <= last_stored:
                # Nothing may need writing, but the state advances only if the batch is computed.
                batch.write.format("noop").mode("append").save()
            with scratch_scope(spark):
                self.write_batch(batch, batch_id)
            if after_write:
                after_write(batch_id)

        trigger = (
            {"processingTime": TRIGGER_INTERVAL}
            if continuous
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream).writeStream.trigger(**trigger).foreachBatch(deliver)
        )
        with _settings_lock, _apply_default_settings(spark, STATE_SETTINGS):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=self.checkpoint
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Consume all that the stream holds now and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


class UpdatingConsumer(Consumer):
    """A consumer whose ``transform`` aggregates, and whose ``UpsertTable`` takes the changes."""

    output_mode = "update"
    table: UpsertTable

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the rows that changed in this micro-batch."""
        self.table.upsert(batch, batch_id)


def drop_local_duplicates(stream: DataFrame) -> DataFrame:
    """Drop equal rows that lie close together in a task. Call this before ``dropDuplicates``.

    On a stream, ``dropDuplicates`` shuffles every copy of a row to the same task. After this
    stateless step, a row that floods the stream leaves each task only once.
    """
    return stream.mapInArrow(without_close_copies, stream.schema)


class _PlannedStop(Exception):
    """Ends a query on purpose during a recovery drill."""


def run_recovery_test(consumer: Consumer, stream: DataFrame) -> DataFrame:
    """Consume the stream with a stop at the worst moment, and return the result.

    The query is ended after its first micro-batch is written but before that is checkpointed. The
    restart gets the same batch again and reads the rest. A last start must find nothing to do.
    """

    def stop(batch_id: int) -> None:
        raise _PlannedStop(f"recovery drill: stopping after batch {batch_id}")

    try:
        consumer.start(stream, after_write=stop).awaitTermination()
    except StreamingQueryException as error:
        if _PlannedStop.__name__ not in str(error):
            raise
    consumer.catch_up(stream)
    return consumer.catch_up(stream)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply the settings that the session lacks. A query copies them when it starts."""
    missing = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
