"""The sales topic: keyed messages that a batch job publishes and a stream consumes."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillworks.parallelism import task_count
from tillworks.schemas import STRING, TIMESTAMP, TOPIC_MESSAGE, build_schema
from tillworks.sources import files
from tillworks.sources.tables import write_and_count

DEFAULT_BATCH_SIZE = 100_000

# A micro-batch is one file, unless it is larger than one task should read.
_MAX_ROWS_PER_FILE = 1_000_000
_MESSAGES_PER_TASK = (10_000, 1_000_000)
_FILE_MESSAGE_SCHEMA = build_schema(
    logged_at=TIMESTAMP, msg_key=STRING, msg_value=STRING
)


class Topic(Protocol):
    """An append-only log of ``(msg_key, msg_value)`` messages."""

    def publish(self, messages: DataFrame) -> int:
        """Append the messages to the topic and return the message count."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of ``TOPIC_MESSAGE`` rows, starting from the earliest offset."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current messages as a batch DataFrame of ``TOPIC_MESSAGE`` rows."""


@dataclass(frozen=True)
class FileQueue:
    """A directory of Parquet files, streamed in micro-batches of at most ``batch_size`` rows.

    Each file is read by one task, but decoding costs far more than reading. Large micro-batches
    are therefore repartitioned, using hash partitioning so that retries are deterministic.
    """

    path: str
    batch_size: int = DEFAULT_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    @property
    def _files_per_batch(self) -> int:
        return math.ceil(self.batch_size / _MAX_ROWS_PER_FILE)

    def put(self, df: DataFrame) -> None:
        """Append rows to the queue."""
        writer = df.write.option(
            "maxRecordsPerFile", self.batch_size // self._files_per_batch
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(self.path)

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a stream of all existing and future rows in the queue."""
        return self._dealt_out(self._scan(spark, schema))

    def replay(self, archive: DataFrame) -> DataFrame:
        """Replay an archive as a stream. It is enqueued only once, so a restart can resume."""
        spark = archive.sparkSession
        if not files.exists(spark, f"{self.path}/_SUCCESS"):
            if files.glob_paths(spark, self.path, "*.parquet"):
                raise FileExistsError(
                    f"{self.path} holds an unfinished replay; use a new folder"
                )
            self.put(archive)
        return self.stream(spark, archive.schema)

    def _scan(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        return reader.parquet(self.path)

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        num_tasks = task_count(df.sparkSession, self.batch_size, *_MESSAGES_PER_TASK)
        return (
            df.repartition(num_tasks, *df.columns)
            if num_tasks > self._files_per_batch
            else df
        )


class FileTopic(FileQueue):
    """A file-backed topic for deployments without a message broker.

    Each file is one topic partition, and a message's offset is its row index in that file.
    """

    def publish(self, messages: DataFrame) -> int:
        """Append the messages as new files and return the message count."""
        records = messages.select(
            F.current_timestamp().alias("logged_at"), "msg_key", "msg_value"
        )
        return write_and_count(records, self.put)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offset."""
        return self._dealt_out(
            _with_file_offsets(self._scan(spark, _FILE_MESSAGE_SCHEMA))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current messages as a batch DataFrame."""
        return _with_file_offsets(
            spark.read.schema(_FILE_MESSAGE_SCHEMA).parquet(self.path)
        )


def _with_file_offsets(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.xxhash64("_metadata.file_name").alias("partition_id"),
        F.col("_metadata.row_index").alias("msg_offset"),
        *_FILE_MESSAGE_SCHEMA.names,
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    batch_size: int = DEFAULT_BATCH_SIZE
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def write_options(self) -> dict[str, str]:
        """Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @property
    def read_options(self) -> dict[str, str]:
        """Kafka source options for reading from the earliest offset, skipping expired offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.batch_size),
            **self.options,
        }

    def publish(self, messages: DataFrame) -> int:
        """Publish the messages and return their count. Task retries may produce duplicates."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.write_options).save()
        return messages.count()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest retained offset."""
        return self._load(
            spark.readStream, task_count(spark, self.batch_size, *_MESSAGES_PER_TASK)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the retained messages as a batch DataFrame."""
        return self._load(spark.read, spark.sparkContext.defaultParallelism)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, min_partitions: int
    ) -> DataFrame:
        """Load the topic, split by offset range so that hot partitions are read in parallel."""
        options = {"minPartitions": str(min_partitions), **self.read_options}
        return from_kafka_records(reader.load(format="kafka", **options))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``TOPIC_MESSAGE`` schema."""
    columns = ("partition", "offset", "timestamp", "key", "value")
    return records.select(
        *(
            F.col(src).cast(dst.dataType).alias(dst.name)
            for src, dst in zip(columns, TOPIC_MESSAGE)
        )
    )
