"""Consumers that load the sales store with unfiltered, validated or deduplicated messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import any_of
from tillworks.functions.numbers import sum_amounts, sum_counts
from tillworks.functions.times import message_time
from tillworks.operators.messages import decode_messages, drop_empty_lines
from tillworks.schemas import (
    BIGINT,
    LOG_POSITION,
    SOLD_LINE,
    STORED_MESSAGE,
    STRING,
    build_schema,
)
from tillworks.sources.tables import BatchTable, Table
from tillworks.streaming.consumer import Consumer, drop_local_duplicates

log = logging.getLogger(__name__)


class BatchLog:
    """Tracks each micro-batch's record count and a running total that survives restarts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(
            spark, path, build_schema(records=BIGINT, running_total=BIGINT)
        )
        self._total_after = {-1: 0}

    def add(self, batch_id: int, record_count: int) -> int:
        """Log a batch, unless it is already logged, and return the running total."""
        total = record_count + self._running_total(batch_id - 1)
        self.table.append_row(
            {"records": record_count, "running_total": total}, batch_id
        )
        self._total_after = {batch_id: total}
        return total

    def summary(self) -> DataFrame:
        """Return one row: record count, last running total, non-empty batches, max batch size."""
        return self.table.read_with_batch_ids().agg(
            sum_counts(F.col("records")).alias("records"),
            F.coalesce(F.max_by("running_total", "batch_id"), F.lit(0)).alias(
                "running_total"
            ),
            F.count_if(F.col("records") > 0).alias("batches"),
            F.coalesce(F.max("records"), F.lit(0)).alias("largest_batch"),
        )

    def _running_total(self, batch_id: int) -> int:
        if batch_id in self._total_after:
            return self._total_after[batch_id]
        entry = self.table.read_batch(batch_id).first()
        return entry.running_total if entry else 0


class StoreLoader(Consumer):
    """Appends one record per message, even if malformed or duplicated, and logs the counts."""

    def __init__(self, store: Table, batch_log: BatchLog, checkpoint: str) -> None:
        super().__init__(store, checkpoint)
        self.batch_log = batch_log

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "StoreLoader":
        """Create a loader with its store, batch log and checkpoint under ``folder``."""
        store = BatchTable(spark, f"{folder}/sales", STORED_MESSAGE)
        return cls(
            store, BatchLog(spark, f"{folder}/batch_log"), f"{folder}/checkpoint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Decode the messages."""
        return decode_messages(stream).select(*STORED_MESSAGE.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch and log its record count."""
        record_count = self.table.append(batch_df, batch_id)
        total = self.batch_log.add(batch_id, record_count)
        log.info(
            "stored batch %d: %d messages, %d in total", batch_id, record_count, total
        )


def get_partition_totals(store: DataFrame) -> DataFrame:
    """Summarize each topic partition. Equal row and distinct offset counts mean no duplicates."""
    return store.groupBy("partition_id").agg(
        F.count("*").alias("documents"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        sum_amounts(F.col("total_amount")).alias("total_amount"),
    )


class ValidatingLoader(Consumer):
    """Appends valid line items to the store and quarantines invalid messages with a reason."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        store = BatchTable(spark, f"{folder}/sales", STORED_MESSAGE)
        super().__init__(store, f"{folder}/checkpoint")
        schema = build_schema(
            LOG_POSITION, msg_key=STRING, msg_value=STRING, reason=STRING
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Decode the messages and tag each with its first validation failure, if any."""
        reason = (
            F.when(~F.col("well_formed"), "malformed")
            .when(
                any_of(F.col(name).isNull() for name in SOLD_LINE.names),
                "missing_field",
            )
            .when(message_time(F.col("invoice_date")).isNull(), "bad_date")
            .when((F.col("quantity") <= 0) | (F.col("unit_price") <= 0), "not_positive")
            .when(~F.equal_null("msg_key", "invoice_no"), "wrong_key")
        )
        return (
            decode_messages(stream)
            .withColumn("reason", reason)
            .withColumn(
                "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route rows to the store or the quarantine, caching the batch to decode it only once."""
        batch_df.persist()
        try:
            self.table.append(batch_df.filter(F.col("reason").isNull()), batch_id)
            self.quarantine.append(
                batch_df.filter(F.col("reason").isNotNull()), batch_id
            )
        finally:
            batch_df.unpersist()


class DeduplicatingLoader(Consumer):
    """Stores each distinct line item once, no matter how late its duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            BatchTable(spark, f"{folder}/sales", SOLD_LINE), f"{folder}/checkpoint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Deduplicate line items, keeping the first. State holds one SHA-256 digest per item."""
        line_items = drop_empty_lines(decode_messages(stream)).select(*SOLD_LINE.names)
        # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
        amounts = {name: F.col(name) + 0.0 for name in ("unit_price", "total_amount")}
        digest = F.unhex(F.sha2(F.to_json(F.struct(*SOLD_LINE.names)), 256))
        return (
            drop_local_duplicates(line_items.withColumns(amounts))
            .withColumn("digest", digest)
            .dropDuplicates(["digest"])
            .drop("digest")
        )
