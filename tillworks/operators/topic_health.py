"""Topic health checks: offset gaps and ingestion latency."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.times import (
    MICROS_PER_SECOND,
    message_time,
    micros_between,
    utc_day,
)
from tillworks.operators.messages import decode_messages
from tillworks.workspace import materialize

OFFSET_BITS = 64
BITS_PER_LEVEL = 16

# Accuracy for percentile_approx: a daily quantile's relative rank error is at most 1 / accuracy.
DELAY_ACCURACY = 2_000


def offset_gaps(messages: DataFrame, bits_per_level: int = BITS_PER_LEVEL) -> DataFrame:
    """Find the missing offset ranges between each topic partition's first and last message.

    Topic partitions are few and huge, so this avoids sorting any of them in full. Adjacent messages
    are compared within blocks of ``2 ** bits_per_level`` offsets. Each block is then reduced to its
    first and last message, and those ranges are compared within successively larger blocks.
    """
    message = F.struct("msg_offset", "logged_at")
    ranges = messages.select(
        "partition_id", message.alias("first"), message.alias("last")
    )
    gaps = []
    for shift in range(bits_per_level, OFFSET_BITS, bits_per_level):
        blocks = ranges.withColumn("block", F.shiftright("first.msg_offset", shift))
        gaps.append(_gaps_within(blocks, "partition_id", "block"))
        ranges = blocks.groupBy("partition_id", "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        if shift == bits_per_level:
            ranges = materialize(ranges)
    return reduce(DataFrame.unionByName, gaps, _gaps_within(ranges, "partition_id"))


def _gaps_within(ranges: DataFrame, *group_cols: str) -> DataFrame:
    prev_message = F.lag("last").over(
        Window.partitionBy(*group_cols).orderBy("first.msg_offset")
    )
    prev_offset = F.col("previous.msg_offset")
    next_offset = F.col("first.msg_offset")
    return (
        ranges.withColumn("previous", prev_message)
        .filter(prev_offset + 1 < next_offset)
        .select(
            "partition_id",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing"),
            F.col("previous.logged_at").alias("logged_before"),
            F.col("first.logged_at").alias("logged_after"),
        )
    )


def daily_delays(messages: DataFrame, accuracy: int = DELAY_ACCURACY) -> DataFrame:
    """Compute the max, p50 and p95 sale-to-topic latency in seconds per UTC ingestion day."""
    delay_micros = micros_between(
        message_time(F.col("invoice_date")), F.col("logged_at")
    )
    quantiles = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (
        decode_messages(messages, ["invoice_date"])
        .withColumn("delay", delay_micros / MICROS_PER_SECOND)
        .groupBy(utc_day(F.col("logged_at")).alias("log_day"))
        .agg(
            F.count("*").alias("messages"),
            F.count("delay").alias("timed"),
            F.max("delay").alias("max_delay"),
            quantiles[0].alias("p50_delay"),
            quantiles[1].alias("p95_delay"),
        )
    )
