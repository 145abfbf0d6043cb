"""Maintenance of the append-only sales store: topic reconciliation, backfill and compaction.

Two lines are duplicates if all nine fields match under null-safe equality. Heavily duplicated lines
are always grouped by those fields first, so partial aggregation reduces them before the shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import hash_bucket
from tillworks.functions.times import message_time, format_month, utc_month
from tillworks.operators.messages import drop_empty_lines
from tillworks.parallelism import num_shuffle_partitions
from tillworks.schemas import DOUBLE, SOLD_LINE
from tillworks.workspace import materialize_with_metrics

# Hash buckets with more documents per distinct line than this are pre-aggregated before sorting.
MAX_SORTED_COPIES = 1.25

# Documents sorted and written per task: enough to avoid small files, few enough to fit in memory.
MIN_DOCUMENTS_PER_TASK = 50_000
MAX_DOCUMENTS_PER_TASK = 1_000_000


def reconcile(topic_lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Count, per invoice, the line occurrences found only in the topic or only in the store."""
    count_diff = F.col("messages") - F.col("documents")
    status = (
        F.when(F.col("documents") == 0, "topic_only")
        .when(F.col("messages") == 0, "store_only")
        .when((F.col("unstored") == 0) & (F.col("surplus") == 0), "equal")
        .otherwise("different")
    )
    return (
        _count_copies_by_source(topic_lines, documents)
        .filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("documents").alias("documents"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("unstored"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
        )
        .withColumn("status", status)
    )


def find_missing_lines(topic_lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the distinct, non-empty topic lines that have no matching document in the store.

    The store has years more history than the topic; older lines are dropped before the shuffle.
    """
    topic_lines, date_filter = _lines_and_date_filter(drop_empty_lines(topic_lines))
    line_counts = _count_copies_by_source(topic_lines, documents.filter(date_filter))
    return line_counts.filter(F.col("documents") == 0).select(*SOLD_LINE.names)


def compacted(documents: DataFrame) -> DataFrame:
    """Deduplicate non-empty lines, keeping the first and adding ``copies`` and the UTC ``month``.

    A single range shuffle on date co-locates duplicates. ISO strings sort chronologically, so it
    also yields few files per month, while the line hash splits a skewed date across tasks.
    """
    lines, num_rows = _preaggregate_skewed_lines(drop_empty_lines(documents))
    month = format_month(utc_month(message_time(F.col("invoice_date"))))
    range_keys = ("invoice_date", F.xxhash64(*SOLD_LINE.names))
    other_cols = (name for name in SOLD_LINE.names if name != "invoice_date")
    # A window shares its sort with the writer, whereas an aggregation would buffer the rows again.
    dedup_window = Window.partitionBy("month", *range_keys, *other_cols).orderBy(
        "document_id"
    )
    full_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lines.repartitionByRange(
            _num_sort_partitions(documents.sparkSession, num_rows), *range_keys
        )
        .withColumn("month", F.coalesce(month, F.lit("unknown")))
        .select(
            "document_id",
            *SOLD_LINE.names,
            F.sum("copies").over(full_window).alias("copies"),
            "month",
            F.row_number().over(dedup_window).alias("position"),
        )
        .filter(F.col("position") == 1)
        .drop("position")
    )


def _preaggregate_skewed_lines(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return partially deduplicated documents with a ``copies`` column, and an estimated row count.

    Lines are hashed into roughly task-sized buckets, and only heavily duplicated buckets incur
    an aggregation. The estimates affect how a row is processed, never the final result.
    """
    bucket = hash_bucket(
        num_shuffle_partitions(documents.sparkSession), *SOLD_LINE.names
    )
    stats = (
        documents.select(
            bucket.alias("share"), F.xxhash64(*SOLD_LINE.names).alias("line")
        )
        .groupBy("share")
        .agg(
            F.count("*").alias("documents"),
            F.approx_count_distinct("line").alias("lines"),
        )
        .collect()
    )
    skewed_buckets = {
        row.share for row in stats if row.documents > MAX_SORTED_COPIES * row.lines
    }
    aggregated = (
        documents.filter(bucket.isin(skewed_buckets))
        .groupBy(*SOLD_LINE.names)
        .agg(F.min("document_id").alias("document_id"), F.count("*").alias("copies"))
    )
    # Grouping normalises -0.0 to 0.0. Adding zero does the same for the ungrouped rows.
    double_cols = {
        f.name: F.col(f.name) + 0.0 for f in SOLD_LINE if f.dataType == DOUBLE
    }
    ungrouped = documents.filter(~bucket.isin(skewed_buckets)).withColumns(
        {**double_cols, "copies": F.lit(1)}
    )
    num_rows = sum(
        row.lines if row.share in skewed_buckets else row.documents for row in stats
    )
    return aggregated.union(ungrouped.select(*aggregated.columns)), num_rows


def _num_sort_partitions(spark: SparkSession, documents: int) -> int:
    """Choose the partition count for the sort, subject to the per-task document limits.

    Targets twice the shuffle partition count, because ranges are uneven and contain duplicates.
    """
    target = min(
        2 * num_shuffle_partitions(spark), math.ceil(documents / MIN_DOCUMENTS_PER_TASK)
    )
    return max(1, target, math.ceil(documents / MAX_DOCUMENTS_PER_TASK))


def _lines_and_date_filter(topic_lines: DataFrame) -> tuple[DataFrame, Column]:
    """Return the materialized topic lines and a filter excluding documents dated outside them.

    Matching lines have equal date strings and ISO strings sort by time, so no parsing is needed.
    """
    iso_date = F.when(F.substring("invoice_date", 11, 1) == "T", F.col("invoice_date"))
    lines, date_range = materialize_with_metrics(
        topic_lines.select(*SOLD_LINE.names),
        first=F.min(iso_date),
        last=F.max(iso_date),
    )
    return lines, F.coalesce(
        iso_date.between(date_range.first, date_range.last), F.lit(True)
    )


def _count_copies_by_source(topic_lines: DataFrame, documents: DataFrame) -> DataFrame:
    is_stored = F.col("is_stored")
    return (
        topic_lines.select(*SOLD_LINE.names, F.lit(False).alias("is_stored"))
        .union(documents.select(*SOLD_LINE.names, F.lit(True)))
        .groupBy(*SOLD_LINE.names)
        .agg(
            F.count_if(~is_stored).alias("messages"),
            F.count_if(is_stored).alias("documents"),
        )
    )
