"""Distributed ranking that avoids shuffling a whole table or group into one partition."""

import math
from collections.abc import Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillworks.workspace import materialize

# Default number of rows in a top-k list.
LIST_LENGTH = 10

Ordering = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, order_by: Ordering, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, per group or overall, with a 1-based ``position``.

    Spark also applies the limit map-side before the shuffle, so even a heavily skewed group
    contributes at most ``k`` rows per task.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_row_index(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Add a contiguous, 0-based ``row_index``. The result is materialized and cheap to reread.

    Rows are range-partitioned evenly, then sorted and numbered within each partition. Only the
    partition sizes and first row ids are collected, to compute each partition's offset.
    """
    sorted_df, spans = _range_partition_and_sort(df, order_by)
    offsets = np.zeros(spans[-1]["_range"] + 1 if spans else 1, dtype=np.int64)
    rows_before = 0
    for span in spans:
        offsets[span["_range"]] = rows_before - span.first_serial
        rows_before += span.size
    row_index = F.col("_serial") + F.get(F.lit(offsets), "_range")
    return sorted_df.select(*df.columns, row_index.alias("row_index"))


def rows_at_quantiles(
    df: DataFrame,
    order_by: Ordering,
    probabilities: Sequence[float],
    within: Sequence[str],
) -> DataFrame:
    """For each probability ``p``, return row ``floor(p * (n - 1))`` of every group of ``n`` rows.

    Groups can be any size, but there must be few of them. A row selected by multiple
    probabilities is returned once for each.
    """
    sorted_df, spans = _range_partition_and_sort(df, order_by, within)
    row_ids = []
    for _, group in groupby(spans, key=lambda span: [span[name] for name in within]):
        group_spans = list(group)
        last_index = sum(span.size for span in group_spans) - 1
        row_ids += [
            _row_id_at(group_spans, math.floor(p * last_index)) for p in probabilities
        ]
    return (
        sorted_df.filter(F.col("_serial").isin(row_ids))
        .withColumn("_wanted", F.explode(F.lit(np.array(row_ids, dtype=np.int64))))
        .filter(F.col("_serial") == F.col("_wanted"))
        .select(*df.columns)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Ordering, within: Sequence[str] = ()
) -> tuple[DataFrame, list[Row]]:
    """Return the sorted rows, with partition id ``_range`` and row id ``_serial``, and their spans.

    A span is one group's rows in one partition, so there are fewer spans than groups plus shuffle
    partitions. Rows are materialized first because recomputing would resample the range boundaries.
    """
    sort_keys = [*within, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    spans = sorted_df.groupBy(*within, "_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    return sorted_df, sorted(spans.collect(), key=lambda span: span.first_serial)


def _row_id_at(spans: Sequence[Row], index: int) -> int:
    for span in spans:
        if index < span.size:
            return span.first_serial + index
        index -= span.size
    raise ValueError("a share must lie between 0 and 1")
