"""Quartiles of the customer RFM measures.

A value's quartile is 1 plus the number of the three boundaries strictly below it. An interpolated
boundary falls between two adjacent observed values, so comparing against the lower one gives the
same quartiles without any arithmetic on amounts.

Tied recency and monetary values share a quartile. Frequency has so many ties that this could leave
quartiles empty, so frequency ties are broken by customer id.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import join_summary
from tillworks.operators.ranking import with_row_index, rows_at_quantiles

MEASURES = ("recency", "frequency", "monetary")
QUARTILE_PROBABILITIES = (0.25, 0.5, 0.75)

# An approximate boundary has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def quartile(measure: str) -> Column:
    """Return a customer's quartile for ``measure``. The boundaries must already be joined in."""
    key = _sort_key(measure)
    boundaries = F.col(f"{measure}_edges")
    num_below = sum(
        (F.get(boundaries, i) < key).cast("int")
        for i in range(len(QUARTILE_PROBABILITIES))
    )
    return F.when(F.col(measure).isNotNull(), 1 + num_below)


def exact_boundaries(measures: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute all boundaries in one distributed sort, one row per group. Assumes few groups."""
    keys = F.posexplode(F.array(*map(_sort_key, MEASURES))).alias("measure", "key")
    unpivoted = (
        measures.select(*group_cols, "customer_id", keys)
        .select(*group_cols, "measure", "key.*", "customer_id")
        .dropna(subset=["value"])
    )
    # Adding customer id to the sort key lets a skewed value span multiple range partitions.
    boundaries = rows_at_quantiles(
        unpivoted,
        ["value", "customer_id"],
        QUARTILE_PROBABILITIES,
        [*group_cols, "measure"],
    )

    def collect_boundaries(index: int, name: str) -> Column:
        key = F.when(F.col("measure") == index, F.struct("value", "tiebreak"))
        return F.sort_array(F.collect_list(key)).alias(f"{name}_edges")

    return boundaries.groupBy(*group_cols).agg(
        *(collect_boundaries(*measure) for measure in enumerate(MEASURES))
    )


def approximate_boundaries(measures: DataFrame) -> DataFrame:
    """Estimate the boundaries of all measures as a single row, without a global sort.

    Recency and monetary value use quantile sketches. A sketch holds single doubles and cannot
    order by frequency and 64-bit id, so frequency boundaries come from value counts instead.
    """

    def sketch_boundaries(name: str) -> Column:
        values = F.percentile_approx(name, QUARTILE_PROBABILITIES, SKETCH_ACCURACY)
        return F.transform(values, lambda value: _key_struct(value, F.lit(0)))

    sketches = (
        sketch_boundaries(name).alias(f"{name}_edges")
        for name in ("recency", "monetary")
    )
    return join_summary(measures.agg(*sketches), _frequency_boundaries(measures))


def _frequency_boundaries(measures: DataFrame) -> DataFrame:
    """Find each boundary's frequency from value counts, and its id by sorting the tied customers.

    The counts are safe to collect: ``n`` distinct frequencies require ``n * (n - 1) / 2`` invoices.
    """
    counts = dict(sorted(measures.groupBy("frequency").count().collect()))
    frequencies = list(counts)
    offsets = [0, *accumulate(counts.values())]
    ranks = [
        math.floor(p * (offsets[-1] - 1)) for p in QUARTILE_PROBABILITIES if counts
    ]
    groups = [bisect_right(offsets, rank) - 1 for rank in ranks]
    boundary_freqs = {frequencies[group] for group in groups}
    indexes = [
        rank
        - sum(
            counts[freq] for freq in frequencies[:group] if freq not in boundary_freqs
        )
        for rank, group in zip(ranks, groups)
    ]
    candidates = measures.filter(F.col("frequency").isin(boundary_freqs)).select(
        "frequency", "customer_id"
    )
    keys = (
        F.max(F.when(F.col("row_index") == index, _sort_key("frequency")))
        for index in indexes
    )
    boundaries = F.array(*keys).cast("array<struct<value: double, tiebreak: bigint>>")
    indexed = with_row_index(candidates, candidates.columns)
    return indexed.filter(F.col("row_index").isin(indexes)).agg(
        boundaries.alias("frequency_edges")
    )


def _sort_key(measure: str) -> Column:
    return _key_struct(
        F.col(measure), F.col("customer_id") if measure == "frequency" else F.lit(0)
    )


def _key_struct(value: Column, tiebreak: Column) -> Column:
    return F.struct(
        value.cast("double").alias("value"), tiebreak.cast("bigint").alias("tiebreak")
    )
