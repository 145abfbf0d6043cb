"""Recency, frequency and monetary value (RFM): measures, quartile scores and segments.

Recency is the number of whole days from a customer's latest purchase to the latest sale overall.
Frequency is their distinct invoice count, and monetary value is the sum of their amounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_amounts
from tillworks.functions.times import (
    timestamp_literal,
    message_time,
    whole_days_between,
)
from tillworks.operators import quartiles
from tillworks.operators.joins import join_summary
from tillworks.operators.ranking import LIST_LENGTH, top_k
from tillworks.workspace import materialize_with_metrics

MONETARY_DECIMALS = 4
HISTOGRAM_BINS = 12


def invoice_totals(documents: DataFrame) -> DataFrame:
    """Return the latest timestamp and total per customer and invoice. Either key may be null."""
    return documents.groupBy("customer_id", "invoice_no").agg(
        F.max(message_time(F.col("invoice_date"))).alias("last_purchase"),
        sum_amounts(F.col("total_amount")).alias("monetary"),
    )


def combine_totals(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial ``last_purchase``, ``frequency`` and ``monetary`` aggregates by customer."""
    return partial_totals.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.coalesce(F.sum("frequency"), F.lit(0)).alias("frequency"),
        sum_amounts(F.col("monetary")).alias("monetary"),
        *extra_aggs,
    )


def customer_totals(documents: DataFrame) -> DataFrame:
    """Return totals per customer. The null customer is kept because it may have the latest sale."""
    invoice_count = F.col("invoice_no").isNotNull().cast("bigint")
    return combine_totals(
        invoice_totals(documents).withColumn("frequency", invoice_count)
    )


def measures_as_of(totals: DataFrame, latest_sale: Column) -> DataFrame:
    """Drop rows with a null customer id, add ``recency`` and round the monetary value."""
    return totals.dropna(subset=["customer_id"]).withColumns(
        {
            "recency": whole_days_between(F.col("last_purchase"), latest_sale),
            "monetary": F.round("monetary", MONETARY_DECIMALS),
        }
    )


def measures_from_totals(totals: DataFrame) -> DataFrame:
    """Compute RFM measures as of the latest sale in ``totals``, evaluating the input only once."""
    totals, metrics = materialize_with_metrics(
        totals, latest=F.max(F.unix_micros("last_purchase"))
    )
    return measures_as_of(totals, timestamp_literal(metrics.latest))


def customer_measures(documents: DataFrame) -> DataFrame:
    """Compute each customer's RFM measures in a single pass over the sales store."""
    measures = measures_from_totals(customer_totals(documents))
    return measures.select("customer_id", *quartiles.MEASURES)


def score_customers(measures: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Score each measure from 1 to 4 by its exact quartile, across all customers or per group."""
    return _with_scores(
        measures, quartiles.exact_boundaries(measures, group_cols), group_cols
    )


def score_customers_approximately(measures: DataFrame) -> DataFrame:
    """Like ``score_customers``, but use approximate boundaries to avoid a global sort."""
    return _with_scores(measures, quartiles.approximate_boundaries(measures))


def _with_scores(
    measures: DataFrame, boundaries: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    scores = {
        "r_score": 5 - quartiles.quartile("recency"),
        "f_score": quartiles.quartile("frequency"),
        "m_score": quartiles.quartile("monetary"),
    }
    # Safe to broadcast: there are few groups, each with nine boundary values.
    return (
        join_summary(
            measures, F.broadcast(boundaries) if group_cols else boundaries, group_cols
        )
        .withColumns(scores)
        .select(
            *measures.columns,
            *scores,
            F.concat(*(F.col(name).cast("string") for name in scores)).alias(
                "rfm_segment"
            ),
            sum(F.coalesce(name, F.lit(0)) for name in scores).alias("rfm_score"),
        )
    )


def best_customers(scores: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` customers by RFM score, breaking ties by ascending id."""
    totals = scores.select("customer_id", "rfm_score")
    top_customers = top_k(totals, k, [F.desc("rfm_score"), "customer_id"])
    return top_customers.select("position", *totals.columns)


def score_histogram(scores: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count customers in equal-width bins over the observed score range, including empty bins."""
    # There are at most eleven distinct RFM scores, so their counts fit in one row.
    score_counts = scores.groupBy("rfm_score").agg(F.count("*").alias("customers"))
    padding = F.when(F.min("rfm_score") == F.max("rfm_score"), 0.5).otherwise(0.0)
    score_range = score_counts.agg(
        (F.min("rfm_score") - padding).alias("low"),
        (F.max("rfm_score") - F.min("rfm_score") + 2 * padding).alias("width"),
        F.collect_list(F.struct("rfm_score", "customers")).alias("tally"),
    )
    low = F.col("low")
    width = F.col("width")
    bin_index = F.col("bin")

    def is_in_bin(entry: Column) -> Column:
        entry_bin = F.floor((entry.rfm_score - low) * num_bins / width)
        return F.least(entry_bin, F.lit(num_bins - 1)) == bin_index

    customer_count = F.aggregate(
        F.filter("tally", is_in_bin),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x.customers,
    )
    return (
        score_range.filter(low.isNotNull())
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .select(
            "bin",
            (low + width * bin_index / num_bins).alias("bin_low"),
            (low + width * (bin_index + 1) / num_bins).alias("bin_high"),
            customer_count.alias("customers"),
        )
    )


def segment_summary(scores: DataFrame) -> DataFrame:
    """Return size, revenue and mean recency and frequency for each of at most 65 segments."""
    segments = scores.groupBy(
        F.coalesce("rfm_segment", F.lit("unknown")).alias("rfm_segment")
    ).agg(
        F.count("*").alias("customers"),
        F.sum("monetary").alias("revenue"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
    )
    # Round so that amounts that cancel out total exactly 0, which makes the revenue share null.
    total_revenue = F.round(
        F.sum("revenue").over(Window.partitionBy()), MONETARY_DECIMALS
    )
    return segments.select(
        "rfm_segment",
        "customers",
        "revenue",
        F.try_divide("revenue", total_revenue).alias("revenue_share"),
        "mean_recency",
        "mean_frequency",
    )


def favourite_products_by_score(
    documents: DataFrame, scores: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most frequently purchased products for each RFM score."""
    purchases = (
        documents.dropna(subset=["stock_code"])
        .groupBy("customer_id", "stock_code")
        .agg(F.count("*").alias("lines"))
    )
    counts = (
        purchases.join(scores.select("customer_id", "rfm_score"), "customer_id")
        .groupBy("rfm_score", "stock_code")
        .agg(F.sum("lines").alias("line_count"), F.count("*").alias("buyers"))
    )
    top_products = top_k(
        counts, k, [F.desc("line_count"), "stock_code"], within=["rfm_score"]
    )
    return top_products.select(
        "rfm_score", "position", "stock_code", "line_count", "buyers"
    )
