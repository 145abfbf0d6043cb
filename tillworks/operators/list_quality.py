"""Quality metrics for stored recommendations: conversion, ranking, coverage and drift.

An *offer* is one product recommended to one customer on one run day, ignoring duplicate writes.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_amounts, sum_counts
from tillworks.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    time_bucket,
    utc_day,
)
from tillworks.operators.joins import join_summary
from tillworks.operators.lists import with_run_day, current_lists
from tillworks.operators.ranking import LIST_LENGTH
from tillworks.operators.sales import dated_sales
from tillworks.workspace import materialize, materialize_with_metrics

CONVERSION_DAYS = 30


def distinct_offers(documents: DataFrame) -> DataFrame:
    """Deduplicate offers, keeping the time at which each was first stored."""
    return (
        with_run_day(documents)
        .groupBy("run_day", "customer_id", "stock_code")
        .agg(F.min("stored_at").alias("offered_at"))
    )


def conversion_metrics(
    documents: DataFrame, sales: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Count the offers that converted within ``days`` and sum their revenue, per run day."""
    window_micros = days * MICROS_PER_DAY
    # An offer's conversion window overlaps two time buckets of the same length. Adding the bucket
    # to the join key avoids comparing a sale with the offers of every historical run.
    bucket = time_bucket(F.col("offered_at"), window_micros)
    offers, metrics = materialize_with_metrics(
        distinct_offers(documents), slots=F.collect_set(bucket)
    )
    purchases = (
        dated_sales(sales)
        .withColumn("slot", time_bucket(F.col("sold_at"), window_micros))
        .filter(
            F.col("slot").isin(
                [start + offset for start in metrics.slots for offset in (0, 1)]
            )
        )
    )
    conversions = (
        offers.withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
        .join(purchases, ["customer_id", "stock_code", "slot"])
        .filter(
            micros_between(F.col("offered_at"), F.col("sold_at")).between(
                1, window_micros
            )
        )
        .groupBy("run_day", "customer_id", "stock_code")
        .agg(sum_amounts(F.col("total_amount")).alias("revenue"))
        .groupBy("run_day")
        .agg(
            F.count("*").alias("converted_offers"),
            F.count_distinct("customer_id").alias("converted_customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        offers.groupBy("run_day")
        .agg(
            F.count("*").alias("offers"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .join(conversions, "run_day", "left")
        .fillna(0)
    )


def ranking_metrics(
    documents: DataFrame, sales: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and NDCG of each current list against purchases on later days."""
    lists = (
        current_lists(documents)
        .filter(F.col("position") <= k)
        .groupBy("customer_id", "run_day")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("stock_code", "position"))
            ).alias("listed")
        )
    )
    latest_purchases = (
        dated_sales(sales.dropna(subset=["stock_code"]))
        .groupBy("customer_id", "stock_code")
        .agg(utc_day(F.max("sold_at")).alias("bought_on"))
    )
    ideal_dcgs = F.lit(list(accumulate(1 / math.log2(i + 2) for i in range(k))))
    ideal_dcg = F.element_at(ideal_dcgs, F.least("relevant", F.lit(k)).cast("int"))
    return (
        latest_purchases.join(lists, "customer_id")
        .filter(F.col("bought_on") > F.col("run_day"))
        .withColumn("position", F.try_element_at("listed", "stock_code"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("relevant"),
            F.count("position").alias("hits"),
            sum_amounts(1 / F.log2(F.col("position") + 1)).alias("gain"),
        )
        .select(
            "customer_id",
            "relevant",
            "hits",
            (F.col("hits") / k).alias(f"precision_at_{k}"),
            (F.col("hits") / F.col("relevant")).alias(f"recall_at_{k}"),
            (F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def coverage(documents: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute catalogue coverage and the Gini index of the offers, per run day."""
    catalogue = materialize(sales.select("stock_code").dropna().distinct())
    # Group products by offer count, which limits the number of rows to sort to at most
    # sqrt(2 * offers).
    histogram = (
        distinct_offers(documents)
        .groupBy("run_day", "stock_code")
        .agg(F.count("*").alias("times"))
        .join(catalogue.withColumn("known", F.lit(True)), "stock_code", "left")
        .groupBy("run_day", "times")
        .agg(F.count("known").alias("products"), F.count("*").alias("codes"))
    )
    frequency = F.col("times")
    num_products = F.col("products")
    catalogue_size = F.col("catalogue_size")
    num_below = catalogue_size - F.sum(num_products).over(
        Window.partitionBy("run_day").orderBy(frequency.desc())
    )
    known_offers = sum_counts(frequency * num_products)
    return (
        join_summary(
            histogram,
            catalogue.agg(F.count("*").cast("double").alias("catalogue_size")),
        )
        .withColumn(
            "imbalance",
            (2 * num_below + num_products - catalogue_size) * num_products * frequency,
        )
        .groupBy("run_day")
        .agg(
            F.sum(frequency * F.col("codes")).alias("offers"),
            (F.sum(frequency * F.col("codes")) - known_offers).alias("unknown_offers"),
            F.sum(num_products).alias("covered_products"),
            F.try_divide(F.sum(num_products), F.max(catalogue_size)).alias("coverage"),
            F.try_divide(
                F.sum("imbalance"), F.max(catalogue_size) * known_offers
            ).alias("gini"),
        )
    )


def list_drift(documents: DataFrame) -> DataFrame:
    """Compare each of a customer's lists with the previous one.

    Lists are never collected into arrays: a product is retained if it was last offered to the
    customer on their previous run day. Both windows are bounded by the number of run days.
    """
    product_window = Window.partitionBy("customer_id", "stock_code").orderBy("run_day")
    customer_window = Window.partitionBy("customer_id").orderBy("run_day")
    last_offer_counts = F.collect_list(F.struct("last_offer", "products"))
    overlap = F.coalesce(F.try_element_at("by_last_offer", "previous_day"), F.lit(0))
    return (
        distinct_offers(documents)
        .withColumn(
            "last_offer", F.coalesce(F.lag("run_day").over(product_window), "run_day")
        )
        .groupBy("customer_id", "run_day", "last_offer")
        .agg(F.count("*").alias("products"))
        .repartition("customer_id")
        .groupBy("customer_id", "run_day")
        .agg(
            F.sum("products").alias("size"),
            F.map_from_entries(last_offer_counts).alias("by_last_offer"),
        )
        .withColumn("previous_day", F.lag("run_day").over(customer_window))
        .withColumn("previous_size", F.lag("size").over(customer_window))
        .filter(F.col("previous_day").isNotNull())
        .select(
            "customer_id",
            "run_day",
            "previous_day",
            overlap.alias("kept"),
            (F.col("size") - overlap).alias("added"),
            (F.col("previous_size") - overlap).alias("removed"),
            (overlap / (F.col("size") + F.col("previous_size") - overlap)).alias(
                "jaccard"
            ),
        )
    )
