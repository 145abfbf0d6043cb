"""Prepare recommendation lists for storage and maintain each customer's current list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import nan_to_null
from tillworks.functions.times import utc_day
from tillworks.operators.factor_model import FactorModel
from tillworks.operators.ranking import LIST_LENGTH, with_row_index, top_k
from tillworks.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from tillworks.sources.tables import UpsertTable
from tillworks.workspace import materialize, scratch_scope

# The customer id recorded at the point of sale when the buyer is unknown.
PLACEHOLDER_CUSTOMER = 0

CURRENT_LIST_ENTRY = build_schema(
    customer_id=BIGINT,
    stock_code=STRING,
    position=INT,
    recommendation_id=BIGINT,
    predicted_rating=DOUBLE,
    stored_at=TIMESTAMP,
    run_day=DATE,
)


def filter_deliverable(lists: DataFrame) -> DataFrame:
    """Drop entries for the placeholder customer and entries with an empty stock code."""
    return lists.filter(
        (F.col("customer_id") != PLACEHOLDER_CUSTOMER) & (F.col("stock_code") != "")
    )


def as_documents(lists: DataFrame) -> DataFrame:
    """Convert each entry to a document with a null id and a shared write timestamp."""
    metadata = {
        "stored_at": F.current_timestamp(),
        "recommendation_id": F.lit(None).cast(BIGINT),
    }
    return lists.select("customer_id", "stock_code", "predicted_rating").withColumns(
        metadata
    )


def with_run_day(documents: DataFrame) -> DataFrame:
    """Keep documents with a customer, product and timestamp; add the UTC date as a proxy run id."""
    valid_documents = documents.dropna(
        subset=["customer_id", "stock_code", "stored_at"]
    )
    return valid_documents.withColumn("run_day", utc_day(F.col("stored_at")))


def current_lists(documents: DataFrame) -> DataFrame:
    """Return each customer's list from their latest run day, with the latest document per product.

    The aggregation deduplicates documents and older days are filtered out before the next shuffle,
    so at most one row per product is sorted for each customer.
    """
    latest_rating = F.max_by(F.col("predicted_rating"), "recommendation_id")
    recency_window = Window.partitionBy("customer_id").orderBy(F.desc("run_day"))
    rating_window = Window.partitionBy("customer_id").orderBy(
        nan_to_null(F.col("predicted_rating")).desc_nulls_last(), "stock_code"
    )
    return (
        with_run_day(documents)
        .groupBy("customer_id", "run_day", "stock_code")
        .agg(
            F.max("recommendation_id").alias("recommendation_id"),
            latest_rating.alias("predicted_rating"),
            F.max_by("stored_at", "recommendation_id").alias("stored_at"),
        )
        .withColumn("age", F.rank().over(recency_window))
        .filter(F.col("age") == 1)
        .withColumn("position", F.row_number().over(rating_window))
        .select(*CURRENT_LIST_ENTRY.names)
    )


def current_lists_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of current lists, keyed by customer and versioned by run day."""
    return UpsertTable(
        spark, path, CURRENT_LIST_ENTRY, keys=["customer_id"], version="run_day"
    )


def upsert_runs(table: UpsertTable, documents: DataFrame) -> None:
    """Upsert the documents of one or more complete run days. Idempotent and order-independent."""
    table.upsert(current_lists(documents))


def read_current_lists(table: UpsertTable) -> DataFrame:
    """Read all list entries, skipping the tombstones (null stock code) that mark emptied lists."""
    return table.read().dropna(subset=["stock_code"])


def refresh_lists(
    table: UpsertTable, model: FactorModel, k: int = LIST_LENGTH
) -> DataFrame:
    """Upsert the lists whose products or order differ from the model's, and return the changes.

    Stored lists may be of any length, so they are joined and counted, never collected into arrays.
    """
    position_window = Window.partitionBy("customer_id").orderBy("position")
    entry = F.struct("position", "stock_code", "predicted_rating")
    with scratch_scope(table.spark) as materialize_result:
        stored = read_current_lists(table)
        stored_positions = stored.select(
            "customer_id", "stock_code", F.col("position").alias("was_at")
        )
        new_lists = (
            filter_deliverable(model.recommend(k))
            .withColumn("position", F.row_number().over(position_window))
            .join(stored_positions, ["customer_id", "stock_code"], "left")
            .groupBy("customer_id")
            .agg(
                F.sort_array(F.collect_list(entry)).alias("entries"),
                F.count("was_at").alias("shared"),
                F.count_if(F.col("was_at") == F.col("position")).alias("in_place"),
            )
        )
        stored_stats = stored.groupBy("customer_id").agg(
            F.count("*").alias("held"), F.max("run_day").alias("run_day")
        )
        new_size = F.zeroifnull(F.array_size("entries"))
        overlap = F.col("shared")
        changed_lists = materialize_result(
            model.customers.filter(F.col("customer_id") != PLACEHOLDER_CUSTOMER)
            .select("customer_id")
            .join(new_lists, "customer_id", "left")
            .join(stored_stats, "customer_id", "left")
            .fillna(0)
            .filter(F.col("in_place") < F.greatest(new_size, "held"))
        )
    now = F.current_timestamp()
    metadata = {
        "recommendation_id": F.lit(None).cast(BIGINT),
        "stored_at": now,
        # The new list must replace the stored one even if clock skew dated that in the future.
        "run_day": F.greatest(utc_day(now), "run_day"),
    }
    table.upsert(
        changed_lists.select("*", F.inline_outer("entries")).withColumns(metadata)
    )
    added = new_size - overlap
    removed = F.col("held") - overlap
    status = F.when(F.col("held") == 0, "new").when(added + removed == 0, "reordered")
    return changed_lists.select(
        "customer_id",
        status.otherwise("changed").alias("status"),
        added.alias("added"),
        removed.alias("removed"),
        F.coalesce("entries.stock_code", F.array()).alias("stock_codes"),
    )


def recommend_popular_products(
    cleaned: DataFrame, known_customers: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend unpurchased products, ranked by buyer count, to buyers not in ``known_customers``.

    The top ``k`` for a customer who bought ``n`` products are among the ``n + k`` most popular, so
    the cost scales with purchases rather than with customers times products.
    """
    purchases = materialize(cleaned.select("customer_id", "stock_code").distinct())
    buyer_counts = purchases.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    ranked_products = with_row_index(buyer_counts, [F.desc("buyers"), "stock_code"])
    cold_start_purchases = purchases.join(known_customers, "customer_id", "left_anti")
    candidates = (
        cold_start_purchases.groupBy("customer_id")
        .agg(F.count("*").alias("bought"))
        .withColumn(
            "row_index", F.explode(F.sequence(F.lit(0), F.col("bought") + k - 1))
        )
        .join(ranked_products, "row_index")
        .join(cold_start_purchases, ["customer_id", "stock_code"], "left_anti")
    )
    recommendations = top_k(candidates, k, ["row_index"], within=["customer_id"])
    return recommendations.select("customer_id", "position", "stock_code", "buyers")
