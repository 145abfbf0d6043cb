"""Streaming consumers for requests from the lookup form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import MICROS_PER_DAY, timestamp_literal, micros_between
from tillworks.operators.factor_model import FactorModel
from tillworks.operators.joins import with_next_event
from tillworks.operators.lookup import with_customer_id
from tillworks.operators.messages import decode_messages
from tillworks.operators.ranking import LIST_LENGTH
from tillworks.operators.sales import dated_sales, most_sold_products
from tillworks.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from tillworks.sources.tables import BatchTable, UpsertTable
from tillworks.streaming.consumer import Consumer
from tillworks.workspace import materialize, materialize_with_metrics

PURCHASE_WINDOW_MICROS = 7 * MICROS_PER_DAY


class LiveRecommender(Consumer):
    """Serves each valid request once, from the model or with best sellers for unknown customers."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        sales: DataFrame,
        k: int = LIST_LENGTH,
    ) -> None:
        schema = build_schema(
            request_id=BIGINT,
            position=INT,
            customer_id=BIGINT,
            source=STRING,
            stock_code=STRING,
            predicted_rating=DOUBLE,
        )
        super().__init__(
            BatchTable(spark, f"{folder}/answers", schema), f"{folder}/checkpoint"
        )
        self.model = model
        self.k = k
        top_products = sorted(most_sold_products(sales, k).collect())
        self.best_sellers = [product.stock_code for product in top_products]

    def transform(self, stream: DataFrame) -> DataFrame:
        """Keep the requests with a valid customer ID."""
        return _filter_valid_requests(stream).select("request_id", "customer_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append recommendations for each request, scoring each distinct customer only once."""
        requests = materialize(batch_df)
        model = self.model.for_customers(requests)
        model_recs = materialize(
            model.recommend(self.k).withColumn("source", F.lit("model"))
        )
        best_sellers = F.posexplode(F.lit(self.best_sellers).cast("array<string>"))
        fallback = (
            requests.join(model.customers, "customer_id", "left_anti")
            .select("*", best_sellers.alias("position", "stock_code"))
            .withColumns(
                {"position": F.col("position") + 1, "source": F.lit("popular")}
            )
        )
        personalized = requests.join(model_recs, "customer_id")
        self.table.append(
            personalized.unionByName(fallback, allowMissingColumns=True), batch_id
        )


def union_requests_and_purchases(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both streams for ``LookupOutcomes``. Each row has ``requested_at`` or ``sold_at``."""
    purchases = dated_sales(decode_messages(messages, ["customer_id", "invoice_date"]))
    return _filter_valid_requests(requests).unionByName(
        purchases.select("customer_id", "sold_at").dropna(), allowMissingColumns=True
    )


class LookupOutcomes(Consumer):
    """Tracks the customer's first purchase in the seven days after each request.

    A stream-stream outer join requires watermarks, and would pair every request of a high-volume
    customer with each of their purchases. Both sides are stored in tables instead, and each batch
    recomputes only the requests whose outcome its purchases could change.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        outcome_schema = build_schema(
            request_id=BIGINT,
            customer_id=BIGINT,
            requested_at=TIMESTAMP,
            first_purchase=TIMESTAMP,
        )
        table = UpsertTable(
            spark, f"{folder}/outcomes", outcome_schema, keys=["request_id"]
        )
        super().__init__(table, f"{folder}/checkpoint")
        purchase_schema = build_schema(customer_id=BIGINT, sold_at=TIMESTAMP)
        self.purchases = UpsertTable(
            spark, f"{folder}/purchases", purchase_schema, keys=purchase_schema.names
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the stream unchanged; ``union_requests_and_purchases`` has already prepared it."""
        return stream

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the outcomes of new requests and any outcomes changed by new purchases."""
        events, request_bounds = _materialize_with_time_bounds(
            batch_df.distinct(), "sold_at"
        )
        new_purchases = events.dropna(subset=["sold_at"])
        self.purchases.upsert(new_purchases, batch_id)
        affected_requests = self.table.read_matching(
            new_purchases.select("customer_id").distinct(),
            where=F.col("requested_at").between(*request_bounds),
            as_of=batch_id - 1,
        )
        new_requests = events.dropna(subset=["request_id"]).withColumn(
            "is_new", F.lit(True)
        )
        requests, purchase_bounds = _materialize_with_time_bounds(
            affected_requests.unionByName(
                new_requests.drop("sold_at"), allowMissingColumns=True
            ),
            "requested_at",
        )
        purchase_history = self.purchases.read_matching(
            requests.select("customer_id").distinct(),
            where=F.col("sold_at").between(*purchase_bounds),
            as_of=batch_id,
        )
        delay_micros = micros_between(F.col("requested_at"), F.col("sold_at"))
        outcome = F.when(delay_micros <= PURCHASE_WINDOW_MICROS, F.col("sold_at"))
        updates = (
            with_next_event(
                requests, purchase_history, "customer_id", "requested_at", "sold_at"
            )
            .filter(F.col("is_new") | ~outcome.eqNullSafe(F.col("first_purchase")))
            .withColumn("first_purchase", outcome)
        )
        self.table.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the current outcome of every valid request."""
        return self.table.read().drop("requested_at")


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return (
        with_customer_id(requests)
        .select("request_id", "customer_id", "requested_at")
        .dropna()
    )


def _materialize_with_time_bounds(
    df: DataFrame, time_col: str
) -> tuple[DataFrame, tuple[Column, Column]]:
    """Return ``df`` materialized, and its time range padded on each side by the purchase window."""
    df, bounds = materialize_with_metrics(
        df,
        start=F.min(F.unix_micros(time_col)) - PURCHASE_WINDOW_MICROS,
        end=F.max(F.unix_micros(time_col)) + PURCHASE_WINDOW_MICROS,
    )
    return df, (timestamp_literal(bounds.start), timestamp_literal(bounds.end))
