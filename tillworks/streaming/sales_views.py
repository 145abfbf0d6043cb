"""Materialized views updated incrementally from the sales topic. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_amounts
from tillworks.functions.times import (
    MICROS_PER_MINUTE,
    timestamp_literal,
    message_time,
    micros_between,
    time_bucket,
    utc_day,
)
from tillworks.operators import rfm
from tillworks.operators.messages import decode_messages
from tillworks.operators.ranking import LIST_LENGTH, top_k
from tillworks.operators.sales import dated_sales, monthly_revenue
from tillworks.schemas import (
    BIGINT,
    CUSTOMER_TOTALS,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillworks.sources.tables import UpsertTable
from tillworks.streaming.consumer import Consumer, UpdatingConsumer
from tillworks.workspace import materialize, materialize_with_metrics

TREND_DAYS = 7
SESSION_GAP_MICROS = 10 * MICROS_PER_MINUTE


class MonthlySales(UpdatingConsumer):
    """Line item count and revenue by UTC month of sale."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = build_schema(month=STRING, line_count=BIGINT, revenue=DOUBLE)
        table = UpsertTable(spark, f"{folder}/months", schema, keys=["month"])
        super().__init__(table, f"{folder}/checkpoint")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate monthly revenue, using the same logic as the batch query on the sales store."""
        return monthly_revenue(
            decode_messages(stream, ["invoice_date", "total_amount"])
        )


class TrendingProducts(UpdatingConsumer):
    """Line item counts per product over seven-day sliding windows starting at each UTC midnight."""

    def __init__(self, spark: SparkSession, folder: str, k: int = LIST_LENGTH) -> None:
        schema = build_schema(window_start=DATE, stock_code=STRING, line_count=BIGINT)
        table = UpsertTable(
            spark, f"{folder}/weeks", schema, keys=["window_start", "stock_code"]
        )
        super().__init__(table, f"{folder}/checkpoint")
        self.k = k

    def transform(self, stream: DataFrame) -> DataFrame:
        """Count each line item in every window that contains it."""
        sales = dated_sales(decode_messages(stream, ["stock_code", "invoice_date"]))
        window_starts = F.array(
            *(F.date_sub("day", days) for days in range(TREND_DAYS))
        )
        return (
            sales.dropna(subset=["stock_code"])
            .withColumn("day", utc_day(F.col("sold_at")))
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start", "stock_code")
            .agg(F.count("*").alias("line_count"))
        )

    def read(self) -> DataFrame:
        """Return the top ``k`` products in each window by line item count."""
        order_by = [F.desc("line_count"), "stock_code"]
        top_products = top_k(
            self.table.read(), self.k, order_by, within=["window_start"]
        )
        return top_products.select(
            "window_start", "position", "stock_code", "line_count"
        )


class CustomerRFM(UpdatingConsumer):
    """Each customer's recency, frequency and monetary value."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table = UpsertTable(
            spark, f"{folder}/customers", CUSTOMER_TOTALS, keys=["customer_id"]
        )
        super().__init__(table, f"{folder}/checkpoint")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate per invoice, with a customer-level rollup row where ``invoice_no`` is null.

        Each invoice has its own state row, so no single row grows with a customer's history. An
        invoice is new if all its line items have the current batch timestamp, which is stable
        across restarts.
        """
        fields = ["customer_id", "invoice_no", "invoice_date", "total_amount"]
        rollup_keys = F.explode(F.array_distinct(F.array(F.lit(None), "invoice_no")))
        time_cols = {
            "sold_at": message_time(F.col("invoice_date")),
            "batch": F.current_timestamp(),
        }
        return (
            decode_messages(stream, fields)
            .withColumns(time_cols)
            .withColumn("invoice_no", rollup_keys)
            .groupBy("customer_id", "invoice_no")
            .agg(
                F.max("sold_at").alias("last_purchase"),
                sum_amounts(F.col("total_amount")).alias("monetary"),
                (F.min("batch") == F.max("batch")).alias("is_new"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed customers, adding their new invoices to the stored frequency."""
        is_invoice = F.col("invoice_no").isNotNull()
        measure_cols = {
            "frequency": (is_invoice & F.col("is_new")).cast("int"),
            "monetary": F.when(~is_invoice, F.col("monetary")),
        }
        updates = materialize(rfm.combine_totals(batch_df.withColumns(measure_cols)))
        existing = self.table.read_matching(
            updates.select("customer_id"), as_of=batch_id - 1
        )
        existing_counts = existing.select("customer_id", "frequency")
        totals = rfm.combine_totals(
            updates.unionByName(existing_counts, allowMissingColumns=True)
        )
        self.table.upsert(totals, batch_id)

    def read(self) -> DataFrame:
        """Return the RFM measures. Recency is not stored, as new sales shift it for everyone."""
        return rfm.measures_from_totals(self.table.read()).select(
            "customer_id", "last_purchase", "recency", "frequency", "monetary"
        )


class InvoiceSessions(Consumer):
    """Sessionizes messages by key, starting a new session after a gap of more than ten minutes.

    Spark's streaming session windows require a watermark, which would drop late messages and delay
    the latest sessions. Instead, each batch is merged with the stored sessions that match its keys
    and time range. The time filter is pushed down to the scan.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = build_schema(
            msg_key=STRING,
            first_logged=TIMESTAMP,
            last_logged=TIMESTAMP,
            messages=BIGINT,
            total_amount=DOUBLE,
        )
        table = UpsertTable(
            spark, f"{folder}/deliveries", schema, keys=["msg_key", "first_logged"]
        )
        super().__init__(table, f"{folder}/checkpoint")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Convert each keyed message to a single-message session."""
        return decode_messages(
            stream.dropna(subset=["msg_key"]), ["total_amount"]
        ).select(
            "msg_key",
            F.col("logged_at").alias("first_logged"),
            F.col("logged_at").alias("last_logged"),
            F.lit(1).alias("messages"),
            "total_amount",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the sessions affected by the batch. A late message may merge two sessions."""
        # A bucket is too short to span two sessions, so even hot keys reduce to one row per bucket.
        bucket = time_bucket(F.col("first_logged"), SESSION_GAP_MICROS)
        incoming, bounds = materialize_with_metrics(
            _merge_sessions(batch_df.withColumn("run", bucket)),
            start=F.min(F.unix_micros("first_logged")) - SESSION_GAP_MICROS,
            end=F.max(F.unix_micros("last_logged")) + SESSION_GAP_MICROS,
        )
        start = timestamp_literal(bounds.start)
        end = timestamp_literal(bounds.end)
        existing = self.table.read_matching(
            incoming.select("msg_key").distinct(),
            where=(F.col("last_logged") >= start) & (F.col("first_logged") <= end),
            as_of=batch_id - 1,
        ).filter(F.col("messages") > 0)
        window = Window.partitionBy("msg_key").orderBy("first_logged")
        previous_end = F.max("last_logged").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            micros_between(previous_end, F.col("first_logged")) > SESSION_GAP_MICROS
        )
        sessionized = (
            existing.unionByName(incoming)
            .withColumn("follows_pause", exceeds_gap)
            .withColumn("run", F.count_if("follows_pause").over(window))
        )
        # Merging can move a session's start, which is part of its key, so tombstone the old rows.
        tombstones = existing.withColumn("messages", F.lit(0))
        self.table.upsert(
            _merge_sessions(sessionized).unionByName(tombstones), batch_id
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return self.table.read().filter(F.col("messages") > 0)


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    return (
        partial_sessions.groupBy("msg_key", "run")
        .agg(
            F.min("first_logged").alias("first_logged"),
            F.max("last_logged").alias("last_logged"),
            F.sum("messages").alias("messages"),
            sum_amounts(F.col("total_amount")).alias("total_amount"),
        )
        .drop("run")
    )
