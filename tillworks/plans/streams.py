"""Jobs that run a streaming consumer over the archived topic or requests until it has caught up.

With a ``batch_size`` the archive is replayed in micro-batches of at most that many rows, as a
broker would deliver it. Without one it is read in place, as fast as the cluster allows. Results are
the same either way. A job rerun with the same ``output_dir`` resumes from its checkpoint.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.inputs import read_table, stream_table
from tillworks.sources.models import read_saved_model
from tillworks.sources.topics import DEFAULT_BATCH_SIZE, FileQueue
from tillworks.streaming import lookups, sales_views, store
from tillworks.streaming.consumer import run_recovery_test
from tillworks.streaming.recommender import RecommenderRefresher
from tillworks.workspace import new_scratch_path


class _ArchiveStreams:
    """Streaming sources over the archived logs, together with the job's output directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        batch_size: int | None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = output_dir or new_scratch_path(spark, "stream")
        self.batch_size = batch_size

    def stream(self, table: str = "topic_messages") -> DataFrame:
        """Stream an archived log from the beginning."""
        if self.batch_size is None:
            return stream_table(
                self.spark, self.data_dir, table, spread=table == "topic_messages"
            )
        queue = FileQueue(f"{self.folder}/replay/{table}", self.batch_size)
        return queue.replay(read_table(self.spark, self.data_dir, table))


def stream_messages_to_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Decode every message and append it to the sales store; return the store.

    A message that cannot be decoded is stored as an empty document under its offset, so the store
    accounts for the whole log.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    return store.StoreLoader.in_folder(spark, archive.folder).catch_up(archive.stream())


def stream_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Return per-partition totals to verify exactly-once writes across a restart.

    The stream is stopped between a write and its checkpoint, then restarted. Recovery succeeded if
    every partition has as many documents as distinct offsets.
    """
    return store.get_partition_totals(
        _load_with_simulated_restart(spark, data_dir, output_dir, batch_size).read()
    )


def stream_batch_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Summarise the micro-batch log, whose running total persists across a restart.

    Returns one row. The sum of the batch counts and the last running total must both equal the
    number of messages.
    """
    return _load_with_simulated_restart(
        spark, data_dir, output_dir, batch_size
    ).batch_log.summary()


def stream_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Store valid lines, quarantine invalid messages and return those with rejection reasons.

    A message is invalid if it is malformed, lacks a field, has an unparseable date, is not a
    positive sale, or has a key that does not match its invoice number.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    loader = store.ValidatingLoader(spark, archive.folder)
    loader.catch_up(archive.stream())
    return loader.quarantine.read()


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Deduplicate sales lines so that each is stored once, even if publishers resend it.

    Lines are compared by their decoded values, so duplicates are detected regardless of offsets or
    JSON formatting.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    return store.DeduplicatingLoader(spark, archive.folder).catch_up(archive.stream())


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Incrementally update monthly revenue, correcting past months for late-arriving lines.

    Returns one row per UTC month of sale, with its line count and revenue. Each micro-batch writes
    only the months it changed.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    return sales_views.MonthlySales(spark, archive.folder).catch_up(archive.stream())


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Incrementally update the ten best-selling products per seven-day sliding window.

    A window starts at every UTC midnight, and products are ranked by line count within it.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    return sales_views.TrendingProducts(spark, archive.folder).catch_up(
        archive.stream()
    )


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Incrementally update each customer's recency, frequency and monetary value.

    Produces the same metrics as ``rfm_base`` without a full scan of the store.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    return sales_views.CustomerRFM(spark, archive.folder).catch_up(archive.stream())


def stream_invoice_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Sessionize messages by invoice to distinguish redeliveries from the first delivery.

    Returns one row per delivery, with its time range, message count and amount. A delivery ends
    after more than ten minutes of inactivity for its key.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    return sales_views.InvoiceSessions(spark, archive.folder).catch_up(archive.stream())


def stream_recommender_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Refresh the ratings and model; return the ratings with the latest model's predictions.

    The model is retrained once a quarter of the ratings have changed, and again after the last
    message.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    return RecommenderRefresher(spark, archive.folder).catch_up(archive.stream())


def stream_live_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Serve incoming requests from the saved model, falling back to the best sellers.

    Each valid request produces ten rows labelled with their source. A request without a valid
    customer id produces none.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    model = read_saved_model(spark, data_dir)
    sales = read_table(spark, data_dir, "sale_documents")
    recommender = lookups.LiveRecommender(spark, archive.folder, model, sales)
    return recommender.catch_up(archive.stream("lookup_requests"))


def stream_lookup_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Match the request and sales streams to find lookups that convert to a purchase within a week.

    Returns one row per valid request, with the time of the first such purchase, or null.
    """
    archive = _ArchiveStreams(spark, data_dir, output_dir, batch_size)
    events = lookups.union_requests_and_purchases(
        archive.stream("lookup_requests"), archive.stream()
    )
    return lookups.LookupOutcomes(spark, archive.folder).catch_up(events)


def _load_with_simulated_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None, batch_size: int
) -> store.StoreLoader:
    """Load the store with a simulated restart, in at least two batches so it occurs mid-stream."""
    max_batch_size = math.ceil(
        read_table(spark, data_dir, "topic_messages").count() / 2
    )
    archive = _ArchiveStreams(
        spark, data_dir, output_dir, max(1, min(batch_size, max_batch_size))
    )
    loader = store.StoreLoader.in_folder(spark, archive.folder)
    run_recovery_test(loader, archive.stream())
    return loader
