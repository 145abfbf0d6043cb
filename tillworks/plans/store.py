"""Jobs that publish sales and maintain the topic and the sales store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import store_upkeep, topic_health
from tillworks.operators.messages import decode_messages
from tillworks.plans import steps
from tillworks.plans.end_to_end import Deployment
from tillworks.schemas import BIGINT, SOLD_LINE, STORED_MESSAGE, STRING, build_schema
from tillworks.sources.inputs import read_table
from tillworks.sources.tables import BatchTable
from tillworks.sources.topics import DEFAULT_BATCH_SIZE, FileTopic, Topic
from tillworks.workspace import new_scratch_path

log = logging.getLogger(__name__)

# A backfill has no latency requirement, so its micro-batches are sized to saturate the cluster.
BACKFILL_MESSAGES_PER_CORE = 1_000_000


def publish_sales_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Publish cleaned lines as JSON to a topic (file-based by default) and return its messages.

    Messages are keyed by invoice number, so an invoice's lines stay in one broker partition.
    Files are sized for a stream that reads ``batch_size`` messages at a time.
    """
    topic = topic or FileTopic(
        output_dir or new_scratch_path(spark, "topic"), batch_size
    )
    steps.publish(steps.read_clean_lines(spark, data_dir, spread=True), topic)
    return topic.read(spark).select("msg_key", "msg_value")


def load_store_through_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
    delivery: int = 0,
) -> DataFrame:
    """Backfill the sales store without retraining: clean, publish, consume, and return the store.

    Use this to populate a new store or rebuild a lost one. It follows the same path as live sales,
    so the documents have the same format.
    """
    batch_size = (
        batch_size or BACKFILL_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    deployment = Deployment.on_files(
        spark, output_dir or new_scratch_path(spark, "store"), batch_size
    )
    deployment.publish(steps.read_clean_lines(spark, data_dir, spread=True), delivery)
    deployment.consume().awaitTermination()
    return deployment.sales.read().select(*SOLD_LINE.names)


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived topic in one batch, to inspect it without running the stream.

    Returns one row per message, with a flag for whether its payload was well formed.
    """
    return _read_topic_lines(spark, data_dir).select(
        *STORED_MESSAGE.names, "well_formed"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are missing from the topic, which the stream skips silently.

    Returns one row per gap. The arrival times before and after the gap identify the period to
    republish.
    """
    return topic_health.offset_gaps(read_table(spark, data_dir, "topic_messages"))


def approx_message_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics on the delay between a sale and its arrival on the topic.

    Counts and the maximum delay are exact. The median and the 95th percentile are approximate.
    All delays are in seconds.
    """
    return topic_health.daily_delays(
        read_table(spark, data_dir, "topic_messages", spread=True)
    )


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic and the store by invoice to find missing, duplicate and modified lines.

    A modified line is reported twice: as unstored on the topic and as surplus in the store.
    """
    documents = read_table(spark, data_dir, "sale_documents")
    return store_upkeep.reconcile(_read_topic_lines(spark, data_dir), documents)


def merge_messages_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing lines from the topic into a copy of the store. The merge is idempotent.

    Each row records its origin. Existing documents are unchanged, and inserted lines have a null
    document id.
    """
    schema = build_schema(build_schema(document_id=BIGINT, origin=STRING), SOLD_LINE)
    target = BatchTable(spark, output_dir or new_scratch_path(spark, "merged"), schema)
    if not target.has_batch(0):
        documents = read_table(spark, data_dir, "sale_documents")
        target.append(documents.withColumn("origin", F.lit("store")), batch_id=0)
    missing_lines = store_upkeep.find_missing_lines(
        _read_topic_lines(spark, data_dir), target.read()
    )
    metadata = {"document_id": F.lit(None).cast(BIGINT), "origin": F.lit("topic")}
    log.info(
        "merged %d lines into the store",
        target.append(missing_lines.withColumns(metadata)),
    )
    return target.read()


def compact_sales_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the store as a table partitioned by month, dropping duplicate and empty documents.

    The first occurrence of each line is kept, along with its occurrence count. A rerun
    replaces the table.
    """
    compacted = store_upkeep.compacted(read_table(spark, data_dir, "sale_documents"))
    path = output_dir or new_scratch_path(spark, "compacted")
    return BatchTable(spark, path, compacted.schema, partition_by=["month"]).replace(
        compacted
    )


def _read_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, data_dir, "topic_messages", spread=True))
