"""Tests for streaming consumers: micro-batching, late data, failures and restarts."""

import json
import os
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    utc,
)
from tillworks.plans import sql, streams
from tillworks.plans.catalog import JOBS
from tillworks.schemas import INPUT_TABLES, TOPIC_MESSAGE
from tillworks.sources.inputs import read_table
from tillworks.sources.models import read_saved_model
from tillworks.sources.topics import FileQueue, FileTopic
from tillworks.streaming import lookups, sales_views, store
from tillworks.streaming.consumer import STATE_SETTINGS, run_recovery_test

NOON = utc("2024-03-01T12:00")


def message(offset: int, minutes: float = 0, **payload) -> tuple:
    return 0, offset, NOON + timedelta(minutes=minutes), "key", json.dumps(payload)


def replay(spark, data_dir, queue_dir, table="topic_messages", batch_size=128):
    archive = read_table(spark, data_dir, table)
    return FileQueue(str(queue_dir / table), batch_size).replay(archive)


@pytest.mark.parametrize(
    "name", [name for name in sql.names() if name.startswith("stream_")]
)
def test_results_are_independent_of_batch_boundaries(spark, odd_shop, name):
    batch_size = 40 if name == "stream_live_suggestions" else 80
    assert_same_rows(
        JOBS[name](spark, odd_shop, batch_size=batch_size), run_sql(odd_shop, name)
    )


@pytest.mark.parametrize(
    ("name", "consumer"),
    [
        ("stream_deduplicate", store.DeduplicatingLoader),
        ("stream_monthly_sales", sales_views.MonthlySales),
        ("stream_trending_products", sales_views.TrendingProducts),
        ("stream_customer_rfm", sales_views.CustomerRFM),
        ("stream_invoice_deliveries", sales_views.InvoiceSessions),
    ],
)
def test_state_recovers_from_failure_before_checkpoint(
    spark, odd_shop, tmp_path, name, consumer
):
    result = run_recovery_test(
        consumer(spark, str(tmp_path)), replay(spark, odd_shop, tmp_path)
    )
    assert_same_rows(result, run_sql(odd_shop, name))


@pytest.mark.parametrize(("batch_size", "is_shared"), [(1000, False), (100_000, True)])
def test_large_single_file_micro_batch_is_split_across_tasks(
    spark, tmp_path, batch_size, is_shared
):
    def record_partition_sizes(batch, _):
        sizes.extend(
            size for _, size in batch.groupBy(F.spark_partition_id()).count().collect()
        )

    topic = FileTopic(str(tmp_path / "topic"), batch_size)
    sizes = []
    messages = make_dataframe(
        spark, "msg_key string, msg_value string", [("key", "{}")] * 1000
    )
    topic.publish(messages.coalesce(1))
    writer = topic.subscribe(spark).writeStream.foreachBatch(record_partition_sizes)
    checkpoint = str(tmp_path / "checkpoint")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
    expected_tasks = min(spark.sparkContext.defaultParallelism, 10) if is_shared else 1
    assert (len(sizes), sum(sizes)) == (expected_tasks, 1000) and max(
        sizes
    ) < 1500 / expected_tasks


def test_invoice_sessions_merge_across_compactions(spark, odd_shop, tmp_path):
    consumer = sales_views.InvoiceSessions(spark, str(tmp_path))
    consumer.table = replace(consumer.table, runs_per_merge=2)
    result = consumer.catch_up(replay(spark, odd_shop, tmp_path, batch_size=56))
    assert consumer.table.last_batch_id() > 3 and consumer.table.superseded_folders()
    assert_same_rows(result, run_sql(odd_shop, "stream_invoice_deliveries"))


def test_lookup_outcomes_survive_restart_and_compaction(spark, odd_shop, tmp_path):
    consumer = lookups.LookupOutcomes(spark, str(tmp_path))
    consumer.table = replace(consumer.table, runs_per_merge=2)
    consumer.purchases = replace(consumer.purchases, runs_per_merge=2)
    events = lookups.union_requests_and_purchases(
        replay(spark, odd_shop, tmp_path, "lookup_requests", 32),
        replay(spark, odd_shop, tmp_path),
    )
    assert_same_rows(
        run_recovery_test(consumer, events),
        run_sql(odd_shop, "stream_lookup_purchases"),
    )


def test_batch_log_is_idempotent_and_triggers_no_spark_jobs(spark, tmp_path):
    sc = spark.sparkContext
    path = str(tmp_path / "log, with space")
    sc.setLocalProperty("spark.jobGroup.id", "logging")
    try:
        batch_log = store.BatchLog(spark, path)
        assert [batch_log.add(0, 5), batch_log.add(1, 0), batch_log.add(2, 7)] == [
            5,
            5,
            12,
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert store.BatchLog(spark, path).add(2, 7) == 12
    assert collect_sorted_rows(batch_log.table.read_with_batch_ids()) == [
        (0, 5, 1),
        (5, 5, 0),
        (7, 12, 2),
    ]
    assert sc.statusTracker().getJobIdsForGroup("logging") == []


def test_customer_rfm_reads_each_message_once(spark, odd_shop, tmp_path):
    consumer = sales_views.CustomerRFM(spark, str(tmp_path))
    query = consumer.start(replay(spark, odd_shop, tmp_path))
    query.awaitTermination()
    input_row_count = sum(progress.numInputRows for progress in query.recentProgress)
    assert input_row_count == read_table(spark, odd_shop, "topic_messages").count()


def test_every_message_is_stored_or_quarantined(spark, odd_shop, tmp_path):
    loader = store.ValidatingLoader(spark, str(tmp_path))
    stored = run_recovery_test(loader, replay(spark, odd_shop, tmp_path))
    key_columns = ["partition_id", "msg_offset"]
    processed = stored.select(*key_columns).union(
        loader.quarantine.read().select(*key_columns)
    )
    assert_same_rows(
        processed, read_table(spark, odd_shop, "topic_messages").select(*key_columns)
    )
    assert 0 < stored.count() == stored.dropna().count()


def test_recovery_does_not_duplicate_responses(spark, odd_shop, tmp_path):
    model = read_saved_model(spark, odd_shop)
    sales = read_table(spark, odd_shop, "sale_documents")
    consumer = lookups.LiveRecommender(spark, str(tmp_path), model, sales)
    responses = run_recovery_test(
        consumer, replay(spark, odd_shop, tmp_path, "lookup_requests", 48)
    )
    assert_same_rows(responses, run_sql(odd_shop, "stream_live_suggestions"))


def test_running_total_persists_across_restart(spark, odd_shop):
    message_count = read_table(spark, odd_shop, "topic_messages").count()
    summary = streams.stream_batch_totals(spark, odd_shop, batch_size=64).first()
    assert summary.records == summary.running_total == message_count
    assert (
        summary.largest_batch <= 64
        and summary.batches * summary.largest_batch >= message_count
    )


def test_empty_topic_logs_no_batches(spark, empty_shop):
    assert collect_sorted_rows(streams.stream_batch_totals(spark, empty_shop)) == [
        (0, 0, 0, 0)
    ]


def test_restart_without_new_messages_writes_nothing(spark, odd_shop, tmp_path):
    streams.stream_messages_to_store(spark, odd_shop, str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    streams.stream_messages_to_store(spark, odd_shop, str(tmp_path))
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_new_checkpoint_is_rejected_for_non_empty_store(spark, odd_shop, tmp_path):
    loader = store.StoreLoader.in_folder(spark, str(tmp_path))
    stream = replay(spark, odd_shop, tmp_path, batch_size=1000)
    loader.catch_up(stream)
    with pytest.raises(ValueError, match="does not know"):
        store.StoreLoader(
            loader.table, loader.batch_log, str(tmp_path / "other")
        ).start(stream)


def test_continuous_run_processes_new_messages(spark, tmp_path):
    queue = FileQueue(str(tmp_path / "topic"))
    queue.put(make_dataframe(spark, TOPIC_MESSAGE, [message(1)]))
    loader = store.StoreLoader.in_folder(spark, str(tmp_path))
    query = loader.start(queue.stream(spark, TOPIC_MESSAGE), continuous=True)
    try:
        query.processAllAvailable()
        queue.put(make_dataframe(spark, TOPIC_MESSAGE, [message(5)]))
        query.processAllAvailable()
        assert query.isActive
        # Spark aligns processing-time triggers to multiples of the trigger interval.
        started_at = next(
            progress.timestamp
            for progress in query.recentProgress
            if progress.batchId == 1
        )
        assert datetime.fromisoformat(started_at).timestamp() % 5 < 0.5
    finally:
        query.stop()
    assert collect_sorted_rows(loader.read().select("msg_offset")) == [(1,), (5,)]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_resumed_job_processes_new_archive_files(spark, tmp_path):
    archive = str(tmp_path / "topic_messages.parquet")
    output = str(tmp_path / "output")
    for offset, revenue in enumerate([2.0, 4.0]):
        sale = message(
            offset, InvoiceDate="2020-01-31T22:00:00.000-05:00", TotalAmount=2.0
        )
        make_dataframe(spark, TOPIC_MESSAGE, [sale]).write.mode("append").parquet(
            archive
        )
        # Files restored from a backup keep their old modification times.
        mtime = (NOON - timedelta(days=400 * offset)).timestamp()
        for path in tmp_path.glob("topic_messages.parquet/*"):
            os.utime(path, (mtime, mtime))
        monthly_sales = streams.stream_monthly_sales(spark, str(tmp_path), output)
        assert collect_sorted_rows(monthly_sales) == [("2020-02", offset + 1, revenue)]


def test_late_message_merges_two_sessions(spark, tmp_path):
    queue = FileQueue(str(tmp_path / "topic"))
    consumer = sales_views.InvoiceSessions(spark, str(tmp_path))

    def ingest_and_get_session_sizes(*messages) -> list[int]:
        queue.put(make_dataframe(spark, TOPIC_MESSAGE, messages))
        return [
            row[3]
            for row in collect_sorted_rows(
                consumer.catch_up(queue.stream(spark, TOPIC_MESSAGE))
            )
        ]

    assert ingest_and_get_session_sizes(
        message(1, 0), message(2, 20), message(3, 30.001)
    ) == [1, 1, 1]
    assert ingest_and_get_session_sizes(message(4, 10)) == [3, 1]
    assert ingest_and_get_session_sizes(message(5, -10), message(6, 900)) == [4, 1, 1]
    assert ingest_and_get_session_sizes(message(7, 25)) == [6, 1]


def test_late_requests_and_purchases_update_lookup_outcomes(spark, tmp_path):
    request_queue = FileQueue(str(tmp_path / "asked"))
    purchase_queue = FileQueue(str(tmp_path / "sold"))
    consumer = lookups.LookupOutcomes(spark, str(tmp_path))

    def ingest_and_get_hours_to_purchase(
        request_ids: list[int], purchase_hours: list[int]
    ) -> list:
        dates = [
            f"{NOON + timedelta(hours=h):%Y-%m-%dT%H:%M}:00.000Z"
            for h in purchase_hours
        ]
        request_queue.put(
            make_dataframe(
                spark, "lookup_requests", [(n, NOON, "7") for n in request_ids]
            )
        )
        purchases = [message(0, CustomerID=7, InvoiceDate=date) for date in dates]
        purchase_queue.put(make_dataframe(spark, TOPIC_MESSAGE, purchases))
        events = lookups.union_requests_and_purchases(
            request_queue.stream(spark, INPUT_TABLES["lookup_requests"]),
            purchase_queue.stream(spark, TOPIC_MESSAGE),
        )
        outcomes = collect_sorted_rows(run_recovery_test(consumer, events))
        return [
            first_purchase and (first_purchase - NOON) / timedelta(hours=1)
            for *_, first_purchase in outcomes
        ]

    assert ingest_and_get_hours_to_purchase([1], [0, 169]) == [None]
    assert ingest_and_get_hours_to_purchase([], [168]) == [168]
    assert ingest_and_get_hours_to_purchase([2], []) == [168, 168]
    assert ingest_and_get_hours_to_purchase([], [3]) == [3, 3]
