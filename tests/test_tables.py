"""Tests for output tables, the workspace and topics."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, collect_sorted_rows, utc
from tillworks import workspace
from tillworks.parallelism import run_concurrently
from tillworks.schemas import BIGINT, STRING, TOPIC_MESSAGE, build_schema
from tillworks.sources import files
from tillworks.sources.tables import (
    HISTORY_BATCH_ID,
    BatchTable,
    ConnectorTable,
    UpsertTable,
    single_row,
)
from tillworks.sources.topics import (
    FileQueue,
    FileTopic,
    KafkaTopic,
    from_kafka_records,
)

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=BIGINT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_dataframe(spark, KEY_VALUE_SCHEMA, rows)


def test_append_is_idempotent_per_batch_id(spark, tmp_path, pairs):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.last_batch_id() is None and collect_sorted_rows(table.read()) == []
    assert table.append(pairs(("a", 1)), 0) == 1
    assert table.append(pairs(("a", 1), ("z", 9)), 0) == 1
    assert collect_sorted_rows(table.read_batch(0)) == [("a", 1)]
    table.append(pairs(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read(as_of=0)) == [("a", 1)]


def test_uncommitted_batch_is_invisible_and_rewritten_on_retry(
    spark, tmp_path, pairs, monkeypatch
):
    def fail_commit(*_):
        raise OSError("made-up outage")

    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "publish_text", fail_commit)
        table.append(pairs(("half", 0)), 0)
    assert collect_sorted_rows(table.read()) == []
    table.append(pairs(("whole", 1)), 0)
    assert (
        collect_sorted_rows(table.read()) == [("whole", 1)]
        and len(table.superseded_folders()) == 1
    )


def test_batch_ids_allow_gaps_but_must_increase(spark, tmp_path, pairs):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (HISTORY_BATCH_ID, 99, 20_240_301):
        table.append(pairs(("a", batch_id)), batch_id)
    assert table.last_batch_id() == 20_240_301
    assert collect_sorted_rows(table.read(as_of=20_240_300)) == [
        ("a", HISTORY_BATCH_ID),
        ("a", 99),
    ]
    with pytest.raises(ValueError, match="too late"):
        table.append(pairs(("b", 0)), 5)


def test_compaction_limits_directories_read_after_many_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in range(200):
        table.append(single_row(spark, KEY_VALUE_SCHEMA, key="a", value=batch_id))
    assert collect_sorted_rows(table.read_with_batch_ids()) == [
        ("a", n, n) for n in range(200)
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 16
    assert spark.read.parquet(table.path).count() <= 4 * 200
    assert (
        collect_sorted_rows(table.read_batch(7)) == [("a", 7)]
        and table.append(table.read(), 7) == 1
    )


def test_compaction_limits_write_amplification_for_appends(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in range(32):
        table.append(single_row(spark, KEY_VALUE_SCHEMA, key="a", value=batch_id))
    assert collect_sorted_rows(table.read_with_batch_ids()) == [
        ("a", n, n) for n in range(32)
    ]
    assert spark.read.parquet(table.path).count() == 2 * 32


def test_base_files_are_not_rewritten_until_upserts_exceed_their_size(
    spark, tmp_path, pairs
):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], runs_per_merge=3
    )
    table.upsert(pairs(*((str(key), 0) for key in range(100))))
    base_files = set(table.read().inputFiles())
    for value in range(12):
        table.upsert(pairs((str(value % 5), value)))
    assert base_files < set(table.read().inputFiles())
    assert spark.read.parquet(table.path).count() < 150
    table.upsert(pairs(*((str(key), 1) for key in range(3, 103))))
    assert not base_files & set(table.read().inputFiles())
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (
        103,
        10 + 11 + 7 + 100,
    )


def test_replace_supersedes_old_data_without_deleting_files(spark, tmp_path, pairs):
    table = BatchTable(spark, str(tmp_path / "with space"), KEY_VALUE_SCHEMA)
    table.append(pairs(("old", 1)))
    paths_before = set(tmp_path.rglob("*"))
    table.replace(pairs(("new", 2)))
    table.append(pairs(("newer", 3)))
    assert collect_sorted_rows(table.read()) == [("new", 2), ("newer", 3)]
    assert paths_before < set(tmp_path.rglob("*"))
    (superseded,) = table.superseded_folders()
    assert collect_sorted_rows(spark.read.parquet(superseded)) == [("old", 1)]


def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(
    spark, tmp_path, pairs
):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], runs_per_merge=3
    )
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.upsert(pairs(("a", 3), ("c", 1)))
    table.upsert(pairs((None, 5), ("c", 6), ("c", 7)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 3),
        ("b", 1),
        ("c", 6),
        ("c", 7),
        (None, 5),
    ]
    assert len(table.superseded_folders()) == 3
    lookup_keys = pairs(("a", 0), (None, 0)).select("key")
    assert collect_sorted_rows(table.read_matching(lookup_keys)) == [
        ("a", 3),
        (None, 5),
    ]


@pytest.mark.parametrize(
    "batch_ids", [(0, 1, 2, 3, 4), (0, 2, 4, 6, 8)], ids=["dense", "gaps"]
)
def test_upsert_table_supports_time_travel_to_any_batch(
    spark, tmp_path, pairs, batch_ids
):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], runs_per_merge=2
    )
    for batch_id in batch_ids:
        table.upsert(pairs(("latest", batch_id), (str(batch_id), 0)), batch_id)
    assert collect_sorted_rows(table.read(as_of=-1)) == []
    for as_of in batch_ids:
        visible_rows = [
            (str(batch_id), 0) for batch_id in batch_ids if batch_id <= as_of
        ]
        assert collect_sorted_rows(table.read(as_of)) == [
            *visible_rows,
            ("latest", as_of),
        ]


def test_upsert_keeps_highest_version_regardless_of_arrival_order(
    spark, tmp_path, pairs
):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], version="value"
    )
    for value in (2, 5, 5, 1):
        table.upsert(pairs(("a", value)))
    assert collect_sorted_rows(table.read()) == [("a", 5)]


@pytest.mark.parametrize("source", ["json", "orc"])
def test_connector_table_appends_to_configured_data_source(
    spark, tmp_path, pairs, source
):
    table = ConnectorTable(spark, source, {"path": str(tmp_path)}, max_writers=1)
    assert table.append(pairs(("a", 1))) == 1
    assert table.append(pairs(("b", 2), ("c", 3))) == 2
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert len(table.read().inputFiles()) == 2


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_SETTING)
    written_files = workspace.materialize(pairs(("a", 1))).inputFiles()
    assert written_files and all(
        path.startswith(Path(checkpoint_dir).as_uri()) for path in written_files
    )


@pytest.mark.parametrize("rows", [[], [("a", 1), ("b", 5)]])
def test_metrics_are_collected_during_materialization(pairs, rows):
    table, metrics = workspace.materialize_with_metrics(
        pairs(*rows).distinct(), size=F.count("*"), highest=F.max("value")
    )
    assert collect_sorted_rows(table) == rows
    assert (metrics.size, metrics.highest) == ((2, 5) if rows else (0, None))


def test_scratch_scope_removes_only_its_own_tables(spark, pairs):
    outer_df = workspace.materialize(pairs(("a", 1)))
    with workspace.scratch_scope(spark) as retain:
        (retained_df,) = run_concurrently(spark, lambda: retain(outer_df))
        (scratch_file,) = workspace.materialize(outer_df).inputFiles()
        ((thread_scratch_file,),) = run_concurrently(
            spark, lambda: workspace.materialize(outer_df).inputFiles()
        )
    assert not files.exists(spark, scratch_file) and not files.exists(
        spark, thread_scratch_file
    )
    assert (
        collect_sorted_rows(outer_df) == collect_sorted_rows(retained_df) == [("a", 1)]
    )


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), files.temporary_folder(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_SETTING):
        workspace.get_fallback_dir(master)


def test_file_topic_assigns_unique_offsets_per_partition(spark, tmp_path):
    topic = FileTopic(str(tmp_path), batch_size=16)
    messages = make_dataframe(
        spark, "msg_key string, msg_value string", [("k", "v")] * 20
    )
    assert [topic.publish(messages), topic.publish(messages)] == [20, 20]
    published = topic.read(spark)
    assert published.schema.simpleString() == TOPIC_MESSAGE.simpleString()
    assert published.select("partition_id", "msg_offset").distinct().count() == 40


def test_file_queue_writes_one_file_per_micro_batch(spark, tmp_path):
    FileQueue(str(tmp_path)).put(spark.range(250_000, numPartitions=1))
    assert len(list(tmp_path.glob("*.parquet"))) == 3


def test_replay_enqueues_archive_only_once(spark, tmp_path, pairs):
    queue = FileQueue(str(tmp_path))
    assert queue.replay(pairs(("a", 1))).isStreaming
    queue.replay(pairs(("a", 1)))
    assert spark.read.parquet(queue.path).count() == 1


def test_kafka_read_options_combine_defaults_and_custom_options():
    options = KafkaTopic(
        "broker:9092", "sales", options={"kafka.client.id": "x"}
    ).read_options
    assert options["startingOffsets"] == "earliest"
    assert options["failOnDataLoss"] == "false"
    assert options["maxOffsetsPerTrigger"] == "100000"
    assert options["kafka.client.id"] == "x"


def test_kafka_records_are_converted_to_topic_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = make_dataframe(
        spark, schema, [(None, "é".encode(), 3, 9, utc("2024-01-01"))]
    )
    assert collect_sorted_rows(from_kafka_records(records)) == [
        (3, 9, utc("2024-01-01"), None, "é")
    ]
