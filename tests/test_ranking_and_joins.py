"""Compare skew-aware ranking and join operators with plain Python reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe, utc
from tillworks.operators.joins import fan_out_join, with_next_event
from tillworks.operators.ranking import with_row_index, rows_at_quantiles, top_k
from tillworks.operators.topic_health import offset_gaps
from tillworks.session import session_settings

PLAYER_SCHEMA = "team string, points int, id int"
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with session_settings(spark, MANY_TASKS_CONF):
        yield


def players() -> list[tuple]:
    rng = random.Random(1)
    return [(rng.choice("aaab"), rng.choice([5, 5, 5, 6, 7]), n) for n in range(3000)]


def test_row_index_is_global_across_range_partitions(spark):
    ranked = sorted(players(), key=lambda row: (-row[1], row[2]))
    indexed_df = with_row_index(
        make_dataframe(spark, PLAYER_SCHEMA, players()), [F.desc("points"), "id"]
    )
    assert_same_rows(indexed_df, [(*row, index) for index, row in enumerate(ranked)])


def test_rows_at_quantiles_handles_groups_spanning_range_partitions(spark):
    rows = [*players(), ("alone", 1, 1), (None, 2, 1)]
    quantiles = [0, 0.25, 0.5, 0.999, 1]
    expected = []
    for team in ("a", "b", "alone", None):
        ranked = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[1], row[2])
        )
        expected += [
            ranked[int(quantile * (len(ranked) - 1))] for quantile in quantiles
        ]
    actual = rows_at_quantiles(
        make_dataframe(spark, PLAYER_SCHEMA, rows),
        [F.desc("points"), "id"],
        quantiles,
        ["team"],
    )
    assert_same_rows(actual, expected)


def test_top_k_orders_text_by_code_point(spark):
    codes = make_dataframe(
        spark, "code string", [(code,) for code in ["😀", "ﬁ", "a", "B", "", " "]]
    )
    expected = [("", 1), (" ", 2), ("B", 3), ("a", 4), ("ﬁ", 5)]
    assert_same_rows(top_k(codes, 5, ["code"]), expected)


def test_fan_out_join_splits_hot_key_across_tasks_without_losing_rows(spark):
    left = [(n, 1 if n < 300 else [None, 2, 3][n % 3]) for n in range(330)]
    right = [(n, 1 if n < 60 else [None, 2, 4][n % 3]) for n in range(69)]
    joined = fan_out_join(
        make_dataframe(spark, "a int, key int", left),
        make_dataframe(spark, "b int, key int", right),
        "key",
        ("a", "b"),
        cell_rows=200,
        right_rows_per_cell=10,
    )
    expected = [
        (key, a, b)
        for a, key in left
        for b, right_key in right
        if key and key == right_key
    ]
    expected += [(key, a, None) for a, key in left if key in (None, 3)]
    assert_same_rows(joined, expected)
    rows_per_task = (
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert rows_per_task.agg(F.max("count")).first()[0] < len(expected) / 3


def test_fan_out_join_handles_empty_grid_cells(spark):
    left = make_dataframe(spark, "a int, key int", [(n, n % 2) for n in range(40)])
    right = make_dataframe(spark, "b int, key int", [(n, n % 2 + 1) for n in range(20)])
    joined = fan_out_join(
        left, right, "key", ("a", "b"), cell_rows=3, right_rows_per_cell=1
    )
    matched = [(1, a, b) for a in range(1, 40, 2) for b in range(0, 20, 2)]
    assert_same_rows(joined, matched + [(0, a, None) for a in range(0, 40, 2)])


def test_next_event_is_found_within_and_across_time_buckets(spark):
    rng = random.Random(2)

    def generate_timestamp():
        return utc("1969-12-31T12:00") + timedelta(minutes=20 * rng.randrange(150))

    probes = [(n, rng.choice([1, 1, 2, 3]), generate_timestamp()) for n in range(300)]
    events = [(rng.choice([1] * 30 + [2]), generate_timestamp()) for _ in range(150)]
    actual = with_next_event(
        make_dataframe(spark, "id int, key int, asked timestamp", probes),
        make_dataframe(spark, "key int, happened timestamp", events),
        "key",
        "asked",
        "happened",
    )
    expected = [
        (
            n,
            key,
            probe_ts,
            min((ts for k, ts in events if k == key and ts > probe_ts), default=None),
        )
        for n, key, probe_ts in probes
    ]
    assert_same_rows(actual, expected)


def test_offset_gaps_are_detected_across_block_boundaries(spark):
    offsets = [
        -(2**40),
        -1,
        0,
        2,
        2**16 - 1,
        2**16,
        2**17 + 1,
        2**32 - 1,
        2**32,
        2**48 + 5,
    ]
    start = utc("2024-01-01")
    rows = [
        (0, offset, start + timedelta(hours=n), None, None)
        for n, offset in enumerate(offsets)
    ]
    expected = [
        (0, prev[1] + 1, curr[1] - 1, curr[1] - prev[1] - 1, prev[2], curr[2])
        for prev, curr in zip(rows, rows[1:])
        if curr[1] - prev[1] > 1
    ]
    messages = make_dataframe(
        spark, "topic_messages", [*rows, (1, 1, start, None, None)]
    )
    assert_same_rows(offset_gaps(messages), expected)
