"""Check that exports are compared only where they can overlap. All invoice lines are synthetic."""

import math

import pytest

from tests.support import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    count_shuffled_rows,
    write_tables,
)
from tillworks.operators import overlap
from tillworks.plans.catalog import JOBS

EDGE_CASE_DATES = (
    None,
    "",
    " ",
    "not set",
    "2023-01-05T08:07",
    "01/05/2023 08:07",
    "2/30/2023 8:07",
)


def line(export="a", date="1/5/2023 8:07", invoice="100", price=2.0) -> tuple:
    return invoice, "m", "MUG", 1, date, price, 1, "X", export


def make_month_lines(export: str, month: int) -> list[tuple]:
    return [
        line(export, f"{month}/{n % 2 + 1}/2023 8:{n % 60:02}", str(n))
        for n in range(1000)
    ]


@pytest.fixture
def barely_overlapping(tmp_path) -> str:
    """Write three exports, each with 1,000 lines in a distinct month plus a line shared by all."""
    lines = [
        row
        for month, name in enumerate("abc", 2)
        for row in make_month_lines(name, month)
    ]
    return write_tables(
        tmp_path, invoice_lines=lines + [line(name) for name in "abbccc"]
    )


@pytest.fixture(params=[1, overlap.DAY_BUCKETS], ids=["days collide", "days differ"])
def oddly_overlapping(tmp_path, monkeypatch, request) -> str:
    monkeypatch.setattr(overlap, "DAY_BUCKETS", request.param)
    lines = [line(name, date) for date in EDGE_CASE_DATES for name in "abbc"]
    lines += [line(name, invoice=None, price=math.nan) for name in "aabccc"]
    lines += [{"export_name": name} for name in "acc"]
    lines += [line("a", price=0.0), line("b", price=-0.0), line("b", price=0.0)]
    lines += [line("b", "6/1/2023 9:00")] * 2 + [line("d", "sometime")] * 3
    return write_tables(tmp_path, invoice_lines=lines)


def test_merge_shuffles_non_overlapping_lines_only_once(spark, barely_overlapping):
    def run_merge() -> None:
        merged = JOBS["merge_overlapping_exports"](spark, barely_overlapping)
        assert_same_rows(
            merged, run_sql(barely_overlapping, "merge_overlapping_exports")
        )

    assert 3000 <= count_shuffled_rows(spark, run_merge) < 3300


def test_merge_matches_lines_with_edge_case_dates_and_missing_values(
    spark, oddly_overlapping
):
    merged = JOBS["merge_overlapping_exports"](spark, oddly_overlapping)
    assert_same_rows(merged, run_sql(oddly_overlapping, "merge_overlapping_exports"))


def test_incremental_merge_keeps_max_copy_count(spark, tmp_path):
    table = overlap.merged_lines_table(spark, str(tmp_path))
    for copies in (1, 3, 2, 0):
        overlap.merge_export(
            table, make_dataframe(spark, "invoice_lines", [line()] * copies)
        )
    assert_same_rows(table.read(as_of=0).select("copies"), [(1,)])
    assert_same_rows(table.read_with_batch_ids().select("copies", "batch_id"), [(3, 1)])
    assert_same_rows(table.compact().select("copies"), [(3,)])


def test_audit_does_not_shuffle_non_overlapping_lines(spark, barely_overlapping):
    expected = [
        ("a", "b", 1001, 1002, 1, 1, 2.0),
        ("a", "c", 1001, 1003, 1, 1, 2.0),
        ("b", "c", 1002, 1003, 1, 2, 4.0),
    ]

    def run_audit() -> None:
        assert_same_rows(
            JOBS["export_overlap_audit"](spark, barely_overlapping), expected
        )

    assert 0 < count_shuffled_rows(spark, run_audit) < 300


def test_audit_matches_lines_with_edge_case_dates_and_missing_values(
    spark, oddly_overlapping
):
    audit = JOBS["export_overlap_audit"](spark, oddly_overlapping)
    assert_same_rows(audit, run_sql(oddly_overlapping, "export_overlap_audit"))


def test_audit_pairs_exactly_the_requested_exports_even_without_shared_days(spark):
    rows = [line("a"), line("a"), line("unnamed"), line("b", None)]
    audit = overlap.overlap_audit(
        make_dataframe(spark, "invoice_lines", rows), ["b", "a", "empty"]
    )
    expected = [("a", "b", 2, 1), ("a", "empty", 2, 0), ("b", "empty", 1, 0)]
    assert_same_rows(audit, [(*pair, 0, 0, 0.0) for pair in expected])
