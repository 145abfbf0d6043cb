"""Tests for single-shuffle compaction of the sales store. All documents are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
    write_tables,
)
from tillworks.operators import store_upkeep
from tillworks.plans.store import compact_sales_store

MAY = "2023-05-10T08:00:00.000Z"


def make_document(document_id: int, invoice="100", date=MAY, price=2.0) -> tuple:
    return document_id, invoice, "m", "MUG", 1, date, price, 1, "X", price


@pytest.mark.parametrize("flood", [0, 5000])
def test_each_line_is_shuffled_about_once_despite_heavy_duplication(
    spark, tmp_path, flood
):
    documents = [make_document(n, str(n)) for n in range(2000)]
    documents += [make_document(-1 - n) for n in range(flood)]
    data_dir = write_tables(tmp_path, sale_documents=documents)

    def compact_and_verify() -> None:
        assert_same_rows(
            compact_sales_store(spark, data_dir),
            run_sql(data_dir, "compact_sales_store"),
        )

    assert 2000 <= count_shuffled_rows(spark, compact_and_verify) < 2500


@pytest.mark.parametrize("copies", [0, math.inf], ids=["all combined", "none combined"])
def test_edge_case_results_match_with_and_without_preaggregation(
    spark, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(store_upkeep, "MAX_SORTED_COPIES", copies)
    documents = [
        *(make_document(n) for n in (2, 1, 1)),
        make_document(1, invoice="other"),
        *(make_document(n, invoice=None, date=None, price=None) for n in (4, 3)),
        *(make_document(n, date="not set", price=math.nan) for n in (5, 6)),
        make_document(7, price=-0.0),
        make_document(8, price=0.0),
        make_document(9, date="2023-05-31T22:00:00.000-05:00"),
        make_document(10, date="2023-05-32T08:00:00.000Z"),
        make_document(11, invoice="", date="", price=None),
        {"document_id": 12},
    ]
    data_dir = write_tables(tmp_path, sale_documents=documents)
    compacted_df = compact_sales_store(spark, data_dir)
    assert_same_rows(compacted_df, run_sql(data_dir, "compact_sales_store"))
    assert collect_sorted_rows(
        compacted_df.selectExpr("document_id", "copies", "month", "string(unit_price)")
    ) == [
        (1, 1, "2023-05", "2.0"),
        (1, 3, "2023-05", "2.0"),
        (3, 2, "unknown", None),
        (5, 2, "unknown", "NaN"),
        (7, 2, "2023-05", "0.0"),
        (9, 1, "2023-06", "2.0"),
        (10, 1, "unknown", "2.0"),
        (11, 1, "unknown", None),
    ]


def test_small_months_write_few_files_and_skewed_invoice_is_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_upkeep, "MAX_DOCUMENTS_PER_TASK", 500)
    documents = [make_document(n, price=float(n)) for n in range(3000)]
    documents += [
        make_document(n, str(n), f"2022-{n % 10 + 1:02}-10T08:00:00.000Z")
        for n in range(3000, 4000)
    ]
    compacted_df = compact_sales_store(
        spark, write_tables(tmp_path, sale_documents=documents)
    )
    file_stats = collect_sorted_rows(
        compacted_df.select("month", F.input_file_name().alias("file"))
        .groupBy(1, 2)
        .count()
    )
    assert max(row_count for _, _, row_count in file_stats) < 750
    assert (
        max(Counter(month for month, _, _ in file_stats if month != "2023-05").values())
        <= 2
    )
