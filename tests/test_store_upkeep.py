"""Tests for reconciling a topic with a store that also holds older and newer records."""

import pytest

from tests.support import make_dataframe, collect_sorted_rows
from tillworks.operators.store_upkeep import reconcile, find_missing_lines
from tillworks.schemas import SOLD_LINE

OLD, FIRST, LAST, NEW = (
    f"{year}-01-01T01:00:00.000+03:00" for year in (2019, 2023, 2024, 2030)
)


@pytest.fixture
def lines(spark):
    def make_lines(*pairs: tuple):
        rows = [
            {"invoice_no": invoice, "invoice_date": date} for invoice, date in pairs
        ]
        return make_dataframe(spark, SOLD_LINE, rows)

    return make_lines


def test_reconciliation_includes_boundary_null_and_invalid_dates(lines):
    shared = [("1", FIRST), ("1", LAST), ("1", None), ("1", "not set")]
    topic = lines(*shared, ("2", None), ("2", None), ("3", LAST))
    store = lines(*shared, ("2", OLD), ("2", NEW), ("4", OLD))
    assert collect_sorted_rows(reconcile(topic, store)) == [
        ("1", 4, 4, 0, 0, "equal"),
        ("2", 2, 2, 2, 2, "different"),
        ("3", 1, 0, 1, 0, "topic_only"),
        ("4", 0, 1, 0, 1, "store_only"),
    ]
    assert collect_sorted_rows(find_missing_lines(topic, store)) == collect_sorted_rows(
        lines(("2", None), ("3", LAST))
    )


def test_finds_missing_lines_when_topic_has_no_parseable_dates(lines):
    topic = lines(("1", "not set"), ("2", None))
    store = lines(("1", "not set"), ("2", OLD))
    assert collect_sorted_rows(find_missing_lines(topic, store)) == collect_sorted_rows(
        lines(("2", None))
    )
