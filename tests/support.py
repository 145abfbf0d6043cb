"""Helpers for building small tables and comparing results."""

import math
import os
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.plans import sql
from tillworks.schemas import INPUT_TABLES
from tillworks.workspace import get_or_create_workspace


def utc(text: str) -> datetime:
    """Parse an ISO timestamp without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Build a DataFrame. The schema may be a StructType, an input table name or a DDL string."""
    if isinstance(schema, str):
        schema = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    actual_rows = collect_sorted_rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _approx_equal(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's SQL statement in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.load_statement(job_name)).to_arrow_table()


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the directories of all committed tables in the session's scratch workspace."""
    return {
        folder
        for folder, _, filenames in os.walk(get_or_create_workspace(spark))
        if "_SUCCESS" in filenames
    }


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total shuffle records written across its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list:
    def value_key(value) -> tuple:
        if value is None or value != value:
            return (1 if value is None else 2,)
        return (0, round(value, 6) if isinstance(value, float) else value)

    return [value_key(value) for value in row]
