"""Audit the overlap between exports that cover the same days, and deduplicate them on merge.

Invoice lines have no primary key, so rows are matched by null-safe equality on all columns. A line
can legitimately repeat within one export, so duplicates are counted rather than dropped.

Identical lines have the same date, so two sources only need comparing on the days they share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import hash_bucket
from tillworks.functions.numbers import sum_amounts
from tillworks.operators.cleaning import is_clean, line_amount
from tillworks.schemas import BIGINT, EXPORTED_LINE, build_schema
from tillworks.sources.tables import UpsertTable
from tillworks.workspace import materialize

# Hashing days into a fixed number of buckets bounds the broadcast size, even for malformed dates.
# A hash collision only causes extra comparisons.
DAY_BUCKETS = 2**16


def overlap_audit(lines: DataFrame, export_names: Sequence[str]) -> DataFrame:
    """Return the distinct lines, rows and revenue shared by each pair of the named exports.

    Lines on days present in multiple exports are shuffled once and aggregated by their pattern of
    per-export counts, such as ``[1, 0, 1]``. Only these few patterns are compared pairwise.
    """
    sorted_names = sorted(export_names)
    export_counts = (F.count_if(F.col("export_name") == name) for name in sorted_names)
    copies = F.array(*export_counts).cast("array<bigint>").alias("copies")
    daily_counts = materialize(lines.groupBy(_day_key().alias("day")).agg(copies))
    is_shared = F.size(F.array_remove("copies", 0)) > 1
    # A day found in one export only affects that export's row count, so treat it as a single line.
    unshared_patterns = daily_counts.filter(~is_shared).select(
        "copies", F.lit(1).alias("lines"), F.lit(0.0).alias("revenue")
    )
    patterns = (
        _join_days(lines, daily_counts.filter(is_shared), "left_semi")
        .groupBy(*EXPORTED_LINE.names)
        .agg(copies)
        .groupBy("copies")
        .agg(
            F.count("*").alias("lines"),
            sum_amounts(F.when(is_clean(), line_amount())).alias("revenue"),
        )
        .unionByName(unshared_patterns)
    )
    shared_copies = F.least("copies_a", "copies_b")
    name_array = F.lit(sorted_names).cast("array<string>")
    return (
        patterns.select("*", F.posexplode("copies").alias("a", "copies_a"))
        .select("*", F.posexplode("copies").alias("b", "copies_b"))
        .filter(F.col("a") < F.col("b"))
        .groupBy(
            F.get(name_array, "a").alias("export_a"),
            F.get(name_array, "b").alias("export_b"),
        )
        .agg(
            F.sum(F.col("lines") * F.col("copies_a")).alias("rows_a"),
            F.sum(F.col("lines") * F.col("copies_b")).alias("rows_b"),
            F.sum(F.when(shared_copies > 0, F.col("lines")).otherwise(0)).alias(
                "shared_lines"
            ),
            F.sum(F.col("lines") * shared_copies).alias("shared_rows"),
            sum_amounts(F.col("revenue") * shared_copies).alias("shared_revenue"),
        )
    )


class MergedLinesTable(UpsertTable):
    """An upsert table of invoice lines that only deduplicates days present in multiple batches."""

    def read(self, as_of: int | None = None, with_replaced: bool = False) -> DataFrame:
        """Read the table. ``with_replaced`` includes superseded rows, which avoids a shuffle."""
        if with_replaced:
            return self._load(self._latest(as_of).runs).drop("batch_id")
        return super().read(as_of)

    def _resolve(self, rows: DataFrame, runs: int) -> DataFrame:
        if runs < 2:
            return rows
        shared_days = (
            rows.groupBy(_day_key().alias("day"))
            .agg((F.min("batch_id") < F.max("batch_id")).alias("is_shared"))
            .filter("is_shared")
        )
        deduplicated = super()._resolve(
            _join_days(rows, shared_days, "left_semi"), runs
        )
        return deduplicated.unionByName(_join_days(rows, shared_days, "left_anti"))


def merged_lines_table(spark: SparkSession, path: str) -> MergedLinesTable:
    """Return the table of distinct lines, where ``copies`` is the maximum count in any export."""
    schema = build_schema(EXPORTED_LINE, copies=BIGINT)
    return MergedLinesTable(spark, path, schema, keys=EXPORTED_LINE.names)


def merge_export(table: MergedLinesTable, export: DataFrame) -> None:
    """Upsert an export's new lines and increased counts. Idempotent and order-independent."""
    incoming = export.select(*EXPORTED_LINE.names, F.lit(1).alias("arrived"))
    incoming_days = export.select(_day_key().alias("day")).distinct()
    # Counts never decrease, so a line's maximum stored count is its current one.
    existing = _join_days(table.read(with_replaced=True), incoming_days, "left_semi")
    table.upsert(
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*EXPORTED_LINE.names)
        .agg(
            F.count("arrived").alias("arrived"),
            F.zeroifnull(F.max("copies")).alias("known"),
        )
        .filter(F.col("arrived") > F.col("known"))
        .withColumnRenamed("arrived", "copies")
    )


def _day_key() -> Column:
    """Hash the date part of the raw ``invoice_date`` to a bucket, even if null or malformed."""
    raw_date = F.substring_index(
        F.substring("invoice_date", 1, len("MM/dd/yyyy")), " ", 1
    )
    return hash_bucket(DAY_BUCKETS, raw_date)


def _join_days(lines: DataFrame, days: DataFrame, how: str) -> DataFrame:
    return lines.join(F.broadcast(days.select("day")), _day_key() == F.col("day"), how)
