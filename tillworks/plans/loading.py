"""Jobs that load, validate, clean and merge the sales exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import cleaning, delivery_checks, overlap, returns
from tillworks.plans import steps
from tillworks.sources.csv_exports import export_names, read_exports, restore_exports
from tillworks.sources.inputs import read_table
from tillworks.sources.tables import BatchTable
from tillworks.workspace import new_scratch_path


def csv_ingest_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived delivery as CSV files and load all exports with a common schema.

    Each record becomes a row tagged with its export name. No cleaning is applied, so downstream
    reports can account for every line.
    """
    exports = restore_exports(
        read_table(spark, data_dir, "export_lines"), new_scratch_path(spark, "csv")
    )
    lines = read_exports(spark, exports)
    steps.report_loading(lines, exports)
    return lines


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to reveal schema mismatches between files.

    Returns one row per file and field. A single non-numeric value makes a numeric column infer as
    a string, which is why ingestion uses a fixed schema instead.
    """
    lines = read_table(spark, data_dir, "export_lines", spread=True)
    return delivery_checks.infer_column_types(lines)


def ingest_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and malformed records per file to help accept or reject a delivery.

    Returns one row per file. Each record falls into exactly one category: too few fields, too many
    fields, invalid number, or valid.
    """
    lines = read_table(spark, data_dir, "export_lines", spread=True)
    return delivery_checks.validation_report(lines)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep complete lines with positive quantity and price, parse dates and compute amounts.

    The output feeds both the recommender and the topic. Duplicates are retained, and the row count
    is logged for each stage.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    steps.report_cleaning(lines)
    return cleaning.clean_lines(lines)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each cleaning step removes.

    Returns one row, which also counts retained lines with unparseable dates. A spike in any count
    suggests that an export has changed.
    """
    return cleaning.cleaning_counts(read_table(spark, data_dir, "invoice_lines"))


def rejected_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lines dropped during cleaning to a quarantine table with their rejection reasons.

    Rejected and clean lines together cover the whole input, so any dropped line can be fixed and
    resubmitted. A rerun overwrites the table.
    """
    rejected = cleaning.rejected_lines(read_table(spark, data_dir, "invoice_lines"))
    path = output_dir or new_scratch_path(spark, "rejected")
    return BatchTable(spark, path, rejected.schema).replace(rejected)


def monthly_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the returns, guest sales and incomplete lines dropped during cleaning, by month.

    This explains the gap between reported revenue and point-of-sale totals. Lines without a
    parseable date are grouped under the month 'unknown'.
    """
    return cleaning.monthly_impact(read_table(spark, data_dir, "invoice_lines"))


def export_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap between exports that a plain union would double-count.

    Returns one row per pair of exports, with the lines, rows and revenue they have in common.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    return overlap.overlap_audit(lines, export_names(lines))


def merge_overlapping_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the exports into a table of distinct lines and occurrence counts.

    Each line takes its maximum count from any single export. This deduplicates across exports while
    preserving legitimate duplicates within an export.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    table = overlap.merged_lines_table(
        spark, output_dir or new_scratch_path(spark, "merged")
    )
    for name in export_names(lines):
        overlap.merge_export(table, lines.filter(F.col("export_name") == name))
    return table.compact()


def net_sales_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales by matching returns, which cleaning drops, to their original sales.

    The output has one row per customer, product, invoice and sale time, with the returned quantity
    and net amount.
    """
    return returns.net_sales(read_table(spark, data_dir, "invoice_lines"))
