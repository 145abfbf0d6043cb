"""Read CSV sales exports and restore them from a table of archived lines."""

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions import csv_text
from tillworks.parallelism import run_concurrently
from tillworks.schemas import EXPORTED_LINE, INPUT_TABLES
from tillworks.sources.tables import empty_table

LINES_PER_FILE = 500_000
STANDARD_HEADER = ",".join(EXPORTED_LINE.names)

# The reader only skips headers and blank lines. Fields are split later, so no line can exceed the
# parser's column limit. The separator uses Unicode noncharacters, which do not occur in text.
_RAW_LINE_OPTIONS = {
    "header": True,
    "recursiveFileLookup": True,
    "quote": "",
    "sep": "\ufdd0\ufdd1",
}


def read_exports(spark: SparkSession, exports: Mapping[str, str]) -> DataFrame:
    """Union exports, given as name and path (a file, directory or glob), under one schema.

    Fields are matched by position, because header names differ between exports. Duplicate lines
    are preserved. An unparseable number becomes null, and the rest of its line is kept.
    """
    if not exports:
        return empty_table(spark, INPUT_TABLES["invoice_lines"])
    reader = spark.read.schema("line string").options(**_RAW_LINE_OPTIONS)
    export_dfs = (
        reader.csv(path).withColumn("export_name", F.lit(name))
        for name, path in exports.items()
    )
    return (
        reduce(DataFrame.unionByName, export_dfs)
        .select(F.inline(F.array(csv_text.fields(F.col("line")))), "export_name")
        .withColumns(
            {
                name: parse(F.col(name))
                for name, parse in csv_text.NUMBER_PARSERS.items()
            }
        )
    )


def export_names(df: DataFrame) -> list[str]:
    """Return the sorted distinct export names. A delivery has few, so collecting them is safe."""
    return sorted(
        row.export_name for row in df.select("export_name").distinct().collect()
    )


def restore_exports(
    lines: DataFrame, output_dir: str, lines_per_file: int = LINES_PER_FILE
) -> dict[str, str]:
    """Write archived lines back as CSV files and return each export's name and directory.

    Large files are split into chunks, so that no task has to write a whole file. A chunk whose
    header is missing or blank gets the standard one; readers match fields by position anyway.
    """
    text = F.col("line_text")
    is_header = F.col("line_no") == 1
    chunk_id = F.floor(F.col("line_no") / lines_per_file)
    sort_cols = ("is_record", "line_no")
    is_first_row = (
        F.row_number().over(Window.partitionBy("export", "file").orderBy(*sort_cols))
        == 1
    )
    fallback_header = F.when(is_first_row & F.col("is_record"), STANDARD_HEADER)
    is_blank_header = is_header & (text.isNull() | csv_text.is_blank(text))
    output_text = F.when(is_blank_header, STANDARD_HEADER).otherwise(
        csv_text.normalise_csv_line(text)
    )
    writer = (
        lines.select(
            F.md5("export_name").alias("export"),
            F.xxhash64("file_name", chunk_id).alias("file"),
            (~is_header).alias("is_record"),
            "line_no",
            output_text.alias("line_text"),
        )
        .withColumn("line_text", F.concat_ws("\n", fallback_header, text))
        .sortWithinPartitions("export", "file", *sort_cols)
        .drop(*sort_cols)
        .write.partitionBy("export", "file")
    )
    names, _ = run_concurrently(
        lines.sparkSession, lambda: export_names(lines), lambda: writer.text(output_dir)
    )
    return {
        name: f"{output_dir}/export={hashlib.md5(name.encode()).hexdigest()}"
        for name in names
    }
