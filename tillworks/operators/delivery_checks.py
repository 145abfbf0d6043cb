"""Data quality checks on the raw lines of a delivery's CSV files, run before they are combined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import csv_text
from tillworks.functions.columns import any_of, evaluate_once
from tillworks.functions.numbers import parse_integer, is_decimal_number
from tillworks.schemas import EXPORTED_LINE

# Ordered from narrowest to widest: each type can represent every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def validation_report(lines: DataFrame) -> DataFrame:
    """Count each file's records, and those with too few or too many fields or an invalid number."""
    text = F.col("line_text")
    expected_field_count = len(EXPORTED_LINE)
    has_invalid_number = any_of(
        F.col("fields")[name].isNotNull() & parse(F.col("fields")[name]).isNull()
        for name, parse in csv_text.NUMBER_PARSERS.items()
    )
    line_status = (
        F.when(F.col("line_no") == 1, "header")
        .when(csv_text.is_blank(text), "blank_lines")
        .when(F.col("field_count") < expected_field_count, "short_lines")
        .when(F.col("field_count") > expected_field_count, "long_lines")
        .when(has_invalid_number, "bad_numbers")
        .otherwise("sound_lines")
    )
    record_statuses = ["short_lines", "long_lines", "bad_numbers", "sound_lines"]
    return (
        lines.withColumn("fields", csv_text.fields(text))
        .withColumn("field_count", csv_text.field_count(text))
        .withColumn("verdict", line_status)
        .groupBy("file_name", "export_name")
        .agg(
            F.count_if(F.col("verdict").isin(record_statuses)).alias("records"),
            *(
                F.count_if(F.col("verdict") == name).alias(name)
                for name in ["blank_lines", *record_statuses]
            ),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the header name and narrowest type that fits all values, per file and field position."""
    text = F.col("line_text")
    is_header = F.col("line_no") == 1
    fields = F.when(is_header | ~csv_text.is_blank(text), csv_text.fields(text))

    def explode_fields(condition: Column) -> DataFrame:
        return (
            lines.filter(condition)
            .select("file_name", evaluate_once(fields).alias("fields"))
            .select(
                "file_name", F.posexplode(F.array("fields.*")).alias("index", "value")
            )
        )

    headers = explode_fields(is_header).withColumnRenamed("value", "header_name")
    column_stats = (
        explode_fields(~is_header)
        .groupBy("file_name", "index")
        .agg(
            F.count("value").alias("filled"),
            F.max(_narrowest_type_index(F.col("value"))).alias("width"),
        )
    )
    widest_type = F.get(F.lit(list(INFERRED_TYPES)), "width")
    return headers.join(column_stats, ["file_name", "index"], "full").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "header_name",
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of a value's narrowest type, or null for a null value."""
    return (
        F.when(~is_decimal_number(value), INFERRED_TYPES.index("string"))
        .when(parse_integer(value, "int").isNotNull(), INFERRED_TYPES.index("int"))
        .when(
            parse_integer(value, "bigint").isNotNull(), INFERRED_TYPES.index("bigint")
        )
        .when(value.isNotNull(), INFERRED_TYPES.index("double"))
    )
