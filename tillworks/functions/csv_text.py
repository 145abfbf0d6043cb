"""Parsing for the CSV dialect used by the sales exports.

Fields are comma-delimited. Double-quoted fields may contain commas, and escape quotes by doubling
them. An unclosed quote extends to the end of the line. Backslashes are literal and whitespace is
not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import decimal_number, parse_integer, whole_number
from tillworks.schemas import EXPORTED_LINE, STRING, build_schema

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Read fields as strings and cast them later, so a malformed number only nulls its own field.
RAW_CSV_SCHEMA = build_schema(**dict.fromkeys(EXPORTED_LINE.names, STRING))
NUMBER_PARSERS = {
    "quantity": lambda text: parse_integer(text, "int"),
    "unit_price": decimal_number,
    "customer_id": whole_number,
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'
_FIELD_AND_COMMA_PATTERN = rf"\G{_FIELD_PATTERN},"
_USED_FIELDS_PATTERN = rf"(?s)^((?:{_FIELD_PATTERN},){{{len(RAW_CSV_SCHEMA)}}}).*"
# Spark's CSV parser fails on lines with more fields than this.
_PARSER_FIELD_LIMIT = 20_480


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    delimiter_count = F.regexp_count(line, F.lit(_FIELD_AND_COMMA_PATTERN))
    return F.when(line.contains('"'), delimiter_count).otherwise(comma_count) + 1


def fields(line: Column) -> Column:
    """Parse the first eight fields into a struct of strings; missing or empty fields are null."""
    may_exceed_limit = F.octet_length(line) >= _PARSER_FIELD_LIMIT - 1
    truncated_line = F.when(
        may_exceed_limit, F.regexp_replace(line, _USED_FIELDS_PATTERN, "$1")
    ).otherwise(line)
    return F.from_csv(
        normalise_csv_line(truncated_line), RAW_CSV_SCHEMA.simpleString(), CSV_OPTIONS
    )


def normalise_csv_line(line: Column) -> Column:
    """Rewrite a line to work around two edge cases in Spark's CSV parser, preserving its fields.

    The parser treats an opening quote at the very end of a line as a literal, and skips lines that
    contain only tabs or other control characters.
    """
    ends_with_opening_quote = (line.endswith(',"') | (line == '"')) & (
        F.regexp_replace(line, _FIELD_AND_COMMA_PATTERN, "") == '"'
    )
    only_control_characters = (
        (line < "!") & ~is_blank(line) & line.rlike(r"^[\x00-\x20]++\z")
    )
    return (
        F.when(ends_with_opening_quote, F.concat(line, F.lit('"')))
        .when(only_control_characters, F.concat(F.lit('"'), line, F.lit('"')))
        .otherwise(line)
    )
