"""Strict numeric parsing and formatting, and null-safe sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_ZERO_FRACTION_PATTERN = r"^[+-]?\d++(?:\.0*+)?\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_SHORT_EXPONENT_PATTERN = r"^[+-]?(?:\d++\.?+\d*+|\.\d++)[eE][+-]?\d{1,3}\z"


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``sql_type``; null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def is_decimal_number(text: Column) -> Column:
    """Check whether a string is a decimal number, with an optional decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def decimal_number(text: Column) -> Column:
    """Parse a decimal number as a double; null for literals like ``NaN`` and decimal commas."""
    return F.when(is_decimal_number(text), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer written in any decimal notation (``17``, ``17.0``, ``1.7E1``)."""
    integer_part = F.substring_index(text, ".", 1)
    value = text.try_cast("decimal(38, 19)")
    # Compare with the double to catch tiny values that the decimal cast rounds to zero.
    is_integral = (value % 1 == 0) & (value.cast("double") == text.try_cast("double"))
    return F.when(
        text.rlike(_ZERO_FRACTION_PATTERN), integer_part.try_cast("bigint")
    ).when(
        text.rlike(_SHORT_EXPONENT_PATTERN),
        F.when(is_integral, value.try_cast("bigint")),
    )


def plain_decimal_text(value: Column) -> Column:
    """Format a double in its shortest non-scientific form: ``2.0``, ``0.0004``, ``nan``, ``inf``."""
    text = value.cast("string")
    sign = F.when(value < 0, "-").otherwise("")
    digits = F.regexp_replace(text, r"^-|\.|0?E.*", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    small_value_text = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits
    )
    padded_digits = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    large_value_text = F.concat(
        sign, F.overlay(padded_digits, F.lit("."), exponent + 2, 0)
    )
    return (
        F.when(text.contains("E-"), small_value_text)
        .when(text.contains("E"), large_value_text)
        .otherwise(F.lower(F.replace(text, F.lit("Infinity"), F.lit("inf"))))
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a double column."""
    return F.when(~F.isnan(value), value)


def sum_amounts(amount: Column) -> Column:
    """Sum a double column, ignoring null and NaN; return 0 if there are no values."""
    return F.coalesce(F.sum(nan_to_null(amount)), F.lit(0.0))


def sum_counts(count: Column) -> Column:
    """Sum an integer column; return 0 if there are no values."""
    return F.coalesce(F.sum(count), F.lit(0))
