"""Encode and decode sold lines as keyed JSON messages, in both batch and streaming queries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillworks.functions.columns import any_of, evaluate_once
from tillworks.functions.numbers import whole_number
from tillworks.functions.times import MESSAGE_TIME_FORMAT
from tillworks.schemas import SOLD_LINE, STRING, build_schema

# Maps each sold line column to its payload field name, in serialization order.
PAYLOAD_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "total_amount": "TotalAmount",
}

# Producers write the customer id as 17, 17.0 or "17", so it is read as a string first.
_PAYLOAD_TYPES = {field.name: field.dataType for field in SOLD_LINE} | {
    "customer_id": STRING
}
_WRITE_OPTIONS = {
    "timestampFormat": MESSAGE_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"

# Matches the parser's output when it reads a number with a fraction or exponent as a string.
_REFORMATTED_NUMBER_PATTERN = r'^(?:-?\d++\.\d++(?:E-?\d++)?|"?-?Infinity"?)\z'
# In valid JSON, captures the text up to the next number outside a string, and then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d.eE+-]++)'


def encode_messages(cleaned: DataFrame) -> DataFrame:
    """Encode each cleaned line as a message keyed by invoice number, omitting unparseable dates."""
    payload = F.struct(
        *(F.col(column).alias(name) for column, name in PAYLOAD_NAMES.items())
    )
    raw_json = F.to_json(payload, _WRITE_OPTIONS)
    # JSON has no infinity, so Spark writes a string. Use 1e999, which overflows to infinity on read.
    patched_json = F.regexp_replace(
        raw_json, '"(UnitPrice|TotalAmount)":"Infinity"', '"$1":1e999'
    )
    value = F.when(F.col("total_amount") == math.inf, patched_json).otherwise(raw_json)
    return cleaned.select(
        F.col("invoice_no").alias("msg_key"), value.alias("msg_value")
    )


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = tuple(PAYLOAD_NAMES)
) -> DataFrame:
    """Parse the requested sold line columns from ``msg_value`` and add a ``well_formed`` flag.

    A missing or wrongly typed field is null. If the value is not exactly one JSON object, all are
    null and ``well_formed`` is false. No row is dropped. Requesting fewer columns is cheaper.
    """
    types = {PAYLOAD_NAMES[column]: _PAYLOAD_TYPES[column] for column in columns}
    schema = ArrayType(build_schema(**types, **{_SENTINEL_FIELD: STRING}))
    # Spark's parser stops after the first value, so wrap the payload in an array with a trailing
    # sentinel. The sentinel is the second element only if the payload is exactly one value. It
    # holds the payload's own hash, so the payload cannot forge it.
    raw_json = F.col("msg_value")
    sentinel = F.xxhash64(raw_json).cast("string")
    wrapped_json = F.concat(
        F.lit("["), raw_json, F.lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )
    ends_with_brace = raw_json.endswith("}") | raw_json.rlike(r"\}\s*\z")
    sentinel_matches = (F.size("_values") == 2) & (
        F.get("_values", 1)[_SENTINEL_FIELD] == sentinel
    )
    payload = F.when(ends_with_brace & sentinel_matches, F.get("_values", 0))
    decoded = {
        column: (
            _raw_field_text(name) if types[name] == STRING else F.col("_payload")[name]
        )
        for column, name in zip(columns, types)
    }
    ids = {
        column: whole_number(F.col(column))
        for column in columns
        if column == "customer_id"
    }
    return (
        messages.withColumn("_values", F.from_json(wrapped_json, schema, _STRICT_JSON))
        .withColumn("_payload", evaluate_once(payload))
        .withColumns({**decoded, "well_formed": F.col("_payload").isNotNull()})
        .withColumns(ids)
        .drop("_values", "_payload")
    )


def _raw_field_text(name: str) -> Column:
    """Return a field's raw text, quoting and re-extracting the rare number parsed as a double."""
    parsed = F.col("_payload")[name]
    quoted_json = F.regexp_replace("msg_value", _NEXT_NUMBER_PATTERN, '$1"$2"')
    raw_value = F.get_json_object(quoted_json, f"$.{name}")
    may_be_number = (parsed.contains(".") & ~parsed.contains(":")) | parsed.contains(
        "Infinity"
    )
    return F.when(
        may_be_number & parsed.rlike(_REFORMATTED_NUMBER_PATTERN), raw_value
    ).otherwise(parsed)


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop the rows in which every field of the sold line is null."""
    return lines.filter(any_of(F.col(name).isNotNull() for name in SOLD_LINE.names))
