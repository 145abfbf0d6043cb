"""Test encoding and decoding of topic messages. Malformed payloads are synthetic."""

import json
import math

import pytest

from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows, run_sql
from tillworks.operators.cleaning import clean_lines
from tillworks.operators.messages import PAYLOAD_NAMES, decode_messages, encode_messages
from tillworks.plans.store import publish_sales_messages

PAYLOAD = {
    "InvoiceNo": "1",
    "StockCode": "007",
    "Description": 'É "x" \\ {😀} ]',
    "Quantity": 2,
    "InvoiceDate": "2023-04-05T08:07:00.000Z",
    "UnitPrice": 1.5,
    "CustomerID": 17,
    "Country": "Norvalia",
    "TotalAmount": 3.0,
}


def decode(spark, values) -> list[dict]:
    messages = make_dataframe(spark, "msg_value string", [(value,) for value in values])
    return decode_messages(messages).drop("msg_value").toArrow().to_pylist()


def test_truncated_payloads_are_malformed(spark):
    text = json.dumps(PAYLOAD)
    *truncated, complete = decode(
        spark, [text[:length] for length in range(len(text) + 1)]
    )
    assert list(complete.values()) == [*PAYLOAD.values(), True]
    assert {tuple(row.values()) for row in truncated} == {(None,) * 9 + (False,)}


def test_only_single_json_object_is_well_formed(spark):
    text = json.dumps(PAYLOAD)
    malformed = [
        None,
        "null",
        "7",
        f"[{text}]",
        text + text,
        f"{text},{text}",
        f"{text} x",
    ]
    malformed += [
        "{'Quantity': 1}",
        '{"UnitPrice": NaN}',
        '{"Quantity": 1,}',
        f"{text}]",
    ]
    malformed += [
        '{"InvoiceNo":"1"}]}',
        '{"InvoiceNo":"1"}] junk {"a":2}',
        '{"a":[{}',
        '{"a":"}',
    ]
    malformed += [
        '{"InvoiceNo":"1"},{"_seal":"0"}]}',
        '{"Quantity":"x"}]}',
        '{"a":{"b":1}',
    ]
    assert not any(any(row.values()) for row in decode(spark, malformed))
    assert all(row["well_formed"] for row in decode(spark, ["{}", f" {text}\n"]))


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = [
        ("quantity", "2", None),
        ("quantity", 2.5, None),
        ("quantity", {"UnitPrice": 9}, None),
        ("unit_price", "1.5", None),
        ("unit_price", 4, 4.0),
        ("customer_id", "17.0", 17),
        ("customer_id", 5000020992.0, 5000020992),
        ("customer_id", 2**62 + 1, 2**62 + 1),
        ("customer_id", True, None),
        ("invoice_no", 500, "500"),
        ("country", [1], "[1]"),
    ]
    payloads = [
        json.dumps(PAYLOAD | {PAYLOAD_NAMES[column]: value})
        for column, value, _ in cases
    ]
    baseline, *decoded = decode(spark, [json.dumps(PAYLOAD), *payloads])
    assert decoded == [baseline | {column: expected} for column, _, expected in cases]


def test_decoding_preserves_numeric_precision_and_formatting(spark):
    id_cases = {
        "9007199254740993.0": 9007199254740993,
        "9.007199254740993E15": 9007199254740993,
        "-17.00": -17,
        "17.0000000000000001": None,
        "9223372036854775808.0": None,
        "9.9e18": None,
        "1e999": None,
    }
    literals = ["12345678.0", "1.50", "1e3", "-2E-7", "1e999"]
    decoy_fields = (
        r'"Description":"\\\" 7, \"InvoiceNo\":1.0","Country":{"InvoiceNo":2}'
    )
    payloads = [f'{{{decoy_fields}, "CustomerID" : {literal}}}' for literal in id_cases]
    assert [row["customer_id"] for row in decode(spark, payloads)] == list(
        id_cases.values()
    )
    decoded = decode(
        spark,
        [
            f'{{{decoy_fields},"InvoiceNo":{literal},"StockCode":"1.0"}}'
            for literal in literals
        ],
    )
    actual = [(row["invoice_no"], row["stock_code"], row["country"]) for row in decoded]
    assert actual == [(literal, "1.0", '{"InvoiceNo":2}') for literal in literals]


def test_amounts_that_overflow_double_round_trip(spark):
    description = '"UnitPrice":"Infinity"'
    lines = [
        ("1", "Infinity", description, 2, "", price, 7, "X", "one")
        for price in (1e308, math.inf)
    ]
    decoded = decode_messages(
        encode_messages(clean_lines(make_dataframe(spark, "invoice_lines", lines)))
    )
    actual = collect_sorted_rows(
        decoded.select("stock_code", "description", "unit_price", "total_amount")
    )
    assert actual == [
        ("Infinity", description, price, math.inf) for price in (1e308, math.inf)
    ]


def test_field_names_must_match_exactly(spark):
    (row,) = decode(
        spark, ['{"quantity": 1, "COUNTRY": "x", "Extra": {"Quantity": 2}}']
    )
    assert row == dict.fromkeys(PAYLOAD_NAMES) | {"well_formed": True}


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
def test_published_messages_decode_to_clean_lines(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    messages = publish_sales_messages(spark, data_dir)
    lines = []
    for key, value in collect_sorted_rows(messages):
        payload = json.loads(value)
        assert key == payload["InvoiceNo"]
        assert list(payload) == [
            name for name in PAYLOAD if payload.get(name) is not None
        ]
        lines.append(tuple(payload.get(name) for name in PAYLOAD))
    expected = run_sql(data_dir, "load_store_through_topic")
    assert sorted(lines, key=repr) == sorted(collect_sorted_rows(expected), key=repr)
    assert_same_rows(decode_messages(messages).select(*PAYLOAD_NAMES), expected)
