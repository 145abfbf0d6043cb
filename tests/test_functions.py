"""Test column expressions on parsing edge cases. Malformed inputs are synthetic."""

import csv
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, utc
from tillworks.functions import csv_text, numbers, times
from tillworks.functions.columns import dot_product, hash_uniform
from tillworks.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that evaluates an expression on each value, with ANSI mode on and off."""

    def apply(expression, values, sql_type="string") -> list:
        df = make_dataframe(spark, f"value {sql_type}", [(value,) for value in values])
        return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply


def test_export_time_parses_only_complete_valid_timestamps(evaluate):
    valid = {
        "4/5/2023 8:07": utc("2023-04-05T08:07"),
        "04/05/2023 08:07": utc("2023-04-05T08:07"),
        "2/29/2024 23:59": utc("2024-02-29T23:59"),
        "9/24/2023 2:30": utc("2023-09-24T02:30"),
    }
    invalid = [
        *(
            "12/1/2010 8:26 xx",
            "13/45/2010 8:26",
            "2/29/2023 1:00",
            "1/1/2023 24:00",
            "1/1/2023",
        ),
        *(
            "1/1/23 1:00",
            "1/1/2023 1:5",
            " 1/1/2023 1:00",
            "1/1/2023 1:00\n",
            "#####",
            "",
            None,
        ),
    ]
    assert evaluate(times.export_time, valid) == list(valid.values())
    assert set(evaluate(times.export_time, invalid)) == {None}


def test_message_time_applies_offsets(evaluate):
    valid = {
        "2023-05-01T01:00:00.000+03:00": utc("2023-04-30T22:00"),
        "2023-04-30T22:00:00.250-05:00": utc("2023-05-01T03:00:00.250"),
        "1969-12-31T23:59:59.999Z": utc("1969-12-31T23:59:59.999"),
    }
    invalid = [
        *(
            "2023-02-30T10:15:00.000Z",
            "2023-01-01T24:00:00.000Z",
            "2023-01-01T10:15:60.000Z",
        ),
        *(
            "2023-01-01T10:15:00Z",
            "2023-01-01 10:15:00.000Z",
            "2023-01-01T10:15:00.000",
        ),
        *(
            "2023-01-01T10:15:00.000+0300",
            "2023-01-01T10:15:00.000+25:00",
            "not set",
            None,
        ),
    ]
    assert evaluate(times.message_time, valid) == list(valid.values())
    assert set(evaluate(times.message_time, invalid)) == {None}


def test_date_functions_use_utc_before_and_after_epoch(evaluate):
    timestamps = [
        utc("2023-04-30T23:59:59.999"),
        utc("2023-05-01"),
        utc("1969-12-31T23:59:59.5"),
    ]

    def evaluate_on_timestamps(expression):
        return evaluate(expression, timestamps, "timestamp")

    assert evaluate_on_timestamps(times.utc_day) == [
        date(2023, 4, 30),
        date(2023, 5, 1),
        date(1969, 12, 31),
    ]
    months = evaluate_on_timestamps(lambda ts: times.format_month(times.utc_month(ts)))
    assert months == ["2023-04", "2023-05", "1969-12"]
    buckets = evaluate_on_timestamps(
        lambda ts: times.time_bucket(ts, times.MICROS_PER_DAY)
    )
    assert buckets == [19477, 19478, -1]


def test_whole_days_between_counts_24_hour_periods_not_calendar_days(evaluate):
    end = F.timestamp_seconds(F.lit(int(utc("2023-01-03T01:00").timestamp())))
    starts = [
        utc("2023-01-01T02:00"),
        utc("2023-01-01T01:00"),
        utc("2023-01-02T23:00"),
        None,
    ]
    days = evaluate(
        lambda start: times.whole_days_between(start, end), starts, "timestamp"
    )
    assert days == [1, 2, 0, None]


def test_whole_number_accepts_all_integer_formats(evaluate):
    cases = {
        **dict.fromkeys(["17", "+17", "017", "17.", "17.000", "1.7E1"], 17),
        **dict.fromkeys(
            ["17.5", "17.0000000000000000001", "1e-30", "1e30", "9" * 19], None
        ),
        **dict.fromkeys([" 17", "17\n", "١٧", "GUEST", "", None], None),
        "5.000020992E9": 5_000_020_992,
        "9007199254740993.0": 2**53 + 1,
        str(-(2**63)): -(2**63),
    }
    assert evaluate(numbers.whole_number, cases) == list(cases.values())


def test_decimal_number_rejects_special_values_and_suffixes(evaluate):
    cases = {"2.55": 2.55, ".5": 0.5, "5.": 5.0, "-1e2": -100.0}
    cases |= dict.fromkeys(["3,40", "NaN", "Infinity", "1d", "0x10", ".", "1 "], None)
    assert evaluate(numbers.decimal_number, cases) == list(cases.values())


def test_plain_decimal_text_avoids_scientific_notation(evaluate):
    expected = [
        "2.0",
        "2.55",
        "0.0",
        "0.0004",
        "-0.000125",
        "10000000.0",
        "-12345678.5",
    ]
    expected += [
        "123456789.0",
        "1000000000000000000000.0",
        "0.30000000000000004",
        "nan",
        "-inf",
    ]
    assert (
        evaluate(numbers.plain_decimal_text, map(float, expected), "double") == expected
    )


def test_sum_amounts_ignores_null_and_nan(evaluate):
    assert evaluate(numbers.sum_amounts, [1.5, None, math.nan, 2.0], "double") == [3.5]
    assert evaluate(numbers.sum_amounts, [None, math.nan], "double") == [0.0]


def test_csv_fields_match_standard_library(evaluate):
    rng = random.Random(3)

    def generate_field(allow_unclosed_quote: bool) -> str:
        text = "".join(rng.choices('a ,"\\#\té', k=rng.randrange(5)))
        unclosed = '"' + text.replace('"', '""')
        variants = [unclosed + '"', text.replace(",", "").lstrip('"')]
        return rng.choice([*variants, unclosed] if allow_unclosed_quote else variants)

    field_counts = rng.choices(range(1, 11), k=4000)
    lines = [
        ",".join(generate_field(i == count - 1) for i in range(count))
        for count in field_counts
    ]
    reference_rows = [next(csv.reader([line])) or [""] for line in lines]
    parsed = [list(fields.values()) for fields in evaluate(csv_text.fields, lines)]
    assert parsed == [
        [text or None for text in [*fields, *[""] * 8][:8]] for fields in reference_rows
    ]
    assert evaluate(csv_text.field_count, lines) == [
        len(fields) for fields in reference_rows
    ]


def test_csv_fields_support_long_values(evaluate):
    text = 'a "b", ' * 20_000
    line = '1,2,"' + text.replace('"', '""') + '",4'
    assert evaluate(csv_text.fields, [line])[0]["description"] == text
    assert evaluate(csv_text.field_count, [line]) == [4]


def test_dot_product_uses_double_precision(evaluate):
    vectors = [[4096.0, 0.5], None]
    squared_norms = evaluate(
        lambda _: dot_product("value", "value", 2), vectors, "array<float>"
    )
    assert squared_norms == [4096.0**2 + 0.25, None]


def test_hash_uniform_is_uniform_and_depends_on_seed(evaluate):
    first, second = (
        evaluate(lambda key, seed=seed: hash_uniform(seed, key), range(4000), "bigint")
        for seed in (1, 2)
    )
    assert 0 <= min(first) and max(first) < 1
    assert sum(value < 0.25 for value in first) == pytest.approx(1000, abs=100)
    assert not set(first) & set(second)
