"""A small synthetic retail dataset with nulls, duplicates, ties and malformed text.

Values are sampled from short lists so that duplicate rows, tied scores and boundary values are
common. Keys are skewed: the first value of each key list appears in about a third of the rows.
"""

import json
import math
import random
from datetime import timedelta

from tests.support import utc
from tillworks.operators.messages import PAYLOAD_NAMES
from tillworks.schemas import SOLD_LINE

CUSTOMER_IDS = [7001, 0, -3, 9400, 10002, 2**40, 2**62 + 1, *range(11, 30)]
STOCK_CODES = [
    "000100",
    "",
    " ",
    "000100 ",
    "a",
    "A",
    "ﬁ",
    "😀",
    "null",
    *(f"P{n}" for n in range(20)),
]
INVOICE_NUMBERS = ["500", "", "C1", "0500", *map(str, range(501, 540))]
DESCRIPTIONS = [
    'MUG 9"',
    "JUG, TALL",
    "CRÈME",
    "CRE\u0300ME",
    " ",
    "",
    "L\\XL 😀",
    "two\nlines",
    "x" * 900,
]
COUNTRIES = ["Norvalia", "NORVALIA", "Norvalia ", ""]
PRICES = [2.0, 2.55, 2.55, 0.0004, 12345678.5, 1.25, 0.0, -1.5, math.nan]
EXPORT_DATES = [
    *(
        "1/5/2023 8:07",
        "01/05/2023 08:07",
        "3/31/2023 23:59",
        "9/24/2023 2:30",
        "12/23/2023 2:30",
    ),
    *(
        "9/24/2023 2:29",
        "2/30/2023 1:00",
        "1/5/2023 25:00",
        "1/5/2023 8:07 x",
        "1/5/23 8:07",
        "",
    ),
]
MESSAGE_DATES = [
    *(
        "2023-05-01T01:00:00.000+03:00",
        "2023-04-30T22:00:00.000-05:00",
        "2022-04-10T10:00:00.000Z",
    ),
    *(f"2023-06-{day:02}T02:00:00.000Z" for day in (5, 6, 12, 13)),
    *(
        "2023-07-05T02:00:00.000Z",
        "2023-07-05T02:00:00.001Z",
        "2023-10-01T00:59:59.999Z",
    ),
    *("2023-02-30T10:15:00.000Z", "2023-06-05T02:00:00Z", "2023-06-05", "not set"),
]
EDGE_CASE_VALUES = {
    "InvoiceNo": [500, True, [1, 2]],
    "Quantity": ["six", "2", 2.5, 2**70, None],
    "UnitPrice": ["2.5", "NaN", 3, {}],
    "CustomerID": [17.0, "17", "17.0", 17.5, "GUEST", "", 5000020992.0, 2**70],
}
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    "7",
    "[]",
    '[{"Quantity": 1}]',
    "{'Quantity': 1}",
    "{} x",
]
CSV_FIELDS = [
    *(
        "",
        " ",
        "7",
        "007",
        "-4",
        "+4",
        "17.0",
        "17.5",
        ".5",
        " 5",
        "3000000000",
        "9" * 20,
        "NaN",
    ),
    *('"3,40"', '"9"""', '""', '""""', 'a"b', "L\\", '"L\\"', "#", "😀", "1d", "null"),
]
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    "\t",
    '"',
    '1,"',
    '1,2,"ODD LOT, MIX',
    ",,,,,,,",
    ",,,,,,,,",
]
HEADERS = [
    "No,Code,Name,Qty,Date,Price,Customer,Country",
    'Invoice,"Item, code",,Qty',
    "",
]
RAW_CUSTOMER_IDS = [
    None,
    "",
    " 7001 ",
    "+11",
    "0012",
    "-0",
    "13.0",
    "1e1",
    "\t14",
    "١٢",
    "9" * 19,
    "404",
]
START_TIME = utc("2023-06-05T02:00:00")


def generate_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    gen = _RandomDataGenerator(seed)
    sold_lines = gen.repeating([gen.sold_line() for _ in range(260)])
    exported_lines = gen.repeating([gen.exported_line() for _ in range(500)])
    recommendations = gen.repeating([gen.recommendation() for _ in range(400)])
    published_lines = sold_lines[:120] + gen.repeating(
        [gen.sold_line() for _ in range(120)]
    )
    return {
        "invoice_lines": [
            (*line, gen.choice(["one", "Two", "2023"])) for line in exported_lines
        ]
        + [(None,) * 8 + ("alone",)],
        "export_lines": gen.export_lines(),
        "sale_documents": gen.with_ids(
            [*sold_lines, (None,) * 9, ("9", *[None] * 5, 31, None, 5.0)]
        ),
        "recommendation_documents": gen.with_ids(recommendations),
        "topic_messages": [
            gen.message(offset, line) for offset, line in enumerate(published_lines)
        ],
        "lookup_requests": gen.with_ids([gen.request() for _ in range(90)]),
        "customer_factors": [
            (customer_id, gen.vector()) for customer_id in [*CUSTOMER_IDS[:-6], 404]
        ],
        "product_factors": [
            (stock_code, gen.vector()) for stock_code in [*STOCK_CODES[:-3], "unsold"]
        ],
    }


class _RandomDataGenerator(random.Random):
    def key(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_nulls(self, *values) -> tuple:
        return tuple(None if self.random() < 0.04 else value for value in values)

    def repeating(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 4) + rows[:1] * 20

    def with_ids(self, rows: list) -> list:
        ids = self.sample(range(-5, 3 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def line(self, dates: list[str]) -> tuple:
        return (
            self.key(INVOICE_NUMBERS),
            self.key(STOCK_CODES),
            self.choice(DESCRIPTIONS),
            self.choice([1, 2, 3, 6, 12, 44500, 0, -2]),
            self.choice(dates),
            self.choice(PRICES),
            self.key(CUSTOMER_IDS),
            self.key(COUNTRIES),
        )

    def exported_line(self) -> tuple:
        return self.with_nulls(*self.line(EXPORT_DATES))

    def sold_line(self) -> tuple:
        amount = self.choice([5.0, 5.0, 0.1, 0.2, 0.004, -5.0, 250.75, math.nan])
        return self.with_nulls(*self.line(MESSAGE_DATES), amount)

    def recommendation(self) -> tuple:
        stored_at = START_TIME + timedelta(
            days=self.choice([-40, 0, 0, 1]), hours=self.choice([0, 21])
        )
        rating = self.choice([2.125, 2.375, 0.5, 0.5, 3.14159, -1.0, math.nan])
        customer_id = self.key(CUSTOMER_IDS)
        stock_code = self.choice([*STOCK_CODES, "gone"])
        return self.with_nulls(customer_id, stock_code, rating, stored_at)

    def request(self) -> tuple:
        raw_id = (
            self.choice(RAW_CUSTOMER_IDS)
            if self.random() < 0.4
            else str(self.key(CUSTOMER_IDS))
        )
        time_offset = timedelta(
            days=self.choice([-1, 0, 7, 28]), seconds=self.choice([0, 0, -1])
        )
        return START_TIME + time_offset, raw_id

    def message(self, index: int, line: tuple) -> tuple:
        fields = zip((PAYLOAD_NAMES[name] for name in SOLD_LINE.names), line)
        payload = {name: value for name, value in fields if value == value}
        if self.random() < 0.2:
            name = self.choice(list(EDGE_CASE_VALUES))
            payload[name] = self.choice(EDGE_CASE_VALUES[name])
        value = json.dumps(
            payload, sort_keys=self.random() < 0.5, ensure_ascii=self.random() < 0.5
        )
        if self.random() < 0.12:
            value = self.choice(
                [*EDGE_CASE_PAYLOADS, value[: self.randrange(len(value))]]
            )
        key = line[0] if self.random() < 0.9 else "other"
        offset = index * self.choice([1, 1, 1, -1, 2**17, 2**35, 2**50])
        logged_at = START_TIME + timedelta(minutes=10 * self.randrange(200))
        return index // 150, offset, logged_at, key, value

    def export_lines(self) -> list[tuple]:
        rows = [("only header.csv", 1, HEADERS[0], "bare")]
        for file_index in range(12):
            header = HEADERS[file_index % len(HEADERS)]
            lines = [
                header,
                *(
                    self.csv_line(header)
                    for _ in range(file_index * file_index // 2 + 1)
                ),
            ]
            export_name = ["one", "été/2023", ""][file_index % 3]
            rows += [
                (f"dir/{file_index}é.csv", n, line, export_name)
                for n, line in enumerate(lines, 1)
            ]
        return self.sample(rows, len(rows))

    def csv_line(self, header: str) -> str:
        if self.random() < 0.2:
            return self.choice([header, *EDGE_CASE_CSV_LINES])
        return ",".join(
            self.key(CSV_FIELDS) for _ in range(self.choice([8, 8, 8, 3, 9]))
        )

    def vector(self) -> list[float]:
        if self.random() < 0.3:
            return [self.choice([0.0, 0.25, 0.75])] * 20
        return [self.choice([0.0, 0.125, 0.5, 1.0]) for _ in range(20)]
