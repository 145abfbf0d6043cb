"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "nul\x00inside and no-break spaces\x1cstay \x85 in words",
    "Ünï é İ ΟΔΟΣ 日本語 🙂🙂 ok",
    "x" * 300 + " " + "x" * 299 + "y",
    "again " * 120,
    "line\r\nline\r\n\n\nline\n \n \nline",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words. Different seeds share no phrases unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with words unique to this seed."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}.{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text)`` pairs."""
    records = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in rows
    ]
    return make_dataframe(spark, DOCUMENT_SCHEMA, records).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a column whose name needs escaping, and a map column."""
    extra_cols = {name: F.lit("mine") for name in (*names, "a.b`c")}
    return df.withColumns(extra_cols | {"tags": F.create_map(F.lit(1), F.lit(2))})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
