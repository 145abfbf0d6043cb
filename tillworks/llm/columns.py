"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillworks.llm.kernels.words import chunk_slices


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def other_columns(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except ``excluded``, bound to ``df`` to avoid ambiguity after a join."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [df[f"`{name}`"] for name in escaped_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once regardless of downstream use."""
    fields = F.inline(F.array(struct_col))
    return df.select(*other_columns(df, *df.select(fields).columns), fields)


def chunked_udf(
    kernel: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that runs on chunks of about 1 MB of the first column.

    A kernel's working memory is a multiple of its input, so Spark's own batches are too large.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunk_slices(columns[0]):
                yield kernel(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply, return_type)
