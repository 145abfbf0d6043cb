"""Small combinators for column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a single-row generator to prevent repeated evaluation.

    Catalyst inlines a column's expression into every filter on that column. It cannot inline
    through a generator, so an expensive parse runs only once per row.
    """
    return F.explode(F.array(expression))


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket from 0 to ``num_buckets - 1``. Deterministic across retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53


def explode_buckets(num_buckets: Column | int) -> Column:
    """Explode each row into one row per bucket, from 0 to ``num_buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets).cast("int") - 1))


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns as a double, unrolled to allow codegen."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )
