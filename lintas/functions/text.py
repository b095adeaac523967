"""Small string rules used across jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Treat an empty string as absent (values are otherwise kept as written)."""
    return F.when(c == "", F.lit(None)).otherwise(c)


def first_present(*cols: Column) -> Column:
    """First value that is neither null nor empty, like an ``a or b or c`` chain."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def null_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def stable_key(*cols: Column) -> Column:
    """Stable 64-bit identifier of a natural key (same values, same key, on any run)."""
    return F.xxhash64(*cols)


def chain_when(pairs, otherwise):
    """``when(c1, v1).when(c2, v2)...otherwise(o)`` from a list of (condition, value)."""
    first_cond, first_val = pairs[0]
    expr = reduce(lambda acc, cv: acc.when(cv[0], cv[1]), pairs[1:], F.when(first_cond, first_val))
    return expr.otherwise(otherwise)
