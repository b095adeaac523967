"""Positions in a total order without moving all rows through one task.

Rows are numbered inside buckets: a ``bucket`` is a whole number that never
falls along the order, such as the hour of a time.  The row counts of the
buckets before it (a table with one row per bucket) shift those numbers to
positions.  A row's bucket depends on its own values only, so positions are
exact however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(time: Column) -> Column:
    """Hours since 1970 of a wall-clock time, as an order-preserving bucket."""
    return F.datediff(time, F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)


def with_group_position(df: DataFrame, group: list[str], order: list[Column], bucket: Column,
                        name: str = "position") -> DataFrame:
    """Add a 1-based position within each group in ``order`` (a total order per group).

    ``bucket`` must not be null.  A hot group spreads over its buckets.
    """
    keys = [*group, "_bucket"]
    marked = df.withColumn("_bucket", bucket)
    counts = marked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = marked.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (local.join(offsets, keys).withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))


def with_global_position(df: DataFrame, order: list[Column], bucket: Column, name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (a total order) over all rows."""
    return with_group_position(df, [], order, bucket, name)


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based position (planned as a top-k)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
