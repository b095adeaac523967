"""Joins that stay balanced when one key holds a large share of the rows.

A waybill, courier or message id can hold a third of a table (a monitoring
canary, a replay storm).  Hot keys are counted exactly from one column with
map-side combining, and only keys above a row threshold are kept; at most
rows / threshold keys can pass, so that set is small by construction and is
broadcast.  Rows of a hot key on the large side are spread over ``salts``
buckets by a deterministic hash, and the matching row of the small side (one
row per key) is copied into every bucket.  Keys that are not hot keep bucket 0,
so the result is the same whatever the hot set is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS = "lintas.skew.hotKeyRows"
SALTS = "lintas.skew.salts"
DEFAULT_HOT_KEY_ROWS = 1_000_000
DEFAULT_SALTS = 64


def _setting(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def hot_keys(values: DataFrame, key: str, min_rows: int | None = None) -> DataFrame:
    """Values of ``key`` holding at least ``min_rows`` rows (column ``key`` and ``_hot``)."""
    min_rows = min_rows or _setting(values.sparkSession, HOT_KEY_ROWS, DEFAULT_HOT_KEY_ROWS)
    counts = values.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= min_rows).select(key, F.lit(True).alias("_hot"))


def hot_keys_if_any(values: DataFrame, key: str, min_rows: int | None = None) -> DataFrame | None:
    """The hot-key set, computed once and cached (it is small), or None when there is none.

    Counting needs one pass over a single column; when nothing is hot the
    joins stay plain equi-joins.
    """
    hot = hot_keys(values, key, min_rows).cache()
    if hot.isEmpty():
        hot.unpersist()
        return None
    return hot


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame | None, spread: list[Column],
                how: str = "inner", salts: int | None = None) -> DataFrame:
    """``big`` joined with ``small`` (at most one row per key) on ``key``, hot keys spread over buckets.

    ``spread`` are columns of ``big`` whose hash picks a row's bucket (for
    example partition and offset of a record).  Without ``hot`` this is a plain
    equi-join.
    """
    if hot is None:
        return big.join(small, key, how)
    salts = salts or _setting(big.sparkSession, SALTS, DEFAULT_SALTS)
    flags = F.broadcast(hot.select(key, "_hot"))
    big_s = big.join(flags, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread), F.lit(salts))).otherwise(F.lit(0)))
    small_s = small.join(flags, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                           .otherwise(F.array(F.lit(0)))))
    return big_s.drop("_hot").join(small_s.drop("_hot"), [key, "_salt"], how).drop("_salt")
