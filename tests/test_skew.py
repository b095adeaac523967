"""Salted joins give exactly the plain join's rows, whatever the hot set."""

import random

from pyspark.sql import functions as F

from lintas.operators.skew import hot_keys, hot_keys_if_any, salted_join


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(5)
    big_rows = [("HOT" if rnd.random() < 0.35 else (None if rnd.random() < 0.05 else f"K{rnd.randint(0, 40)}"), i, i % 7)
                for i in range(4000)]
    big = spark.createDataFrame(big_rows, "k string, id long, p int")
    small = spark.createDataFrame([("HOT", 1.0)] + [(f"K{i}", float(i)) for i in range(0, 50, 2)], "k string, v double")
    hot = hot_keys(big, "k", min_rows=500)
    assert [r.k for r in hot.collect()] == ["HOT"]
    for how in ("inner", "left"):
        plain = big.join(small, "k", how)
        salted = salted_join(big, small, "k", hot, [F.col("id"), F.col("p")], how, salts=7)
        assert salted.count() == plain.count()
        assert salted.select(*plain.columns).exceptAll(plain).count() == 0


def test_no_hot_keys_at_default_threshold(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet").select(F.col("key").alias("awb"))
    assert hot_keys_if_any(records, "awb") is None
    assert hot_keys_if_any(records, "awb", min_rows=100) is not None
