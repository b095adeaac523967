"""Distributed positions equal a sequential numbering, also with one hot group."""

import random

from pyspark.sql import functions as F

from lintas.operators.ordering import top_n, with_global_position, with_group_position


def test_positions(spark):
    rnd = random.Random(3)
    rows = [("HOT" if rnd.random() < 0.4 else f"G{rnd.randint(0, 30)}", i, rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v long").repartition(7)
    got = {r.id: r.position for r in with_global_position(df, [F.col("v").desc(), F.col("id")], -F.floor(F.col("v") / 7)).collect()}
    expected = {r[1]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[1])))}
    assert got == expected
    grouped = {r.id: r.position for r in with_group_position(df, ["g"], [F.col("v"), F.col("id")], F.floor(F.col("v") / 7)).collect()}
    by_group = {}
    for g, i, v in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        by_group[g] = by_group.get(g, 0) + 1
        assert grouped[i] == by_group[g]
    top = top_n(df, [F.col("v").desc(), F.col("id")], 10).orderBy("position").collect()
    assert [r.id for r in top] == [r[1] for r in sorted(rows, key=lambda r: (-r[2], r[1]))[:10]]


def test_positions_do_not_depend_on_partitions(spark):
    """Many partitions of unequal size, none of them merged."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(60_000).select(F.col("id"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v")).repartition(23)
        rows = with_global_position(df, [F.col("v"), F.col("id")], F.floor(F.col("v") / 10)).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = rows.sort_values(["v", "id"])
    assert rows.position.tolist() == list(range(1, 60_001))
