"""Sinks: appends, per-batch idempotent writes, versioned snapshots, upserts and event publishing.

Parquet has no MERGE, so a changed table is written as a new version folder
and readers take the highest version; a micro-batch writes its own
``batch_id=<n>`` folder in overwrite mode, so a replayed batch replaces rather
than repeats its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


ENVELOPE = ("event_id", "event_type", "user_id", "awb", "occurred_at")


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def list_versions(spark: SparkSession, root: str) -> list[int]:
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write a complete snapshot as version ``version`` (committed when its _SUCCESS exists)."""
    path = f"{root}/v={version:012d}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """The newest committed version (older than ``before`` when given), or None."""
    versions = [v for v in list_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/v={versions[-1]:012d}")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Insert rows of new keys; for existing keys overwrite only ``update_cols`` from ``changes``."""
    t = target.alias("t")
    c = changes.alias("c")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"c.{k}") for k in keys])
    joined = t.join(c, cond, "full_outer")
    in_target = reduce(lambda a, b: a | b, [F.col(f"t.{k}").isNotNull() for k in keys])
    in_changes = reduce(lambda a, b: a | b, [F.col(f"c.{k}").isNotNull() for k in keys])
    cols: list[Column] = []
    for name in target.columns:
        if name in keys:
            cols.append(F.coalesce(F.col(f"t.{name}"), F.col(f"c.{name}")).alias(name))
        elif name in update_cols and name in changes.columns:
            cols.append(F.when(in_changes, F.col(f"c.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        elif name in changes.columns:
            cols.append(F.when(in_target, F.col(f"t.{name}")).otherwise(F.col(f"c.{name}")).alias(name))
        else:
            cols.append(F.col(f"t.{name}").alias(name))
    return joined.select(*cols)


def replace_rows(changes: DataFrame, path: str, keys: list[str], buckets: int = 32) -> None:
    """Replace or add rows by key in a table partitioned by ``bucket``, a hash of the key.

    Only buckets with a changed key are read and written, by dynamic partition overwrite, and the same changes
    applied again leave the same table.  ``changes`` has one row per key.
    """
    spark = changes.sparkSession
    changes = changes.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
    touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
    rows = changes
    if table_exists(spark, path):
        old = spark.read.schema(changes.schema).parquet(path).where(F.col("bucket").isin(touched))
        rows = changes.unionByName(old.join(changes.select(*keys), keys, "left_anti").select(*changes.columns))
    if touched:
        rows.repartition(len(touched), "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket").parquet(path)
    changes.unpersist()


def event_records(events: DataFrame, topic: str, key_col: str = "awb") -> DataFrame:
    """Event rows as broker records: topic, key (the waybill) and the JSON envelope.

    Times are written in UTC with their zone.  Columns beyond the envelope, such
    as the courier or the location, go into its metadata.
    """
    details = [c for c in events.columns if c not in (*ENVELOPE, "metadata", "key", "request_id")]
    metadata = [F.col("metadata")] if "metadata" in events.columns else [F.struct(*details).alias("metadata")] * bool(details)
    fields = [F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(c) if c == "occurred_at" else F.col(c)
              for c in ENVELOPE if c in events.columns]
    return events.select(F.lit(topic).alias("topic"), F.col(key_col).alias("key"),
                         F.to_json(F.struct(*fields, *metadata)).alias("value"))


def publish_events(events: DataFrame, topic: str, *, broker_options: dict | None = None,
                   folder: str | None = None, key_col: str = "awb") -> None:
    """Publish envelopes as JSON keyed by waybill, to the broker or to a record folder."""
    publish_records(event_records(events, topic, key_col), broker_options=broker_options, folder=folder)


def publish_records(records: DataFrame, *, broker_options: dict | None = None, folder: str | None = None) -> None:
    """Send records (topic, key, value) to the broker or to a record folder."""
    if broker_options is not None:
        records.write.format("kafka").options(**broker_options).save()
    else:
        records.write.mode("append").partitionBy("topic").parquet(folder)
