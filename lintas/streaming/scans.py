"""Scan messages of the tracking topic appended to the scan log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import instant
from ..operators.events import topic_route

_S = T.StringType()
SCAN_MESSAGE = T.StructType([T.StructField(n, _S) for n in
                             ("resi_id", "location_code", "activity_code", "photo_url", "timestamp")])
SCAN_LOG_COLUMNS = ["topic", "partition", "offset", "resi_id", "location_code", "activity_code", "photo_url",
                    "timestamp"]


def scans_from_records(records: DataFrame) -> DataFrame:
    """Tracking records whose JSON object has a non-empty ``resi_id``, as scan rows.

    Absent text fields become empty strings; the scan time is the ``timestamp``
    field as an absolute UTC time, else the record's own time.
    """
    msg = F.from_json("value", SCAN_MESSAGE)
    parsed = records.where(topic_route(F.col("topic")) == "tracking").select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"), msg.alias("m"))
    kept = parsed.where(F.coalesce(F.col("m.resi_id"), F.lit("")) != "")
    return kept.select(
        "topic", "partition", "offset", F.col("m.resi_id").alias("resi_id"),
        *[F.coalesce(F.col(f"m.{c}"), F.lit("")).alias(c) for c in ("location_code", "activity_code", "photo_url")],
        F.coalesce(instant(F.col("m.timestamp")), F.col("record_ts")).alias("timestamp"))


def start_scan_stream(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append scans of a record stream to the parquet scan log ``sink`` (exactly once)."""
    writer = (scans_from_records(records).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
