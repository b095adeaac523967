"""Scan log: validation of manual scans, waybill histories and the newest scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import hour_number, top_n, with_group_position

SCAN_COLUMNS = ["doc_id", "resi_id", "location_code", "activity_code", "photo_url", "timestamp"]
RECENT_SCANS = 100
NO_TIME = 1 << 30  # hour that stands for a missing time, beyond all others


def ingest_scans(scans: DataFrame, now: Column | None = None) -> DataFrame:
    """Scans with a waybill (blank kept), a missing time set to ``now``."""
    now = F.localtimestamp() if now is None else now
    kept = scans.where(F.col("resi_id").isNotNull() & (F.col("resi_id") != ""))
    return kept.select(*SCAN_COLUMNS[:-1], F.coalesce(F.col("timestamp"), now).alias("timestamp"))


def rejected_scans(scans: DataFrame) -> DataFrame:
    return scans.where(F.col("resi_id").isNull() | (F.col("resi_id") == ""))


def tracking_histories(scans: DataFrame, descending: bool = False) -> DataFrame:
    """All scans of each waybill as one array, by time (missing times first), ties by doc_id.

    The per-waybill array is the product itself; the list is built with
    partial (map-side) aggregation and sorted once per waybill.
    """
    keyed = scans.where(F.col("resi_id").isNotNull() & (F.col("resi_id") != ""))
    entry = F.struct(F.col("timestamp").isNotNull().alias("has_time"), "timestamp", "doc_id",
                     "location_code", "activity_code", "photo_url")
    grouped = keyed.groupBy("resi_id").agg(F.sort_array(F.collect_list(entry), asc=not descending).alias("h"))
    history = F.transform("h", lambda e: F.struct(e["location_code"].alias("location_code"),
                                                  e["activity_code"].alias("activity_code"),
                                                  e["photo_url"].alias("photo_url"),
                                                  e["timestamp"].alias("timestamp")))
    return grouped.select("resi_id", F.size("h").alias("scan_count"), history.alias("history"))


def tracking_history_rows(scans: DataFrame, descending: bool = False) -> DataFrame:
    """The same histories in long form: one row per scan with its 1-based place in its waybill's history.

    Positions are computed over the hours of each waybill, so a
    waybill holding a large share of all scans is spread over many tasks; this
    is the form to use when histories are too long to hold as one array.
    """
    keyed = scans.where(F.col("resi_id").isNotNull() & (F.col("resi_id") != ""))
    order = [F.col("timestamp").desc_nulls_last(), F.col("doc_id").desc()] if descending else \
        [F.col("timestamp").asc_nulls_first(), F.col("doc_id").asc()]
    hour = hour_number(F.col("timestamp"))
    bucket = F.coalesce(-hour if descending else hour, F.lit(NO_TIME if descending else -NO_TIME))
    return with_group_position(keyed.select(*SCAN_COLUMNS), ["resi_id"], order, bucket)


def recent_scans(scans: DataFrame, n: int = RECENT_SCANS) -> DataFrame:
    ranked = top_n(scans.select(*SCAN_COLUMNS),
                   [F.col("timestamp").desc_nulls_last(), F.col("doc_id").asc()], n)
    return ranked.select("position", *SCAN_COLUMNS)
