"""Streaming de-duplication of event ids with state bounded by a delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DELAY = "24 hours"


def dedupe_event_stream(decoded: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Drop repeats of a non-empty event id that arrive within ``delay`` of the first.

    The delay counts from the moment an id is first read, not from the record's
    own time, so a partition that lags by days loses nothing.  State is kept per
    id for that delay only; records without an id all pass.
    """
    has_id = F.coalesce(F.col("event_id") != "", F.lit(False))
    with_id = (decoded.where(has_id).withColumn("arrived", F.current_timestamp())
               .withWatermark("arrived", delay).dropDuplicatesWithinWatermark(["event_id"]))
    cols = ["topic", "partition", "offset", "event_id"]
    return with_id.select(*cols).unionByName(decoded.where(~has_id).select(*cols))
