"""Automatic dispatch for order events as they arrive.

Each micro-batch turns its order events into dispatch requests (in event
order), pairs them with the available couriers of the courier snapshot as the
batch dispatch job does, writes the assignments, and writes the next snapshot
version with the assigned couriers ON_DUTY.  A replayed batch starts again
from the snapshot version before it, so it assigns exactly as the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import couriers as C
from ..operators import events
from ..operators.ordering import hour_number, with_global_position
from ..sources.sinks import read_latest, write_batch, write_version


def pickup_zones(dispatch_requests: DataFrame) -> DataFrame:
    """(awb, pickup_zone): the zone of each order's latest dispatch request that names one."""
    named = dispatch_requests.where((F.col("kind") == "dispatch") & F.col("pickup_zone").isNotNull())
    return named.groupBy(F.col("order_id").alias("awb")).agg(
        F.max(F.struct("seq", "pickup_zone")).getField("pickup_zone").alias("pickup_zone"))


class StreamDispatcher:
    def __init__(self, spark: SparkSession, root: str, couriers: DataFrame, zones: DataFrame):
        self.spark, self.root, self.couriers, self.zones = spark, root, couriers, zones

    def snapshot(self, before: int | None = None) -> DataFrame:
        latest = read_latest(self.spark, f"{self.root}/couriers", before=before)
        return latest if latest is not None else self.couriers.select(*C.COURIER_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        orders = events.event_log(batch).where(F.col("route") == "order")
        requests = with_global_position(
            orders.join(self.zones, "awb", "left").select(
                F.xxhash64("topic", "partition", "offset").alias("request_id"), F.col("awb").alias("order_id"),
                "pickup_zone", F.col("event_at").alias("requested_at"), "event_instant", "partition", "offset",
                F.lit("dispatch").alias("kind")),
            [F.col("event_instant"), F.col("partition"), F.col("offset")],
            hour_number(F.col("event_instant")), "seq")
        snapshot = self.snapshot(before=batch_id)
        assigned = C.auto_dispatch(requests, snapshot).persist()
        write_batch(C.dispatch_rows(assigned), f"{self.root}/assignments", batch_id)
        write_version(C.couriers_after_dispatch(snapshot, assigned), f"{self.root}/couriers", batch_id)
        assigned.unpersist()

    def assignments(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/assignments")


def start_dispatch_stream(records: DataFrame, dispatcher: StreamDispatcher, checkpoint: str,
                          available_now: bool = True):
    writer = records.writeStream.foreachBatch(dispatcher.apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
