"""Validate, render, route and log notifications from a record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import notifications as N
from ..sources.sinks import write_batch


def notification_batch_writer(outcomes: DataFrame, root: str):
    """foreachBatch handler: rejects with reasons, the send log, and the outbox by channel.

    Each output is written under ``batch_id=<n>`` in overwrite mode, so a batch
    replayed after a restart replaces its earlier attempt.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = N.validate_notification_events(batch).persist()
        rejected = validated.where("reject_reason IS NOT NULL").select(
            "topic", "partition", "offset", "event_id", "reject_reason")
        write_batch(rejected, f"{root}/rejected", batch_id)
        log = N.notification_log(N.messages(N.render_notifications(validated)), outcomes).persist()
        write_batch(log, f"{root}/log", batch_id)
        write_batch(log, f"{root}/outbox", batch_id, partition_by=["channel"])
        log.unpersist()
        validated.unpersist()
    return handle


def start_notification_stream(records: DataFrame, outcomes: DataFrame, root: str, checkpoint: str,
                              available_now: bool = True):
    writer = records.writeStream.foreachBatch(notification_batch_writer(outcomes, root)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
