"""Jobs with their side effects: tables appended or versioned, events published.

The named jobs in the other plan modules return what a step computes; these
functions also write it, the way the platform's services do after each
request: bookings are appended and announced, snapshots get a new version,
assignments and inbound scans are published, sends are logged with an outbox.
A failed publish never undoes the write before it.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import operations_jobs, warehouse_jobs
from ..operators import booking, couriers, events, hubs, notifications, tracking
from ..operators.events import TOPICS
from ..sources.sinks import (append_table, publish_events, publish_records, read_latest, table_exists, upsert, write_batch,
                             write_version)
from ..sources.tables import Tables

# The user that events of hub scans are addressed to.
INBOUND_EVENT_USER = "hub-notifier"
# Fact columns that dispatch events own; a reload of the orders leaves them alone.
DISPATCH_MEASURES = {"courier_id", "driver_earnings", "driver_rating"}

DEAD_LETTER_TOPIC = "logistics.events.dead-letter"

log = logging.getLogger(__name__)


def _publish(events: DataFrame, topic: str, folder: str | None, broker_options: dict | None) -> bool:
    try:
        publish_events(events, topic, folder=folder, broker_options=broker_options)
        return True
    except Exception as exc:  # a lost announcement must not roll back the booking
        log.warning("publishing to %s failed: %s", topic, exc)
        return False


def book_and_announce(spark: SparkSession, base_dir: str, orders_path: str, topic_folder: str | None = None,
                      broker_options: dict | None = None, messages_path: str | None = None) -> DataFrame:
    """Book the requests not booked yet, append their orders with the request_id, and publish an order.created event each.

    Any number of runs over any slices of the requests books each of them once, with a waybill of its own.

    With ``messages_path`` the push notifications that these orders cause are logged there.
    """
    stored = spark.createDataFrame([], "request_id long, awb string")
    if table_exists(spark, orders_path):
        stored = spark.read.parquet(orders_path).select("request_id", "awb")
    booked = booking.book_new_orders(Tables(spark, base_dir).order_requests, stored)
    append_table(booked, orders_path)
    _publish(booking.order_events(booked), TOPICS["order"], topic_folder, broker_options)
    if messages_path:
        append_table(booking.booking_notifications(booked).where("reject_reason IS NULL"), messages_path)
    return spark.read.parquet(orders_path)


def dispatch_and_announce(spark: SparkSession, base_dir: str, root: str, version: int,
                          topic_folder: str | None = None, broker_options: dict | None = None) -> DataFrame:
    """Dispatch requests against the latest courier snapshot, write the next snapshot, the run and all dispatches so far,
    then publish one package.picked_up event per assignment."""
    t = Tables(spark, base_dir)
    snapshot = read_latest(spark, f"{root}/couriers", before=version)
    snapshot = snapshot if snapshot is not None else t.couriers.select(*couriers.COURIER_COLUMNS)
    assigned = couriers.auto_dispatch(t.dispatch_requests, snapshot)
    stored = spark.read.parquet(write_version(assigned, f"{root}/dispatch_runs", version))
    dispatches, earlier = stored.where("outcome = 'assigned'"), read_latest(spark, f"{root}/dispatches", before=version)
    if earlier is not None:
        dispatches = dispatches.unionByName(earlier.join(dispatches.select("order_id"), "order_id", "left_anti"))
    write_version(dispatches, f"{root}/dispatches", version)
    write_version(couriers.couriers_after_dispatch(snapshot, stored), f"{root}/couriers", version)
    _publish(couriers.dispatch_events(stored), TOPICS["shipping"], topic_folder, broker_options)
    return couriers.dispatch_rows(stored)


def dispatch_over_time(spark: SparkSession, base_dir: str, root: str, version: int,
                       topic_folder: str | None = None, broker_options: dict | None = None) -> DataFrame:
    """Dispatch with releases: store the dispatches and the couriers after them, then publish an event per assignment."""
    t = Tables(spark, base_dir)
    assigned = couriers.dispatch_with_releases(t.dispatch_requests, t.courier_requests, t.couriers)
    stored = spark.read.parquet(write_version(assigned, f"{root}/dispatches", version))
    write_version(couriers.couriers_after_releases(t.couriers, t.courier_requests, stored), f"{root}/couriers", version)
    _publish(couriers.dispatch_events(stored), TOPICS["shipping"], topic_folder, broker_options)
    return couriers.dispatch_rows(stored)


def inbound_and_announce(spark: SparkSession, base_dir: str, root: str, version: int,
                         topic_folder: str | None = None, broker_options: dict | None = None) -> DataFrame:
    """Apply inbound scans to the latest package snapshot as a new version, then publish every scan's event."""
    t = Tables(spark, base_dir)
    stored = read_latest(spark, f"{root}/packages", before=version)
    packages = t.inbound_packages if stored is None else stored
    write_version(hubs.package_snapshot(packages, t.hub_requests), f"{root}/packages", version)
    events = hubs.inbound_events(t.hub_requests).withColumn("user_id", F.lit(INBOUND_EVENT_USER))
    _publish(events, TOPICS["tracking"], topic_folder, broker_options)
    return read_latest(spark, f"{root}/packages")


def log_notifications(spark: SparkSession, base_dir: str, root: str, run: int = 0) -> DataFrame:
    """Append the send log, write the outbox by channel, and count rejected messages by reason.

    A run that is repeated under its number replaces its rows, so no message is logged or sent twice.
    """
    t = Tables(spark, base_dir)
    validated = notifications.validate_notification_events(t.topic_records)
    msgs = notifications.messages(notifications.render_notifications(validated), t.direct_messages)
    sent = notifications.notification_log(msgs, t.send_outcomes)
    write_batch(sent, f"{root}/log", run)
    write_batch(sent, f"{root}/outbox", run, ["channel"])
    rejected = notifications.rejected_messages(msgs).unionByName(
        validated.where("reject_reason IS NOT NULL").groupBy("reject_reason").count()
        .withColumnRenamed("reject_reason", "reason").withColumnRenamed("count", "messages"))
    write_batch(rejected, f"{root}/rejected_counts", run)
    return spark.read.parquet(f"{root}/log").drop("batch_id")


def refresh_shipments(spark: SparkSession, base_dir: str, root: str, version: int) -> DataFrame:
    """Insert new waybills into the shipment fact; of known ones overwrite only what their orders say."""
    loaded = warehouse_jobs.load_shipments(spark, base_dir)
    fact = read_latest(spark, f"{root}/shipments", before=version)
    if fact is not None:
        loaded = upsert(fact, loaded, ["awb"], [c for c in loaded.columns if c not in DISPATCH_MEASURES])
    return spark.read.parquet(write_version(loaded, f"{root}/shipments", version))


def update_couriers(spark: SparkSession, base_dir: str, root: str, version: int) -> DataFrame:
    """Apply registrations and status changes to the latest courier snapshot and write the next one."""
    t = Tables(spark, base_dir)
    snapshot = read_latest(spark, f"{root}/couriers", before=version)
    updated = couriers.courier_snapshot(t.couriers if snapshot is None else snapshot, t.courier_requests)
    return spark.read.parquet(write_version(updated, f"{root}/couriers", version))


def update_courier_history(spark: SparkSession, base_dir: str, root: str, version: int) -> DataFrame:
    """Add the versions that requests since the last run start to the courier history, and close those they replace."""
    t = Tables(spark, base_dir)
    history = read_latest(spark, f"{root}/courier_history", before=version)
    requests, applied = t.courier_requests, read_latest(spark, f"{root}/courier_history_position", before=version)
    if history is not None and applied is not None:
        requests = requests.where(F.col("seq") > F.lit(applied.first()["seq"]))
    updated = couriers.courier_history(couriers.first_versions(t.couriers) if history is None else history, requests)
    path = write_version(updated, f"{root}/courier_history", version)
    write_version(t.courier_requests.agg(F.coalesce(F.max("seq"), F.lit(couriers.BEFORE_ALL_REQUESTS)).alias("seq")),
                  f"{root}/courier_history_position", version)
    return spark.read.parquet(path)


def record_scans(spark: SparkSession, base_dir: str, root: str, batch: int) -> DataFrame:
    """Append the valid scans to the scan log and the number of rejected ones to its own table.

    A batch that runs again replaces its rows.
    """
    scans = Tables(spark, base_dir).tracking_logs
    write_batch(tracking.ingest_scans(scans), f"{root}/scans", batch)
    write_batch(tracking.rejected_scans(scans).agg(F.count(F.lit(1)).alias("scans")), f"{root}/rejected_scans", batch)
    return spark.read.parquet(f"{root}/scans")


def _insert(spark: SparkSession, rows: DataFrame, path: str, batch: int, keys: list[str]) -> DataFrame:
    """Store the rows whose keys no earlier batch has stored, and return the table."""
    if table_exists(spark, path):
        earlier = spark.read.parquet(path).where(F.col("batch_id") < batch)
        rows = rows.join(earlier, reduce(lambda a, b: a & b, [rows[k].eqNullSafe(earlier[k]) for k in keys]), "left_anti")
    write_batch(rows, path, batch)
    return spark.read.parquet(path)


def store_manifests(spark: SparkSession, base_dir: str, root: str, batch: int) -> tuple[DataFrame, DataFrame]:
    """Insert new manifests, and the waybills accepted onto manifests, into their tables."""
    added = operations_jobs.load_manifests(spark, base_dir).where("outcome = 'added'").select("manifest_id", "resi")
    return (_insert(spark, operations_jobs.create_manifests(spark, base_dir), f"{root}/manifests", batch, ["manifest_id"]),
            _insert(spark, added, f"{root}/manifest_packages", batch, ["manifest_id", "resi"]))


def save_eta_model(spark: SparkSession, base_dir: str, root: str, version: int) -> DataFrame | None:
    """Fit the delivery-time model and save it as a new version; with too few deliveries the last one stays."""
    model = warehouse_jobs.fit_eta_model(spark, base_dir)
    fitted = model.head()
    if fitted:
        write_version(spark.createDataFrame([fitted], model.schema), f"{root}/eta_models", version)
    return read_latest(spark, f"{root}/eta_models")


def store_dead_letters(spark: SparkSession, base_dir: str, root: str, version: int) -> DataFrame:
    """Replay the letters still open, add those of records that have none yet, and write the next version.

    ``state`` is ``retry`` while a letter is open, then ``resolved`` or ``abandoned``.
    """
    t = Tables(spark, base_dir)
    letters = operations_jobs.dead_letters(spark, base_dir).withColumn("state", F.lit("retry"))
    stored = read_latest(spark, f"{root}/dead_letters", before=version)
    if stored is not None:
        replayed = events.replay_dead_letters(stored.where("state = 'retry'").drop("state"),
                                              events.decode_events(t.topic_records), t.parcel_orders, t.couriers)
        new = letters.join(stored, ["topic", "partition", "offset"], "left_anti")
        letters = stored.where("state <> 'retry'").unionByName(replayed).unionByName(new)
    return spark.read.parquet(write_version(letters, f"{root}/dead_letters", version))


def store_exhausted_events(spark: SparkSession, base_dir: str, root: str, version: int) -> DataFrame:
    """Keep events that no retry could apply as open dead letters, which :func:`store_dead_letters` replays later."""
    dead = operations_jobs.event_retries(spark, base_dir).where("outcome = 'dead'").select(
        "topic", "partition", "offset", F.lit("retries_exhausted").alias("reason"), F.lit(1).alias("attempts"),
        F.lit("retry").alias("state")).distinct()
    stored = read_latest(spark, f"{root}/dead_letters", before=version)
    if stored is not None:
        dead = stored.unionByName(dead.join(stored, ["topic", "partition", "offset"], "left_anti"))
    return spark.read.parquet(write_version(dead, f"{root}/dead_letters", version))


def publish_dead_letters(spark: SparkSession, base_dir: str, root: str, batch: int, topic_folder: str | None = None,
                         broker_options: dict | None = None) -> DataFrame:
    """Store abandoned events that no earlier batch has, and publish each of them once to the dead-letter topic.

    A message holds the whole record, its place and the reason as JSON, under the record's own key.
    """
    keys = ["source_topic", "partition", "offset"]
    letters = _insert(spark, operations_jobs.dead_letter_topic(spark, base_dir).dropDuplicates(keys), f"{root}/letters",
                      batch, keys)
    new = letters.where(F.col("batch_id") == batch).drop("batch_id")
    publish_records(new.select(F.lit(DEAD_LETTER_TOPIC).alias("topic"), "key", F.to_json(F.struct(*new.columns)).alias(
        "value")), folder=topic_folder, broker_options=broker_options)
    return letters


def replay_letters(spark: SparkSession, base_dir: str, root: str, batch: int, topic_folder: str | None = None,
                   broker_options: dict | None = None) -> DataFrame:
    """Send stored letters whose cause is fixed back to their topics, each once, and return all that were sent."""
    t = Tables(spark, base_dir)
    letters = spark.read.parquet(f"{root}/letters").drop("batch_id")
    fixed = events.repaired_letters(letters, t.topic_records, t.parcel_orders, t.couriers, t.courier_requests)
    sent = _insert(spark, fixed, f"{root}/replayed", batch, ["source_topic", "partition", "offset"])
    publish_records(sent.where(F.col("batch_id") == batch).select(F.col("source_topic").alias("topic"), "key", "value"),
                    folder=topic_folder, broker_options=broker_options)
    return sent
