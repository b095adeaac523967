"""Jobs of the operational services: booking, couriers and dispatch, hubs, scans, notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import booking, couriers, events, hubs, notifications, reconciliation, skew, tracking
from ..sources.tables import Tables


# ---------------------------------------------------------------- booking

def _flat(spark, base_dir) -> DataFrame:
    return booking.flatten_order_requests(Tables(spark, base_dir).order_requests)


def flatten_order_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return _flat(spark, base_dir)


def order_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.order_distances(_flat(spark, base_dir))


def order_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.order_weights(_flat(spark, base_dir))


def congestion_surcharges(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.congestion_surcharges(Tables(spark, base_dir).order_requests)


def rate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.rate_orders(_flat(spark, base_dir))


def eta_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.eta_bands(_flat(spark, base_dir))


def assign_awbs(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.assign_awbs(Tables(spark, base_dir).order_requests).select("request_id", "awb")


def quote_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.quote_tariffs(_flat(spark, base_dir))


def book_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.book_orders(Tables(spark, base_dir).order_requests)


def booking_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    booked = booking.book_orders(Tables(spark, base_dir).order_requests, keep_request_id=True)
    return booking.booking_notifications(booked)


def promised_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.promised_times(Tables(spark, base_dir).parcel_orders)


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.order_events(Tables(spark, base_dir).parcel_orders)


def list_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.list_orders(Tables(spark, base_dir).parcel_orders)


def lookup_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return booking.lookup_orders(t.parcel_orders, t.dispatch_requests.select(F.col("order_id").alias("awb")))


def tariff_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking.tariff_audit(Tables(spark, base_dir).parcel_orders)


# ---------------------------------------------------------------- couriers and dispatch

def register_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return couriers.register_couriers(t.couriers, t.courier_requests)


def courier_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return couriers.courier_statuses(t.couriers, t.courier_requests)


def courier_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return couriers.courier_snapshot(t.couriers, t.courier_requests)


def courier_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return couriers.courier_history(couriers.first_versions(t.couriers), t.courier_requests)


def courier_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return couriers.courier_utilization(t.couriers, t.courier_requests, events.event_log(t.topic_records))


def latest_courier_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return couriers.latest_courier_locations(Tables(spark, base_dir).courier_requests)


def available_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return couriers.available_couriers(t.couriers, t.dispatch_requests.select(F.col("pickup_zone").alias("zone")))


def lookup_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return couriers.lookup_couriers(t.couriers, t.courier_requests.select(F.col("courier_id").alias("id")))


def zone_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return couriers.zone_availability(Tables(spark, base_dir).couriers)


def _assignments(t: Tables) -> DataFrame:
    return couriers.auto_dispatch(t.dispatch_requests, t.couriers)


def auto_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return couriers.dispatch_rows(_assignments(Tables(spark, base_dir)))


def dispatch_with_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign couriers in the order of time; those who become available again take further requests."""
    t = Tables(spark, base_dir)
    return couriers.dispatch_rows(couriers.dispatch_with_releases(t.dispatch_requests, t.courier_requests, t.couriers))


def dispatch_states(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return couriers.dispatch_states(_assignments(t), t.dispatch_requests)


def dispatch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return couriers.dispatch_events(_assignments(Tables(spark, base_dir))).select(
        "event_id", "event_type", "awb", "courier_id", "status", "occurred_at")


# ---------------------------------------------------------------- hubs

def process_inbound(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hubs.process_inbound(t.inbound_packages, t.hub_requests)


def special_handling(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hubs.special_handling(t.inbound_packages, t.hub_requests)


def assign_storage_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return hubs.assign_storage_zones(Tables(spark, base_dir).inbound_packages)


def package_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hub package after the inbound scans, with status, handling instructions and storage zone."""
    t = Tables(spark, base_dir)
    return hubs.package_snapshot(t.inbound_packages, t.hub_requests)


def inbound_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return hubs.inbound_events(Tables(spark, base_dir).hub_requests)


def create_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    return hubs.create_manifests(Tables(spark, base_dir).hub_requests)


def manifest_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return hubs.manifest_statuses(Tables(spark, base_dir).hub_requests)


def load_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hubs.load_manifests(t.hub_requests, t.inbound_packages)


def manifest_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hubs.manifest_loads(t.hub_requests, t.inbound_packages)


def linehaul_lanes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hubs.linehaul_lanes(t.hub_requests, t.inbound_packages)


def hub_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return hubs.hub_dwell_times(events.event_log(Tables(spark, base_dir).topic_records))


def lookup_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hubs.lookup_package_status(t.inbound_packages, t.hub_requests.select("resi"))


# ---------------------------------------------------------------- scans

def tracking_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracking.tracking_histories(Tables(spark, base_dir).tracking_logs)


def recent_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracking.recent_scans(Tables(spark, base_dir).tracking_logs)


def ingest_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracking.ingest_scans(Tables(spark, base_dir).tracking_logs)


# ---------------------------------------------------------------- notifications

def validate_notification_events(spark: SparkSession, base_dir: str) -> DataFrame:
    v = notifications.validate_notification_events(Tables(spark, base_dir).topic_records)
    return v.select("topic", "partition", "offset", "event_id", "reject_reason")


def _rendered(t: Tables) -> DataFrame:
    return notifications.render_notifications(notifications.validate_notification_events(t.topic_records))


def render_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rendered(Tables(spark, base_dir)).drop("record_ts")


def _log(t: Tables) -> DataFrame:
    msgs = notifications.messages(_rendered(t), t.direct_messages)
    return notifications.notification_log(msgs, t.send_outcomes)


def notification_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log(Tables(spark, base_dir))


def recent_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return notifications.recent_notifications(_log(Tables(spark, base_dir)))


def notification_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return notifications.notification_resends(notifications.messages(_rendered(t), t.direct_messages), t.send_outcomes)


def event_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    hot = skew.hot_keys_if_any(t.topic_records.select(F.col("key").alias("awb")), "awb")
    return events.event_retries(t.topic_records, t.parcel_orders, t.couriers, t.courier_requests, hot=hot)


def dead_letter_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that were given up on, whole and with the reason, as the dead-letter topic gets them."""
    t = Tables(spark, base_dir)
    hot = skew.hot_keys_if_any(t.topic_records.select(F.col("key").alias("awb")), "awb")
    return events.abandoned_records(t.topic_records, t.parcel_orders, t.couriers, t.courier_requests, hot=hot)


def service_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waybills on which the services disagree, one row per gap."""
    t = Tables(spark, base_dir)
    return reconciliation.service_gaps(t.parcel_orders, t.dispatch_requests, t.inbound_packages, t.hub_requests,
                                       t.tracking_logs, events.event_log(t.topic_records))


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    hot = skew.hot_keys_if_any(t.topic_records.select(F.col("key").alias("awb")), "awb")
    return events.dead_letters(events.decode_events(t.topic_records), t.parcel_orders, t.couriers, hot)


def tracking_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan histories in long form with each scan's place in its waybill's history."""
    return tracking.tracking_history_rows(Tables(spark, base_dir).tracking_logs)
