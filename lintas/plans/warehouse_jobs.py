"""Jobs over the event log: decoding, the shipment fold, facts, dimensions, ETA and reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.locations import normalized_location
from ..functions.timefmt import date_key
from ..operators import eta, eta_replay, events, reports, skew, warehouse
from ..operators.booking import promised_times
from ..session import checkpoint_root
from ..sources.tables import Tables


class Warehouse:
    """The warehouse built from one folder of raw tables.

    With ``materialize`` the shipment fold (one row per shipment) is written
    once to the checkpoint folder and every consumer reads that copy, instead
    of each branch of a plan folding the event log again.  ``counts`` adds each
    shipment's notification count, which costs another scan of the log.
    """

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = False, counts: bool = False):
        self.t = Tables(spark, base_dir)
        self.spark = spark
        self.materialize = materialize
        self.counts = counts

    @cached_property
    def log(self) -> DataFrame:
        return events.event_log(self.t.topic_records)

    @cached_property
    def hot(self) -> DataFrame | None:
        """Waybills holding very many records, counted from the broker key (the waybill); None if none."""
        return skew.hot_keys_if_any(self.t.topic_records.select(F.col("key").alias("awb")), "awb")

    @cached_property
    def fold(self) -> DataFrame:
        tables = (self.log, self.t.parcel_orders, self.t.couriers, self.t.inbound_packages)
        fold = warehouse.shipment_fold(*tables, self.hot) if self.counts else warehouse.shipment_state(*tables)
        if self.materialize:
            checkpoint_root(self.spark)
            fold = fold.checkpoint(eager=True)
        return fold

    @cached_property
    def starts(self) -> DataFrame:
        """Started shipments only (order events reduced per waybill, with the order row and hub)."""
        return warehouse.shipment_starts(self.log, self.t.parcel_orders, self.t.inbound_packages)

    @cached_property
    def training(self) -> DataFrame:
        return eta.eta_training_set(self.fold)

    @cached_property
    def walk_forward(self) -> DataFrame:
        return eta.eta_walk_forward(self.fold, self.training)

    def fact(self, with_predictions: bool = False) -> DataFrame:
        return warehouse.shipment_fact(self.fold, self.walk_forward if with_predictions else None)

    @cached_property
    def notifications(self) -> DataFrame:
        return warehouse.fact_notification(self.log)


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.decode_events(Tables(spark, base_dir).topic_records)


def route_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.routed_view(Warehouse(spark, base_dir).log)


def normalize_shipping_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.normalize_shipping_events(Warehouse(spark, base_dir).log)


def normalize_tracking_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.normalize_tracking_events(Warehouse(spark, base_dir).log)


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.dedupe_events(events.decode_events(Tables(spark, base_dir).topic_records))


def shipment_status_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.shipment_status_fold(Warehouse(spark, base_dir).fold)


def shipment_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir, materialize=True, counts=True).fact(with_predictions=True)


def open_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments not delivered yet, as of the newest broker record."""
    w = Warehouse(spark, base_dir)
    now = w.t.topic_records.agg(F.max("timestamp")).first()[0]
    return warehouse.open_shipments(w.fold, F.lit(now).cast("timestamp_ntz"))


def enrich_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return warehouse.enrich_order_events(w.log, w.t.parcel_orders)


def resolve_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return warehouse.resolve_hubs(t.parcel_orders, t.inbound_packages, t.warehouses)


def resolve_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    hubs = warehouse.order_hubs(t.parcel_orders, t.inbound_packages)
    o, d = normalized_location(F.col("sender_city")), normalized_location(F.col("recipient_city"))
    return t.parcel_orders.join(hubs, "awb", "inner").select(
        "awb", date_key(F.col("created_at")).alias("date_key"),
        o.province.alias("origin_province"), o.city_kabupaten.alias("origin_city_kabupaten"),
        d.province.alias("destination_province"), d.city_kabupaten.alias("destination_city_kabupaten"),
        "warehouse_id", "service_type")


def load_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir, materialize=True)
    return warehouse.load_shipments(w.fold, w.walk_forward)


def enrich_dispatch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return warehouse.enrich_dispatch_events(w.log, w.t.couriers, w.t.parcel_orders, w.hot)


def driver_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.driver_measures(enrich_dispatch_events(spark, base_dir))


def apply_dispatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.apply_dispatches(Warehouse(spark, base_dir).fold).select(
        "awb", "courier_id", "driver_earnings", "driver_rating")


def apply_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return warehouse.apply_tracking(w.log, w.fold, w.hot)


def delivery_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.delivery_outcomes(Warehouse(spark, base_dir).fold)


def notification_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.notification_counts(Warehouse(spark, base_dir, counts=True).fold)


def fact_notification(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).notifications


def dim_notification_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.dim_notification_type(Warehouse(spark, base_dir).notifications)


def dim_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return warehouse.dim_warehouse(w.t.warehouses, w.starts, w.log)


def dim_service(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return warehouse.dim_service(warehouse.matched_order_event_rows(w.log, w.t.parcel_orders))


def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.dim_location(Warehouse(spark, base_dir).starts)


def normalize_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = Tables(spark, base_dir).parcel_orders
    cities = orders.select(F.explode(F.array("sender_city", "recipient_city")).alias("raw_city"))
    return warehouse.normalize_locations(cities)


def extend_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    observed = w.starts.select(F.to_date("created_at").alias("d")).unionByName(
        w.notifications.select(F.to_date("notif_at").alias("d")))
    return warehouse.extend_dim_date(warehouse.dim_date(spark), observed)


def eta_heuristic(spark: SparkSession, base_dir: str) -> DataFrame:
    return eta.eta_heuristic(Tables(spark, base_dir).parcel_orders)


def eta_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).training.drop("delivered_at")


def fit_eta_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return eta.fit_eta_model(Warehouse(spark, base_dir).training)


def predict_eta(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eta.predict_eta(w.t.parcel_orders, eta.fit_eta_model(w.training))


def eta_walk_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir, materialize=True).walk_forward


def eta_per_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each customer would have been told at booking by a model refitted after every delivery."""
    w = Warehouse(spark, base_dir, materialize=True)
    return eta_replay.eta_per_delivery(w.log, w.fold, w.t.couriers, w.hot)


def kpi_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_totals(Warehouse(spark, base_dir).fact())


def kpi_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_notifications(Warehouse(spark, base_dir).notifications)


def kpi_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_drivers(Warehouse(spark, base_dir).fact())


def kpi_active_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_active_drivers(Warehouse(spark, base_dir).fact())


def monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_volume(Warehouse(spark, base_dir).fact())


def service_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.service_distribution(Warehouse(spark, base_dir).fact())


def warehouse_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.warehouse_distribution(Warehouse(spark, base_dir).fact())


def channel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.channel_rates(Warehouse(spark, base_dir).notifications)


def dashboard_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir, materialize=True)
    return reports.dashboard_snapshot(w.fact(), w.notifications)


def report_volume_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_volume_revenue(Warehouse(spark, base_dir).fact())


def report_driver_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_driver_performance(Warehouse(spark, base_dir).fact())


def report_hub_congestion(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return reports.report_hub_congestion(w.fact(), w.t.warehouses)


def report_geographic_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_geographic_flows(Warehouse(spark, base_dir).fact())


def report_notification_success(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_notification_success(Warehouse(spark, base_dir).notifications)


def report_eta_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_eta_accuracy(Warehouse(spark, base_dir, materialize=True).fact(with_predictions=True))


def report_hub_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return reports.report_hub_throughput(w.fact(), w.t.warehouses)


def report_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return reports.report_scorecard(w.fact(), w.notifications)


def report_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_revenue_trend(Warehouse(spark, base_dir).fact())


def report_destination_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_destination_volume(Warehouse(spark, base_dir).fact())


def report_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures by year, month, service and origin province (any attributes can be chosen)."""
    fact = Warehouse(spark, base_dir, materialize=True, counts=True).fact(with_predictions=True)
    fact = fact.withColumn("year", F.year("created_at")).withColumn("month_num", F.month("created_at"))
    return reports.report_measures(fact, ["year", "month_num", "service_type", "origin_province"])


def shipment_sla_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered shipments against the time promised by their delivery-time label."""
    w = Warehouse(spark, base_dir)
    return reports.shipment_sla_breaches(warehouse.delivery_outcomes(w.fold), promised_times(w.t.parcel_orders))


def busiest_waybills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The waybills with the most broker records and their share (where skew would come from)."""
    return events.busiest_waybills(Tables(spark, base_dir).topic_records)


def courier_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispatches and deliveries per courier and day."""
    w = Warehouse(spark, base_dir)
    return reports.courier_workload(w.log, w.t.couriers, w.fold)
