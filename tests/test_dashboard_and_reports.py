"""Dashboard figures on a small fact with values worked out by hand, and kept by differences while records stream in."""

import datetime as dt

import pytest

from lintas.operators import eta, events, reports, warehouse
from lintas.sources.tables import Tables, table_path
from lintas.streaming.warehouse import IncrementalWarehouse

FACT = ("awb string, created_at timestamp_ntz, service_type string, warehouse_id string, courier_id string, tarif_total double, "
        "actual_duration_hours double, driver_earnings double, driver_rating double")
ROWS = [("a", dt.datetime(2025, 1, 5), "REGULAR", "WH-BDG", "c1", 10_000.5, 4.0, 7_000.0, 4.8),
        ("b", dt.datetime(2026, 1, 9), "EXPRESS", "WH-BDG", "c1", 20_000.0, None, 14_000.0, 4.2),
        ("c", dt.datetime(2025, 3, 1), "REGULAR", "WH-SUB", "N/A", 30_000.0, 8.0, 0.0, 0.0)]
NOTES = [("push", True), ("push", False), ("email", True), ("push", True)]
EXPECTED = {
    "total_delivery": 3, "total_revenue": 60_000.5, "avg_duration_hours": 6.0, "notification_count": 4,
    "notification_success_rate": 75.0, "avg_driver_earnings": 10_500.0, "avg_driver_rating": 4.5, "active_drivers": 1,
    "months": ["January", "March"], "month_counts": [2, 1], "services": ["EXPRESS", "REGULAR"], "service_counts": [1, 2],
    "warehouses": ["WH-BDG", "WH-SUB"], "warehouse_counts": [2, 1], "channels": ["email", "push"],
    "channel_success": [100.0, 200 / 3], "channel_failure": [0.0, 100 / 3]}


def same(got, expected) -> bool:
    def close(a, b):
        return a == pytest.approx(b, rel=1e-9, abs=1e-6) if isinstance(b, (int, float)) else a == b
    return all(len(got[k]) == len(v) and all(map(close, got[k], v)) if isinstance(v, list) else close(got[k], v)
               for k, v in expected.items())


def test_hand_worked_dashboard(spark):
    fact, notes = spark.createDataFrame(ROWS, FACT), spark.createDataFrame(NOTES, "channel string, success boolean")
    assert same(reports.dashboard_snapshot(fact, notes).first(), EXPECTED)
    single = {**reports.kpi_totals(fact).first().asDict(), **reports.kpi_notifications(notes).first().asDict(),
              **reports.kpi_drivers(fact).first().asDict(), **reports.kpi_active_drivers(fact).first().asDict()}
    assert same(single, {k: EXPECTED[k] for k in single})
    assert {(r.month_name, r.shipments) for r in reports.monthly_volume(fact).collect()} == {("January", 2), ("March", 1)}


def test_totals_follow_changed_shipments(spark):
    notes = reports.notification_totals(spark.createDataFrame(NOTES, "channel string, success boolean"))
    before = spark.createDataFrame([(*ROWS[0][:3], "WH-JKT", "c9", 1.1, 99.0, 5.0, 1.0), ROWS[1]], FACT)
    totals = reports.merge_totals([reports.shipment_totals(before), notes])
    assert reports.dashboard_from_totals(totals).first().active_drivers == 2
    after = spark.createDataFrame([ROWS[0], ROWS[2]], FACT)
    totals = reports.merge_totals([totals, reports.shipment_totals(after), reports.shipment_totals(before.limit(1), -1)])
    assert same(reports.dashboard_from_totals(totals).first(), EXPECTED)
    gone = reports.merge_totals([reports.shipment_totals(after), reports.shipment_totals(after, -1)])
    empty = reports.dashboard_snapshot(after.limit(0), spark.createDataFrame([], "channel string, success boolean")).first()
    assert same(reports.dashboard_from_totals(gone).first(), empty.asDict())


def test_dashboard_equals_the_batch_figures_after_each_batch(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    state = IncrementalWarehouse(spark, str(tmp_path), t.parcel_orders, t.couriers, t.inbound_packages, t.warehouses)
    parts = spark.read.parquet(table_path(sf001, "topic_records")).randomSplit([0.5, 0.3, 0.2], seed=5)  # many come late
    seen = None
    for number, part in enumerate(parts):
        seen = part if seen is None else seen.unionByName(part)
        for _ in range(1 + (number == 1)):  # a batch that runs again counts once
            state.apply(part, number)
        log = events.event_log(seen)
        fold = warehouse.shipment_fold(log, t.parcel_orders, t.couriers, t.inbound_packages)
        hours = eta.predict_eta(t.parcel_orders, spark.createDataFrame([], eta.MODEL_SCHEMA))
        expected = reports.dashboard_snapshot(warehouse.shipment_fact(fold, hours), warehouse.fact_notification(log)).first()
        assert same(state.dashboard().first(), expected.asDict())
