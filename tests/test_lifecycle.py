"""One shipment through order, pick-up, transit and delivery, plus fold edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lintas.operators import eta, events, warehouse
from lintas.sources.tables import SCHEMAS

from builders import frame, record

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)
AWB = "BDG250301080000ABCD"


def _order(awb=AWB, created=T0, status="CREATED", service="EXPRESS"):
    row = {c: None for c in SCHEMAS["parcel_orders"].fieldNames()}
    row.update({"awb": awb, "sender_city": "Bandung", "recipient_city": "Jakarta", "package_length": 30.0,
                "package_width": 20.0, "package_height": 10.0, "package_weight": 2.5, "volumetric_weight": 1.0,
                "service_type": service, "has_insurance": True, "has_packing": False, "tarif_total": 25000.0,
                "distance": 150.5, "eta": "1 Hari", "status": status, "created_at": created})
    return row


def _tables(spark, records, orders=None):
    orders = frame(spark, "parcel_orders", orders or [_order()])
    couriers = frame(spark, "couriers", [{"id": "C-TEST-01", "name": "Test", "zone": "BDG-01", "status": "AVAILABLE",
                                          "vehicle_type": "MOTORCYCLE", "updated_at": T0}])
    inbound = frame(spark, "inbound_packages", [{"resi": AWB, "warehouse_id": "WH-BDG", "status": "CREATED",
                                                 "is_express": True, "created_at": T0, "updated_at": T0}])
    log = events.event_log(frame(spark, "topic_records", records))
    return log, orders, couriers, inbound


def _iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def _envelope(eid, typ, t, meta):
    return {"event_id": eid, "event_type": typ, "user_id": "u@example.test", "awb": AWB, "occurred_at": _iso(t),
            "metadata": meta}


def _lifecycle_records(upto):
    envelope = _envelope
    recs = [
        record("order", 0, 0, envelope("E1", "order.created", T0, {"status": "CREATED"}), T0),
        record("shipping", 0, 0, envelope("E2", "package.picked_up", T0 + dt.timedelta(hours=1),
                                          {"courier_id": "C-TEST-01"}), T0 + dt.timedelta(hours=1)),
        record("tracking", 0, 0, envelope("E3", "package.in_transit", T0 + dt.timedelta(hours=2),
                                          {"location": "Warehouse WH-UPI"}), T0 + dt.timedelta(hours=2)),
        record("tracking", 0, 1, envelope("E4", "package.delivered", T0 + dt.timedelta(hours=4),
                                          {"location": "Warehouse WH-UPI"}),
               T0 + dt.timedelta(hours=4)),
    ]
    return recs[:upto]


@pytest.mark.parametrize("upto,status,hub,courier,earn,rating,actual,notes", [
    (1, "CREATED", "WH-BDG", "N/A", 0.0, 0.0, None, 0),
    (2, "PICKED_UP", "WH-BDG", "C-TEST-01", 17500.0, 4.8, None, 1),
    (3, "IN_TRANSIT", "WH-UPI", "C-TEST-01", 17500.0, 4.8, None, 2),
    (4, "DELIVERED", "WH-UPI", "C-TEST-01", 17500.0, 4.8, 4.0, 3),
])
def test_lifecycle_states(spark, upto, status, hub, courier, earn, rating, actual, notes):
    log, orders, couriers, inbound = _tables(spark, _lifecycle_records(upto))
    fold = warehouse.shipment_fold(log, orders, couriers, inbound)
    predictions = eta.eta_walk_forward(fold, eta.eta_training_set(fold))
    row = warehouse.shipment_fact(fold, predictions).first()
    assert (row.order_status, row.warehouse_id, row.courier_id) == (status, hub, courier)
    assert float(row.driver_earnings) == earn and float(row.driver_rating) == rating
    assert row.predicted_duration_hours == pytest.approx(7.27)
    assert row.notification_count == notes
    if actual is None:
        assert row.actual_duration_hours is None and row.eta_prediction_error is None
    else:
        assert row.actual_duration_hours == pytest.approx(actual)
        assert row.eta_prediction_error == pytest.approx(actual - 7.27)
    assert float(row.volumetric_weight) == 1.0


def test_notification_fact_of_lifecycle(spark):
    log, *_ = _tables(spark, _lifecycle_records(4))
    got = sorted((r.channel, r.event_type, r.success) for r in warehouse.fact_notification(log).collect())
    assert got == [("email", "package.delivered", True), ("email", "package.in_transit", True),
                   ("push", "package.picked_up", True)]


def test_fold_edge_cases(spark):
    early = T0 - dt.timedelta(days=1)
    recs = [
        # a scan before the order is ignored by the fold
        record("tracking", 1, 0, {"resi_id": AWB, "location_code": "WH-SUB", "activity_code": "IN_TRANSIT",
                                   "timestamp": early.isoformat()}, early),
        record("order", 0, 0, {"event_id": "E1", "event_type": "order.created", "user_id": "u", "awb": AWB,
                                "occurred_at": "2025-03-01T15:00:00+07:00", "metadata": {"status": "CREATED"}},
               T0),
        # unknown courier: counted as a notification, no assignment
        record("shipping", 0, 1, {"event_id": "E2", "awb": AWB, "occurred_at": "2025-03-01T09:00:00Z",
                                   "metadata": {"courier_id": "NOPE"}}, T0),
        # two deliveries: the last one counts; lower-case delivered still gives a time
        record("tracking", 0, 2, {"resi_id": AWB, "activity_code": "DELIVERED",
                                   "timestamp": "2025-03-01T12:00:00Z"}, T0),
        record("tracking", 0, 3, {"resi_id": AWB, "activity_code": "delivered",
                                   "timestamp": "2025-03-01T13:30:00Z"}, T0),
        # a scan after delivery overwrites the status but not the delivery time
        record("tracking", 0, 4, {"resi_id": AWB, "activity_code": "RETURNED",
                                   "location_code": "WH-JKT", "timestamp": "2025-03-01T14:00:00Z"}, T0),
        # malformed and waybill-less records are skipped
        record("tracking", 0, 5, '{"resi_id": ', T0),
        record("tracking", 0, 6, {"resi_id": "", "awb": ""}, T0),
        # events for a waybill that was never booked start nothing
        record("order", 0, 7, {"event_id": "E9", "awb": "NEVER", "occurred_at": "2025-03-01T08:00:00Z"}, T0),
    ]
    log, orders, couriers, inbound = _tables(spark, recs)
    rows = warehouse.shipment_fold(log, orders, couriers, inbound).collect()
    assert [r.awb for r in rows] == [AWB]
    row = rows[0]
    assert row.order_status == "RETURNED" and row.warehouse_id == "WH-JKT" and row.courier_id == "N/A"
    assert row.delivered_at == dt.datetime(2025, 3, 1, 13, 30)
    assert row.actual_duration_hours == pytest.approx(5.5)
    assert row.notification_count == 4
    # the order's wall clock is 15:00 (+07:00), its instant 08:00 UTC
    assert row.started_at == dt.datetime(2025, 3, 1, 15, 0)


def test_replayed_order_resets_status_and_hub(spark):
    recs = [
        record("order", 0, 0, {"awb": AWB, "occurred_at": "2025-03-01T08:00:00Z"}, T0),
        record("tracking", 0, 1, {"resi_id": AWB, "activity_code": "IN_TRANSIT", "location_code": "WH-SUB",
                                   "timestamp": "2025-03-01T09:00:00Z"}, T0),
        record("order", 0, 2, {"awb": AWB, "occurred_at": "2025-03-01T10:00:00Z"}, T0),
    ]
    log, orders, couriers, inbound = _tables(spark, recs)
    row = warehouse.shipment_fold(log, orders, couriers, inbound).first()
    assert (row.order_status, row.warehouse_id, row.notification_count) == ("CREATED", "WH-BDG", 1)


def test_tied_instants_follow_topic_rank(spark):
    same = "2025-03-01T08:00:00Z"
    recs = [
        record("tracking", 0, 0, {"resi_id": AWB, "activity_code": "SORTED", "timestamp": same}, T0),
        record("order", 5, 9, {"awb": AWB, "occurred_at": same}, T0),
    ]
    log, orders, couriers, inbound = _tables(spark, recs)
    row = warehouse.shipment_fold(log, orders, couriers, inbound).first()
    assert row.order_status == "SORTED" and row.notification_count == 1


def test_dimensions_from_lifecycle(spark):
    log, orders, couriers, inbound = _tables(spark, _lifecycle_records(4))
    fold = warehouse.shipment_fold(log, orders, couriers, inbound)
    wh = frame(spark, "warehouses", [{"warehouse_id": "WH-BDG", "name": "Bandung Hub", "city": "Bandung",
                                      "region": "Jawa Barat", "warehouse_type": "HUB", "created_at": T0}])
    dims = {r.warehouse_id: r for r in warehouse.dim_warehouse(wh, fold, log).collect()}
    assert set(dims) == {"WH-BDG", "WH-JKT", "WH-SUB", "WH-UPI"}
    assert dims["WH-UPI"].warehouse_name == "Transit Hub WH-UPI" and dims["WH-UPI"].warehouse_type == "TRANSIT"
    assert dims["WH-BDG"].warehouse_name == "Bandung Hub"
    locs = {(r.province, r.city_kabupaten) for r in warehouse.dim_location(fold).collect()}
    assert locs == {("Jawa Barat", "Kota Bandung"), ("DKI Jakarta", "Kota Jakarta Selatan")}
    svc = warehouse.dim_service(warehouse.matched_order_event_rows(log, orders)).first()
    assert (svc.service_type, float(svc.base_price_per_km), float(svc.insurance_fee)) == ("EXPRESS", 1500.0, 5000.0)
    cal = warehouse.extend_dim_date(warehouse.dim_date(spark), spark.createDataFrame(
        [(dt.date(2024, 12, 31),), (dt.date(2025, 3, 1),)], "d date"))
    assert cal.count() == 2192
    row = cal.where(F.col("date_key") == 20241231).first()
    assert (row.day_of_week, row.month_name, row.quarter, row.is_weekend) == ("Tuesday", "December", 4, False)
