"""Hand-worked cases of courier duty and history, hub stays, retries, resends and disagreements between services.

All rows are made up for the tests.
"""

import datetime as dt

from lintas.operators import couriers, events, notifications

from builders import frame, record


def at(hour: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour)


def courier_request(seq, kind, courier="C1", status=None, zone="Z1"):
    return {"request_id": seq, "seq": seq, "requested_at": at(seq), "kind": kind, "courier_id": courier,
            "name": "N" if kind == "register" else None, "zone": zone if kind == "register" else None, "status": status}


def dispatch(offset, hour, awb, courier="C1"):
    return record("shipping", 0, offset, {"awb": awb, "occurred_at": at(hour).isoformat(), "metadata": {
        "courier_id": courier}}, at(hour))


def scan(offset, hour, awb, location, status="IN_TRANSIT"):
    return record("tracking", 0, offset, {"resi_id": awb, "location_code": location, "activity_code": status,
                                            "timestamp": at(hour).isoformat()}, at(hour))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parcels_carried_at_once_count_once_and_only_on_duty(spark):
    requests = frame(spark, "courier_requests", [
        courier_request(0, "register", status="ON_DUTY"), courier_request(10, "status", status="OFFLINE"),
        courier_request(20, "status", "unknown", "ON_DUTY")])
    log = events.event_log(frame(spark, "topic_records", [
        dispatch(1, 2, "A"), dispatch(2, 3, "B"), dispatch(3, 8, "C"), dispatch(4, 9, "D"),
        scan(5, 5, "A", "H", "delivered"), scan(6, 6, "B", "H", "DELIVERED"), scan(7, 12, "C", "H", "DELIVERED")]))
    got = rows(couriers.courier_utilization(frame(spark, "couriers", []), requests, log))
    assert got == [("C1", 10.0, 6.0, 0.6)]  # 2 to 6 and 8 to 10


def test_history_in_slices_equals_history_at_once(spark):
    stored = frame(spark, "couriers", [{"id": "C1", "name": "Old", "zone": "Z0", "status": "OFFLINE",
                                        "updated_at": at(0)}])
    log = [courier_request(1, "status", status="OFFLINE"), courier_request(2, "status", "C2", "ON_DUTY"),
           courier_request(3, "register", "C2"), courier_request(4, "status", status="ON_DUTY"),
           courier_request(5, "register", status="ON_DUTY", zone="Z5"), courier_request(6, "status", "C2", "ON_DUTY")]
    whole = couriers.courier_history(couriers.first_versions(stored), frame(spark, "courier_requests", log))
    assert [(r[0], r[1], r[5], r[7], r[8]) for r in rows(whole.fillna("", ["phone_number", "vehicle_type"]))] == [
        ("C1", 1, "OFFLINE", None, at(4)), ("C1", 2, "ON_DUTY", at(4), at(5)), ("C1", 3, "ON_DUTY", at(5), None),
        ("C2", 1, "AVAILABLE", at(3), at(6)), ("C2", 2, "ON_DUTY", at(6), None)]
    part = couriers.courier_history(couriers.first_versions(stored), frame(spark, "courier_requests", log[:4]))
    sliced = couriers.courier_history(part, frame(spark, "courier_requests", log[4:]))
    assert set(map(tuple, sliced.collect())) == set(map(tuple, whole.collect()))


def test_records_are_retried_until_order_and_courier_are_known(spark):
    def announce(offset, hour, awb):
        return record("order", 0, offset, {"awb": awb}, at(hour))

    records = frame(spark, "topic_records", [
        announce(1, 2, "A"), dispatch(2, 0, "A"), dispatch(3, 2, "A"), dispatch(4, 0, "A", "late"), scan(5, 2, "A", "H"),
        scan(6, 0, "B", "H"), record("tracking", 0, 7, "broken", at(0))])
    orders = spark.createDataFrame([("A",)], "awb string")
    requests = frame(spark, "courier_requests", [courier_request(7, "register", "late")])
    got = events.event_retries(records, orders, frame(spark, "couriers", [{"id": "C1"}]), requests)
    assert [r[2:] for r in rows(got)] == [
        (2, "applied", 3, at(3)), (4, "applied", 4, at(7)), (6, "dead", 5, at(15)), (7, "dead", 5, at(15))]


def test_only_messages_without_a_success_are_sent_again(spark):
    messages = spark.createDataFrame([(ref, "u", "A", "push") for ref in ("m1", "m1", "m2", "m3")],
                                     "message_ref string, user_id string, awb string, channel string")
    receipts = frame(spark, "send_outcomes", [
        {"message_ref": ref, "channel": "push", "success": ok, "error": error, "attempted_at": at(hour)}
        for ref, ok, error, hour in (("m1", False, "z", 1), ("m1", False, "b", 2), ("m1", False, "a", 2),
                                     ("m1", False, "a", 2), ("m2", False, "x", 1), ("m2", True, None, 2))])
    assert rows(notifications.notification_resends(messages, receipts)) == [("m1", "u", "A", "push", 3, at(2), "a")]
