"""Validation, rendering, routing and logging of notifications."""

import datetime as dt

from lintas.operators import notifications as N

from builders import frame, record

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _event(offset, event_type, user="u@example.test", awb="AWB1", meta=None, occurred="2025-03-01T17:30:00+07:00",
           **extra):
    value = {"event_id": f"E{offset}", "event_type": event_type, "user_id": user, "awb": awb,
             "occurred_at": occurred, "metadata": meta or {}}
    value.update(extra)
    return record("tracking", 0, offset, value, T0)


def test_validation_and_channels(spark):
    recs = [
        _event(0, "order.created"), _event(1, "package.picked_up"), _event(2, "package.delivered"),
        _event(3, "package.delivery_failed", meta={"reason": "nobody home"}),
        _event(4, "package.lost"), _event(5, "package.delivered", user=""), _event(6, "package.delivered", awb=""),
        _event(7, "package.in_transit", meta={"location": "Warehouse WH-SUB"}),
        record("tracking", 0, 8, "not json", T0),
        record("tracking", 0, 9, "null", T0),
        _event(10, "package.delivered", occurred="2025-03-01T17:30:00"),
        _event(11, "package.delivered", meta={"n": 1}),
        record("order", 0, 12, {"event_id": "E12", "EVENT_TYPE": "order.created", "User_ID": "u", "AWB": "A"}, T0),
        record("tracking", 0, 13, {"resi_id": "AWB1", "activity_code": "DELIVERED"}, T0),
    ]
    validated = N.validate_notification_events(frame(spark, "topic_records", recs))
    reasons = {r.offset: r.reject_reason for r in validated.collect()}
    assert [reasons[i] for i in range(4)] == [None] * 4
    assert reasons[4] == "unknown_type" and reasons[5] == "empty_user" and reasons[6] == "empty_awb"
    assert reasons[7] is None
    assert reasons[8] == "malformed" and reasons[9] == "empty_user"
    assert reasons[10] == "malformed" and reasons[11] == "malformed"
    assert reasons[12] is None and reasons[13] == "empty_user"
    rendered = {r.offset: r for r in N.render_notifications(validated).collect()}
    assert [rendered[i].channel for i in (0, 1, 2, 3)] == ["push", "push", "push", "email"]
    assert all("AWB1" in rendered[i].body for i in (0, 1, 2, 3, 7))
    assert "01 Mar 2025, 17:30" in rendered[1].body
    assert "nobody home" in rendered[3].body
    assert "WH-SUB" in rendered[7].body
    assert rendered[12].awb == "A" and rendered[12].event_type == "order.created"
    assert all("null" not in r.body for r in rendered.values())


def test_log_receipts_and_rejected_channels(spark):
    msgs = spark.createDataFrame(
        [("M1", "u", "A", "push", "s", "b", T0), ("M2", "u", "A", "email", "s", "b", T0),
         ("M3", "u", "A", "sms", "s", "b", T0), ("M4", "u", "A", "EMAIL", "s", "b", T0)],
        "message_ref string, user_id string, awb string, channel string, subject string, body string, "
        "sent_at timestamp_ntz")
    later = T0 + dt.timedelta(minutes=5)
    outcomes = frame(spark, "send_outcomes", [
        {"message_ref": "M1", "channel": "push", "success": False, "error": "timeout", "attempted_at": T0},
        {"message_ref": "M1", "channel": "push", "success": True, "error": None, "attempted_at": later},
        {"message_ref": "M1", "channel": "push", "success": True, "error": None, "attempted_at": later},
        {"message_ref": "M3", "channel": "sms", "success": True, "error": None, "attempted_at": later},
    ])
    log = sorted((r.message_ref, r.success, r.created_at) for r in N.notification_log(msgs, outcomes).collect())
    assert log == [("M1", False, T0), ("M1", True, later), ("M2", True, T0)]
    rejected = N.rejected_messages(msgs).first()
    assert (rejected.reason, rejected.messages) == ("unknown_channel", 2)


def test_mixed_metadata_and_impossible_times_are_malformed(spark):
    cases = {
        "good": ({"a": "x", "b": None}, "2024-02-29T23:59:59.123456789Z"), "number first": ({"a": 5, "b": "x"}, None),
        "number last": ({"a": "x", "b": 5}, None), "type named in a key": ({"a: STRING, b": 1}, None),
        "nested": ({"a": {"b": "x"}}, None), "list": (["x"], None), "text": ("x", None),
        "month 13": ({}, "2025-13-05T10:00:00Z"), "day 30 of February": ({}, "2025-02-30T10:00:00Z"),
        "hour 25": ({}, "2025-01-05T25:00:00+07:00"), "minute 61": ({}, "2025-01-05T10:61:00Z")}
    rows = [record("tracking", 0, i, {"event_type": "package.delivered", "user_id": "u", "awb": "A", "metadata": meta,
                                      "occurred_at": at}, T0) for i, (meta, at) in enumerate(cases.values())]
    validated = N.validate_notification_events(frame(spark, "topic_records", rows))
    reasons = dict(zip(cases, (r.reject_reason for r in validated.orderBy("offset").collect())))
    assert reasons == {name: None if name == "good" else "malformed" for name in cases}
    assert N.render_notifications(validated).count() == 1
