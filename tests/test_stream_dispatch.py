"""Orders that arrive over a restart take the free couriers of their zones; all rows are made up for the test."""

import datetime as dt

from lintas.sources.streams import read_event_stream
from lintas.streaming.dispatch import StreamDispatcher, pickup_zones, start_dispatch_stream

from builders import frame, record

T0 = dt.datetime(2025, 3, 1, 8)


def test_couriers_stay_on_duty_over_a_restart(spark, tmp_path):
    couriers = frame(spark, "couriers", [
        {"id": "C2", "zone": "NORTH", "status": "AVAILABLE"}, {"id": "C1", "zone": "NORTH", "status": "AVAILABLE"},
        {"id": "C3", "zone": "NORTH", "status": "OFFLINE"}, {"id": "C4", "zone": "SOUTH", "status": "AVAILABLE"}])
    requests = frame(spark, "dispatch_requests", [
        {"request_id": i, "seq": i, "kind": "dispatch", "order_id": awb, "pickup_zone": zone}
        for i, (awb, zone) in enumerate([("A", "SOUTH"), ("A", "NORTH"), ("B", "NORTH"), ("C", "SOUTH"), ("D", "NORTH")])])
    incoming, got = str(tmp_path / "records"), {}
    for part, awbs in enumerate([["B", "A"], ["D", "C", "NOZONE"]]):
        rows = [record("order", 0, 10 * part + i, {"awb": awb}, T0 + dt.timedelta(minutes=10 * part + i))
                for i, awb in enumerate(awbs)]
        frame(spark, "topic_records", rows).coalesce(1).write.mode("append").parquet(incoming)
        # A new dispatcher on the same folders is what a restarted process has.
        dispatcher = StreamDispatcher(spark, str(tmp_path / "state"), couriers, pickup_zones(requests))
        start_dispatch_stream(read_event_stream(spark, incoming), dispatcher, str(tmp_path / "ck")).awaitTermination()
        got = {r.order_id: (r.outcome, r.courier_id) for r in dispatcher.assignments().collect()}
    assert got == {"B": ("assigned", "C1"), "A": ("assigned", "C2"), "D": ("unassigned", None),
                   "C": ("assigned", "C4"), "NOZONE": ("unassigned", None)}
    assert {r.id: r.status for r in dispatcher.snapshot().collect()} == {
        "C1": "ON_DUTY", "C2": "ON_DUTY", "C3": "OFFLINE", "C4": "ON_DUTY"}
