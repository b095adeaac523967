"""Hub, manifest, courier and dispatch state from request logs."""

import datetime as dt

from lintas.operators import couriers as C

from builders import frame

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _hub(request_id, action, **kw):
    row = {"request_id": request_id, "seq": request_id, "action": action, "requested_at": T0}
    row.update(kw)
    return row


def _package(resi, express=False, status="CREATED", handling=None):
    return {"resi": resi, "warehouse_id": "WH-BDG", "status": status, "is_express": express,
            "special_handling": handling, "created_at": T0, "updated_at": T0}


def _courier(cid, zone, status="AVAILABLE", vehicle="MOTOR"):
    return {"id": cid, "name": cid, "zone": zone, "status": status, "vehicle_type": vehicle, "updated_at": T0}


def _dispatch(request_id, order_id, zone, kind="dispatch"):
    return {"request_id": request_id, "seq": request_id, "kind": kind, "order_id": order_id, "pickup_zone": zone,
            "requested_at": T0}


def test_dispatch(spark):
    couriers = frame(spark, "couriers", [_courier("C2", "Z1"), _courier("C1", "Z1"), _courier("C3", "Z1", "OFFLINE"),
                                         _courier("C4", "Z2", "available")])
    reqs = frame(spark, "dispatch_requests", [
        _dispatch(1, "O1", "Z1"), _dispatch(2, "", "Z1"), _dispatch(3, None, "Z1"), _dispatch(4, "O1", "Z1"),
        _dispatch(5, "O2", "Z1"), _dispatch(6, "O3", "Z2"), _dispatch(7, "O4", None),
        _dispatch(8, "O1", None, "confirm"), _dispatch(9, "O9", None, "confirm"),
    ])
    assigned = C.auto_dispatch(reqs, couriers)
    rows = {r.request_id: (r.courier_id, r.outcome, r.dispatch_id) for r in C.dispatch_rows(assigned).collect()}
    assert rows == {1: ("C1", "assigned", "DSP-O1"), 2: (None, "rejected", None), 3: (None, "rejected", None),
                    4: ("C2", "assigned", "DSP-O1"), 5: (None, "unassigned", None), 6: (None, "unassigned", None),
                    7: (None, "unassigned", None)}
    states = {r.order_id: (r.courier_id, r.status) for r in C.dispatch_states(assigned, reqs).collect()}
    assert states == {"O1": ("C1", "PICKED_UP")}
    after = {r.id: r.status for r in C.couriers_after_dispatch(couriers, assigned).collect()}
    assert after["C1"] == "ON_DUTY" and after["C2"] == "ON_DUTY" and after["C3"] == "OFFLINE"
    assert C.dispatch_events(assigned).count() == 2


def _creq(seq, kind, cid, status=None, zone="Z1", lat=None):
    return {"request_id": seq, "seq": seq, "kind": kind, "courier_id": cid, "name": f"n{seq}", "zone": zone,
            "status": status, "vehicle_type": "VAN", "latitude": lat, "longitude": lat, "requested_at": T0}


def test_courier_log(spark):
    couriers = frame(spark, "couriers", [_courier("C1", "Z1", "OFFLINE")])
    reqs = frame(spark, "courier_requests", [
        _creq(1, "status", "C9", "ON_DUTY"),   # C9 does not exist yet: ignored
        _creq(2, "register", "C9", ""),        # empty status becomes AVAILABLE
        _creq(3, "status", "C1", "break"),
        _creq(4, "register", "", "ON_DUTY"),   # rejected
        _creq(5, "location", "C1", lat=1.0), _creq(6, "location", "C1", lat=2.0), _creq(7, "location", "", lat=3.0),
    ])
    snap = {r.id: (r.name, r.status) for r in C.courier_snapshot(couriers, reqs).collect()}
    assert snap == {"C1": ("C1", "break"), "C9": ("n2", "AVAILABLE")}
    assert {r.id: r.status for r in C.courier_statuses(couriers, reqs).collect()} == {"C1": "break"}
    reg = {r.id: r.status for r in C.register_couriers(couriers, reqs).collect()}
    assert reg == {"C1": "OFFLINE", "C9": "AVAILABLE"}
    locs = {r.courier_id: r.latitude for r in C.latest_courier_locations(reqs).collect()}
    assert locs == {"C1": 2.0, "": 3.0}
    # applying the log in two slices gives the same snapshot
    first, second = reqs.where("seq <= 2"), reqs.where("seq > 2")
    mid = C.courier_snapshot(couriers, first)
    two_step = {r.id: (r.name, r.status) for r in C.courier_snapshot(mid, second).collect()}
    assert two_step == snap
