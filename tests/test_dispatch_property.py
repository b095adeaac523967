"""Dispatch equals a one-request-at-a-time simulation on generated logs (made-up couriers and orders)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lintas.operators import couriers as C

from builders import frame

T0 = dt.datetime(2025, 3, 1)
ZONES = ["Z1", "Z2", None]

courier_st = st.lists(st.tuples(st.sampled_from(["Z1", "Z2", "Z3"]),
                                st.sampled_from(["AVAILABLE", "AVAILABLE", "OFFLINE", "available"])),
                      max_size=8)
request_st = st.lists(st.tuples(st.sampled_from(["O1", "O2", "O3", "", None]), st.sampled_from(ZONES)),
                      max_size=12)


def simulate(couriers, requests):
    free = {}
    for cid, (zone, status) in sorted(enumerate(couriers), key=lambda c: f"C{c[0]:02d}"):
        if status == "AVAILABLE":
            free.setdefault(zone, []).append(f"C{cid:02d}")
    out = {}
    for rid, (order, zone) in enumerate(requests, start=1):
        if not order:
            out[rid] = (None, "rejected")
        elif zone in free and free[zone]:
            out[rid] = (free[zone].pop(0), "assigned")
        else:
            out[rid] = (None, "unassigned")
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(couriers=courier_st, requests=request_st)
def test_dispatch_matches_simulation(spark, couriers, requests):
    courier_df = frame(spark, "couriers", [
        {"id": f"C{i:02d}", "name": "n", "zone": z, "status": s, "vehicle_type": "VAN", "updated_at": T0}
        for i, (z, s) in enumerate(couriers)])
    request_df = frame(spark, "dispatch_requests", [
        {"request_id": i, "seq": i, "kind": "dispatch", "order_id": o, "pickup_zone": z, "requested_at": T0}
        for i, (o, z) in enumerate(requests, start=1)])
    got = {r.request_id: (r.courier_id, r.outcome)
           for r in C.dispatch_rows(C.auto_dispatch(request_df, courier_df)).collect()}
    assert got == simulate(couriers, requests)
    assigned = [c for c, outcome in got.values() if outcome == "assigned"]
    assert len(assigned) == len(set(assigned))
