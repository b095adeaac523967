"""Requests booked in several runs, couriers dispatched over time, and the live board, against one-by-one replays."""

import datetime as dt
import random

from lintas.operators import booking, couriers
from lintas.plans import workflows
from lintas.sources import sinks
from lintas.streaming.bookings import BookingDesk
from lintas.streaming.couriers import CourierBoard, start_courier_stream

from builders import frame, order_request

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)
EARLIER = "BDG2503010800000001"  # an order that was there before, made up for the test


def _earlier_orders(spark):
    return frame(spark, "parcel_orders", [{"awb": EARLIER}, {"awb": "BDG250301080000ZZZZ"}])


def _requests(count=24):
    return [order_request(i, sender_city=("Bandung", "Jakarta")[i % 2], at=T0 + dt.timedelta(seconds=i % 3 // 2)) for i in
            range(count)]


def test_any_split_of_requests_is_booked_once_with_waybills_of_their_own(spark, tmp_path):
    whole = {r.request_id: r.asDict() for r in
             booking.book_orders(frame(spark, "order_requests", _requests()), keep_request_id=True).collect()}
    for seed in range(3):
        pick, rows = random.Random(seed), _requests()
        pick.shuffle(rows)
        desk = BookingDesk(spark, f"{tmp_path}/{seed}", _earlier_orders(spark))
        cuts = [rows[:7], rows[5:16], rows[16:] + rows[:3] + rows[:1]]  # some requests come again
        first = {}
        for number, part in enumerate(cuts):
            desk.apply(frame(spark, "order_requests", part), number)
            if number == 1:  # as after a restart, the batch runs again
                before = sorted(map(str, desk.orders().collect()))
                desk = BookingDesk(spark, f"{tmp_path}/{seed}", _earlier_orders(spark))
                desk.apply(frame(spark, "order_requests", part), number)
                assert sorted(map(str, desk.orders().collect())) == before
            now = {r.request_id: r.awb for r in desk.orders().collect()}
            assert first.items() <= now.items()
            first = now
        got = [r.asDict() for r in desk.orders().collect()]
        assert len(got) == len(whole) == len({r["awb"] for r in got} - {EARLIER})
        for row in got:
            expected = whole[row["request_id"]]
            assert row["awb"][:-4] == expected["awb"][:-4]
            assert {**row, "awb": 0} == {**expected, "awb": 0}
        events = spark.read.parquet(f"{tmp_path}/{seed}/events")
        assert sorted(r.key for r in events.collect()) == sorted(r["awb"] for r in got)


def test_booking_workflow_keeps_requests_of_later_runs(spark, tmp_path):
    for run, part in enumerate((_requests(4), _requests(9))):
        folder = f"{tmp_path}/in{run}"
        frame(spark, "order_requests", part).write.parquet(f"{folder}/order_requests.parquet")
        stored = workflows.book_and_announce(spark, folder, f"{tmp_path}/orders", f"{tmp_path}/topics")
    assert stored.count() == stored.select("awb").distinct().count() == 9
    assert spark.read.parquet(f"{tmp_path}/topics").count() == 9


def _courier_log(pick, count):
    rows = []
    for seq in range(count):
        kind = pick.choice(("register", "status", "status", "location"))
        rows.append({
            "request_id": seq, "seq": seq, "kind": kind, "courier_id": pick.choice(("", "c1", "c2", "c3", "c4", "new")),
            "name": f"n{seq}", "zone": pick.choice(("A", "B", None)) if kind == "register" else None,
            "status": pick.choice(("AVAILABLE", "AVAILABLE", "OFF", "available", "", None)),
            "latitude": float(seq), "longitude": 1.0, "requested_at": T0 + dt.timedelta(minutes=pick.randrange(40))})
    return rows


def _replayed(table, changes, requests):
    """Apply all requests one at a time in the order of time."""
    state = {c["id"]: [c["zone"], c["status"]] for c in table}
    steps = [(c["requested_at"], 0, c["seq"], c) for c in changes] + [(r["requested_at"], 1, r["seq"], r) for r in requests]
    out = {}
    for _, is_request, _, row in sorted(steps, key=lambda s: s[:3]):
        if not is_request:
            if row["kind"] == "register" and row["courier_id"]:
                state[row["courier_id"]] = [row["zone"], row["status"] or "AVAILABLE"]
            elif row["kind"] == "status" and row["courier_id"] in state:
                state[row["courier_id"]][1] = row["status"]
        elif row["kind"] == "dispatch":
            free = [c for c, (zone, status) in state.items() if status == "AVAILABLE" and zone == row["pickup_zone"]
                    and zone is not None]
            courier = min(free, default=None) if row["order_id"] else None
            if courier:
                state[courier][1] = "ON_DUTY"
            out[row["request_id"]] = (courier, "rejected" if not row["order_id"] else "assigned" if courier else "unassigned")
    return out, state


def test_dispatch_with_releases_equals_a_replay(spark):
    for seed in range(4):
        pick = random.Random(seed)
        table = [{"id": f"c{i}", "name": "n", "zone": pick.choice("AB"), "status": pick.choice(("AVAILABLE", "OFF"))}
                 for i in range(1, 5)]
        changes = _courier_log(pick, 40)
        requests = [{"request_id": i, "seq": i, "kind": pick.choice(("dispatch", "dispatch", "confirm")),
                     "order_id": pick.choice(("o1", "o2", "o3", "", None)), "pickup_zone": pick.choice(("A", "B", "X", None)),
                     "requested_at": T0 + dt.timedelta(minutes=pick.randrange(40))} for i in range(60)]
        frames = [frame(spark, n, rows) for n, rows in (("dispatch_requests", requests), ("courier_requests", changes),
                                                        ("couriers", table))]
        got = couriers.dispatch_with_releases(*frames).persist()
        expected, state = _replayed(table, changes, requests)
        assert {r.request_id: (r.courier_id, r.outcome) for r in got.collect()} == expected
        after = couriers.couriers_after_releases(frames[2], frames[1], got).collect()
        assert {r.id: [r.zone, r.status] for r in after} == state


def test_live_board_follows_the_stream_and_survives_a_restart(spark, tmp_path):
    pick = random.Random(9)
    table = frame(spark, "couriers", [{"id": f"c{i}", "name": "n", "zone": "A", "status": "OFF"} for i in range(1, 5)])
    rows = _courier_log(pick, 60)
    schema = frame(spark, "courier_requests", []).schema
    seen = []
    for part in (rows[:25], rows[25:26], rows[26:]):  # each part is read by a new query on the same checkpoint
        frame(spark, "courier_requests", part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        seen += part
        board = CourierBoard(spark, f"{tmp_path}/board", table)
        start_courier_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/log"), board,
                             f"{tmp_path}/checkpoint").awaitTermination()
        requests = frame(spark, "courier_requests", seen)
        profiles = {r.id: (r.zone, r.status) for r in couriers.courier_snapshot(table, requests).collect()}
        fixes = {r.courier_id: r for r in couriers.latest_courier_locations(requests).collect()}
        latest = max(r["requested_at"] for r in seen)
        got = board.board().collect()
        assert {r.id: (r.zone, r.status) for r in got} == profiles and len(got) == len(profiles)
        for r in got:
            fix = fixes.get(r.id)
            assert (r.latitude, r.located_at) == ((fix.latitude, fix.updated_at) if fix else (None, None))
            assert r.silent_hours == ((latest - fix.updated_at).total_seconds() / 3600 if fix else None)


def test_replacing_rows_rewrites_touched_buckets_only(spark, tmp_path):
    path = f"{tmp_path}/table"
    sinks.replace_rows(spark.range(200).selectExpr("id", "0 AS n"), path, ["id"], buckets=8)
    files = set((tmp_path / "table").rglob("*.parquet"))
    change = spark.createDataFrame([(5, 1)], "id long, n int")
    for _ in range(2):
        sinks.replace_rows(change, path, ["id"], buckets=8)
        assert sorted((r.id, r.n) for r in spark.read.parquet(path).collect()) == [(i, int(i == 5)) for i in range(200)]
    assert len(files & set((tmp_path / "table").rglob("*.parquet"))) == 7
