"""Abandoned events keep their text and reason, and are sent back once their cause is fixed; all rows are made up."""

import datetime as dt
import json

from lintas.plans import workflows

from builders import frame, record

T0 = dt.datetime(2025, 3, 1, 8)


def _tables(spark, folder, orders, requests=()):
    late = T0 + dt.timedelta(days=3)
    records = [record("order", 0, 1, {"awb": "A"}, T0), record("order", 0, 2, {"awb": "LATE"}, late),
               record("order", 0, 3, "{broken", T0, key="k"), record("order", 0, 4, {"event_type": "x"}, T0),
               record("tracking", 0, 1, {"awb": "GHOST"}, T0), record("tracking", 0, 2, {"awb": "LATE"}, T0),
               record("shipping", 0, 1, {"awb": "A", "metadata": {"courier_id": "C9"}}, T0),
               record("shipping", 0, 1, {"awb": "A", "metadata": {"courier_id": "C9"}}, T0),
               record("shipping", 0, 2, {"awb": "A", "metadata": {"courier_id": "C1"}}, T0)]
    for name, rows in {"topic_records": records, "parcel_orders": [{"awb": a} for a in orders],
                       "couriers": [{"id": "C1"}], "courier_requests": list(requests)}.items():
        frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_letters_are_whole_published_once_and_replayed_when_fixed(spark, tmp_path):
    root, topics = str(tmp_path / "state"), str(tmp_path / "topics")
    base = _tables(spark, tmp_path / "before", ["A", "LATE"])
    letters = workflows.publish_dead_letters(spark, base, root, 0, topic_folder=topics)
    got = {(r.source_topic.split(".")[-1], r.offset): (r.reason, r.value) for r in letters.collect()}
    assert {k: v[0] for k, v in got.items()} == {
        ("order", 3): "malformed", ("order", 4): "no_waybill", ("tracking", 1): "unknown_order",
        ("tracking", 2): "before_order", ("shipping", 1): "unknown_courier"}
    assert got["order", 3][1] == "{broken"
    workflows.publish_dead_letters(spark, base, root, 1, topic_folder=topics)
    published = [json.loads(r.value) for r in spark.read.parquet(topics).collect()]
    assert len(published) == 5 and {p["reason"] for p in published} == {v[0] for v in got.values()}

    registered = {"request_id": 1, "seq": 1, "kind": "register", "courier_id": "C9", "requested_at": T0 + dt.timedelta(days=9)}
    fixed = _tables(spark, tmp_path / "after", ["A", "LATE", "GHOST"], [registered])
    back = str(tmp_path / "back")
    for batch in (0, 1):
        sent = workflows.replay_letters(spark, fixed, root, batch, topic_folder=back)
    # The order of GHOST was never announced, so its scan still has to wait.
    assert {(r.source_topic.split(".")[-1], r.offset) for r in sent.collect()} == {("tracking", 2), ("shipping", 1)}
    assert spark.read.parquet(back).count() == 2
