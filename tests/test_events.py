"""Decoding, routing, de-duplication and dead letters of broker records."""

import datetime as dt
import json

import pandas as pd

from lintas.operators import events
from lintas.sources.tables import table_path
from lintas.streaming.dedupe import dedupe_event_stream

from builders import frame, record

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def test_decode_keeps_every_record(spark, odd):
    records = spark.read.parquet(table_path(odd, "topic_records"))
    decoded = events.decode_events(records)
    assert decoded.count() == records.count()
    raw = pd.read_parquet(table_path(odd, "topic_records"))

    def is_object(v):
        try:
            return isinstance(json.loads(v), dict)
        except (TypeError, ValueError):
            return False

    assert decoded.where("malformed").count() == int((~raw["value"].map(is_object)).sum())


def test_time_shapes(spark):
    recs = [record("shipping", 0, i, {"awb": "A", "occurred_at": t}, T0) for i, t in enumerate([
        "2025-03-01T17:30:00+07:00", "2025-03-01T17:30:00Z", "2025-03-01T17:30:00.250000Z",
        "2025-03-01T17:30:00", "garbage", "", "2025-03-01T17:30:00-05:30"])]
    rows = {r.offset: r for r in events.normalize_shipping_events(
        events.event_log(frame(spark, "topic_records", recs))).collect()}
    wall = dt.datetime(2025, 3, 1, 17, 30)
    assert rows[0].event_at == wall and rows[0].event_instant == dt.datetime(2025, 3, 1, 10, 30)
    assert rows[1].event_instant == wall and rows[2].event_at == wall.replace(microsecond=250000)
    assert rows[3].event_instant == wall
    assert rows[4].event_at == T0 and rows[5].event_instant == T0
    assert rows[6].event_instant == dt.datetime(2025, 3, 1, 23, 0)
    assert all(r.event_type == "package.picked_up" for r in rows.values())


def _brute_dedupe(raw):
    kept, seen = [], {}
    for r in raw.itertuples(index=False):
        try:
            obj = json.loads(r.value)
        except (TypeError, ValueError):
            obj = None
        eid = obj.get("event_id") if isinstance(obj, dict) else None
        if not isinstance(eid, str) or eid == "":
            kept.append((r.topic, r.partition, r.offset))
            continue
        key = (r.timestamp, r.partition, r.offset, r.topic)
        if eid not in seen or key < seen[eid]:
            seen[eid] = key
    kept += [(k[3], k[1], k[2]) for k in seen.values()]
    return sorted(kept)


def test_dedupe_batch_and_stream(spark, odd, tmp_path):
    raw = pd.read_parquet(table_path(odd, "topic_records"))
    decoded = events.decode_events(spark.read.parquet(table_path(odd, "topic_records")))
    got = sorted((r.topic, r.partition, r.offset) for r in events.dedupe_events(decoded).collect())
    assert got == _brute_dedupe(raw)
    # the streaming form keeps the same records when repeats arrive within the delay
    folder = tmp_path / "records"
    folder.mkdir()
    raw.sort_values("timestamp").to_parquet(folder / "part-0.parquet")
    stream = spark.readStream.schema(spark.read.parquet(str(folder)).schema).parquet(str(folder))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    query = (dedupe_event_stream(events.decode_events(stream), "100000 days").writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    query.awaitTermination()
    streamed = sorted((r.topic, r.partition, r.offset) for r in spark.read.parquet(out).collect())
    with_id = spark.read.parquet(out).where("event_id IS NOT NULL AND event_id <> ''")
    assert with_id.count() == with_id.select("event_id").distinct().count()
    assert len(streamed) == len(got)


def test_dead_letter_reasons(spark):
    orders = spark.createDataFrame([("A",)], "awb string")
    couriers = spark.createDataFrame([("C1",)], "id string")
    recs = [
        record("order", 0, 0, {"awb": "A", "occurred_at": "2025-03-01T08:00:00Z"}, T0),
        record("order", 0, 1, "{bad", T0),
        record("order", 0, 2, {"awb": ""}, T0),
        record("order", 0, 3, {"awb": "Z"}, T0),
        record("shipping", 0, 4, {"awb": "A", "occurred_at": "2025-03-01T09:00:00Z", "metadata": {}}, T0),
        record("shipping", 0, 5, {"awb": "A", "occurred_at": "2025-03-01T07:00:00Z",
                                   "metadata": {"courier_id": "C1"}}, T0),
        record("tracking", 0, 6, {"resi_id": "A", "timestamp": "2025-03-01T09:00:00Z"}, T0),
        record("tracking", 0, 7, {"resi_id": "A", "timestamp": "2025-03-01T07:59:59Z"}, T0),
        record("shipping", 0, 8, {"awb": "A", "occurred_at": "2025-03-01T09:00:00Z",
                                   "metadata": {"courier_id": "C2"}}, T0),
    ]
    decoded = events.decode_events(frame(spark, "topic_records", recs))
    got = {r.offset: (r.reason, r.attempts) for r in events.dead_letters(decoded, orders, couriers).collect()}
    assert got == {1: ("malformed", 1), 2: ("no_waybill", 1), 3: ("unknown_order", 1), 4: ("unknown_courier", 1),
                   5: ("before_order", 1), 7: ("before_order", 1), 8: ("unknown_courier", 1)}
    letters = events.dead_letters(decoded, orders, couriers)
    fixed_orders = spark.createDataFrame([("A",), ("Z",)], "awb string")
    replay = {r.offset: r.state for r in events.replay_dead_letters(letters, decoded, fixed_orders, couriers).collect()}
    assert replay[3] == "resolved" and replay[1] == "retry" and replay[4] == "retry"
    # The order event that a late courier's event belongs to was applied, so it has no letter itself.
    more_couriers = spark.createDataFrame([("C1",), ("C2",)], "id string")
    replay = {r.offset: r.state for r in events.replay_dead_letters(letters, decoded, orders, more_couriers).collect()}
    assert replay[8] == "resolved" and replay[5] == "retry"
