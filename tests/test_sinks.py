"""Sinks: upsert semantics, versioned snapshots, event publishing and document exports."""

import datetime as dt
import json

from lintas.sources import sinks
from lintas.sources.tables import read_documents


def test_upsert_inserts_and_overwrites_only_named_columns(spark):
    target = spark.createDataFrame([("A", "CREATED", 1.0, "N/A"), ("B", "CREATED", 2.0, "C1")],
                                   "awb string, status string, tariff double, courier string")
    changes = spark.createDataFrame([("B", "PICKED_UP", 9.0, "C9"), ("C", "CREATED", 3.0, "N/A")],
                                    "awb string, status string, tariff double, courier string")
    got = {r.awb: tuple(r) for r in sinks.upsert(target, changes, ["awb"], ["status", "tariff"]).collect()}
    assert got == {"A": ("A", "CREATED", 1.0, "N/A"), "B": ("B", "PICKED_UP", 9.0, "C1"),
                   "C": ("C", "CREATED", 3.0, "N/A")}


def test_versions_and_batches(spark, tmp_path):
    root = str(tmp_path / "table")
    assert sinks.read_latest(spark, root) is None
    sinks.write_version(spark.createDataFrame([(1,)], "x int"), root, 3)
    sinks.write_version(spark.createDataFrame([(2,)], "x int"), root, 7)
    assert sinks.list_versions(spark, root) == [3, 7]
    assert sinks.read_latest(spark, root).first().x == 2
    assert sinks.read_latest(spark, root, before=7).first().x == 1
    out = str(tmp_path / "log")
    for _ in range(2):  # a replayed batch replaces its first attempt
        sinks.write_batch(spark.createDataFrame([(1,), (2,)], "x int"), out, 5)
    assert spark.read.parquet(out).count() == 2


def test_publish_events_as_json_records(spark, tmp_path):
    events = spark.createDataFrame([("A1", "order.created", "A1")], "event_id string, event_type string, awb string")
    folder = str(tmp_path / "topics")
    sinks.publish_events(events, "logistics.events.order", folder=folder)
    row = spark.read.parquet(folder).first()
    assert row.topic == "logistics.events.order" and row.key == "A1"
    assert json.loads(row.value) == {"event_id": "A1", "event_type": "order.created", "awb": "A1"}


def test_read_document_export(spark, tmp_path):
    path = tmp_path / "locations.json"
    path.write_text('{"courier_id": "C1", "latitude": -6.9, "longitude": 107.6, "timestamp": "2025-03-01T08:00:00"}\n'
                    '{"courier_id": "C2", "latitude": null, "extra": 1}\n')
    rows = {r.courier_id: r for r in read_documents(spark, str(path), "courier_locations").collect()}
    assert rows["C1"].timestamp == dt.datetime(2025, 3, 1, 8, 0) and rows["C2"].latitude is None


def test_batch_event_reader_and_dashboard_document(spark, sf001):
    from lintas.operators.reports import snapshot_json
    from lintas.plans import warehouse_jobs
    from lintas.sources.streams import read_events
    records = read_events(spark, sf001)
    assert records.count() == spark.read.parquet(f"{sf001}/topic_records.parquet").count()
    doc = json.loads(snapshot_json(warehouse_jobs.dashboard_snapshot(spark, sf001)).first().json)
    assert len(doc["months"]) == len(doc["month_counts"]) and doc["total_delivery"] == sum(doc["month_counts"])
    assert len(doc["channels"]) == len(doc["channel_success"]) == len(doc["channel_failure"])
