"""Streams equal their batch jobs after a stop and restart on the same checkpoint."""

import numpy as np
import pandas as pd
import pytest

from lintas.operators import eta, events, notifications as N, warehouse
from lintas.sources.streams import read_event_stream
from lintas.sources.tables import Tables, table_path
from lintas.streaming.notifications import start_notification_stream
from lintas.streaming.scans import scans_from_records, start_scan_stream
from lintas.streaming.warehouse import IncrementalWarehouse, start_warehouse_stream


def _split(base, folder, parts=3, shuffled=False):
    raw = pd.read_parquet(table_path(base, "topic_records"))
    raw = raw.sample(frac=1.0, random_state=11) if shuffled else \
        raw.sort_values(["timestamp", "topic", "partition", "offset"])
    folder.mkdir()
    chunks = np.array_split(np.arange(len(raw)), parts)
    return [raw.iloc[c] for c in chunks]


def _drop(chunk, folder, i):
    chunk.to_parquet(folder / f"records-{i}.parquet", index=False)


@pytest.mark.parametrize("shuffled", [False, True])
def test_streams_survive_restart(spark, sf001, tmp_path, shuffled):
    """Records arrive in time order, or shuffled so that many events precede their order."""
    folder = tmp_path / "incoming"
    chunks = _split(sf001, folder, shuffled=shuffled)
    t = Tables(spark, sf001)
    work = tmp_path / "work"
    state = IncrementalWarehouse(spark, str(work / "warehouse"), t.parcel_orders, t.couriers, t.inbound_packages,
                                 t.warehouses)
    for i, chunk in enumerate(chunks):
        _drop(chunk, folder, i)
        if i == 1:
            continue
        records = read_event_stream(spark, str(folder), max_files_per_trigger=1)
        start_scan_stream(records, str(work / "scans"), str(work / "ck-scans")).awaitTermination()
        start_notification_stream(records, t.send_outcomes, str(work / "notes"),
                                  str(work / "ck-notes")).awaitTermination()
        start_warehouse_stream(records, state, str(work / "ck-wh")).awaitTermination()

    full = spark.read.parquet(table_path(sf001, "topic_records"))
    key = ["topic", "partition", "offset"]

    scans = spark.read.parquet(str(work / "scans"))
    assert scans.count() == scans_from_records(full).count()
    assert scans.exceptAll(scans_from_records(full)).count() == 0

    log = spark.read.parquet(str(work / "notes" / "log")).drop("batch_id")
    batch_log = N.notification_log(N.messages(N.render_notifications(N.validate_notification_events(full))),
                                   t.send_outcomes)
    assert log.count() == batch_log.count() and log.exceptAll(batch_log).count() == 0

    fold = warehouse.shipment_fold(events.event_log(full), t.parcel_orders, t.couriers, t.inbound_packages)
    batch_model = eta.fit_eta_model(eta.eta_training_set(fold)).first()
    model = state.model().first()
    assert model.n_rows == batch_model.n_rows
    assert np.allclose([model[c] for c in eta.MODEL_COLUMNS], [batch_model[c] for c in eta.MODEL_COLUMNS],
                       rtol=1e-6, atol=1e-9)
    fact = state.latest("fact_shipment").select("awb", "order_status", "warehouse_id", "courier_id",
                                                 "notification_count")
    batch_fact = fold.select("awb", "order_status", "warehouse_id", "courier_id", "notification_count")
    assert fact.count() == batch_fact.count() and fact.exceptAll(batch_fact).count() == 0
    log_all = events.event_log(full)
    assert state.latest("dim_service").exceptAll(
        warehouse.dim_service(warehouse.matched_order_event_rows(log_all, t.parcel_orders))).count() == 0
    assert state.latest("dim_location").count() == warehouse.dim_location(fold).count()
    assert state.latest("dim_warehouse").count() == warehouse.dim_warehouse(t.warehouses, fold, log_all).count()
    assert state.latest("dim_notification_type").count() == \
        warehouse.dim_notification_type(warehouse.fact_notification(log_all)).count()
    board = state.dashboard().first()
    assert board.total_delivery == batch_fact.count()
    assert board.notification_count == warehouse.fact_notification(events.event_log(full)).count()
    assert spark.read.parquet(str(work / "warehouse" / "event_log")).select(*key).distinct().count() == \
        events.event_log(full).select(*key).distinct().count()


def test_replayed_batch_and_folder_table(spark, sf001, tmp_path):
    """A batch that runs twice changes nothing, and a table may be a file or a folder of files."""
    path = table_path(sf001, "topic_records")
    folder = str(tmp_path / "topic_records.parquet")
    spark.read.parquet(path).repartition(3).write.parquet(folder)
    counts = []
    for source in (path, folder):
        work = tmp_path / f"scans-{len(counts)}"
        start_scan_stream(read_event_stream(spark, source), str(work / "out"), str(work / "ck")).awaitTermination()
        counts.append(spark.read.parquet(str(work / "out")).count())
    assert counts[0] == counts[1] > 0

    t = Tables(spark, sf001)
    state = IncrementalWarehouse(spark, str(tmp_path / "wh"), t.parcel_orders, t.couriers, t.inbound_packages, t.warehouses)
    halves = spark.read.parquet(path).randomSplit([0.5, 0.5], seed=3)
    state.apply(halves[0], 0)
    state.apply(halves[1], 1)
    once = [state.latest(n).toPandas().sort_values("awb", ignore_index=True) for n in ("fact_shipment", "fold_state")]
    state.apply(halves[1], 1)
    for before, name in zip(once, ("fact_shipment", "fold_state")):
        pd.testing.assert_frame_equal(before, state.latest(name).toPandas().sort_values("awb", ignore_index=True))
