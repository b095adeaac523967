"""Scan histories: arrays and long form agree; newest scans; manual scan validation."""

import datetime as dt

from pyspark.sql import functions as F

from lintas.operators import tracking
from lintas.sources.tables import Tables


def test_history_forms_agree(spark, odd):
    scans = Tables(spark, odd).tracking_logs
    arrays = {r.resi_id: [(h.activity_code, h.timestamp) for h in r.history]
              for r in tracking.tracking_histories(scans).collect()}
    rows = {}
    for r in tracking.tracking_history_rows(scans).orderBy("resi_id", "position").collect():
        rows.setdefault(r.resi_id, []).append((r.activity_code, r.timestamp))
    assert arrays == rows
    counts = {r.resi_id: r.scan_count for r in tracking.tracking_histories(scans).collect()}
    assert all(counts[k] == len(v) for k, v in arrays.items())


def test_ingest_and_recent(spark, odd):
    scans = Tables(spark, odd).tracking_logs
    now = F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz")
    kept = tracking.ingest_scans(scans, now)
    assert kept.count() + tracking.rejected_scans(scans).count() == scans.count()
    assert kept.where(F.col("timestamp").isNull()).count() == 0
    recent = tracking.recent_scans(scans).orderBy("position").collect()
    assert [r.position for r in recent] == list(range(1, min(100, scans.count()) + 1))
    times = [r.timestamp for r in recent if r.timestamp is not None]
    assert times == sorted(times, reverse=True)
