"""The set-based shipment fold equals a record-at-a-time replay of the same records."""

import pandas as pd
import pytest

from lintas.plans import warehouse_jobs as W
from lintas.sources.tables import table_path

from sequential_model import replay


def _read(base, name):
    return pd.read_parquet(table_path(base, name))


@pytest.mark.parametrize("hot_rows", [None, 40])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fold_matches_sequential_replay(spark, which, hot_rows, request):
    """Also with a low hot-key threshold, so busy waybills are spread over salt buckets."""
    base = request.getfixturevalue(which)
    if hot_rows:
        spark.conf.set("lintas.skew.hotKeyRows", str(hot_rows))
        spark.conf.set("lintas.skew.salts", "5")
    expected = replay(_read(base, "topic_records"), _read(base, "parcel_orders"),
                      _read(base, "couriers"), _read(base, "inbound_packages"))
    w = W.Warehouse(spark, base, counts=True)
    fold_df = w.fold.select("awb", "order_status", "warehouse_id", "courier_id", "delivered_at", "notification_count")
    fold = fold_df.collect()
    if hot_rows:
        assert w.hot is not None and w.hot.count() > 0
        spark.conf.unset("lintas.skew.hotKeyRows")
        spark.conf.unset("lintas.skew.salts")
    got = {r.awb: r for r in fold}
    assert set(got) == set(expected)
    for awb, e in expected.items():
        g = got[awb]
        assert (g.order_status, g.warehouse_id, g.courier_id) == (
            e["order_status"], e["warehouse_id"], e["courier_id"]), awb
        assert g.delivered_at == e["delivered_at"], awb
        assert g.notification_count == e["notifications"], awb
