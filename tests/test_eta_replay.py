"""Estimates of a model refitted after every delivery equal those of a one-event-at-a-time replay."""

import numpy as np
import pandas as pd
import pytest

from lintas.operators import eta
from lintas.plans import warehouse_jobs as W
from lintas.sources.tables import table_path

from sequential_model import decode


def _fitted(rows):
    """Least squares with an intercept and the smallest weights, straight from the training rows."""
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    w = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-6)[0]
    return y.mean() - x.mean(0) @ w, w, len(rows)


def _replay(records, orders, couriers, features):
    created, stored = dict(zip(orders.awb, orders.created_at)), dict(zip(orders.awb, orders.status))
    known, delivered, training, model, told = set(couriers.id), {}, {}, None, {}
    for ev in sorted(decode(records), key=lambda e: e["key"]):
        awb, refit = ev["awb"], False
        if ev["route"] == "order" and awb in created:
            told.setdefault(awb, model)
            status = stored[awb]
        elif awb not in told or ev["route"] == "order" or (ev["route"] == "shipping" and ev["courier_id"] not in known):
            continue
        elif ev["route"] == "shipping":
            status = "PICKED_UP"
        else:
            status = ev["status"]
            refit = status.upper() == "DELIVERED"
            if refit:
                delivered[awb] = ev["wall"]
        training.pop(awb, None)
        if status == "DELIVERED" and awb in delivered and not pd.isna(created[awb]):
            training[awb] = (features[awb], (delivered[awb] - created[awb]).total_seconds() / 3600)
        if refit and len(training) >= 3:
            model = list(training.values())
    return told


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_one_event_at_a_time(spark, which, request):
    base = request.getfixturevalue(which)
    records, orders, couriers = (pd.read_parquet(table_path(base, n)) for n in ("topic_records", "parcel_orders", "couriers"))
    rows = spark.read.parquet(table_path(base, "parcel_orders")).select("awb", *eta.training_features()).collect()
    features = {r[0]: [float(v or 0) for v in r[1:]] for r in rows}
    told = _replay(records, orders, couriers, features)
    got = {r.awb: r for r in W.eta_per_delivery(spark, base).collect()}
    assert set(got) == set(told)
    fitted = {id(m): _fitted(m) for m in told.values() if m}
    assert len(fitted) > 3
    for awb, rows in told.items():
        if rows is None:
            assert (got[awb].source, got[awb].training_rows) == ("heuristic", 0)
            continue
        b, w, n = fitted[id(rows)]
        assert (got[awb].source, got[awb].training_rows) == ("model", n), awb
        assert got[awb].predicted_hours == pytest.approx(max(0.5, b + w @ features[awb]), abs=0.011), awb
