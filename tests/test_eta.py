"""The delivery-time model: minimum-norm least squares, prediction and the walk-forward law."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from lintas.operators import eta


def _lstsq(x, y):
    xm, ym = x.mean(axis=0), y.mean()
    w = np.linalg.lstsq(x - xm, y - ym, rcond=None)[0]
    return ym - w @ xm, w


def _training(spark, x, y):
    pdf = pd.DataFrame(x, columns=eta.FEATURES)
    pdf["is_express"] = pdf["is_express"].astype("int32")
    pdf[eta.TARGET] = y
    pdf["awb"] = [f"A{i}" for i in range(len(y))]
    pdf["delivered_at"] = pd.Timestamp("2025-03-01")
    return spark.createDataFrame(pdf)


@pytest.mark.parametrize("n,constant_express", [(3, False), (4, True), (50, False), (200, True)])
def test_fit_matches_numpy_minimum_norm(spark, n, constant_express):
    rng = np.random.default_rng(n)
    x = np.column_stack([rng.uniform(1, 900, n), rng.uniform(0.2, 30, n), rng.uniform(0, 40, n),
                         np.ones(n) if constant_express else rng.integers(0, 2, n)])
    y = 3 + 0.05 * x[:, 0] + 0.4 * x[:, 1] + rng.normal(0, 2, n)
    row = eta.fit_eta_model(_training(spark, x, y)).first()
    b, w = _lstsq(x, y)
    assert row.n_rows == n
    assert row.intercept == pytest.approx(b, rel=1e-6, abs=1e-6)
    got = np.array([row.w_distance, row.w_weight, row.w_volumetric, row.w_express])
    assert np.allclose(got, w, rtol=1e-6, atol=1e-8)


def test_under_three_rows_gives_no_model(spark):
    x = np.array([[10.0, 1.0, 1.0, 0], [20.0, 2.0, 1.0, 1]])
    assert eta.fit_eta_model(_training(spark, x, np.array([5.0, 6.0]))).count() == 0


def test_prediction_floor_and_heuristic(spark):
    orders = spark.createDataFrame(
        [("A", 150.5, 2.5, 30.0, 20.0, 10.0, "EXPRESS"), ("B", 10.0, 0.1, 1.0, 1.0, 1.0, "REGULAR")],
        "awb string, distance double, package_weight double, package_length double, package_width double, "
        "package_height double, service_type string")
    none = spark.createDataFrame([], eta.MODEL_SCHEMA)
    got = {r.awb: (r.predicted_hours, r.source) for r in eta.predict_eta(orders, none).collect()}
    assert got["A"] == (7.27, "heuristic") and got["B"] == (1.05, "heuristic")
    model = spark.createDataFrame([(-100.0, 0.0, 0.0, 0.0, 0.0, 5)], eta.MODEL_SCHEMA)
    got = {r.awb: (r.predicted_hours, r.source) for r in eta.predict_eta(orders, model).collect()}
    assert got["A"] == (0.5, "model")


def test_walk_forward_uses_only_earlier_days(spark):
    rng = np.random.default_rng(7)
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 20, 60)]
    train = pd.DataFrame({"awb": [f"T{i}" for i in range(60)], "distance_km": rng.uniform(1, 500, 60),
                          "package_weight": rng.uniform(0.5, 10, 60), "volumetric_weight": rng.uniform(0, 5, 60),
                          "is_express": rng.integers(0, 2, 60).astype("int32"), eta.TARGET: rng.uniform(2, 90, 60),
                          "delivered_at": [pd.Timestamp(d) + pd.Timedelta(hours=5) for d in days]})
    training = spark.createDataFrame(train)
    order_days = spark.createDataFrame([(dt.date(2025, 3, 1) + dt.timedelta(days=i),) for i in range(25)], "day date")
    models = {r.day: r for r in eta.daily_models(training, order_days).collect()}
    previous = -1
    for day in sorted(models):
        m = models[day]
        earlier = train[[d < day for d in days]]
        assert m.training_rows == len(earlier) and m.training_rows >= previous
        previous = m.training_rows
        if len(earlier) >= 3:
            x = earlier[eta.FEATURES].to_numpy(float)
            b, _ = _lstsq(x, earlier[eta.TARGET].to_numpy())
            assert m.intercept == pytest.approx(b, rel=1e-6, abs=1e-6)
        else:
            assert m.intercept is None
