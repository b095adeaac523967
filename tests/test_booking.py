"""Worked tariffs, labels and waybill numbers of the booking rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lintas.functions import rating as R
from lintas.operators import booking

from builders import frame, order_request


def _priced(spark, rows):
    flat = booking.flatten_order_requests(frame(spark, "order_requests", rows))
    return {r.request_id: r for r in booking.priced(flat).collect()}


def test_tariff_formula_worked_cases(spark):
    df = spark.range(1)
    charge = R.chargeable_weight(F.lit(2.0), R.volumetric_weight(F.lit(10.0), F.lit(10.0), F.lit(10.0)))
    regular = R.tariff(F.lit(5000.0), charge, F.lit(10.0), F.lit("REGULAR"), F.lit(1.0), F.lit(False), F.lit(False))
    congested = R.tariff(F.lit(5000.0), charge, F.lit(10.0), F.lit("REGULAR"),
                         R.congestion_factor(F.lit("Jl. Kopo 12"), F.lit("Bandung")), F.lit(False), F.lit(False))
    no_package = R.tariff(F.lit(5000.0), R.chargeable_weight(F.lit(0.0), F.lit(0.0)), F.lit(10.0),
                          F.lit("REGULAR"), F.lit(1.0), F.lit(False), F.lit(False))
    row = df.select(regular.alias("a"), congested.alias("b"), no_package.alias("c")).first()
    assert row.a == pytest.approx(20000.0)
    assert row.b == pytest.approx(25000.0)
    assert row.b / row.a == pytest.approx(1.25)
    assert row.c == pytest.approx(15000.0)


def test_end_to_end_bookings(spark):
    rows = [
        # Rancaekek in the sender address does not count.
        order_request(1, s=(-6.9175, 107.6191), r=(-6.1751, 106.8272), kg=2.5, sender_address="Jl. Rancaekek 1"),
        order_request(2, s=(-6.8915, 107.6106), r=(-6.2088, 106.8456), size=(30.0, 20.0, 10.0), kg=2.5,
                      service="EXPRESS", insured=True),
    ]
    got = _priced(spark, rows)
    assert got[1].distance_km == pytest.approx(120.2810, abs=5e-5)
    assert got[1].tarif_total == pytest.approx(132781.02, abs=0.01)
    assert got[1].eta == "3-5 Hari"
    assert got[2].distance_km == pytest.approx(113.5976, abs=5e-5)
    assert got[2].tarif_total == pytest.approx(199146.35, abs=0.01)
    assert got[2].eta == "2 Hari"


def test_edge_rows(spark):
    rows = [
        order_request(1, size=(0.0, 0.0, 0.0), kg=0.2),
        order_request(2, size=(0.0, 0.0, 0.0), kg=-3.0),
        order_request(3, recipient_address="Kopo dekat Dayeuhkolot"),
        order_request(4, service="SAMEDAY"),
        order_request(5, service="express"),
        order_request(6, package=False),
    ]
    got = _priced(spark, rows)
    assert got[1].chargeable_weight == pytest.approx(0.2)
    assert got[2].chargeable_weight == 1.0
    assert got[3].congestion_factor == 1.25
    assert got[4].eta == "5-7 Hari"
    assert got[5].eta == "5-7 Hari"
    assert got[6].chargeable_weight == 1.0


def test_eta_band_threshold(spark):
    df = spark.createDataFrame([("EXPRESS", 50.0), ("EXPRESS", 100.0), ("EXPRESS", 100.0001),
                                ("REGULAR", 100.0), ("CARGO", 1.0)], "svc string, km double")
    labels = [r[0] for r in df.select(R.eta_band(F.col("svc"), F.col("km"))).collect()]
    assert labels == ["1 Hari", "1 Hari", "2 Hari", "2-3 Hari", "5-7 Hari"]


def test_waybill_numbers(spark):
    at = dt.datetime(2025, 3, 1, 8, 0, 0)
    rows = [order_request(i, sender_city=c, at=at) for i, c in
            [(1, "BANDUNG"), (2, "Bandung"), (3, "bandung"), (4, "Ng"), (5, "Kab. Bandung"), (6, None)]]
    got = {r.request_id: r.awb for r in booking.assign_awbs(frame(spark, "order_requests", rows)).collect()}
    assert got[1].startswith("BDG250301080000") and len(got[1]) == 19
    assert {got[1][-4:], got[2][-4:], got[3][-4:]} == {"0000", "0001", "0002"}
    assert got[4].startswith("BDG") and got[6].startswith("BDG")
    assert got[5].startswith("KAB")
    assert len(set(got.values())) == len(got)


def test_base36_rank_is_padded_not_cut(spark):
    df = spark.createDataFrame([(0,), (35,), (36,), (1679615,), (1679616,)], "r long")
    got = [r[0] for r in df.select(R.base36_rank(F.col("r"))).collect()]
    assert got == ["0000", "000Z", "0010", "ZZZZ", "10000"]


def test_promised_times(spark):
    created = dt.datetime(2025, 3, 1, 8, 0, 0)
    etas = ["2-3 Hari", "24 hours", "1.5 days", "30 min", "", None, "2025-03-05T10:00:00+07:00", "soon"]
    orders = spark.createDataFrame([(f"A{i}", e, created) for i, e in enumerate(etas)],
                                   "awb string, eta string, created_at timestamp_ntz")
    got = {r.awb: r.promised_at for r in booking.promised_times(orders).collect()}
    assert got["A0"] == created + dt.timedelta(days=1)
    assert got["A1"] == created + dt.timedelta(hours=24)
    assert got["A2"] == created + dt.timedelta(days=1.5)
    assert got["A3"] == created + dt.timedelta(minutes=30)
    assert got["A4"] is None and got["A5"] is None
    assert got["A6"] == dt.datetime(2025, 3, 5, 10, 0, 0)
    assert got["A7"] == created + dt.timedelta(days=1)


def test_rate_card(spark):
    rows = [order_request(1, service="REGULAR"), order_request(2, service="CARGO"), order_request(3, service="X")]
    flat = booking.flatten_order_requests(frame(spark, "order_requests", rows))
    card = spark.createDataFrame([("REGULAR", 6000.0), ("CARGO", 0.0), ("CARGO", -5.0)],
                                 "service_type string, rate_per_kg double")
    default = {r.request_id: r.tarif_total for r in booking.rate_orders(flat).collect()}
    carded = {r.request_id: r.tarif_total for r in booking.rate_orders(flat, card).collect()}
    assert carded[1] == pytest.approx(default[1] + 1000.0 * 2.0)
    assert carded[2] == pytest.approx(default[2]) and carded[3] == pytest.approx(default[3])
