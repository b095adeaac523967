"""Booking and pricing: raw requests to priced, numbered orders and their events.

A booking request is nested JSON-like data (sender, recipient, package).  All
rules are column expressions; the only shuffle is the per-second rank that
makes waybill numbers unique, partitioned by (city code, second).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rating as R
from ..functions.geo import haversine_km
from .ordering import hour_number, with_global_position

BOOKED_STATUS = "Shipment Created"
QUOTE_AWB, QUOTE_STATUS = "CALC-ONLY", "Calculated"
ORDER_CREATED = "order.created"
ORDER_EVENT_PREFIX = "EVT-ORD-"


def _zero(c: Column, kind: str) -> Column:
    zero = {"string": F.lit(""), "double": F.lit(0.0), "boolean": F.lit(False)}[kind]
    return F.coalesce(c, zero)


def flatten_order_requests(requests: DataFrame) -> DataFrame:
    """Flat order columns; an absent struct or field reads as its zero value."""
    cols = [F.col("request_id"), F.col("requested_at")]
    for party in ("sender", "recipient"):
        p = F.col(party)
        cols += [
            _zero(p.getField("name"), "string").alias(f"{party}_name"),
            _zero(p.getField("phone"), "string").alias(f"{party}_phone"),
            _zero(p.getField("email"), "string").alias(f"{party}_email"),
            _zero(p.getField("full_address"), "string").alias(f"{party}_address"),
            _zero(p.getField("city"), "string").alias(f"{party}_city"),
            _zero(p.getField("coordinate").getField("latitude"), "double").alias(f"{party}_lat"),
            _zero(p.getField("coordinate").getField("longitude"), "double").alias(f"{party}_lng"),
        ]
    pkg = F.col("package")
    cols += [
        _zero(pkg.getField("length"), "double").alias("package_length"),
        _zero(pkg.getField("width"), "double").alias("package_width"),
        _zero(pkg.getField("height"), "double").alias("package_height"),
        _zero(pkg.getField("actual_weight"), "double").alias("package_weight"),
        _zero(pkg.getField("volumetric_weight"), "double").alias("package_volumetric_weight"),
        _zero(F.col("service_type"), "string").alias("service_type"),
        _zero(F.col("has_insurance"), "boolean").alias("has_insurance"),
        _zero(F.col("has_packing"), "boolean").alias("has_packing"),
    ]
    return requests.select(*cols)


def _distance() -> Column:
    return haversine_km(F.col("sender_lat"), F.col("sender_lng"), F.col("recipient_lat"), F.col("recipient_lng"))


def _volumetric() -> Column:
    return R.volumetric_weight(F.col("package_length"), F.col("package_width"), F.col("package_height"))


def priced(flat: DataFrame, rate_card: DataFrame | None = None) -> DataFrame:
    """Flat requests plus distance, weights, congestion factor, tariff and ETA label.

    The optional rate card (service_type, rate_per_kg) is reduced to one
    positive rate per service and broadcast; it has one row per service type.
    """
    out = flat.withColumn("distance_km", _distance()) \
        .withColumn("volumetric_weight", _volumetric()) \
        .withColumn("chargeable_weight", R.chargeable_weight(F.col("package_weight"), F.col("volumetric_weight"))) \
        .withColumn("congestion_factor", R.congestion_factor(F.col("recipient_address"), F.col("recipient_city")))
    if rate_card is not None:
        card = (rate_card.where(F.col("rate_per_kg") > 0).groupBy("service_type")
                .agg(F.max("rate_per_kg").alias("card_rate")))
        out = out.join(F.broadcast(card), "service_type", "left")
        rate = F.coalesce(F.col("card_rate"), F.lit(R.DEFAULT_RATE_PER_KG))
    else:
        rate = F.lit(R.DEFAULT_RATE_PER_KG)
    out = out.withColumn("tarif_total", R.tariff(rate, F.col("chargeable_weight"), F.col("distance_km"),
                                                 F.col("service_type"), F.col("congestion_factor"),
                                                 F.col("has_insurance"), F.col("has_packing")))
    return out.withColumn("eta", R.eta_band(F.col("service_type"), F.col("distance_km")))


def order_distances(flat: DataFrame) -> DataFrame:
    return flat.select("request_id", _distance().alias("distance_km"))


def order_weights(flat: DataFrame) -> DataFrame:
    vol = _volumetric()
    return flat.select("request_id", vol.alias("volumetric_weight"),
                       R.chargeable_weight(F.col("package_weight"), vol).alias("chargeable_weight"))


def congestion_surcharges(requests: DataFrame) -> DataFrame:
    r = F.col("recipient")
    return requests.select("request_id", R.congestion_factor(r.getField("full_address"), r.getField("city"))
                           .alias("congestion_factor"))


def rate_orders(flat: DataFrame, rate_card: DataFrame | None = None) -> DataFrame:
    return priced(flat, rate_card).select("request_id", "tarif_total")


def eta_bands(flat: DataFrame) -> DataFrame:
    return flat.select("request_id", R.eta_band(F.col("service_type"), _distance()).alias("eta"))


def assign_awbs(requests: DataFrame) -> DataFrame:
    """Waybill = city code + yyMMddHHmmss + base-36 rank of the request within that second.

    The rank window is partitioned by (code, second), a partition size bounded
    by the request rate of one city in one second.
    """
    sender_city = F.col("sender.city") if "sender" in requests.columns else F.col("sender_city")
    keyed = requests.withColumn("_code", R.city_code(sender_city)) \
        .withColumn("_second", F.date_format("requested_at", "yyMMddHHmmss"))
    rank = F.row_number().over(Window.partitionBy("_code", "_second").orderBy("request_id")) - 1
    return keyed.withColumn("awb", F.concat("_code", "_second", R.base36_rank(rank))) \
        .drop("_code", "_second")


def quote_tariffs(flat: DataFrame) -> DataFrame:
    p = priced(flat)
    return p.select("request_id", F.lit(QUOTE_AWB).alias("awb"), "tarif_total",
                    F.col("distance_km").alias("distance"), "eta", F.lit(QUOTE_STATUS).alias("status"))


# Letters and digits of a waybill that tell orders of one city and second apart.
SUFFIX_LENGTH = 4
ORDER_TABLE_COLUMNS = [
    "awb", "sender_name", "sender_phone", "sender_email", "sender_address", "sender_city", "sender_lat",
    "sender_lng", "recipient_name", "recipient_phone", "recipient_email", "recipient_address",
    "recipient_city", "recipient_lat", "recipient_lng", "package_length", "package_width",
    "package_height", "package_weight", "volumetric_weight", "service_type", "has_insurance",
    "has_packing", "tarif_total", "distance", "eta", "status", "created_at",
]


def book_orders(requests: DataFrame, keep_request_id: bool = False) -> DataFrame:
    """Priced, numbered orders in the orders-table layout, status ``Shipment Created``."""
    numbered = assign_awbs(flatten_order_requests(requests))
    p = priced(numbered).withColumn("distance", F.col("distance_km")) \
        .withColumn("status", F.lit(BOOKED_STATUS)).withColumn("created_at", F.col("requested_at"))
    cols = (["request_id"] if keep_request_id else []) + ORDER_TABLE_COLUMNS
    return p.select(*cols)


def book_new_orders(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Book the requests that no earlier run has booked, with waybills that no stored order has.

    ``stored`` holds all orders so far (request_id, awb); request_id is null for orders from elsewhere.  A request
    delivered again, in this run or a later one, is booked once.  Within each city and second, new orders take the
    lowest free numbers in request order.
    """
    known = stored.where(F.col("request_id").isNotNull()).select("request_id")
    booked = book_orders(requests.dropDuplicates(["request_id"]).join(known, "request_id", "left_anti"), keep_request_id=True)
    stem = F.expr(f"left(awb, length(awb) - {SUFFIX_LENGTH})")
    booked = booked.withColumn("_stem", stem)
    number = F.conv(F.right("awb", F.lit(SUFFIX_LENGTH)), 36, 10).cast("long")
    used = stored.select(stem.alias("_stem"), number.alias("n")).join(
        booked.select("_stem"), "_stem", "left_semi").groupBy("_stem").agg(F.collect_set("n").alias("_used"))
    of_second = Window.partitionBy("_stem")
    taken = F.coalesce("_used", F.array().cast("array<long>"))
    free = F.array_except(F.sequence(F.lit(0).cast("long"), F.col("_orders") + F.size(taken) - 1), taken)
    return (booked.withColumns({"_orders": F.count(F.lit(1)).over(of_second),
                                "_rank": F.row_number().over(of_second.orderBy("request_id"))})
            .join(used, "_stem", "left")
            .withColumn("awb", F.concat("_stem", R.base36_rank(F.element_at(free, F.col("_rank")))))
            .select("request_id", *ORDER_TABLE_COLUMNS))


def order_events(orders: DataFrame) -> DataFrame:
    """The ``order.created`` envelope of each booked order, keyed by waybill."""
    return orders.select(
        F.col("awb").alias("key"), F.concat(F.lit(ORDER_EVENT_PREFIX), "awb").alias("event_id"),
        F.lit(ORDER_CREATED).alias("event_type"), F.coalesce("sender_email", F.lit("")).alias("user_id"),
        "awb", F.col("created_at").alias("occurred_at"),
        F.create_map(F.lit("status"), F.col("status")).alias("metadata"))


def booking_notifications(booked: DataFrame) -> DataFrame:
    """Per booking: the push notification of its order event, or ``empty_user``."""
    user = F.coalesce("sender_email", F.lit(""))
    return booked.select(
        "request_id", "awb", user.alias("user_id"), F.lit(ORDER_CREATED).alias("event_type"),
        F.lit("push").alias("channel"),
        F.when(user == "", F.lit("empty_user")).alias("reject_reason"))


_ETA_AMOUNT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s+(\S+)"


def promised_time() -> Column:
    """Promised delivery time of an order from its ETA text: a timestamp, ``<n> <unit>``, else one day."""
    eta = F.col("eta")
    cleaned = F.lower(F.trim(eta))
    amount = F.regexp_extract(cleaned, _ETA_AMOUNT, 1).try_cast("double")
    unit = F.regexp_extract(cleaned, _ETA_AMOUNT, 2)
    micros = (F.when(unit.contains("hour"), amount * 3600e6)
              .when(unit.contains("day"), amount * 86400e6)
              .when(unit.contains("min"), amount * 60e6))
    as_time = eta.try_cast("timestamp_ntz")
    added = F.timestamp_add("MICROSECOND", F.round(micros).cast("long"), F.col("created_at"))
    one_day = F.timestamp_add("DAY", F.lit(1), F.col("created_at"))
    return (F.when(eta.isNull() | (eta == ""), F.lit(None))
            .when(as_time.isNotNull(), as_time)
            .when(amount.isNotNull() & micros.isNotNull(), added)
            .otherwise(one_day))


def promised_times(orders: DataFrame) -> DataFrame:
    """Promised delivery time of each order."""
    return orders.select("awb", promised_time().alias("promised_at"))


def tariff_audit(orders: DataFrame) -> DataFrame:
    """Charged against expected tariffs per month and service, every stored order priced anew by the tariff rules."""
    paid = orders.withColumns({"charged": F.col("tarif_total"), "recipient_city": F.coalesce("recipient_city", F.lit(""))})
    short = F.col("tarif_total") - F.col("charged")
    return priced(paid).groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month_num"),
                                "service_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("charged").alias("charged"), F.sum("tarif_total").alias("expected"),
        F.sum(F.greatest(short, F.lit(0.0))).alias("undercharged"),
        F.sum(F.greatest(-short, F.lit(0.0))).alias("overcharged"))


ORDER_SUMMARY = ["awb", "tarif_total", "distance", "eta", "status", "created_at"]


def list_orders(orders: DataFrame) -> DataFrame:
    """Every order newest first (ties by waybill) with its 1-based position."""
    ranked = with_global_position(orders.select(*ORDER_SUMMARY),
                                  [F.col("created_at").desc(), F.col("awb").asc()],
                                  -hour_number(F.col("created_at")))
    return ranked.select("position", *ORDER_SUMMARY)


def lookup_orders(orders: DataFrame, waybills: DataFrame) -> DataFrame:
    """Order summaries of the requested waybills (column ``awb``); unknown ones give no row."""
    return orders.join(waybills.select("awb").distinct(), "awb", "left_semi").select(*ORDER_SUMMARY)
