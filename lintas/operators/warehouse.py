"""Star-schema warehouse: the shipment fold, both facts and the dimensions.

The event log (see :mod:`lintas.operators.events`) is folded into one
accumulating-snapshot row per waybill.  A shipment starts at its first order
event whose waybill is a booked order; from there on

* ``order_status`` is the last of: order event (the order's stored status),
  dispatch with a known courier (``PICKED_UP``), tracking event (its status);
* ``warehouse_id`` is the last of: order event (the order's hub), tracking
  event (its location);
* the courier, driver pay and rating come from the last dispatch with a known
  courier; the delivery time from the last ``DELIVERED`` scan;
* ``notification_count`` counts shipping and tracking records after the start.

Plan shape: all events are reduced per waybill in one aggregation with map-side
partial results, so a hot waybill never gathers in one task, and the reduced
rows are joined 1:1 with the orders.  Only the notification count joins events
to their waybill's start, and only jobs that return it pay for that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.locations import LEVELS, normalized_location
from ..functions.rating import volumetric_weight
from ..functions.text import chain_when, stable_key
from ..functions.timefmt import date_key, hours_between
from .booking import promised_time
from .skew import salted_join

DEC = "decimal(18,4)"
NO_COURIER = "N/A"
DEFAULT_HUB = "WH-BDG"
# Hubs the warehouse dimension always holds.
SEED_HUBS = ("WH-BDG", "WH-JKT", "WH-SUB", "WH-UPI")
# Profile of a hub code missing from the master: name prefix, city, region, type.
STUB_NAME_PREFIX, STUB_CITY, STUB_REGION, STUB_TYPE = "Transit Hub ", "Unknown", "Unknown", "TRANSIT"
# Share of the tariff paid to the driver, and driver rating by vehicle keyword
# (first substring match on the upper-cased vehicle type; otherwise the default).
DRIVER_SHARE = 0.70
VEHICLE_RATINGS = [(("MOTOR",), 4.8), (("CAR", "VAN"), 4.7), (("TRUCK",), 4.6)]
DEFAULT_RATING = 4.7
# Service dimension prices: per km (express / others) and the insurance fee.
PRICE_PER_KM_EXPRESS, PRICE_PER_KM_OTHER, SERVICE_INSURANCE_FEE = 1500, 1000, 5000
# Default calendar of the date dimension.
CALENDAR_START, CALENDAR_END = "2025-01-01", "2030-12-31"


# ---------------------------------------------------------------- hubs

def hub_profiles(ids: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Attach name, city, region and type to ``warehouse_id``; stub rows for unknown codes.

    The hub master is a fixed, tiny table, so it is broadcast.
    """
    master = F.broadcast(warehouses.select(
        "warehouse_id", F.col("name").alias("m_name"), F.col("city").alias("m_city"),
        F.col("region").alias("m_region"), F.col("warehouse_type").alias("m_type")))
    joined = ids.join(master, "warehouse_id", "left")
    known = F.col("m_name").isNotNull()
    return joined.select(
        *[c for c in ids.columns],
        F.when(known, F.col("m_name")).otherwise(F.concat(F.lit(STUB_NAME_PREFIX), "warehouse_id"))
        .alias("warehouse_name"),
        F.when(known, F.col("m_city")).otherwise(F.lit(STUB_CITY)).alias("city"),
        F.when(known, F.col("m_region")).otherwise(F.lit(STUB_REGION)).alias("region"),
        F.when(known, F.col("m_type")).otherwise(F.lit(STUB_TYPE)).alias("warehouse_type"))


def order_hubs(orders: DataFrame, inbound: DataFrame) -> DataFrame:
    """(awb, warehouse_id): the inbound package's hub, else the default hub."""
    packages = inbound.select(F.col("resi").alias("awb"), F.col("warehouse_id").alias("inbound_hub"))
    return (orders.select("awb").join(packages, "awb", "left")
            .select("awb", F.coalesce("inbound_hub", F.lit(DEFAULT_HUB)).alias("warehouse_id")))


def resolve_hubs(orders: DataFrame, inbound: DataFrame, warehouses: DataFrame) -> DataFrame:
    return hub_profiles(order_hubs(orders, inbound), warehouses)


# ---------------------------------------------------------------- order events

ORDER_MEASURES = ["service_type", "has_insurance", "has_packing", "tarif_total", "distance",
                  "package_weight", "volumetric_weight", "status", "created_at"]


def enrich_order_events(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Order records whose waybill is a booked order, with the stored order row."""
    return (log.where(F.col("route") == "order").select("topic", "partition", "offset", "awb")
            .join(orders.select("awb", *ORDER_MEASURES), "awb", "inner")
            .select("topic", "partition", "offset", "awb", *ORDER_MEASURES))


def _orders_with_hub(orders: DataFrame, inbound: DataFrame) -> DataFrame:
    packages = inbound.select(F.col("resi").alias("awb"), F.col("warehouse_id").alias("inbound_hub"))
    return (orders.join(packages, "awb", "left")
            .withColumn("order_hub", F.coalesce("inbound_hub", F.lit(DEFAULT_HUB))).drop("inbound_hub"))


def shipment_starts(log: DataFrame, orders: DataFrame, inbound: DataFrame) -> DataFrame:
    """One row per started waybill: start and last order-event keys, the order row and hub.

    Order events are reduced per waybill before they meet the orders, so the
    join is one-to-one whatever the replay count of a waybill.
    """
    stats = (log.where(F.col("route") == "order")
             .groupBy("awb")
             .agg(F.min("seq").alias("start"), F.max("seq").alias("last_order"),
                  F.min(F.struct("seq", "event_at")).getField("event_at").alias("started_at"),
                  F.count(F.lit(1)).alias("order_events")))
    return stats.join(_orders_with_hub(orders, inbound), "awb", "inner")


def courier_ids(couriers: DataFrame) -> DataFrame:
    return couriers.select(F.col("id").alias("courier_id"), "vehicle_type",
                           F.lit(True).alias("known_courier"))


def driver_rating(vehicle_type: Column) -> Column:
    up = F.upper(F.coalesce(vehicle_type, F.lit("")))
    pairs = []
    for words, rating in VEHICLE_RATINGS:
        cond = None
        for w in words:
            cond = up.contains(w) if cond is None else (cond | up.contains(w))
        pairs.append((cond, F.lit(rating)))
    return chain_when(pairs, F.lit(DEFAULT_RATING))


def driver_earnings(tarif_total: Column) -> Column:
    return F.lit(DRIVER_SHARE) * tarif_total


def enrich_dispatch_events(log: DataFrame, couriers: DataFrame, orders: DataFrame,
                           hot: DataFrame | None = None) -> DataFrame:
    """Shipping events with a known courier, with its vehicle and the order's tariff (else 0)."""
    ship = log.where((F.col("route") == "shipping") & F.col("courier_id").isNotNull()) \
        .select("topic", "partition", "offset", "awb", "courier_id")
    known = ship.join(courier_ids(couriers), "courier_id", "inner")
    tariffs = orders.select("awb", F.col("tarif_total").alias("order_tariff"))
    return salted_join(known, tariffs, "awb", hot, [F.col("partition"), F.col("offset")], "left").select(
        "topic", "partition", "offset", "awb", "courier_id", "vehicle_type",
        F.coalesce("order_tariff", F.lit(0.0)).alias("tarif_total"))


def driver_measures(enriched: DataFrame) -> DataFrame:
    return enriched.select("topic", "partition", "offset", "awb", "courier_id",
                           driver_earnings(F.col("tarif_total")).alias("driver_earnings"),
                           driver_rating(F.col("vehicle_type")).alias("driver_rating"))


# ---------------------------------------------------------------- the fold

def marked_events(log: DataFrame, couriers: DataFrame, routes: tuple[str, ...] = ("shipping", "tracking")) -> DataFrame:
    """Events of the given routes, each dispatch marked with whether its courier is known."""
    events = (log.where(F.col("route").isin(*routes))
              .select("awb", "route", "seq", "event_at", "courier_id", "status", "location"))
    # Rows without a courier id get a per-record key that matches no courier, so a shuffle
    # join never gathers them in one partition.
    lookup_key = F.coalesce(F.col("courier_id"), F.concat(F.lit("\u0000"), F.col("seq.partition").cast("string"),
                                                         F.lit(":"), F.col("seq.offset").cast("string")))
    known = courier_ids(couriers).withColumnRenamed("courier_id", "_courier_key")
    return events.withColumn("_courier_key", lookup_key).join(known, "_courier_key", "left").drop("_courier_key")


def reduce_later_events(later: DataFrame) -> DataFrame:
    """Per waybill: event count and the last dispatch, tracking event and delivery (all mergeable)."""
    is_track = F.col("route") == "tracking"
    dispatch = F.coalesce(F.col("known_courier"), F.lit(False))
    delivered = is_track & (F.upper(F.col("status")) == "DELIVERED")
    return later.groupBy("awb").agg(
        F.count(F.lit(1)).alias("notification_count"),
        F.max(F.when(dispatch, F.struct("seq", "courier_id", "vehicle_type"))).alias("last_dispatch"),
        F.max(F.when(is_track, F.struct("seq", "status", "location"))).alias("last_track"),
        F.max(F.when(delivered, F.struct("seq", "event_at"))).alias("last_delivery"))


def notification_counts_after_start(log: DataFrame, starts: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """(awb, notification_count): shipping and tracking events that follow the start of their waybill.

    ``hot`` (column ``awb``) names waybills whose events are spread over several tasks in this join (see
    :mod:`lintas.operators.skew`).
    """
    later = log.where(F.col("route").isin("shipping", "tracking")).select("awb", "seq")
    return (salted_join(later, starts.select("awb", "start"), "awb", hot, [F.col("seq.partition"), F.col("seq.offset")])
            .where(F.col("seq") > F.col("start")).groupBy("awb").agg(F.count(F.lit(1)).alias("notification_count")))


def shipment_state(log: DataFrame, orders: DataFrame, couriers: DataFrame, inbound: DataFrame) -> DataFrame:
    """One row per started waybill with the folded state and the order row, from one scan of the log.

    The last dispatch, tracking event or delivery of a waybill follows its start exactly when its place in the
    event order is later, so everything but the notification count comes out of a single aggregation.

    Columns: the order's columns, start, started_at, order_hub, order_events, order_status, warehouse_id,
    courier_id, vehicle_type, driver_earnings, driver_rating, delivered_at, actual_duration_hours, last_event_at.
    """
    is_order, is_track = F.col("route") == "order", F.col("route") == "tracking"
    dispatch = (F.col("route") == "shipping") & F.coalesce(F.col("known_courier"), F.lit(False))
    last = {"last_dispatch": (dispatch, ("seq", "courier_id", "vehicle_type")),
            "last_track": (is_track, ("seq", "status", "location")),
            "last_delivery": (is_track & (F.upper(F.col("status")) == "DELIVERED"), ("seq", "event_at"))}
    folded = marked_events(log, couriers, ("order", "shipping", "tracking")).groupBy("awb").agg(
        F.min(F.when(is_order, F.struct("seq", "event_at"))).alias("first_order"),
        F.max(F.when(is_order, F.col("seq"))).alias("last_order"), F.count_if(is_order).alias("order_events"),
        F.max("seq.instant").alias("last_event_at"),
        *[F.max(F.when(rule, F.struct(*fields))).alias(name) for name, (rule, fields) in last.items()])
    started = folded.where("first_order is not null").select(
        "awb", F.col("first_order.seq").alias("start"), F.col("first_order.event_at").alias("started_at"), "last_order",
        "order_events", "last_event_at", *[F.when(F.col(f"{n}.seq") > F.col("first_order.seq"), F.col(n)).alias(n) for n in last])
    return fold_columns(started.join(_orders_with_hub(orders, inbound), "awb", "inner"), orders.columns)


def shipment_fold(log: DataFrame, orders: DataFrame, couriers: DataFrame,
                  inbound: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """:func:`shipment_state` with each waybill's notification_count, which needs a second scan of the log."""
    state = shipment_state(log, orders, couriers, inbound)
    counts = notification_counts_after_start(log, state, hot)
    return state.join(counts, "awb", "left").withColumn(
        "notification_count", F.coalesce("notification_count", F.lit(0)).cast("int"))


def fold_columns(folded: DataFrame, order_columns: list[str]) -> DataFrame:
    """Fact-ready columns from starts (with the order row and hub) joined to the reduced later events."""
    last_order = F.col("last_order")
    track_seq, dispatch_seq = F.col("last_track.seq"), F.col("last_dispatch.seq")
    track_wins_status = track_seq.isNotNull() & (track_seq > last_order) & (
        dispatch_seq.isNull() | (track_seq > dispatch_seq))
    dispatch_wins_status = dispatch_seq.isNotNull() & (dispatch_seq > last_order) & ~F.coalesce(
        track_wins_status, F.lit(False))
    order_status = (F.when(track_wins_status, F.col("last_track.status"))
                    .when(dispatch_wins_status, F.lit("PICKED_UP"))
                    .otherwise(F.col("status")))
    hub = F.when(track_seq.isNotNull() & (track_seq > last_order), F.col("last_track.location")) \
        .otherwise(F.col("order_hub"))
    has_dispatch = dispatch_seq.isNotNull()
    delivered_at = F.col("last_delivery.event_at")
    return folded.select(
        *order_columns, "start", "started_at", "order_hub", "order_events",
        order_status.alias("order_status"), hub.alias("warehouse_id"),
        F.when(has_dispatch, F.col("last_dispatch.courier_id")).otherwise(F.lit(NO_COURIER)).alias("courier_id"),
        F.col("last_dispatch.vehicle_type").alias("vehicle_type"),
        F.when(has_dispatch, driver_earnings(F.col("tarif_total"))).otherwise(F.lit(0.0)).alias("driver_earnings"),
        F.when(has_dispatch, driver_rating(F.col("last_dispatch.vehicle_type"))).otherwise(F.lit(0.0))
        .alias("driver_rating"),
        delivered_at.alias("delivered_at"),
        hours_between(delivered_at, F.col("created_at")).alias("actual_duration_hours"),
        *([F.coalesce(F.col("notification_count"), F.lit(0)).cast("int").alias("notification_count")]
          if "notification_count" in folded.columns else []),
        *(["last_event_at"] if "last_event_at" in folded.columns else []),
    )


def shipment_status_fold(fold: DataFrame) -> DataFrame:
    return fold.select("awb", "order_status", "warehouse_id", "courier_id")


def open_shipments(fold: DataFrame, now: Column) -> DataFrame:
    """Shipments not delivered by ``now``: where each is, how long it has been idle and whether it is overdue."""
    return fold.where("delivered_at IS NULL").select(
        "awb", "order_status", "warehouse_id", "courier_id", "last_event_at",
        hours_between(now, F.col("last_event_at")).alias("idle_hours"),
        F.coalesce(promised_time() < now, F.lit(False)).alias("overdue"))


def load_shipments(fold: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """Fact rows as loaded from order events alone (courier N/A, no driver pay yet)."""
    rows = fold.select(
        "awb", date_key(F.col("created_at")).alias("date_key"), "service_type",
        F.col("tarif_total").cast(DEC).alias("tarif_total"),
        F.col("distance").cast(DEC).alias("distance_km"),
        F.col("package_weight").cast(DEC).alias("package_weight"),
        volumetric_weight(F.col("package_length"), F.col("package_width"), F.col("package_height"))
        .cast(DEC).alias("volumetric_weight"),
        F.col("status").alias("order_status"), F.col("order_hub").alias("warehouse_id"),
        F.lit(NO_COURIER).alias("courier_id"), F.lit(0).cast(DEC).alias("driver_earnings"),
        F.lit(0).cast(DEC).alias("driver_rating"))
    if predictions is None:
        return rows.withColumn("predicted_duration_hours", F.lit(None).cast(DEC))
    return rows.join(predictions.select("awb", F.col("predicted_hours").cast(DEC)
                                        .alias("predicted_duration_hours")), "awb", "left")


def apply_dispatches(fold: DataFrame) -> DataFrame:
    return fold.where(F.col("courier_id") != NO_COURIER).select(
        "awb", "courier_id", "driver_earnings", "driver_rating")


def apply_tracking(log: DataFrame, fold: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Status and hub of the last tracking event after each start."""
    track = log.where(F.col("route") == "tracking").select("awb", "seq", "status", "location")
    spread = [F.col("seq.partition"), F.col("seq.offset")]
    last = (salted_join(track, fold.select("awb", "start"), "awb", hot, spread)
            .where(F.col("seq") > F.col("start"))
            .groupBy("awb").agg(F.max(F.struct("seq", "status", "location")).alias("t")))
    return last.select("awb", F.col("t.status").alias("order_status"),
                       F.col("t.location").alias("warehouse_id"))


def delivery_outcomes(fold: DataFrame) -> DataFrame:
    return fold.where(F.col("delivered_at").isNotNull()).select(
        "awb", "delivered_at", "actual_duration_hours")


def notification_counts(fold: DataFrame) -> DataFrame:
    return fold.select("awb", "notification_count")


def shipment_fact(fold: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """The full accumulating fact row per waybill, with natural dimension values.

    ``predictions`` (awb, predicted_hours) supplies the estimate held when the
    order was loaded; the ETA error is actual minus that estimate (null counts as 0).
    """
    origin = normalized_location(F.col("sender_city"))
    destination = normalized_location(F.col("recipient_city"))
    base = fold.select(
        "awb", date_key(F.col("created_at")).alias("date_key"), "created_at", "service_type",
        "has_insurance", "has_packing",
        *[origin.getField(level).alias(f"origin_{level}") for level in LEVELS],
        *[destination.getField(level).alias(f"destination_{level}") for level in LEVELS],
        "warehouse_id", "courier_id", "order_status",
        F.col("tarif_total").cast(DEC).alias("tarif_total"),
        F.col("distance").cast(DEC).alias("distance_km"),
        F.col("package_weight").cast(DEC).alias("package_weight"),
        volumetric_weight(F.col("package_length"), F.col("package_width"), F.col("package_height"))
        .cast(DEC).alias("volumetric_weight"),
        F.col("driver_earnings").cast(DEC).alias("driver_earnings"),
        F.col("driver_rating").cast(DEC).alias("driver_rating"),
        "actual_duration_hours", "delivered_at", "started_at",
        *[c for c in ("notification_count",) if c in fold.columns])
    if predictions is None:
        withp = base.withColumn("predicted_duration_hours", F.lit(None).cast("double"))
    else:
        withp = base.join(predictions.select("awb", F.col("predicted_hours").alias("predicted_duration_hours")),
                          "awb", "left")
    return withp.withColumn(
        "eta_prediction_error",
        F.when(F.col("actual_duration_hours").isNotNull(),
               F.col("actual_duration_hours") - F.coalesce("predicted_duration_hours", F.lit(0.0))))


# ---------------------------------------------------------------- notification fact

def fact_notification(log: DataFrame) -> DataFrame:
    """One always-successful row per shipping (push) and tracking (email) record."""
    ship = F.col("route") == "shipping"
    event_type = F.when(ship, F.col("event_type")).otherwise(
        F.concat(F.lit("package."), F.lower(F.col("status"))))
    return log.where(F.col("route").isin("shipping", "tracking")).select(
        "topic", "partition", "offset", "awb",
        F.when(ship, F.lit("push")).otherwise(F.lit("email")).alias("channel"),
        event_type.alias("event_type"), F.lit(True).alias("success"),
        F.col("event_at").alias("notif_at"), date_key(F.col("event_at")).alias("date_key"))


def dim_notification_type(notifications: DataFrame) -> DataFrame:
    pairs = notifications.select("channel", "event_type").distinct()
    return pairs.select(stable_key(F.col("channel"), F.col("event_type")).alias("notif_type_key"),
                        "channel", "event_type")


# ---------------------------------------------------------------- dimensions

def _calendar_columns(day: Column) -> list[Column]:
    return [
        date_key(day).alias("date_key"), day.alias("full_date"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        F.month(day).cast("smallint").alias("month_num"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).cast("smallint").alias("quarter"),
        F.year(day).cast("smallint").alias("year"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
    ]


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar rows from ``start`` to ``end``: key, names, quarter, year and weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d"))
    return days.select(*_calendar_columns(F.col("d")))


def extend_dim_date(calendar: DataFrame, dates: DataFrame) -> DataFrame:
    """Add every observed date (column ``d``) missing from ``calendar``."""
    observed = dates.where(F.col("d").isNotNull()).select("d").distinct()
    missing = observed.join(calendar.select(F.col("full_date").alias("d")), "d", "left_anti")
    return calendar.unionByName(missing.select(*_calendar_columns(F.col("d"))))


def normalize_locations(cities: DataFrame) -> DataFrame:
    """(raw_city) -> the four-level hierarchy; applied to distinct names only."""
    loc = normalized_location(F.col("raw_city"))
    return cities.select("raw_city").distinct().select(
        "raw_city", *[loc.getField(level).alias(level) for level in LEVELS])


def dim_location(started: DataFrame) -> DataFrame:
    """Distinct normalized sender and recipient locations of started shipments (starts or fold rows)."""
    cities = started.select(F.explode(F.array("sender_city", "recipient_city")).alias("raw_city"))
    levels = normalize_locations(cities).select(*LEVELS).distinct()
    return levels.select(stable_key(*[F.col(level) for level in LEVELS]).alias("location_key"), *LEVELS)


def dim_warehouse(warehouses: DataFrame, started: DataFrame, log: DataFrame) -> DataFrame:
    """Seed hubs, hubs of started orders (``order_hub`` of starts or fold rows) and every tracking location."""
    seeds = warehouses.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(h) for h in SEED_HUBS])).alias("warehouse_id"))
    order_side = started.select(F.col("order_hub").alias("warehouse_id"))
    tracked = log.where(F.col("route") == "tracking").select(F.col("location").alias("warehouse_id"))
    ids = seeds.unionByName(order_side).unionByName(tracked).distinct()
    return hub_profiles(ids, warehouses).select(
        stable_key(F.col("warehouse_id")).alias("warehouse_key"), "warehouse_id", "warehouse_name",
        "city", "region", "warehouse_type")


def dim_service(matched_order_events: DataFrame) -> DataFrame:
    """Per service: flags of its last order event, insurance fee of its first, price per km."""
    svc = matched_order_events.groupBy("service_type").agg(
        F.max(F.struct("seq", "has_insurance", "has_packing")).alias("last"),
        F.min(F.struct("seq", "has_insurance")).alias("first"))
    return svc.select(
        stable_key(F.col("service_type")).alias("service_key"), "service_type",
        F.col("last.has_insurance").alias("has_insurance"), F.col("last.has_packing").alias("has_packing"),
        F.when(F.col("service_type") == "EXPRESS", F.lit(PRICE_PER_KM_EXPRESS))
        .otherwise(F.lit(PRICE_PER_KM_OTHER)).cast(DEC).alias("base_price_per_km"),
        F.when(F.coalesce(F.col("first.has_insurance"), F.lit(False)), F.lit(SERVICE_INSURANCE_FEE))
        .otherwise(F.lit(0)).cast(DEC).alias("insurance_fee"))


def matched_order_event_rows(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Order events of booked waybills with their order flags and order key (for dim_service)."""
    return (log.where(F.col("route") == "order").select("awb", "seq")
            .join(orders.select("awb", "service_type", "has_insurance", "has_packing"), "awb", "inner"))


# ---------------------------------------------------------------- schema upgrade

# Columns added to older shipment facts, with their defaults, and the key they no longer carry.
FACT_UPGRADE_COLUMNS = [
    ("predicted_duration_hours", None, DEC), ("actual_duration_hours", None, DEC),
    ("eta_prediction_error", None, DEC), ("courier_id", NO_COURIER, "string"),
    ("driver_earnings", 0.0, DEC), ("driver_rating", 0.0, DEC),
]
RETIRED_FACT_COLUMNS = ("courier_profile_key",)


def conform_fact_schema(facts: DataFrame) -> DataFrame:
    """Bring older fact data to the current schema: add missing columns, drop retired ones."""
    out = facts.drop(*[c for c in RETIRED_FACT_COLUMNS if c in facts.columns])
    for name, default, typ in FACT_UPGRADE_COLUMNS:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(default).cast(typ))
    return out
