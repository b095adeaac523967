"""Courier state and dispatch, from the shipping service's request logs.

The courier table is a snapshot plus an ordered change log (``seq``): each job
computes the snapshot after the log with per-key aggregates (last write wins)
instead of replaying requests one by one.  Dispatch pairs the k-th request of
a zone with the k-th available courier of that zone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordering import hour_number, with_group_position

AVAILABLE, ON_DUTY = "AVAILABLE", "ON_DUTY"
ASSIGNED, PICKED_UP = "ASSIGNED", "PICKED_UP"
DISPATCH_PREFIX = "DSP-"
DISPATCH_EVENT_PREFIX = "EVT-DSP-"
PICKED_UP_EVENT, DISPATCH_ASSIGNED = "package.picked_up", "dispatch.assigned"
# Route text written on each dispatch, and the user the dispatch event is addressed to.
ROUTE_TEMPLATE = "Pick up in zone {zone}"
DISPATCH_EVENT_USER = "dispatch-notifier"
# Requests are numbered per zone in stretches of this many log positions.
QUEUE_BUCKET = 100_000
# A position in the request log before all requests.
BEFORE_ALL_REQUESTS = -(1 << 62)
PROFILE = ["name", "phone_number", "zone", "status", "vehicle_type"]
COURIER_COLUMNS = ["id", *PROFILE]


def _registration_status():
    s = F.col("status")
    return F.when(s.isNull() | (s == ""), F.lit(AVAILABLE)).otherwise(s)


def register_couriers(couriers: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert whole profiles from the last registration of each non-empty id."""
    regs = requests.where((F.col("kind") == "register") & (F.col("courier_id") != ""))
    last = regs.groupBy(F.col("courier_id").alias("id")).agg(
        F.max(F.struct("seq", "name", "phone_number", "zone", _registration_status().alias("status"),
                       "vehicle_type")).alias("r"))
    merged = couriers.select(*COURIER_COLUMNS).join(last, "id", "full_outer")
    has = F.col("r").isNotNull()
    return merged.select("id", *[F.when(has, F.col(f"r.{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE])


def courier_statuses(couriers: DataFrame, requests: DataFrame) -> DataFrame:
    """Snapshot statuses after the last status change of each known id."""
    last = (requests.where(F.col("kind") == "status")
            .groupBy(F.col("courier_id").alias("id"))
            .agg(F.max(F.struct("seq", "status")).alias("c")))
    joined = couriers.select("id", "status").join(last, "id", "left")
    return joined.select("id", F.when(F.col("c").isNotNull(), F.col("c.status")).otherwise(F.col("status"))
                         .alias("status"))


def courier_snapshot(couriers: DataFrame, requests: DataFrame) -> DataFrame:
    """The courier table after registrations and status changes interleaved by ``seq``.

    A status change applies only when its id exists at that point: it is in the
    snapshot, or a registration with a smaller ``seq`` added it.  The result is
    the same whether the log is applied at once or in consecutive slices.
    """
    regs = requests.where((F.col("kind") == "register") & (F.col("courier_id") != ""))
    reg = regs.groupBy(F.col("courier_id").alias("id")).agg(
        F.min("seq").alias("first_reg"),
        F.max(F.struct("seq", "name", "phone_number", "zone", _registration_status().alias("status"),
                       "vehicle_type")).alias("r"))
    ids = couriers.select(*COURIER_COLUMNS, F.lit(True).alias("in_snapshot")).join(reg, "id", "full_outer")
    changes = requests.where(F.col("kind") == "status").select(F.col("courier_id").alias("id"), "seq", "status")
    valid = (changes.join(ids.select("id", "in_snapshot", "first_reg"), "id", "inner")
             .where(F.coalesce("in_snapshot", F.lit(False)) | (F.col("seq") > F.col("first_reg")))
             .groupBy("id").agg(F.max(F.struct("seq", "status")).alias("c")))
    state = ids.join(valid, "id", "left")
    reg_seq, change_seq = F.col("r.seq"), F.col("c.seq")
    change_wins = change_seq.isNotNull() & (reg_seq.isNull() | (change_seq > reg_seq))
    has_reg = F.col("r").isNotNull()
    profile = [F.when(has_reg, F.col(f"r.{c}")).otherwise(F.col(c)).alias(c)
               for c in ("name", "phone_number", "zone")]
    status = F.when(change_wins, F.col("c.status")).when(has_reg, F.col("r.status")).otherwise(F.col("status"))
    vehicle = F.when(has_reg, F.col("r.vehicle_type")).otherwise(F.col("vehicle_type"))
    return state.select("id", *profile, status.alias("status"), vehicle.alias("vehicle_type"))


def courier_states(current: DataFrame, requests: DataFrame) -> DataFrame:
    """The profile of each courier after every request that takes effect, and at the start (``version`` is set there).

    Columns: id, seq, requested_at, version, state.  A status change of a courier that does not exist yet is ignored.
    """
    profile = F.struct("name", "phone_number", "zone", "vehicle_type")
    start = current.select("id", F.lit(BEFORE_ALL_REQUESTS).alias("seq"), F.col("valid_from").alias("requested_at"),
                           "version", "status", profile.alias("profile"))
    register = F.col("kind") == "register"
    steps = requests.where("courier_id <> '' AND kind IN ('register', 'status')").select(
        F.col("courier_id").alias("id"), "seq", "requested_at", F.lit(None).cast("int").alias("version"),
        F.when(register, _registration_status()).otherwise(F.col("status")).alias("status"),
        F.when(register, profile).alias("profile")).distinct()
    known = F.last("profile", ignorenulls=True).over(Window.partitionBy("id").orderBy("seq"))
    return start.unionByName(steps).withColumn("profile", known).where("profile IS NOT NULL").select(
        "id", "seq", "requested_at", "version",
        F.struct("profile.name", "profile.phone_number", "profile.zone", "status", "profile.vehicle_type").alias("state"))


def courier_history(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Versions of every courier after ``requests``: new ones are added and those that they replace are closed.

    ``history`` has the columns of the result; :func:`first_versions` makes one from a courier snapshot.  A request
    that changes nothing starts no version.  Consecutive slices of the log give the same rows as the whole log.
    """
    of_courier = Window.partitionBy("id").orderBy("seq")
    steps = courier_states(history.where("valid_to IS NULL"), requests).withColumn("before", F.lag("state").over(of_courier))
    versions = steps.where("before IS NULL OR NOT state <=> before")
    earlier = F.coalesce(F.max("version").over(of_courier) - 1, F.lit(0))
    added = versions.select(
        "id", (F.row_number().over(of_courier) + earlier).alias("version"), *[F.col(f"state.{c}").alias(c) for c in PROFILE],
        F.col("requested_at").alias("valid_from"), F.lead("requested_at").over(of_courier).alias("valid_to"))
    return history.where("valid_to IS NOT NULL").unionByName(added)


def first_versions(couriers: DataFrame) -> DataFrame:
    """The history that starts with a courier snapshot: version 1 of each, valid since ever."""
    never = F.lit(None).cast("timestamp_ntz")
    return couriers.select("id", F.lit(1).alias("version"), *PROFILE, never.alias("valid_from"), never.alias("valid_to"))


def courier_utilization(couriers: DataFrame, requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per courier: hours on duty, the part of them spent carrying parcels, and their ratio.

    A parcel is carried from a dispatch to the delivery that directly follows it; parcels carried at once
    count once.
    """
    end = F.lit(requests.agg(F.max("requested_at")).first()[0]).cast("timestamp_ntz")
    on_duty = F.col("state.status").eqNullSafe(ON_DUTY).alias("on")
    duty = courier_states(first_versions(couriers), requests).where("version IS NULL").select(
        "id", F.col("requested_at").alias("at"), F.struct("seq", on_duty).alias("duty"))
    pickup = F.col("courier_id").isNotNull()
    stops = (log.where((F.col("route") == "shipping") & pickup
                       | (F.col("route") == "tracking") & (F.upper("status") == "DELIVERED"))
             .select("awb", "seq", "courier_id", hour_number(F.col("seq.instant")).alias("hour")).distinct())
    # Of dispatches in a row only the last counts, and of deliveries the first.  The others of each hour go before a
    # waybill's stops meet in one task.
    in_hour, of_waybill = Window.partitionBy("awb", "hour").orderBy("seq"), Window.partitionBy("awb").orderBy("seq")
    stops = stops.withColumns({"next": F.lead(pickup).over(in_hour), "previous": F.lag(pickup).over(in_hour)}).where(
        F.when(pickup, ~F.coalesce("next", F.lit(False))).otherwise(F.coalesce("previous", F.lit(True))))
    carried = stops.withColumn("pickup", F.lag(F.struct("courier_id", "seq.instant")).over(of_waybill)).where(
        "courier_id IS NULL AND pickup.courier_id IS NOT NULL")
    loads = carried.select(F.col("pickup.courier_id").alias("id"), F.inline(F.array(
        F.struct(F.col("pickup.instant").alias("at"), F.lit(1).alias("load")),
        F.struct(F.col("seq.instant").alias("at"), F.lit(-1).alias("load")))))
    times = duty.unionByName(loads, allowMissingColumns=True).groupBy("id", "at").agg(
        F.max("duty").alias("duty"), F.coalesce(F.sum("load"), F.lit(0)).alias("load"))
    of_courier = Window.partitionBy("id").orderBy("at")
    spans = times.select("id", F.last("duty", ignorenulls=True).over(of_courier).getField("on").alias("on"),
                         F.sum("load").over(of_courier).alias("load"), F.timestamp_diff(
        "MICROSECOND", F.col("at"), F.least(F.lead("at").over(of_courier), end)).alias("length")).where("on AND length > 0")
    return (spans.groupBy(F.col("id").alias("courier_id"))
            .agg(F.sum("length").alias("duty"), F.sum(F.when(F.col("load") > 0, F.col("length")).otherwise(0)).alias("carrying"))
            .select("courier_id", (F.col("duty") / F.lit(3.6e9)).alias("on_duty_hours"),
                    (F.col("carrying") / F.lit(3.6e9)).alias("carrying_hours"),
                    (F.col("carrying") / F.col("duty")).alias("utilization")))


def latest_courier_locations(requests: DataFrame) -> DataFrame:
    """Last GPS fix per courier id (ids unchecked), stamped with the server time."""
    last = (requests.where(F.col("kind") == "location")
            .groupBy("courier_id")
            .agg(F.max(F.struct("seq", "latitude", "longitude", "requested_at")).alias("p")))
    return last.select("courier_id", F.col("p.latitude").alias("latitude"),
                       F.col("p.longitude").alias("longitude"), F.col("p.requested_at").alias("updated_at"))


def available_couriers(couriers: DataFrame, zones: DataFrame) -> DataFrame:
    """Couriers with status exactly AVAILABLE in one of the ``zone`` values given."""
    wanted = zones.where(F.col("zone").isNotNull()).select("zone").distinct()
    return couriers.where(F.col("status") == AVAILABLE).join(wanted, "zone", "left_semi") \
        .select(*COURIER_COLUMNS)


def lookup_couriers(couriers: DataFrame, ids: DataFrame) -> DataFrame:
    return couriers.join(ids.select("id").distinct(), "id", "left_semi").select(*COURIER_COLUMNS)


def zone_availability(couriers: DataFrame) -> DataFrame:
    return couriers.groupBy("zone").agg(F.count_if(F.col("status") == AVAILABLE).alias("available_count"))


def auto_dispatch(requests: DataFrame, couriers: DataFrame) -> DataFrame:
    """Pair the k-th valid dispatch request of each zone with its k-th available courier.

    Couriers are taken by id; nothing frees one, so a repeated order takes a new
    courier.  Requests without an order id are ``rejected``; those beyond the
    zone's supply are ``unassigned``.
    """
    dispatch = requests.where(F.col("kind") == "dispatch")
    valid = F.col("order_id").isNotNull() & (F.col("order_id") != "")
    queued = with_group_position(dispatch.where(valid & F.col("pickup_zone").isNotNull()), ["pickup_zone"],
                                 [F.col("seq")], F.floor(F.col("seq") / QUEUE_BUCKET), "k")
    supply = with_group_position(
        couriers.where(F.col("status") == AVAILABLE).select(F.col("zone").alias("pickup_zone"),
                                                            F.col("id").alias("courier_id")),
        ["pickup_zone"], [F.col("courier_id")], F.substring("courier_id", 1, 6), "k")
    paired = queued.join(supply, ["pickup_zone", "k"], "left")
    no_zone = dispatch.where(valid & F.col("pickup_zone").isNull()) \
        .withColumn("courier_id", F.lit(None).cast("string"))
    rejected = dispatch.where(~F.coalesce(valid, F.lit(False))) \
        .withColumn("courier_id", F.lit(None).cast("string"))
    cols = ["request_id", "seq", "order_id", "pickup_zone", "courier_id", "requested_at"]
    outcome = (F.when(~F.coalesce(valid, F.lit(False)), F.lit("rejected"))
               .when(F.col("courier_id").isNotNull(), F.lit("assigned")).otherwise(F.lit("unassigned")))
    rows = (paired.select(*cols).unionByName(no_zone.select(*cols)).unionByName(rejected.select(*cols))
            .withColumn("outcome", outcome))
    return rows.withColumn(
        "dispatch_id", F.when(F.col("outcome") == "assigned", F.concat(F.lit(DISPATCH_PREFIX), "order_id")))


def zone_supply(couriers: DataFrame, requests: DataFrame) -> DataFrame:
    """When couriers become available or unavailable in a zone: (zone, at, seq, courier_id, free).

    ``requests`` act in the order of their time, then ``seq``.  A courier who moves leaves the old zone.
    """
    register, of_courier = F.col("kind") == "register", Window.partitionBy("id").orderBy("at", "seq")
    start = couriers.select("id", F.lit("0001-01-01").cast("timestamp_ntz").alias("at"),
                            F.lit(BEFORE_ALL_REQUESTS).alias("seq"), "status", F.struct("zone").alias("place"))
    steps = requests.where("courier_id <> '' AND kind IN ('register', 'status')").select(
        F.col("courier_id").alias("id"), F.col("requested_at").alias("at"), "seq",
        F.when(register, _registration_status()).otherwise(F.col("status")).alias("status"),
        F.when(register, F.struct("zone")).alias("place"))
    known = start.unionByName(steps).withColumn("place", F.last("place", ignorenulls=True).over(of_courier)).where(
        "place IS NOT NULL").withColumn("left", F.lag("place").over(of_courier))
    free = F.coalesce(F.col("status") == AVAILABLE, F.lit(False))
    moved = F.col("left").isNotNull() & ~F.col("left").eqNullSafe(F.col("place"))
    changes = F.array(F.struct(F.col("place.zone").alias("zone"), free.alias("free")),
                      F.struct(F.when(moved, F.col("left.zone")).alias("zone"), F.lit(False).alias("free")))
    return known.select("at", "seq", F.col("id").alias("courier_id"), F.inline(changes)).where("zone IS NOT NULL")


def match_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each request of a zone the smallest free courier; rows are sorted by zone and time.

    Only the couriers of the current zone are remembered, so a zone may have any number of requests.
    """
    zone, free, queue, queued = None, set(), [], set()
    for batch in batches:
        found = []
        for at, courier, available, request in zip(*(batch.column(c).to_pylist()
                                                     for c in ("zone", "courier_id", "free", "request_id"))):
            if at != zone:
                zone, free, queue, queued = at, set(), [], set()
            if courier is None:
                while queue and queue[0] not in free:  # no longer available
                    queued.discard(heapq.heappop(queue))
                found.append((request, queue[0] if queue else None))
                free.discard(found[-1][1])
            elif available:
                free.add(courier)
                if courier not in queued:
                    queued.add(courier)
                    heapq.heappush(queue, courier)
            else:
                free.discard(courier)
        yield pa.record_batch([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())],
                              ["request_id", "courier_id"])


def dispatch_with_releases(requests: DataFrame, changes: DataFrame, couriers: DataFrame) -> DataFrame:
    """Dispatch in the order of time, with couriers who become available again taking further requests.

    Columns as in :func:`auto_dispatch`.  A request gets the courier with the smallest id among those available in its
    zone at that moment; courier requests of the same moment come first.  An assigned courier is on duty until a later
    courier request says otherwise.  Each assignment depends on those before it, so a zone is matched in one sorted
    stream; zones are matched at the same time.
    """
    dispatch = requests.where("kind = 'dispatch'").select("request_id", "seq", "order_id", "pickup_zone", "requested_at")
    valid = F.coalesce(F.col("order_id") != "", F.lit(False))
    waiting = dispatch.where(valid & F.col("pickup_zone").isNotNull()).select(
        F.col("pickup_zone").alias("zone"), F.col("requested_at").alias("at"), "seq", "request_id")
    events = waiting.unionByName(zone_supply(couriers, changes), allowMissingColumns=True)
    matched = (events.repartition("zone").sortWithinPartitions("zone", "at", F.col("courier_id").isNull(), "seq")
               .select("zone", "courier_id", "free", "request_id")
               .mapInArrow(match_in_order, "request_id long, courier_id string"))
    outcome = F.when(~valid, "rejected").when(F.col("courier_id").isNotNull(), "assigned").otherwise("unassigned")
    return dispatch.join(matched, "request_id", "left").withColumn("outcome", outcome).withColumn(
        "dispatch_id", F.when(F.col("outcome") == "assigned", F.concat(F.lit(DISPATCH_PREFIX), "order_id")))


def couriers_after_releases(couriers: DataFrame, changes: DataFrame, assignments: DataFrame) -> DataFrame:
    """The snapshot after :func:`dispatch_with_releases`: on duty if the last assignment is later than the last change."""
    in_time = changes.where("kind IN ('register', 'status')").withColumn("seq", F.struct("requested_at", "seq"))
    after = courier_snapshot(couriers, in_time)
    changed = in_time.groupBy(F.col("courier_id").alias("id")).agg(F.max("requested_at").alias("changed"))
    busy = assignments.where("outcome = 'assigned'").groupBy(F.col("courier_id").alias("id")).agg(
        F.max("requested_at").alias("sent"))
    on_duty = F.col("sent").isNotNull() & (F.col("changed").isNull() | (F.col("sent") >= F.col("changed")))
    return after.join(busy, "id", "left").join(changed, "id", "left").withColumn(
        "status", F.when(on_duty, ON_DUTY).otherwise(F.col("status"))).select(*COURIER_COLUMNS)


def courier_activity(requests: DataFrame) -> DataFrame:
    """What the request log says of each courier id, in one aggregation that a stream can keep up to date.

    Columns: courier_id, first_registration (its seq), registration, change and fix (the last of each), last_request.
    """
    kind = F.col("kind")
    return requests.groupBy("courier_id").agg(
        F.min(F.when(kind == "register", F.col("seq"))).alias("first_registration"),
        F.max(F.when(kind == "register", F.struct(
            "seq", "name", "zone", _registration_status().alias("status"), "vehicle_type"))).alias("registration"),
        F.max(F.when(kind == "status", F.struct("seq", "status"))).alias("change"),
        F.max(F.when(kind == "location", F.struct("seq", "latitude", "longitude", "requested_at"))).alias("fix"),
        F.max("requested_at").alias("last_request"))


def live_couriers(couriers: DataFrame, activity: DataFrame) -> DataFrame:
    """The dispatch desk's board from ``courier_activity``: profile, last position and hours since then per courier."""
    columns = ["name", "zone", "status", "vehicle_type"]
    old = couriers.select("id", F.struct(*columns).alias("old"))
    found = old.join(activity.withColumn("id", F.col("courier_id")), "id", "full_outer").where(
        "old IS NOT NULL OR (registration IS NOT NULL AND id <> '')")
    registered = F.col("registration").isNotNull() & (F.col("id") != "")
    profile = {c: F.when(registered, F.col(f"registration.{c}")).otherwise(F.col(f"old.{c}")) for c in columns}
    # A status change counts if its courier existed by then and no later registration replaced it.
    counts = (F.col("old").isNotNull() | (F.col("change.seq") > F.col("first_registration"))) & (
        ~registered | (F.col("change.seq") > F.col("registration.seq")))
    profile["status"] = F.when(F.col("change").isNotNull() & counts, F.col("change.status")).otherwise(profile["status"])
    latest = activity.agg(F.max("last_request").alias("latest"))
    silent = F.timestamp_diff("MICROSECOND", F.col("fix.requested_at"), F.col("latest")) / F.lit(3.6e9)
    return found.crossJoin(F.broadcast(latest)).select(
        "id", *[profile[c].alias(c) for c in columns], F.col("fix.latitude").alias("latitude"),
        F.col("fix.longitude").alias("longitude"), F.col("fix.requested_at").alias("located_at"), silent.alias("silent_hours"))


def dispatch_rows(assignments: DataFrame) -> DataFrame:
    """Public view of :func:`auto_dispatch`: one row per request."""
    return assignments.select("request_id", "order_id", "pickup_zone", "courier_id", "dispatch_id", "outcome")


def couriers_after_dispatch(couriers: DataFrame, assignments: DataFrame) -> DataFrame:
    """The snapshot with every assigned courier marked ON_DUTY."""
    busy = assignments.where(F.col("outcome") == "assigned").select(F.col("courier_id").alias("id")).distinct() \
        .withColumn("busy", F.lit(True))
    return couriers.join(busy, "id", "left").withColumn(
        "status", F.when(F.col("busy"), F.lit(ON_DUTY)).otherwise(F.col("status"))).drop("busy")


def dispatch_states(assignments: DataFrame, requests: DataFrame) -> DataFrame:
    """Current dispatch per order: first assigned courier; status from the last assignment or confirm."""
    assigned = assignments.where(F.col("outcome") == "assigned")
    per_order = assigned.groupBy("order_id").agg(
        F.min(F.struct("seq", "courier_id")).alias("first"), F.max("seq").alias("last_assign"))
    confirms = requests.where(F.col("kind") == "confirm").select("order_id", F.col("seq").alias("cseq"))
    last_confirm = (confirms.join(per_order.select("order_id", F.col("first.seq").alias("fseq")), "order_id")
                    .where(F.col("cseq") > F.col("fseq"))
                    .groupBy("order_id").agg(F.max("cseq").alias("last_confirm")))
    state = per_order.join(last_confirm, "order_id", "left")
    status = F.when(F.col("last_confirm").isNotNull() & (F.col("last_confirm") > F.col("last_assign")),
                    F.lit(PICKED_UP)).otherwise(F.lit(ASSIGNED))
    return state.select("order_id", F.concat(F.lit(DISPATCH_PREFIX), "order_id").alias("dispatch_id"),
                        F.col("first.courier_id").alias("courier_id"), status.alias("status"))


def dispatch_events(assignments: DataFrame) -> DataFrame:
    """The ``package.picked_up`` envelope announcing each assignment."""
    assigned = assignments.where(F.col("outcome") == "assigned")
    return assigned.select(
        F.concat(F.lit(DISPATCH_EVENT_PREFIX), "dispatch_id", F.lit("-"),
                 F.date_format("requested_at", "yyyyMMddHHmmss")).alias("event_id"),
        F.lit(PICKED_UP_EVENT).alias("event_type"), F.col("order_id").alias("awb"), "courier_id",
        F.lit(DISPATCH_ASSIGNED).alias("status"), F.col("requested_at").alias("occurred_at"),
        F.lit(DISPATCH_EVENT_USER).alias("user_id"),
        F.format_string(ROUTE_TEMPLATE.replace("{zone}", "%s"), F.coalesce("pickup_zone", F.lit("")))
        .alias("route_instruction"))
