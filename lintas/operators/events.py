"""The event log: decode broker records of the three topics into typed events.

Records carry JSON envelopes {event_id, event_type, user_id, awb, occurred_at,
metadata} and, on the tracking topic, an older shape {resi_id, location_code,
activity_code, timestamp}, alone or beside the envelope.  Every job that reads
events starts from :func:`event_log`, which decodes each record once and gives
it a total order within its waybill:

    seq = (event instant, topic rank order < shipping < tracking, partition, offset)

Nothing here shuffles; the log is a projection of the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import blank_to_null, first_present
from ..functions.timefmt import event_times, offset_minutes, shift_to_utc, wall_clock
from .skew import salted_join

# Topic names of the three event streams, and the route each one feeds.
TOPICS = {
    "order": "logistics.events.order",
    "shipping": "logistics.events.shipping",
    "tracking": "logistics.events.tracking",
}
ROUTE_RANK = {"order": 0, "shipping": 1, "tracking": 2}
DEFAULT_SHIPPING_TYPE = "package.picked_up"
DEFAULT_TRACKING_STATUS = "IN_TRANSIT"
DEFAULT_LOCATION = "WH-BDG"

_S = T.StringType()
VALUE_SCHEMA = T.StructType([
    T.StructField("event_id", _S), T.StructField("event_type", _S), T.StructField("user_id", _S),
    T.StructField("awb", _S), T.StructField("occurred_at", _S), T.StructField("resi_id", _S),
    T.StructField("location_code", _S), T.StructField("activity_code", _S),
    T.StructField("timestamp", _S), T.StructField("metadata", T.MapType(_S, _S)),
    T.StructField("_corrupt", _S),
])
# The event log reads only two metadata keys, so it parses metadata into a two-field
# struct instead of building a map for every record.
LEAN_VALUE_SCHEMA = T.StructType(
    [f if f.name != "metadata" else T.StructField("metadata", T.StructType(
        [T.StructField("courier_id", _S), T.StructField("location", _S)])) for f in VALUE_SCHEMA.fields])
EVENT_FIELDS = ["event_id", "event_type", "user_id", "awb", "occurred_at", "resi_id",
                "location_code", "activity_code", "ts_text", "metadata"]


def decode_events(records: DataFrame, lean: bool = False) -> DataFrame:
    """One row per record (copies included) with typed fields and a ``malformed`` flag.

    Fields are read by exact, case-sensitive name; metadata is a string map whose
    non-string values keep their JSON text (with ``lean``, a struct of the two
    keys the event log reads).  A value that is not a JSON object
    (empty, ``null``, truncated, an array) is malformed and has null fields.
    """
    schema = LEAN_VALUE_SCHEMA if lean else VALUE_SCHEMA
    parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": "_corrupt"})
    # The parse runs inside a generator (inline of a one-element array): filters on the
    # decoded fields cannot be pushed below it, so each value is parsed exactly once.
    decoded = records.select(
        "topic", "partition", "offset", "key", F.col("timestamp").alias("record_ts"), "value",
        F.inline(F.array(F.struct(parsed.alias("j")))))
    # A corrupt-record hit is malformed unless the value is still an object (only a
    # field had the wrong type); the second parse runs for corrupt rows only.
    malformed = F.col("j").isNull() | (
        F.col("j._corrupt").isNotNull() & F.json_object_keys("value").isNull())
    field = {name: F.col(f"j.{name}") for name in schema.fieldNames()}
    field["ts_text"] = field.pop("timestamp")
    return decoded.select(
        "topic", "partition", "offset", "key", "record_ts", malformed.alias("malformed"),
        *[F.when(~malformed, field[name]).alias(name) for name in EVENT_FIELDS])


def topic_route(topic: Column) -> Column:
    """``order``, ``shipping`` or ``tracking`` from the topic name's last dot-separated part."""
    last = F.element_at(F.split(topic, r"\."), -1)
    return F.when(last.isin(*ROUTE_RANK), last)


def _waybill(route: Column) -> Column:
    return F.when(route == "tracking", first_present(F.col("resi_id"), F.col("awb"))) \
        .otherwise(blank_to_null(F.col("awb")))


def route_events(decoded: DataFrame) -> DataFrame:
    """Keep well-formed records of the three topics that name a waybill, tagged by topic."""
    route = topic_route(F.col("topic"))
    return (decoded.withColumn("route", route)
            .withColumn("waybill", _waybill(F.col("route")))
            .where(~F.col("malformed") & F.col("route").isNotNull() & F.col("waybill").isNotNull()))


def _meta(key: str) -> Column:
    """A metadata value from the map (decoded records) or the lean struct (event log)."""
    return F.try_element_at(F.col("metadata"), F.lit(key))


def _lean_meta(key: str) -> Column:
    return F.col("metadata").getField(key)


def _strip_prefix_everywhere(value: Column, prefix: str) -> Column:
    return F.when(value.startswith(prefix), F.replace(value, F.lit(prefix), F.lit(""))).otherwise(value)


def tracking_status(event_type: Column | None = None) -> Column:
    status = first_present(F.col("activity_code"), event_type if event_type is not None
                           else F.col("event_type"), F.lit(DEFAULT_TRACKING_STATUS))
    return F.when(status.startswith("package."),
                  F.upper(F.replace(status, F.lit("package."), F.lit("")))).otherwise(status)


def tracking_location(meta=None) -> Column:
    meta = meta or _meta
    location = first_present(F.col("location_code"), meta("location"), F.lit(DEFAULT_LOCATION))
    return _strip_prefix_everywhere(location, "Warehouse ")


def event_log(records: DataFrame) -> DataFrame:
    """Routed events of all three topics with their normalized fields and order key.

    Columns: topic, partition, offset, key, record_ts, route, awb, event_id,
    event_type, user_id, occurred_at, courier_id (shipping), status and location
    (tracking), event_at (wall clock as written), event_instant (UTC) and seq.
    The time text is parsed once per record, in its own projection.
    """
    routed = route_events(decode_events(records, lean=True))
    route = F.col("route")
    time_text = F.when(route == "tracking", first_present(F.col("ts_text"), F.col("occurred_at"))) \
        .otherwise(blank_to_null(F.col("occurred_at")))
    is_ship, is_track = route == "shipping", route == "tracking"
    fields = routed.select(
        "topic", "partition", "offset", "key", "record_ts", "route",
        F.col("waybill").alias("awb"), "event_id",
        F.when(is_ship, F.coalesce(blank_to_null(F.col("event_type")), F.lit(DEFAULT_SHIPPING_TYPE)))
        .otherwise(F.col("event_type")).alias("event_type"),
        "user_id", "occurred_at",
        F.when(is_ship, blank_to_null(_lean_meta("courier_id"))).alias("courier_id"),
        F.when(is_track, tracking_status()).alias("status"),
        F.when(is_track, tracking_location(_lean_meta)).alias("location"),
        wall_clock(time_text).alias("_wall"), offset_minutes(time_text).alias("_offset"))
    event_at = F.coalesce(F.col("_wall"), F.col("record_ts"))
    event_instant = F.coalesce(shift_to_utc(F.col("_wall"), F.col("_offset")), F.col("record_ts"))
    rank = F.when(route == "order", 0).when(route == "shipping", 1).otherwise(2)
    timed = fields.select("*", event_at.alias("event_at"), event_instant.alias("event_instant"))
    return timed.select(
        *[c for c in timed.columns if not c.startswith("_")],
        F.struct(F.col("event_instant").alias("instant"), rank.alias("rank"), F.col("partition"),
                 F.col("offset")).alias("seq"))


def normalize_shipping_events(log: DataFrame) -> DataFrame:
    """Dispatch events of the shipping topic: waybill, courier, type and time."""
    return log.where(F.col("route") == "shipping").select(
        "topic", "partition", "offset", "awb", "event_id", "event_type", "courier_id",
        "event_at", "event_instant")


def normalize_tracking_events(log: DataFrame) -> DataFrame:
    """Both tracking payload shapes as (waybill, status, location, time)."""
    return log.where(F.col("route") == "tracking").select(
        "topic", "partition", "offset", "awb", "status", "location", "event_at", "event_instant")


def routed_view(log: DataFrame) -> DataFrame:
    return log.select("topic", "partition", "offset", "route", "awb")


def dedupe_events(decoded: DataFrame) -> DataFrame:
    """Keep the first record of each non-empty event id; records without one all pass.

    First is by (record timestamp, partition, offset, topic); exact copies of the
    first record are repeats.  The per-id minimum is aggregated map-side first, so
    a hot id does not gather its rows in one task.
    """
    has_id = F.coalesce(F.col("event_id") != "", F.lit(False))
    first = (decoded.where(has_id)
             .groupBy("event_id")
             .agg(F.min(F.struct("record_ts", "partition", "offset", "topic")).alias("first")))
    kept = first.select(F.col("first.topic").alias("topic"), F.col("first.partition").alias("partition"),
                        F.col("first.offset").alias("offset"), "event_id")
    no_id = decoded.where(~has_id).select("topic", "partition", "offset", "event_id")
    return kept.unionByName(no_id)


MAX_ATTEMPTS = 5


def _classify(decoded: DataFrame, orders: DataFrame, couriers: DataFrame,
              hot: DataFrame | None = None) -> DataFrame:
    """Each record of the three topics with the first reason the warehouse cannot apply it."""
    route = topic_route(F.col("topic"))
    rows = decoded.withColumn("route", route).where(F.col("route").isNotNull()) \
        .withColumn("waybill", F.when(~F.col("malformed"), _waybill(F.col("route"))))
    time_text = F.when(F.col("route") == "tracking", first_present(F.col("ts_text"), F.col("occurred_at"))) \
        .otherwise(blank_to_null(F.col("occurred_at")))
    rows = rows.withColumn("event_instant", event_times(time_text, F.col("record_ts"))[1]) \
        .withColumn("courier_id", F.when(F.col("route") == "shipping", blank_to_null(_meta("courier_id"))))
    known_orders = orders.select(F.col("awb").alias("waybill"), F.lit(True).alias("known_order"))
    first_order = (rows.where((F.col("route") == "order") & F.col("waybill").isNotNull())
                   .groupBy("waybill").agg(F.min("event_instant").alias("first_order_at")))
    known_couriers = couriers.select(F.col("id").alias("courier_id"), F.lit(True).alias("known_courier"))
    hot_waybills = None if hot is None else hot.withColumnRenamed("awb", "waybill")
    spread = [F.col("partition"), F.col("offset")]
    with_refs = salted_join(salted_join(rows, known_orders, "waybill", hot_waybills, spread, "left"),
                            first_order, "waybill", hot_waybills, spread, "left")
    ship_ids = with_refs.where(F.col("courier_id").isNotNull()).join(known_couriers, "courier_id", "left")
    no_ids = with_refs.where(F.col("courier_id").isNull()).withColumn("known_courier", F.lit(None).cast("boolean"))
    rows = ship_ids.unionByName(no_ids)
    later_kind = F.col("route").isin("shipping", "tracking")
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(F.col("waybill").isNull(), F.lit("no_waybill"))
              .when(F.col("known_order").isNull(), F.lit("unknown_order"))
              .when((F.col("route") == "shipping") & F.col("known_courier").isNull(), F.lit("unknown_courier"))
              .when(later_kind & (F.col("first_order_at").isNull()
                                  | (F.col("event_instant") < F.col("first_order_at"))), F.lit("before_order")))
    return rows.withColumn("reason", reason)


def dead_letters(decoded: DataFrame, orders: DataFrame, couriers: DataFrame,
                 hot: DataFrame | None = None) -> DataFrame:
    """Records the warehouse load cannot apply, each with its reason and attempt 1.

    ``hot`` (column ``awb``) names waybills whose records are spread over
    several tasks in the joins to orders and first order times.
    """
    failing = _classify(decoded, orders, couriers, hot).where(F.col("reason").isNotNull())
    return failing.select("topic", "partition", "offset", "reason", F.lit(1).alias("attempts"))


def replay_dead_letters(letters: DataFrame, decoded: DataFrame, orders: DataFrame,
                        couriers: DataFrame) -> DataFrame:
    """Re-check letters against the current orders and couriers.

    Returns the letters with ``state``: ``resolved`` (now applicable, to be fed
    back into the event log), ``retry`` (attempts + 1) or ``abandoned`` once
    attempts reach the limit.
    """
    keys = ["topic", "partition", "offset"]
    # All records are classified, since a letter's order event may have been applied and have no letter.
    again = _classify(decoded, orders, couriers).join(letters, keys, "left_semi") \
        .select(*keys, F.col("reason").alias("new_reason")).distinct()
    joined = letters.join(again, keys, "left")
    attempts = F.col("attempts") + F.lit(1)
    state = (F.when(F.col("new_reason").isNull(), F.lit("resolved"))
             .when(attempts >= MAX_ATTEMPTS, F.lit("abandoned")).otherwise(F.lit("retry")))
    return joined.select(*keys, F.coalesce("new_reason", "reason").alias("reason"),
                         F.when(F.col("new_reason").isNull(), F.col("attempts")).otherwise(attempts)
                         .alias("attempts"), state.alias("state"))


# Pauses between a record's timestamp and each of its tries.
RETRY_PAUSES = (0, 1, 3, 7, 15)


def _readiness(records: DataFrame, log: DataFrame, orders: DataFrame, couriers: DataFrame,
               courier_requests: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Decoded ``records`` with the time from which each can be applied, ``ready``, null while it cannot.

    A record needs its waybill to be booked and announced in ``log`` on the order topic and, for dispatches, its
    courier to be registered.
    """
    # A record without a waybill or courier gets a key of its own, which matches nothing and gathers nowhere.
    own = F.concat_ws(":", F.lit("\u0000"), "topic", "partition", "offset")

    def keyed(source: DataFrame) -> DataFrame:
        decoded = decode_events(source, lean=True).withColumn("route", topic_route(F.col("topic")))
        waybill = F.when(~F.col("malformed") & F.col("route").isNotNull(), _waybill(F.col("route")))
        return decoded.select("topic", "partition", "offset", "record_ts", "route", "malformed", waybill.isNotNull().alias(
            "named"), F.coalesce(waybill, own).alias("awb"),
            F.coalesce(blank_to_null(_lean_meta("courier_id")), own).alias("courier_id"))

    announced = (orders.select("awb").distinct().join(keyed(log).where("route = 'order'").groupBy("awb").agg(
        F.min("record_ts").alias("announced_at")), "awb", "left").withColumn("booked", F.lit(True)))
    always = F.lit("0001-01-01").cast("timestamp_ntz")
    registered = couriers.select(F.col("id").alias("courier_id"), always.alias("at")).unionByName(
        courier_requests.where("kind = 'register'").select("courier_id", F.col("requested_at").alias("at"))).groupBy(
        "courier_id").agg(F.min("at").alias("registered_at"))
    known = salted_join(keyed(records), announced, "awb", hot, [F.col("partition"), F.col("offset")], "left")
    shipping = known.where("route = 'shipping'").join(registered, "courier_id", "left")
    others = known.where("NOT route <=> 'shipping'").withColumn("registered_at", always)
    ready = F.when(F.col("announced_at").isNotNull() & F.col("registered_at").isNotNull(),
                   F.greatest("announced_at", "registered_at"))
    return shipping.unionByName(others).withColumn("ready", ready)


def _settled(ready: DataFrame, pause_seconds: int) -> DataFrame:
    """Add ``s``: outcome, number and time of the try that settles each record."""
    tries = [F.timestamp_add("SECOND", F.lit(n * pause_seconds), F.col("record_ts")) for n in RETRY_PAUSES]
    return ready.withColumn("s", F.coalesce(*[F.when(at >= F.col("ready"), F.struct(F.lit("applied").alias(
        "outcome"), F.lit(n).alias("attempts"), at.alias("settled_at"))) for n, at in enumerate(tries, 1)],
        F.struct(F.lit("dead").alias("outcome"), F.lit(len(tries)).alias("attempts"), tries[-1].alias("settled_at"))))


def event_retries(records: DataFrame, orders: DataFrame, couriers: DataFrame, courier_requests: DataFrame,
                  pause_seconds: int = 3600, hot: DataFrame | None = None) -> DataFrame:
    """Records whose first try fails, with the try that settles them: ``applied``, or ``dead`` after the last.

    ``hot`` (column ``awb``) names waybills whose records are spread over several tasks.
    """
    ready = _readiness(records, records, orders, couriers, courier_requests, hot)
    return (_settled(ready, pause_seconds).where("NOT (s.outcome = 'applied' AND s.attempts = 1)")
            .select("topic", "partition", "offset", "s.outcome", "s.attempts", "s.settled_at"))


def abandoned_records(records: DataFrame, orders: DataFrame, couriers: DataFrame, courier_requests: DataFrame,
                      pause_seconds: int = 3600, hot: DataFrame | None = None) -> DataFrame:
    """The whole record of every event that no try could apply, with why it could not when it was given up.

    Keys and values are those of the broker, character for character.  Copies of a record stay copies.
    """
    ready = _readiness(records, records, orders, couriers, courier_requests, hot)
    dead = _settled(ready, pause_seconds).where("s.outcome = 'dead'")
    reason = (F.when(F.col("malformed"), "malformed").when(~F.col("named"), "no_waybill")
              .when(F.col("booked").isNull(), "unknown_order")
              .when(F.coalesce(F.col("registered_at") <= F.col("s.settled_at"), F.lit(False)), "before_order")
              .otherwise("unknown_courier"))
    keys = ["topic", "partition", "offset"]
    letters = dead.select(*keys, reason.alias("reason"), F.col("s.settled_at").alias("failed_at")).dropDuplicates(keys)
    return records.join(letters, keys).select(F.col("topic").alias("source_topic"), "partition", "offset", "key",
                                              "value", "reason", "failed_at")


def repaired_letters(letters: DataFrame, log: DataFrame, orders: DataFrame, couriers: DataFrame,
                     courier_requests: DataFrame) -> DataFrame:
    """Letters of :func:`abandoned_records` that could be applied now, whatever the time."""
    records = letters.select(F.col("source_topic").alias("topic"), "partition", "offset", "key", "value",
                             F.col("failed_at").alias("timestamp"))
    ready = _readiness(records, log, orders, couriers, courier_requests).where("ready IS NOT NULL").select(
        F.col("topic").alias("source_topic"), "partition", "offset")
    return letters.join(ready, ["source_topic", "partition", "offset"], "left_semi")


BUSIEST_WAYBILLS = 20


def busiest_waybills(records: DataFrame, n: int = BUSIEST_WAYBILLS) -> DataFrame:
    """The ``n`` waybills with the most broker records, per topic, with their share of all records.

    Counted by the waybill that the decoded record names, which needs no key, with
    map-side partial counts; the grand total comes from the same rollup and is
    attached over the top rows only.
    """
    counts = (route_events(decode_events(records, lean=True)).select(F.col("waybill").alias("awb"), "route")
              .rollup("awb")
              .agg(F.grouping_id("awb").alias("g"), F.count(F.lit(1)).alias("records"),
                   *[F.count_if(F.col("route") == r).alias(f"{r}_records") for r in ROUTE_RANK]))
    top = counts.where(F.col("g") == 0).orderBy(F.col("records").desc(), F.col("awb")).limit(n)
    total = counts.where(F.col("g") == 1).select(F.col("records").alias("total"))
    combined = top.unionByName(total, allowMissingColumns=True)
    share = F.max("total").over(Window.partitionBy())
    return (combined.withColumn("share", F.col("records") / share).where(F.col("g") == 0)
            .select("awb", "records", *[f"{r}_records" for r in ROUTE_RANK], "share"))
