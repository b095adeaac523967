"""Customer notifications: validate shipment events, render messages, route and log sends.

The notification service decodes events with field names matched ignoring
case, so validation parses each value as a string map and picks fields by
lower-cased name (the last matching key wins, as a streaming decoder would).
Sends are logged once per provider receipt; a message without a receipt is
logged as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import top_n

KNOWN_TYPES = ("order.created", "package.picked_up", "package.in_transit", "package.delivered",
               "package.delivery_failed")
CHANNELS = ("email", "push")
EMAIL_TYPES = ("package.delivery_failed",)
DIRECT_PREFIX = "DM-"
RECENT_NOTIFICATIONS = 100
RFC3339 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Message wording per event type: (subject, body); {awb}, {time}, {location} and {reason}
# are filled in, and a missing value renders as empty text.
TEMPLATES = {
    "order.created": ("Order confirmed", "Your order {awb} has been booked."),
    "package.picked_up": ("Parcel picked up", "Parcel {awb} was picked up by our courier on {time}."),
    "package.in_transit": ("Parcel in transit", "Parcel {awb} is on its way and is now at {location}."),
    "package.delivered": ("Parcel delivered", "Parcel {awb} has been delivered. Thank you!"),
    "package.delivery_failed": ("Delivery attempt failed", "We could not deliver parcel {awb}: {reason}."),
}
TIME_FORMAT = "dd MMM yyyy, HH:mm"


FIELD_NAMES = ("event_id", "event_type", "user_id", "awb", "occurred_at", "metadata")


def _fields(fields: Column, names: tuple[str, ...]) -> Column:
    """struct of the named fields, keys matched ignoring case; one pass, the last matching key wins."""
    empty = F.struct(*[F.lit(None).cast("string").alias(n) for n in names])

    def step(acc: Column, entry: Column) -> Column:
        key = F.lower(entry["key"])
        return F.struct(*[F.when(key == n, entry["value"]).otherwise(acc[n]).alias(n) for n in names])

    return F.aggregate(F.map_entries(fields), empty, step)


def _metadata_ok(meta_text: Column) -> Column:
    """Absent, JSON null, or an object whose values are all strings (or null)."""
    values = F.map_values(F.try_variant_get(F.try_parse_json(meta_text), "$", "map<string,variant>"))
    return meta_text.isNull() | F.coalesce(
        F.forall(values, lambda v: v.isNull() | F.schema_of_variant(v).isin("STRING", "VOID")), F.lit(False))


def _time_ok(text: Column) -> Column:
    """Absent, or an RFC 3339 time that exists."""
    return text.isNull() | (text.rlike(RFC3339) & text.try_cast("timestamp").isNotNull())


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def validate_notification_events(records: DataFrame) -> DataFrame:
    """Every record with its event fields and ``reject_reason`` (null when valid).

    Built in three projections so each case-insensitive field lookup (an
    interpreted higher-order function) runs once per record.
    """
    fields = F.from_json("value", "map<string,string>")
    parsed = records.select("topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
                            (F.col("value").isNotNull() & (F.trim(F.col("value")) == "null")).alias("null_literal"),
                            fields.alias("f"))
    picked = parsed.select("topic", "partition", "offset", "record_ts",
                           (F.col("f").isNull() & ~F.col("null_literal")).alias("not_object"),
                           _fields(F.col("f"), FIELD_NAMES).alias("e")).select(
        "topic", "partition", "offset", "record_ts", "not_object", *[F.col(f"e.{n}").alias(n) for n in FIELD_NAMES])
    malformed = (F.col("not_object") | ~_metadata_ok(F.col("metadata"))
                 | ~_time_ok(F.col("occurred_at")))
    checked = picked.withColumn("malformed", malformed)
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(_empty(F.col("user_id")), F.lit("empty_user"))
              .when(_empty(F.col("awb")), F.lit("empty_awb"))
              .when(~F.coalesce(F.col("event_type").isin(*KNOWN_TYPES), F.lit(False)), F.lit("unknown_type")))
    metadata = F.when(~F.col("malformed") & F.col("metadata").isNotNull(),
                      F.from_json(F.col("metadata"), "map<string,string>"))
    return checked.select("topic", "partition", "offset", "record_ts", "event_id", "event_type", "user_id", "awb",
                          "occurred_at", metadata.alias("metadata"), reason.alias("reject_reason"))


def _fill(template: str, values: dict[str, Column]) -> Column:
    parts, rest = [], template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        parts += [F.lit(head), F.coalesce(values[name], F.lit(""))]
    parts.append(F.lit(rest))
    return F.concat(*parts)


def _meta(key: str) -> Column:
    return F.try_element_at(F.col("metadata"), F.lit(key))


def render_notifications(validated: DataFrame) -> DataFrame:
    """Channel, subject and body for each valid event; email for failed deliveries, else push."""
    valid = validated.where(F.col("reject_reason").isNull())
    values = {"awb": F.col("awb"), "location": _meta("location"), "reason": _meta("reason"),
              "time": F.date_format(F.col("occurred_at").try_cast("timestamp_ntz"), TIME_FORMAT)}
    event_type = F.col("event_type")
    subject = body = None
    for name, (subj, text) in TEMPLATES.items():
        subject = (F.when(event_type == name, F.lit(subj)) if subject is None
                   else subject.when(event_type == name, F.lit(subj)))
        body = (F.when(event_type == name, _fill(text, values)) if body is None
                else body.when(event_type == name, _fill(text, values)))
    channel = F.when(event_type.isin(*EMAIL_TYPES), F.lit("email")).otherwise(F.lit("push"))
    return valid.select("topic", "partition", "offset", "record_ts", "event_id", "event_type", "user_id",
                        "awb", channel.alias("channel"), subject.alias("subject"), body.alias("body"))


LOG_COLUMNS = ["message_ref", "user_id", "awb", "channel", "subject", "body", "success", "created_at"]


def messages(rendered: DataFrame, direct: DataFrame | None = None) -> DataFrame:
    """Rendered event messages and operator direct messages in one shape."""
    out = rendered.select(F.col("event_id").alias("message_ref"), "user_id", "awb", "channel", "subject",
                          "body", F.col("record_ts").alias("sent_at"))
    if direct is not None:
        out = out.unionByName(direct.select(
            F.concat(F.lit(DIRECT_PREFIX), F.col("message_id").cast("string")).alias("message_ref"),
            "user_id", "awb", "channel", "subject", "body", F.col("requested_at").alias("sent_at")))
    return out


def routable(msgs: DataFrame) -> DataFrame:
    return msgs.where(F.col("channel").isin(*CHANNELS))


def rejected_messages(msgs: DataFrame) -> DataFrame:
    """Messages on an unknown channel, counted per reason (they are never logged)."""
    return (msgs.where(~F.coalesce(F.col("channel").isin(*CHANNELS), F.lit(False)))
            .groupBy(F.lit("unknown_channel").alias("reason")).agg(F.count(F.lit(1)).alias("messages")))


def notification_log(msgs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One log row per provider receipt of each routable message; one successful row without any."""
    receipts = outcomes.select("message_ref", "channel", "success", "error", "attempted_at").distinct() \
        .select("message_ref", F.col("success").alias("r_success"), "attempted_at")
    ok = routable(msgs)
    with_ref = ok.where(F.col("message_ref").isNotNull()).join(receipts, "message_ref", "left")
    without_ref = ok.where(F.col("message_ref").isNull()) \
        .withColumn("r_success", F.lit(None).cast("boolean")) \
        .withColumn("attempted_at", F.lit(None).cast("timestamp_ntz"))
    rows = with_ref.unionByName(without_ref)
    has = F.col("attempted_at").isNotNull()
    return rows.select("message_ref", "user_id", "awb", "channel", "subject", "body",
                       F.when(has, F.col("r_success")).otherwise(F.lit(True)).alias("success"),
                       F.when(has, F.col("attempted_at")).otherwise(F.col("sent_at")).alias("created_at"))


def notification_resends(msgs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Messages with provider receipts of which none is a success: attempts so far, the last one and its error."""
    receipts = outcomes.select("message_ref", "channel", "success", "error", "attempted_at").distinct()
    # One row per time first, so that the error of the last attempt is the first by code point among equals.
    failed = (receipts.groupBy("message_ref", "attempted_at")
              .agg(F.count(F.lit(1)).alias("n"), F.max("success").alias("sent"), F.min("error").alias("error"))
              .groupBy("message_ref")
              .agg(F.sum("n").alias("attempts"), F.max("sent").alias("sent"),
                   F.max(F.struct("attempted_at", "error")).alias("last"))
              .where(~F.col("sent")))
    return (routable(msgs).select("message_ref", "user_id", "awb", "channel").distinct().join(failed, "message_ref")
            .select("message_ref", "user_id", "awb", "channel", "attempts",
                    F.col("last.attempted_at").alias("last_attempt_at"), F.col("last.error").alias("last_error")))


def recent_notifications(log: DataFrame, n: int = RECENT_NOTIFICATIONS) -> DataFrame:
    ranked = top_n(log, [F.col("created_at").desc_nulls_last(), F.col("message_ref").asc(),
                         F.col("success").asc()], n)
    return ranked.select("position", "message_ref", "user_id", "awb", "channel", "success", "created_at")
