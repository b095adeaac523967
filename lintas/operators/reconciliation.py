"""Find waybills on which the services' own tables and the event topics disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def service_gaps(orders: DataFrame, dispatch_requests: DataFrame, packages: DataFrame, hub_requests: DataFrame,
                 scans: DataFrame, log: DataFrame) -> DataFrame:
    """(awb, gap) for each disagreement:

    * ``unbooked``: some service knows the waybill, but it was never booked;
    * ``order_event``: booked, but not announced on the order topic;
    * ``pickup_event``: dispatched and then confirmed, but not announced on the shipping topic;
    * ``inbound_event``: scanned inbound at a hub, but not announced on the tracking topic;
    * ``scan_log``: announced on the tracking topic, but missing from the scan log.

    All sources meet in one aggregation with map-side partial results.
    """
    def seen(rows: DataFrame, awb: str, **facts: Column) -> DataFrame:
        return rows.select(F.col(awb).alias("awb"), *[fact.alias(name) for name, fact in facts.items()])

    yes, kind, route = F.lit(True), F.col("kind"), F.col("route")
    sources = [
        seen(orders, "awb", booked=yes),
        seen(dispatch_requests, "order_id", dispatched=F.when(kind == "dispatch", F.col("seq")),
             confirmed=F.when(kind == "confirm", F.col("seq"))),
        seen(packages, "resi"),
        seen(hub_requests, "resi", inbound=F.col("action") == "inbound"),
        seen(scans, "resi_id", scanned=yes),
        seen(log, "awb", order=route == "order", shipping=route == "shipping", tracking=route == "tracking")]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).where("awb <> ''")
    flags = ("booked", "inbound", "scanned", "order", "shipping", "tracking")
    known = rows.groupBy("awb").agg(F.min("dispatched").alias("dispatched"), F.max("confirmed").alias("confirmed"),
                                    *[F.coalesce(F.max(f), F.lit(False)).alias(f) for f in flags])
    gaps = {"unbooked": "NOT booked", "order_event": "booked AND NOT order",
            "pickup_event": "dispatched < confirmed AND NOT shipping", "inbound_event": "inbound AND NOT tracking",
            "scan_log": "tracking AND NOT scanned"}
    named = F.array_compact(F.array(*[F.when(F.expr(rule.replace("order", "`order`")), gap) for gap, rule in gaps.items()]))
    return known.select("awb", F.explode(named).alias("gap"))
