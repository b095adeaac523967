"""A record-at-a-time model of the warehouse load, written independently of Spark.

It replays broker records one by one in event order and updates a dict of
fact rows, the way a single consumer would.  Tests compare the set-based Spark
fold with it.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:?\d{2})?$")
RANK = {"order": 0, "shipping": 1, "tracking": 2}


def parse_time(text, fallback):
    """(wall clock, instant) of an RFC 3339 text; the fallback when absent or unparseable."""
    if not isinstance(text, str) or not text:
        return fallback, fallback
    m = ISO.match(text)
    if not m:
        return fallback, fallback
    day, hh, mm, ss, frac, zone = m.groups()
    micro = int((frac or "0")[:6].ljust(6, "0"))
    try:
        wall = dt.datetime.fromisoformat(day).replace(hour=int(hh), minute=int(mm), second=int(ss or 0),
                                                       microsecond=micro)
    except ValueError:
        return fallback, fallback
    offset = 0
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        offset = sign * (int(digits[:2]) * 60 + int(digits[2:]))
    return wall, wall - dt.timedelta(minutes=offset)


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def first(*values):
    for v in values:
        if v is not None and v != "":
            return v
    return None


def decode(records: pd.DataFrame) -> list[dict]:
    out = []
    for rec in records.itertuples(index=False):
        try:
            obj = json.loads(rec.value)
        except (TypeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            continue
        route = rec.topic.split(".")[-1]
        if route not in RANK:
            continue
        meta = obj.get("metadata")
        meta = meta if isinstance(meta, dict) else {}
        meta = {k: text(v) for k, v in meta.items()}
        f = {k: text(obj.get(k)) for k in ("event_id", "event_type", "user_id", "awb", "occurred_at",
                                           "resi_id", "location_code", "activity_code", "timestamp")}
        awb = first(f["resi_id"], f["awb"]) if route == "tracking" else first(f["awb"])
        if awb is None:
            continue
        ts = rec.timestamp.to_pydatetime()
        if route == "tracking":
            wall, inst = parse_time(first(f["timestamp"], f["occurred_at"]), ts)
        else:
            wall, inst = parse_time(first(f["occurred_at"]), ts)
        ev = {"route": route, "awb": awb, "wall": wall, "key": (inst, RANK[route], rec.partition, rec.offset)}
        if route == "shipping":
            ev["courier_id"] = first(meta.get("courier_id"))
        if route == "tracking":
            status = first(f["activity_code"], f["event_type"], "IN_TRANSIT")
            if status.startswith("package."):
                status = status.replace("package.", "").upper()
            loc = first(f["location_code"], meta.get("location"), "WH-BDG")
            if loc.startswith("Warehouse "):
                loc = loc.replace("Warehouse ", "")
            ev["status"], ev["location"] = status, loc
        out.append(ev)
    return out


def replay(records, orders, couriers, inbound):
    """Fact rows keyed by awb after replaying every event in event order."""
    order_rows = {r.awb: r for r in orders.itertuples(index=False)}
    hubs = dict(zip(inbound.resi, inbound.warehouse_id))
    known = dict(zip(couriers.id, couriers.vehicle_type))
    fact: dict[str, dict] = {}
    for ev in sorted(decode(records), key=lambda e: e["key"]):
        awb = ev["awb"]
        row = fact.get(awb)
        if ev["route"] == "order":
            if awb not in order_rows:
                continue
            o = order_rows[awb]
            if row is None:
                row = fact[awb] = {"courier_id": "N/A", "vehicle": None, "delivered_at": None,
                                   "notifications": 0, "started_wall": ev["wall"]}
            row["order_status"] = o.status
            row["warehouse_id"] = hubs.get(awb, "WH-BDG")
            continue
        if row is None:
            continue
        row["notifications"] += 1
        if ev["route"] == "shipping":
            cid = ev.get("courier_id")
            if cid is not None and cid in known:
                row["courier_id"], row["vehicle"] = cid, known[cid]
                row["order_status"] = "PICKED_UP"
        else:
            row["order_status"] = ev["status"]
            row["warehouse_id"] = ev["location"]
            if ev["status"].upper() == "DELIVERED":
                row["delivered_at"] = ev["wall"]
    return fact
