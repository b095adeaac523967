"""Small input builders for tests: rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from lintas.sources.tables import SCHEMAS


def order_request(request_id, *, sender_city="Bandung", recipient_city="Jakarta", sender_address="Jl. A",
                  recipient_address="Jl. B", s=(0.0, 0.0), r=(0.0, 0.0), size=(10.0, 10.0, 10.0), kg=2.0,
                  service="REGULAR", insured=False, packed=False, at=dt.datetime(2025, 3, 1, 8, 0, 0),
                  email="someone@example.test", package=True):
    def party(city, addr, xy, mail):
        return {"name": "N", "phone": "0", "email": mail, "full_address": addr, "city": city,
                "coordinate": {"latitude": xy[0], "longitude": xy[1]}}

    return {"request_id": request_id, "requested_at": at,
            "sender": party(sender_city, sender_address, s, email),
            "recipient": party(recipient_city, recipient_address, r, "r@example.test"),
            "package": ({"length": size[0], "width": size[1], "height": size[2], "actual_weight": kg,
                         "volumetric_weight": 99.0} if package else None),
            "service_type": service, "has_insurance": insured, "has_packing": packed}


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def record(topic, partition, offset, value, ts, key=None):
    text = value if isinstance(value, str) else json.dumps(value)
    return {"topic": f"logistics.events.{topic}", "partition": partition, "offset": offset, "key": key,
            "value": text, "timestamp": ts}
