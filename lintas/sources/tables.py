"""Declared schemas of the raw inputs, and a reader that never infers a schema.

The tables are the services' own data as they hand it over: the booking
service's requests and orders, the shipping service's courier and dispatch
logs, the hub service's package snapshot and request log, scan documents,
broker records of the three event topics, and notification messages with
their provider receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, B, L, I = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _f(name, typ, nullable=True):
    return T.StructField(name, typ, nullable)


def _struct(*fields):
    return T.StructType([_f(n, t) for n, t in fields])


COORDINATE = _struct(("latitude", D), ("longitude", D))
PARTY = _struct(("name", S), ("phone", S), ("email", S), ("full_address", S), ("city", S),
                ("coordinate", COORDINATE))
PACKAGE = _struct(("length", D), ("width", D), ("height", D), ("actual_weight", D),
                  ("volumetric_weight", D))

ORDER_COLUMNS = [
    ("awb", S),
    ("sender_name", S), ("sender_phone", S), ("sender_email", S), ("sender_address", S),
    ("sender_city", S), ("sender_lat", D), ("sender_lng", D),
    ("recipient_name", S), ("recipient_phone", S), ("recipient_email", S), ("recipient_address", S),
    ("recipient_city", S), ("recipient_lat", D), ("recipient_lng", D),
    ("package_length", D), ("package_width", D), ("package_height", D), ("package_weight", D),
    ("volumetric_weight", D), ("service_type", S), ("has_insurance", B), ("has_packing", B),
    ("tarif_total", D), ("distance", D), ("eta", S), ("status", S), ("created_at", TS),
]

SCHEMAS: dict[str, T.StructType] = {
    "warehouses": _struct(("warehouse_id", S), ("name", S), ("city", S), ("region", S),
                          ("warehouse_type", S), ("created_at", TS)),
    "couriers": _struct(("id", S), ("name", S), ("phone_number", S), ("zone", S), ("status", S),
                        ("vehicle_type", S), ("updated_at", TS)),
    "courier_requests": _struct(("request_id", L), ("seq", L), ("kind", S), ("courier_id", S),
                                ("name", S), ("phone_number", S), ("zone", S), ("status", S),
                                ("vehicle_type", S), ("latitude", D), ("longitude", D),
                                ("ping_at", TS), ("requested_at", TS)),
    "dispatch_requests": _struct(("request_id", L), ("seq", L), ("kind", S), ("order_id", S),
                                 ("pickup_zone", S), ("requested_at", TS)),
    "order_requests": _struct(("request_id", L), ("requested_at", TS), ("sender", PARTY),
                              ("recipient", PARTY), ("package", PACKAGE), ("service_type", S),
                              ("has_insurance", B), ("has_packing", B)),
    "parcel_orders": _struct(*ORDER_COLUMNS),
    "inbound_packages": _struct(("resi", S), ("warehouse_id", S), ("status", S), ("is_express", B),
                                ("special_handling", S), ("created_at", TS), ("updated_at", TS)),
    "hub_requests": _struct(("request_id", L), ("seq", L), ("action", S), ("resi", S),
                            ("warehouse_id", S), ("instructions", T.ArrayType(S)),
                            ("manifest_id", S), ("truck_id", S), ("driver_name", S),
                            ("requested_at", TS)),
    "tracking_logs": _struct(("doc_id", S), ("resi_id", S), ("location_code", S),
                             ("activity_code", S), ("photo_url", S), ("timestamp", TS)),
    "topic_records": _struct(("topic", S), ("partition", I), ("offset", L), ("key", S),
                             ("value", S), ("timestamp", TS)),
    "direct_messages": _struct(("message_id", L), ("user_id", S), ("channel", S), ("subject", S),
                               ("body", S), ("awb", S), ("requested_at", TS)),
    "send_outcomes": _struct(("message_ref", S), ("channel", S), ("success", B), ("error", S),
                             ("attempted_at", TS)),
}


# Document collections exported as JSON lines: the scan log and the last GPS fix per courier.
DOCUMENT_SCHEMAS: dict[str, T.StructType] = {
    "tracking_logs": SCHEMAS["tracking_logs"],
    "courier_locations": _struct(("courier_id", S), ("latitude", D), ("longitude", D), ("timestamp", TS)),
}


def read_documents(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a JSON-lines export of a document collection with its declared schema."""
    return spark.read.schema(DOCUMENT_SCHEMAS[name]).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]") \
        .json(path)


def read_jdbc_table(spark: SparkSession, url: str, name: str, predicates: list[str] | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Scan a service table over JDBC, one task per predicate (e.g. a range of creation months)."""
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, name, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, name, properties=props)
    wanted = SCHEMAS.get(name)
    if wanted is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields if f.name in df.columns])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (filters and projections push down)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to every raw table under one folder: ``Tables(spark, d).parcel_orders``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
