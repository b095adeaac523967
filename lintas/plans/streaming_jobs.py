"""Stream jobs run to completion over a folder of raw tables.

Each call streams the folder's broker records through a checkpointed query
(available-now trigger) into a fresh folder under the session's checkpoint
root, then returns what the sinks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import eta
from ..session import new_work_dir
from ..sources.streams import read_event_stream, read_table_stream
from ..sources.tables import Tables
from ..streaming.bookings import BookingDesk, start_booking_stream
from ..streaming.couriers import CourierBoard, start_courier_stream
from ..streaming.dispatch import StreamDispatcher, pickup_zones, start_dispatch_stream
from ..streaming.notifications import start_notification_stream
from ..streaming.scans import start_scan_stream
from ..streaming.warehouse import IncrementalWarehouse, start_warehouse_stream

RECORD_FILE = "topic_records.parquet"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_event_stream(spark, f"{base_dir}/{RECORD_FILE}")


def stream_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_scans")
    start_scan_stream(_records(spark, base_dir), f"{work}/scans", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/scans")


def stream_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_notifications")
    outcomes = Tables(spark, base_dir).send_outcomes
    start_notification_stream(_records(spark, base_dir), outcomes, work, f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/log").drop("batch_id")


def stream_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book each request of the stream once, with a waybill that no other order has."""
    work = new_work_dir(spark, "stream_bookings")
    desk = BookingDesk(spark, f"{work}/desk", Tables(spark, base_dir).parcel_orders)
    start_booking_stream(read_table_stream(spark, base_dir, "order_requests"), desk, f"{work}/checkpoint").awaitTermination()
    return desk.orders()


def live_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Board of all couriers with zone, status and last position, after the whole request stream."""
    work = new_work_dir(spark, "live_couriers")
    board = CourierBoard(spark, work, Tables(spark, base_dir).couriers)
    start_courier_stream(read_table_stream(spark, base_dir, "courier_requests"), board, f"{work}/checkpoint").awaitTermination()
    return board.board()


def _warehouse_state(spark: SparkSession, base_dir: str, root: str, keep_facts: bool) -> IncrementalWarehouse:
    t = Tables(spark, base_dir)
    return IncrementalWarehouse(spark, root, t.parcel_orders, t.couriers, t.inbound_packages, t.warehouses,
                                keep_facts=keep_facts)


def stream_retrain(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_retrain")
    state = _warehouse_state(spark, base_dir, f"{work}/warehouse", keep_facts=False)
    start_warehouse_stream(_records(spark, base_dir), state, f"{work}/checkpoint").awaitTermination()
    model = state.model()
    return model if model is not None else spark.createDataFrame([], eta.MODEL_SCHEMA)


def stream_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_warehouse")
    state = _warehouse_state(spark, base_dir, f"{work}/warehouse", keep_facts=True)
    start_warehouse_stream(_records(spark, base_dir), state, f"{work}/checkpoint").awaitTermination()
    return state.latest("fact_shipment")


def stream_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All dashboard figures after the whole stream, kept up to date by the differences that each batch makes."""
    work = new_work_dir(spark, "stream_dashboard")
    state = _warehouse_state(spark, base_dir, f"{work}/warehouse", keep_facts=True)
    start_warehouse_stream(_records(spark, base_dir), state, f"{work}/checkpoint").awaitTermination()
    return state.dashboard()


def stream_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispatch each order event as it arrives; zones come from the orders' dispatch requests."""
    work = new_work_dir(spark, "stream_dispatch")
    t = Tables(spark, base_dir)
    dispatcher = StreamDispatcher(spark, f"{work}/dispatch", t.couriers, pickup_zones(t.dispatch_requests))
    start_dispatch_stream(_records(spark, base_dir), dispatcher, f"{work}/checkpoint").awaitTermination()
    return dispatcher.assignments().drop("batch_id")
